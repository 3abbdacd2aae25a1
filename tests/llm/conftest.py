"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tradewind.llm.core import counting
from tradewind.operators import joins


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(documents(spark, edge_case_rows())).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force the large-corpus code paths: no broadcast joins, and tree aggregation for counts."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(counting, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(counting, "MAX_SENDERS", 16)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
