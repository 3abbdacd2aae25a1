"""Shared pytest fixtures."""

import uuid

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import data_folder
from tradewind.session import local_session
from tradewind.sources.tables import Tables
from tradewind.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, memory="2g")


@pytest.fixture(scope="session")
def sample(spark):
    """Sample tables with enough data to train the models."""
    return Tables(spark, data_folder("sf0.01"))


@pytest.fixture(scope="session")
def large_sample(spark):
    """Sample tables at 10x the scale of `sample`, for testing rare outcomes."""
    return Tables(spark, data_folder("sf0.1"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Small edge-case tables with nulls, ties, duplicates and amounts that sum to zero."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Tables(spark, str(data_dir))


@pytest.fixture(params=["awkward", "sample"])
def tables(request):
    """Parametrize a test over the edge-case and sample tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, restoring it on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
