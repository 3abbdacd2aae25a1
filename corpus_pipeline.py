"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage consumes the full output of the previous stage. All but the last preserve the input
columns. See each stage's underlying operator for how it handles nulls, duplicates and empty tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradewind.llm.core.tables import with_arrow_batch_limit, read_table
from tradewind.llm.dedup.decontamination import drop_contaminated
from tradewind.llm.dedup.near_duplicates import drop_near_duplicates
from tradewind.llm.filters.quality import filter_by_quality
from tradewind.llm.secrets.scan import redact_secrets
from tradewind.llm.tokenization.pieces import encode_documents
from tradewind.storage.scratch import materialize_job


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_by_quality(with_arrow_batch_limit(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact or near duplicates."""
    return drop_near_duplicates(with_arrow_batch_limit(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        with_arrow_batch_limit(docs), read_table(spark, sf_dir, "benchmark")
    )


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from each document's text."""
    return redact_secrets(with_arrow_batch_limit(docs))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and verify the round trip by decoding them."""
    return encode_documents(with_arrow_batch_limit(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
    return docs
