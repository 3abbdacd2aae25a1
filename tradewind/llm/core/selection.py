"""Helpers for excluding documents, selecting columns and taking size-bounded samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.operators.joins import LookupTable


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs_df` against `excluded_df` on `doc_id`, preserving all columns."""
    excluded_ids = LookupTable(excluded_df.select("doc_id").distinct())
    return select_columns_like(
        docs_df, excluded_ids.join_to(docs_df, "doc_id", "left_anti")
    )


def select_columns_like(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Select the columns of `reference_df` from `df` in order, escaping special characters."""
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in reference_df.columns)
    )


def bounded_sample(df: DataFrame, sample_key: Column | str, limit: int) -> DataFrame:
    """Return the rows for at most `limit` distinct `sample_key` values, sampled uniformly by hash.

    The sample is independent of row order and partitioning. Only scalar aggregates are collected
    to the driver, and the task that computes the hash threshold reads about `2 * limit` hashes.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(sample_key), 1)
    hashes_df = df.select(key_hash.alias("draw"))
    num_keys = hashes_df.agg(F.approx_count_distinct("draw")).first()[0]
    candidates_df = hashes_df.filter(
        F.col("draw") <= 2.0**63 * (2 * limit + 100) / max(num_keys, 1)
    )
    threshold = (
        candidates_df.distinct()
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    return df.filter(key_hash <= F.lit(threshold))
