"""Read corpus tables stored as `<table>.parquet` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `pages`, `labels` or `benchmark`."""
    return with_arrow_batch_limit(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def with_arrow_batch_limit(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch limit to 8 MB unless already configured, and return `df`.

    The JVM and every Python worker retain buffers sized for their largest batch, and text data
    fills Spark's default 64 MB batches.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, "8m")
    return df


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, so other columns cannot collide or be shuffled."""
    return docs_df.select(F.col("doc_id").cast("long"), sanitize_text())
