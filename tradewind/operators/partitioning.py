"""Run multiple per-key aggregations and windows in one shuffle, handling skewed keys separately."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A single stage holds the hash tables and sorts of several steps, so give each task fewer rows.
_BUCKETS_PER_PARTITION = 4
# Spark does not coalesce partitions when their count is explicit, so use fewer for small inputs.
_MIN_ROWS_PER_TASK = 50_000
# A bucket is skewed if it exceeds this multiple of the average row count per task.
_SKEW_THRESHOLD = 1.5


def key_bucket(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Return the hash bucket for `keys`. The bucket count scales with the shuffle partitions."""
    return F.pmod(F.hash(*keys), F.lit(_bucket_count(spark)))


def summarise_by_key(
    df: DataFrame,
    keys: Sequence[str],
    bucket_sizes: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute `summarise(df)`, where every grouping and window must include `keys`.

    Rows are repartitioned by key once, so the summary needs no further shuffles. That would send a
    hot key to a single task, so skewed buckets are scanned separately and use the summary's own
    shuffles, which aggregate map-side first. `bucket_sizes` counts the `rows` per `bucket` of
    `key_bucket`, possibly as partial counts. It affects only the execution plan, not the result.
    """
    spark = df.sparkSession
    rows_by_bucket = dict(bucket_sizes.groupBy("bucket").agg(F.sum("rows")).collect())
    total_rows = sum(rows_by_bucket.values())
    num_tasks = min(_bucket_count(spark), total_rows // _MIN_ROWS_PER_TASK + 1)
    is_skewed = key_bucket(spark, keys).isin(
        [
            bucket
            for bucket, size in rows_by_bucket.items()
            if size > _SKEW_THRESHOLD * total_rows / num_tasks
        ]
    )
    repartitioned = df.filter(~is_skewed).repartition(num_tasks, *keys)
    return summarise(repartitioned).unionByName(summarise(df.filter(is_skewed)))


def _bucket_count(spark: SparkSession) -> int:
    return _BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
