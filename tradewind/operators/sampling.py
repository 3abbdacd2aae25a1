"""Exact-size sampling that depends only on the data and seed, not on partitioning or row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.columns import fingerprint
from tradewind.storage.scratch import materialize


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group uniformly without replacement (all, if it has fewer).

    `weight` is the number of input rows each sampled row represents. Group keys must not be null.

    Each row gets an exponential arrival time from a hash of its content, and the earliest arrivals
    are selected. Duplicate rows hash identically, so they are counted and their times generated in
    sorted order: with c copies remaining, the next interarrival time is an exponential draw divided
    by c. At most `sample_size` copies of a row are generated, however many duplicates it has.
    """
    columns = df.columns
    group_sizes = materialize(
        df.groupBy(*group_cols).agg(F.count("*").alias("_population"))
    )
    deduplicated = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_content", F.xxhash64(F.lit(seed), fingerprint(*columns)))
        .join(group_sizes, list(group_cols))
    )
    # Only rows arriving by the cutoff reach the final sort. Over twice the sample size is expected
    # by then; the probability that fewer than `sample_size` arrive is below 1e-30.
    expected_fraction = (2 * sample_size + 200) / F.col("_population")
    cutoff = F.when(expected_fraction < 1, -F.log1p(-expected_fraction)).otherwise(
        float("inf")
    )
    copy_window = Window.partitionBy(*columns).orderBy("_copy")
    candidates = (
        deduplicated.filter(_interarrival_time(F.lit(0).cast("bigint")) <= cutoff)
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(sample_size)) - 1)),
        )
        .withColumn("_due", F.sum(_interarrival_time(F.col("_copy"))).over(copy_window))
        .filter(F.col("_due") <= cutoff)
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("_due", *columns)
    )
    weight = F.col("_population") / F.least("_population", F.lit(sample_size))
    sampled = candidates.withColumn("_place", rank).filter(
        F.col("_place") <= sample_size
    )
    return sampled.select(*columns, weight.alias("weight"))


def _interarrival_time(copy_index: Column) -> Column:
    """Return the time between a row's copy at the 0-based `copy_index` and the previous copy."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("_content", copy_index), 11) + 1
    ) / 2.0**53
    return -F.log(uniform) / (F.col("_copies") - copy_index)
