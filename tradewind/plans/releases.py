"""Rebuild the history that yearly reloads overwrite, using the feed of monthly releases.

A release is identified by `file_year` and `release_date`, and is a full year-to-date snapshot.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.columns import any_null, any_of
from tradewind.functions.money import subtract_amounts, ratio, total
from tradewind.operators.facts import build_fact
from tradewind.operators.partitioning import key_bucket, summarise_by_key
from tradewind.operators.series import with_run_start
from tradewind.sources.tables import Tables
from tradewind.specs import TableSpec
from tradewind.storage.scratch import materialize
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import FACT

FACT_HISTORY = TableSpec(
    "f_trading_history",
    {**FACT.table.columns, "valid_from": "date", "valid_to": "date"},
    required=(*FACT.key_names, "valid_from"),
    partition_by=FACT.table.partition_by,
    cluster_by=FACT.cluster_by,
)


def get_latest_release_dates(releases: DataFrame) -> dict[int, datetime.date]:
    """Return the latest release date for each year."""
    return dict(releases.groupBy("file_year").agg(F.max("release_date")).collect())


def in_releases(release_dates: dict[int, datetime.date]) -> Column:
    """Build a predicate matching each year's given release, in a form that allows data skipping."""
    return any_of(
        (F.col("file_year") == year) & (F.col("release_date") == date)
        for year, date in release_dates.items()
    )


def fact_per_release(releases: DataFrame) -> DataFrame:
    """Build each release's fact rows with their `release_date`, deduplicating redelivered rows."""
    source_df = releases.withColumn("co_ano", F.col("file_year"))
    columns = ["row_id", "release_date", "flow", *FACT.key_sources, FACT.value]
    deduped_df = source_df.select(columns).distinct()
    return build_fact(deduped_df, FACT, "release_date").select(
        *FACT.table.columns, "release_date"
    )


def fact_as_of(releases: DataFrame, date: datetime.date) -> DataFrame:
    """Return a point-in-time snapshot of the fact table as of `date`, to reproduce old reports."""
    latest_dates = get_latest_release_dates(
        releases.filter(F.col("release_date") <= date)
    )
    return fact_per_release(releases.filter(in_releases(latest_dates)))


def fact_history(releases: DataFrame) -> DataFrame:
    """Build each key's SCD Type 2 history, with each version valid until a release changes it.

    `valid_to` is exclusive, and null for the current version. A key that is removed and later
    republished starts a new validity period even if its value is the same.
    """
    keys = ["file_year", *(key.source for key in FACT.lane)]
    bucket = key_bucket(releases.sparkSession, keys)
    bucket_sizes = materialize(
        releases.groupBy("file_year", "release_date", bucket.alias("bucket")).agg(
            F.count_if(~any_null(keys)).alias("rows")
        )
    )
    release_dates = materialize(
        bucket_sizes.groupBy(F.col("file_year").alias("co_ano")).agg(
            F.sort_array(F.collect_set("release_date")).alias("dates")
        )
    )
    # Deduplicate redelivered rows up front; Spark optimizes away the second deduplication. The
    # aggregation and sort tasks then neither receive nor hold any row IDs.
    deduped_df = releases.select(
        "row_id", "release_date", "flow", *keys, FACT.value
    ).distinct()
    return summarise_by_key(
        deduped_df,
        keys,
        bucket_sizes,
        lambda df: _build_validity_periods(df, release_dates),
    )


def _build_validity_periods(releases: DataFrame, release_dates: DataFrame) -> DataFrame:
    """Build validity periods for the keys in `releases`, given all release `dates` per year."""
    numbered = (
        fact_per_release(releases)
        .join(release_dates, "co_ano")
        .withColumn(
            "release_no", F.array_position("dates", F.col("release_date")).cast("int")
        )
        .withColumn("valid_to", F.get("dates", "release_no"))
    )
    runs = with_run_start(
        numbered, FACT.key_names, "release_no", *FACT.measures.values()
    )
    # The rows are already sorted this way, so keeping each run's last row avoids a groupBy.
    window = Window.partitionBy(*FACT.key_names).orderBy("release_no")
    start_date = F.when(
        F.col("release_no") == F.col("run_start"), F.col("release_date")
    )
    ends_run = F.coalesce(
        F.lead("run_start").over(window) != F.col("run_start"), F.lit(True)
    )
    return (
        runs.withColumns(
            {"valid_from": F.max(start_date).over(window), "ends_run": ends_run}
        )
        .filter("ends_run")
        .select(*FACT_HISTORY.columns)
    )


def release_revisions(releases: DataFrame) -> DataFrame:
    """Compare each release's monthly totals with those of the previous and first releases."""
    month_keys = ("file_year", "flow", "co_mes")
    totals = (
        releases.filter(F.col("co_mes").between(1, 12))
        .select("row_id", *month_keys, "release_date", "vl_fob")
        .distinct()
        .groupBy(*month_keys, "release_date")
        .agg(total("vl_fob").alias("trade_value"))
    )
    window = Window.partitionBy(*month_keys).orderBy("release_date")
    return totals.select(
        *month_keys,
        "release_date",
        F.row_number().over(window).alias("release_no"),
        "trade_value",
        subtract_amounts("trade_value", F.lag("trade_value").over(window)).alias(
            "revision"
        ),
        ratio("trade_value", F.first("trade_value").over(window)).alias(
            "ratio_to_first"
        ),
    )


def fact_as_of_query(
    spark: SparkSession, data_dir: str, date: datetime.date = datetime.date(2025, 6, 30)
) -> DataFrame:
    """Return a snapshot of the fact table as published on `date`."""
    return fact_as_of(Tables(spark, data_dir).releases, date)


def fact_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every key's values and validity periods to the history table and read it back."""
    history = Warehouse.scratch(spark).table(FACT_HISTORY)
    # Materialize because a clustered write reads its input twice, first to choose the file ranges.
    history.overwrite(materialize(fact_history(Tables(spark, data_dir).releases)))
    return history.read()


def release_revisions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions to each month's trade total between consecutive releases."""
    return release_revisions(Tables(spark, data_dir).releases)
