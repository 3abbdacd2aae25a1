"""Streaming jobs for the monthly release feed, where any row may arrive late or be redelivered.

Lateness is unbounded, so a state store would have to retain every row ID indefinitely. These jobs
instead deduplicate against IDs stored in Parquet, sorted and tagged with their batch ID. Each
micro-batch scans only the ID range it needs, and a retried batch ignores the IDs it wrote itself.
"""

import dataclasses
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.money import total
from tradewind.operators.facts import sum_by_key
from tradewind.plans.releases import (
    fact_per_release,
    in_releases,
    get_latest_release_dates,
)
from tradewind.sources.tables import Tables
from tradewind.specs import MONEY, TableSpec
from tradewind.storage.deltas import COMPACTION_THRESHOLD, compact_deltas
from tradewind.storage.scratch import materialize
from tradewind.storage.warehouse import Warehouse
from tradewind.streaming.runner import StreamJob, replay
from tradewind.trade import AMOUNT, FACT, FLOW_RELEASES

LATEST_FACT = dataclasses.replace(
    FACT.table,
    name="f_trading_latest",
    columns={**FACT.table.columns, "release_date": "date"},
)
LATEST_ROW_IDS = TableSpec(
    "latest_row_ids",
    {
        "row_id": "bigint",
        "release_date": "date",
        "batch": "bigint",
        "file_year": "bigint",
    },
    partition_by=("file_year",),
    cluster_by=("row_id",),
)
_FEED_DAY_COLUMNS = {"file_year": "bigint", "release_date": "date", "sent_day": "date"}
FIRST_DELIVERIES = TableSpec(
    "first_deliveries",
    {"row_id": "bigint", **_FEED_DAY_COLUMNS, "vl_fob": AMOUNT, "batch": "bigint"},
    partition_by=("release_date", "batch"),
    cluster_by=("row_id",),
)
FEED_COUNTS = TableSpec(
    "feed_counts",
    _FEED_DAY_COLUMNS
    | {
        "sent_rows": "bigint",
        "deliveries": "bigint",
        "trade_value": MONEY,
        "batch": "bigint",
    },
    partition_by=("batch",),
)


def latest_fact_job(warehouse: Warehouse, releases: DataFrame) -> StreamJob:
    """Create a job that keeps each fact year at its latest release, discarding older releases.

    A newer release overwrites its year and the stored row IDs. Additional rows for the current
    release are summed if their IDs are new, and stored as delta files until `compact_latest_fact`.
    """
    seen_table = warehouse.table(LATEST_ROW_IDS)
    fact_table = warehouse.table(LATEST_FACT)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = seen_table.read().filter(F.col("batch") < batch_id)
        new_releases, current_releases = {}, {}
        for year, release_date in get_latest_release_dates(batch_df).items():
            stored_row = seen_df.filter(F.col("file_year") == year).first()
            if stored_row is None or release_date > stored_row.release_date:
                new_releases[year] = release_date
            elif release_date == stored_row.release_date:
                current_releases[year] = release_date
        batch_df = batch_df.withColumn("batch", F.lit(batch_id))
        if current_releases:
            new_rows_df = materialize(
                _filter_new_rows(
                    batch_df.filter(in_releases(current_releases)), seen_df
                )
            )
            fact_table.add_delta(f"batch-{batch_id}", fact_per_release(new_rows_df))
            seen_table.add_delta(f"batch-{batch_id}", new_rows_df)
            compact_latest_fact(warehouse, COMPACTION_THRESHOLD)
        if new_releases:
            fact_table.replace_partitions(
                new_releases,
                fact_per_release(batch_df.filter(in_releases(new_releases))),
            )
            seen_table.replace_partitions(
                new_releases, batch_df.filter(in_releases(new_releases))
            )

    return StreamJob(
        warehouse, fact_table.spec.name, releases.drop("sent_at", "co_mes"), apply_batch
    )


def compact_latest_fact(warehouse: Warehouse, threshold: float = 0.0) -> None:
    """Compact each year whose delta share exceeds `threshold` to one row per key."""

    def merge_deltas(base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return sum_by_key(base_df.unionByName(delta_df), FACT, "release_date")

    compact_deltas(warehouse.table(LATEST_FACT), merge_deltas, threshold)


def _filter_new_rows(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return rows whose ID is not in `seen_df`, pruning the scan by year, release and ID range."""
    distinct_aggs = F.collect_set("file_year"), F.collect_set("release_date")
    years, dates, min_id, max_id = df.agg(
        *distinct_aggs, F.min("row_id"), F.max("row_id")
    ).first()
    pruned_df = seen_df.filter(
        F.col("file_year").isin(years)
        & F.col("release_date").isin(dates)
        & F.col("row_id").between(min_id, max_id)
    )
    return df.join(pruned_df, "row_id", "left_anti")


def feed_monitor_job(warehouse: Warehouse, releases: DataFrame) -> StreamJob:
    """Create a job counting each batch's daily deliveries and new rows for `summarize_feed_by_day`."""
    seen_table = warehouse.table(FIRST_DELIVERIES)
    counts_table = warehouse.table(FEED_COUNTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = materialize(
            batch_df.groupBy("row_id", *_FEED_DAY_COLUMNS, "vl_fob").agg(
                F.count("*").alias("deliveries")
            )
        ).withColumn("batch", F.lit(batch_id))
        seen_table.overwrite(
            _filter_new_rows(
                deliveries_df, seen_table.read().filter(F.col("batch") < batch_id)
            )
        )
        new_rows_df = seen_table.read().filter(F.col("batch") == batch_id)
        counts_table.overwrite(
            deliveries_df.drop("row_id", "vl_fob")
            .unionByName(new_rows_df, allowMissingColumns=True)
            .groupBy(*_FEED_DAY_COLUMNS, "batch")
            .agg(
                F.count("row_id").alias("sent_rows"),
                F.sum("deliveries").alias("deliveries"),
                total("vl_fob").alias("trade_value"),
            )
        )

    feed_df = releases.withColumn("sent_day", F.to_date("sent_at"))
    return StreamJob(
        warehouse,
        counts_table.spec.name,
        feed_df.select("row_id", *_FEED_DAY_COLUMNS, "vl_fob"),
        write_batch,
    )


def summarize_feed_by_day(warehouse: Warehouse) -> DataFrame:
    """Return days late, distinct rows, redeliveries and trade value by release and send date."""
    return (
        warehouse.table(FEED_COUNTS)
        .read()
        .groupBy(
            *_FEED_DAY_COLUMNS,
            F.datediff("sent_day", "release_date").alias("days_late"),
        )
        .agg(
            F.sum("sent_rows").alias("sent_rows"),
            (F.sum("deliveries") - F.sum("sent_rows")).alias("redeliveries"),
            total("trade_value").alias("trade_value"),
        )
    )


def stream_replace_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full release feed into a fact table that holds each year's latest release."""
    warehouse = Warehouse.scratch(spark)
    # Split deliveries by half-year of `sent_at` so that newer releases arrive after older ones.
    month_offset = (
        (F.year("sent_at") - F.col("file_year")) * 12 + F.month("sent_at") - 1
    )
    make_job = partial(latest_fact_job, warehouse)
    replay(
        Tables(spark, data_dir), [FLOW_RELEASES], F.floor(month_offset / 6), make_job
    )
    compact_latest_fact(warehouse)
    return warehouse.table(LATEST_FACT).read()


def stream_feed_monitor_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full release feed and report its volume, redeliveries and lateness by day."""
    warehouse = Warehouse.scratch(spark)
    round_robin_key = F.monotonically_increasing_id()
    make_job = partial(feed_monitor_job, warehouse)
    replay(Tables(spark, data_dir), [FLOW_RELEASES], round_robin_key, make_job)
    return summarize_feed_by_day(warehouse)
