"""Step-by-step queries that write and read the fact table. Writes go to a scratch warehouse."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.facts import build_fact, fact_keys, has_non_null_keys
from tradewind.operators.totals import sum_and_count_trade_by
from tradewind.plans.deployment import yearly_scorecard
from tradewind.plans.row_loads import reload_years
from tradewind.plans.star_schema import STAR_TABLES, create_star_schema, publish_views
from tradewind.plans.trial import create_scratch_warehouse
from tradewind.sources.tables import Tables
from tradewind.storage.table import conform_to_schema
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import FACT


def table_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table with its declared schema."""
    return Tables(spark, data_dir).fact


def year_filter_query(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Return the existing rows that a reload of `year` would overwrite."""
    return Tables(spark, data_dir).fact.filter(F.col("co_ano") == year)


def conformed_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform import rows to the fact schema: drop null keys, cast types, default exports to 0."""
    valid_df = Tables(spark, data_dir).imports.filter(has_non_null_keys(FACT))
    return conform_to_schema(
        valid_df.select(*fact_keys(FACT), F.col("vl_fob").alias("vl_fob_impo")),
        FACT.table,
    )


def partitioned_write_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and aggregate it by partition directory."""
    fact_df = create_scratch_warehouse(Tables(spark, data_dir)).fact.read()
    partition_dir = F.regexp_extract("_metadata.file_path", r"([^/]*)/[^/]*\z", 1)
    return sum_and_count_trade_by(fact_df, partition_dir.alias("folder"), "co_ano")


def clustered_write_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and aggregate it by year and clustering keys (state and partner)."""
    fact_df = create_scratch_warehouse(Tables(spark, data_dir)).fact.read()
    return sum_and_count_trade_by(fact_df, "co_ano", *FACT.cluster_by)


def fact_append_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the aggregated source rows to a copy of the fact table and return yearly totals."""
    tables = Tables(spark, data_dir)
    fact_table = create_scratch_warehouse(tables).fact
    fact_table.append(build_fact(tables.flows, FACT))
    return sum_and_count_trade_by(fact_table.read(), "co_ano")


def backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite every source year in a copy of the fact table and return yearly totals."""
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables)
    reload_years(warehouse, tables.flows)
    return sum_and_count_trade_by(warehouse.fact.read(), "co_ano")


def load_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all source rows into an empty fact table; count loaded, quarantined and dropped rows."""
    summary = reload_years(Warehouse.scratch(spark), Tables(spark, data_dir).flows)
    counts = dataclasses.asdict(summary) | {"years": len(summary.years)}
    columns = [
        F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
    ]
    return spark.range(1, numPartitions=1).select(columns)


def register_views_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three views over a copy of the star schema and read the scorecard from them."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    create_star_schema(warehouse, tables.labels)
    publish_views(warehouse)
    for spec in STAR_TABLES:
        warehouse.table(spec).overwrite(tables.read(spec))
    return yearly_scorecard(warehouse)
