"""Fact table maintenance between loads: deduplication, compaction, appends and deletes."""

import logging
import uuid
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.errors import InputValidationError
from tradewind.functions.columns import any_null
from tradewind.operators.facts import add_sums, fact_keys, sum_by_key
from tradewind.operators.totals import sum_and_count_trade_by, trade_sums
from tradewind.plans.trial import create_scratch_warehouse
from tradewind.sources.tables import Tables
from tradewind.storage.deltas import compact_deltas
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import FACT

log = logging.getLogger(__name__)

# Spark includes the same UUID in the name of every file from a single write.
_WRITE_ID_PATTERN = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def deduplicate_fact(warehouse: Warehouse) -> DataFrame:
    """Restore one row per key: drop exact duplicates, then sum the rows that still share a key.

    Returns `rows_before` and `copies_removed` per year. Only years with duplicate keys or null
    measures are rewritten.
    """
    spec = warehouse.dataset.fact
    fact = warehouse.fact
    year_col = spec.year.name
    measures = list(spec.measures.values())
    # Compact streaming deltas first: they are not duplicates, even when two of them are equal.
    compact_deltas(fact, partial(add_sums, spec=spec))
    year_stats = (
        fact.read()
        .groupBy(*spec.key_names, *measures)
        .count()
        .groupBy(*spec.key_names)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("variants"),
            F.bool_or(any_null(measures)).alias("has_null"),
        )
        .groupBy(year_col)
        .agg(
            F.sum("rows").alias("rows_before"),
            F.sum(F.col("rows") - F.col("variants")).alias("copies_removed"),
            F.bool_or((F.col("rows") > 1) | F.col("has_null")).alias("damaged"),
        )
        .toArrow()
    )
    years_to_repair = year_stats.filter(year_stats["damaged"])[year_col].to_pylist()

    def deduplicate(df: DataFrame) -> DataFrame:
        df = df.filter(F.col(year_col).isin(years_to_repair)).select(
            *spec.table.columns
        )
        return sum_by_key(df.distinct(), spec)

    if years_to_repair:
        fact.rewrite(f"repair-{uuid.uuid4().hex}", deduplicate)
    return warehouse.spark.createDataFrame(year_stats).drop("damaged")


def compact_fact(warehouse: Warehouse, target_file_bytes: int = 256 << 20) -> DataFrame:
    """Compact each year partition built by multiple writes into fewer, clustered files.

    The data is unchanged and partitions from a single write are skipped, so a rerun is a no-op.
    Partitions are swapped in one at a time from a staged copy, so a failure never loses or
    duplicates data and only the year in progress has to be redone. Returns `compacted`,
    `files_before` and `files_after` per year.
    """
    spec = warehouse.dataset.fact
    fact = warehouse.fact
    year_col = spec.year.name
    compact_deltas(fact, partial(add_sums, spec=spec))
    write_count = F.count_distinct(F.regexp_extract("file_name", _WRITE_ID_PATTERN, 0))
    target_file_count = F.least(
        F.ceil(F.sum("bytes") / target_file_bytes), F.count("*") - 1
    )
    metrics = (write_count > 1).alias("compacted"), F.count("*").alias("files_before")
    before = (
        fact.files()
        .groupBy(year_col)
        .agg(*metrics, target_file_count.alias("n"))
        .toArrow()
    )
    for partition in before.filter(before["compacted"]).to_pylist():
        filter_year = methodcaller("where", F.col(year_col) == partition[year_col])
        fact.rewrite(f"compact-{uuid.uuid4().hex}", filter_year, files=partition["n"])
    after = (
        fact.files().groupBy(year_col).agg(F.count("*").alias("files_after")).toArrow()
    )
    return warehouse.spark.createDataFrame(before.join(after, year_col)).drop("n")


def repair_repeated_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the fact table and compare each year before and after."""
    warehouse = create_scratch_warehouse(Tables(spark, data_dir))
    before = deduplicate_fact(warehouse)
    after = sum_and_count_trade_by(warehouse.fact.read(), "co_ano")
    return before.join(after.withColumnRenamed("fact_rows", "rows_after"), "co_ano")


def delete_year_query(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2015, 2009, 2015)
) -> DataFrame:
    """Drop year partitions, if they exist, from a copy of the fact table and total the rest."""
    fact = create_scratch_warehouse(Tables(spark, data_dir)).fact
    for year in years:
        fact.drop_partition(year)
    return sum_and_count_trade_by(fact.read(), "co_ano")


def append_fact_query(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Append an export file to a copy of the fact table; if rejected, retry without null keys."""
    tables = Tables(spark, data_dir)
    fact = create_scratch_warehouse(tables).fact
    batch = tables.exports.filter(F.col("file_year") == year).select(
        *fact_keys(FACT), F.col("vl_fob").alias("vl_fob_expo")
    )
    try:
        fact.append(batch)
    except InputValidationError as error:
        log.warning("%s; appending the batch without those rows", error)
        fact.append(batch.dropna(subset=FACT.key_names))
    return (
        fact.read()
        .groupBy("co_ano")
        .agg(
            F.count("*").alias("fact_rows"),
            *trade_sums(),
            F.count_if(F.isnull("vl_fob_expo")).alias("null_exports"),
            F.count_if(F.isnull("vl_fob_impo")).alias("null_imports"),
        )
    )


def clustered_fact_slice_query(
    spark: SparkSession, data_dir: str, year: int = 2024, state: str = "KA"
) -> DataFrame:
    """Write the fact table laid out by year, state and partner, then read one year of one state."""
    fact = create_scratch_warehouse(Tables(spark, data_dir)).fact
    return fact.read().filter((F.col("co_ano") == year) & (F.col("sg_uf_ncm") == state))
