"""Rollup and cube reports. Grouping sets expand pre-aggregated totals, never raw fact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.lookups import with_country, with_hierarchy, with_state
from tradewind.operators.totals import (
    rollup_sums,
    sum_and_count_trade_by,
    sum_trade_by,
    with_balance,
)
from tradewind.sources.tables import Tables
from tradewind.specs import MONEY, TableSpec
from tradewind.storage.warehouse import Warehouse

_CUBE_AXES = {
    "co_ano": "bigint",
    "no_regiao": "string",
    "no_pais": "string",
    "co_sh2": "bigint",
}

REPORT_CUBE = TableSpec(
    "report_cube",
    {
        "rolled_up": "int",
        **_CUBE_AXES,
        "fact_rows": "bigint",
        "exports": MONEY,
        "imports": MONEY,
    },
    partition_by=("rolled_up",),
    cluster_by=("co_ano",),
)


def hierarchy_rollup(
    fact: DataFrame, products: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Roll up trade by subheading, heading, chapter and grand total, as marked by `sh_level`."""
    rollup_cols = ("co_sh2", "co_sh4", "co_sh6")
    level = F.lit(["sh6", "sh4", "sh2", "total"])[F.bit_count(F.grouping_id())]
    rollup_df = (
        with_hierarchy(sum_trade_by(fact, "co_ncm"), products, hierarchy, *rollup_cols)
        .rollup(*rollup_cols)
        .agg(level.alias("sh_level"), *rollup_sums())
    )
    return with_balance(
        rollup_df.select("sh_level", *rollup_cols, "exports", "imports")
    )


def report_cube(
    fact: DataFrame,
    states: DataFrame,
    countries: DataFrame,
    products: DataFrame,
    hierarchy: DataFrame,
) -> DataFrame:
    """Aggregate trade for every grouping set of year, region, partner and chapter.

    `rolled_up` is the grouping ID: bits 8, 4, 2 and 1 mark the rolled-up dimensions, in that order.
    It distinguishes a subtotal's null from an unknown name.
    """
    enriched_df = with_country(
        with_state(fact, states, "no_regiao"), countries, "no_pais"
    )
    totals_df = sum_and_count_trade_by(
        with_hierarchy(enriched_df, products, hierarchy, "co_sh2"), *_CUBE_AXES
    )
    cube_df = totals_df.cube(*_CUBE_AXES).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("fact_rows").alias("fact_rows"),
        *rollup_sums(),
    )
    return cube_df.select(*REPORT_CUBE.columns)


def write_cube(warehouse: Warehouse, cube: DataFrame) -> int:
    """Overwrite the cube table, partitioned by grouping set so a chart scans only one partition."""
    return warehouse.table(REPORT_CUBE).replace_partitions(
        range(2 ** len(_CUBE_AXES)), cube
    )


def hierarchy_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade totals at each level of the product hierarchy."""
    tables = Tables(spark, data_dir)
    return hierarchy_rollup(tables.fact, tables.products, tables.hierarchy)


def report_cube_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cube over year, region, partner and chapter, and read it back."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dimensions = (tables.states, tables.countries, tables.products, tables.hierarchy)
    write_cube(warehouse, report_cube(tables.fact, *dimensions))
    return warehouse.table(REPORT_CUBE).read()
