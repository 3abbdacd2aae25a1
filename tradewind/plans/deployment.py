"""Initial deployment, from an empty warehouse to the report's yearly scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.money import total
from tradewind.operators.ranking import with_rank
from tradewind.operators.totals import rollup_sums, trade_sums
from tradewind.plans.dimensions import refresh_dimensions
from tradewind.plans.row_loads import reload_years
from tradewind.plans.star_schema import create_star_schema, publish_views
from tradewind.sources.lookup_files import DEFAULT_EDITION, filter_by_edition
from tradewind.sources.tables import Tables
from tradewind.storage.warehouse import Warehouse


def deploy(
    warehouse: Warehouse, labels: DataFrame, lookup_files: DataFrame, flows: DataFrame
) -> None:
    """Create the tables and views, then load the dimensions and every year of `flows`."""
    create_star_schema(warehouse, labels)
    publish_views(warehouse)
    refresh_dimensions(warehouse, lookup_files)
    reload_years(warehouse, flows)


def yearly_scorecard(warehouse: Warehouse) -> DataFrame:
    """Return yearly totals, concentration, top partner and top chapter from the published views."""

    def read_view(name: str) -> DataFrame:
        return warehouse.spark.table(f"{warehouse.namespace}.{name}")

    chapter_totals = (
        read_view("v_trading_enriched")
        .groupBy("co_ano", "no_sh2_por")
        .agg(
            F.count("*").alias("fact_rows"),
            *trade_sums(),
            total("vl_saldo").alias("balance"),
        )
    )
    yearly_totals = (
        with_rank(chapter_totals, ["co_ano"], "exports", "no_sh2_por")
        .groupBy("co_ano")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            *rollup_sums(),
            total("balance").alias("balance"),
            F.min_by("no_sh2_por", "place").alias("top_chapter"),
        )
    )
    return (
        yearly_totals.join(read_view("v_country_concentration"), "co_ano")
        .join(read_view("v_top_partner_by_year"), "co_ano")
        .select(
            "co_ano",
            "fact_rows",
            "exports",
            "imports",
            "balance",
            "hhi",
            F.col("no_pais").alias("top_partner"),
            F.col("share").alias("top_share"),
            "top_chapter",
        )
    )


def first_load_to_report_query(
    spark: SparkSession, data_dir: str, edition: str = DEFAULT_EDITION
) -> DataFrame:
    """Deploy into an empty warehouse and read the yearly scorecard from its views."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    deploy(
        warehouse,
        tables.labels,
        filter_by_edition(tables.lookup_files, edition),
        tables.flows,
    )
    return yearly_scorecard(warehouse)
