"""A denormalised view for BI tools, so charts need no joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.labels import chapter_label, first_clause, geo_code
from tradewind.functions.money import subtract_amounts
from tradewind.functions.periods import year_start
from tradewind.operators.lookups import (
    with_country,
    with_hierarchy,
    with_labels,
    with_state,
)
from tradewind.sources.tables import Tables


def enrich(
    fact: DataFrame,
    states: DataFrame,
    countries: DataFrame,
    products: DataFrame,
    hierarchy: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Add dimension names, short labels, geo code, year start date and balance to each fact row.

    Rows are never aggregated, so some look like duplicates once the product code is dropped.
    """
    geo_uf = geo_code("sg_uf").alias("geo_uf")
    enriched = with_state(fact, states, "sg_uf", geo_uf, "no_uf", "no_regiao")
    enriched = with_country(enriched, countries, "no_pais", "no_pais_ing")
    enriched = with_hierarchy(
        enriched,
        products,
        hierarchy,
        "co_sh2",
        "no_sh2_por",
        "no_sh2_ing",
        first_clause("no_sh6_por").alias("no_sh6_por"),
        first_clause("no_sh6_ing").alias("no_sh6_ing"),
        F.col("no_sh6_por").alias("no_sh6_por_oficial"),
    )
    return with_labels(enriched, labels).select(
        "co_ano",
        year_start("co_ano").alias("dt_ano"),
        "sg_uf",
        "geo_uf",
        "no_uf",
        "no_regiao",
        "no_pais",
        "no_pais_ing",
        "co_sh2",
        chapter_label("por").alias("no_sh2_por"),
        chapter_label("ing").alias("no_sh2_ing"),
        F.col("no_sh2_por").alias("no_sh2_por_oficial"),
        "no_sh6_por",
        "no_sh6_ing",
        "no_sh6_por_oficial",
        "vl_fob_expo",
        "vl_fob_impo",
        subtract_amounts("vl_fob_expo", "vl_fob_impo").alias("vl_saldo"),
    )


def publish_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register `df` as a session-scoped temporary view and return the view."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def trading_enriched_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact rows with their dimension names and balance as `v_trading_enriched`."""
    tables = Tables(spark, data_dir)
    enriched = enrich(
        tables.fact,
        tables.states,
        tables.countries,
        tables.products,
        tables.hierarchy,
        tables.labels,
    )
    return publish_temp_view(enriched, "v_trading_enriched")
