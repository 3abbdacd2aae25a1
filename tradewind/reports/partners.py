"""Yearly export partner metrics.

The fact table is scanned once and shuffled once, as partial aggregates per year and partner. All
downstream steps process at most one row per country and year.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.concentration import round_index, hhi_contribution
from tradewind.functions.money import ratio
from tradewind.functions.periods import lag_by_period
from tradewind.operators.lookups import with_country
from tradewind.operators.ranking import ranking_window, top_per_group, with_rank
from tradewind.operators.totals import group_total, sum_trade_by
from tradewind.reports.enriched import publish_temp_view
from tradewind.sources.tables import Tables


def exports_by_partner_code(fact: DataFrame) -> DataFrame:
    """Sum exports as `expo` by year and partner code; null if all values in the group are null."""
    return fact.groupBy("co_ano", "cod_pais").agg(F.sum("vl_fob_expo").alias("expo"))


def exports_by_partner_name(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Sum `expo` by year and partner name, merging codes that share a name or have a null name."""
    enriched = with_country(exports_by_partner_code(fact), countries, "no_pais")
    return enriched.groupBy("co_ano", "no_pais").agg(F.sum("expo").alias("expo"))


def with_year_share(partners: DataFrame) -> DataFrame:
    """Add the year's `total_expo` and each partner's `share` of it (null if the total is 0)."""
    with_total = partners.withColumn("total_expo", group_total("expo", "co_ano"))
    return with_total.withColumn("share", ratio("expo", "total_expo"))


def country_concentration(fact: DataFrame) -> DataFrame:
    """Compute the yearly Herfindahl-Hirschman index (`hhi`) of exports across partner codes."""
    shares = with_year_share(exports_by_partner_code(fact))
    return shares.groupBy("co_ano").agg(
        round_index(F.sum(hhi_contribution("share"))).alias("hhi")
    )


def top_partner_by_year(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each year's top export partner, grouped by name, with its share of exports."""
    shares = with_year_share(exports_by_partner_name(fact, countries))
    top = top_per_group(shares, ["co_ano"], "expo", "no_pais")
    return top.select("co_ano", "no_pais", "expo", "share")


def partner_ranking(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank all export partners per year, with their shares and prior-year rank."""
    rank_args = (["co_ano"], "exports", "cod_pais")
    ranked = with_rank(sum_trade_by(fact, "co_ano", "cod_pais"), *rank_args)
    year_total = group_total("exports", "co_ano")
    shares = ranked.withColumns(
        {
            "share": ratio("exports", year_total),
            "cumulative_share": ratio(
                F.sum("exports").over(ranking_window(*rank_args)), year_total
            ),
        }
    )
    return with_country(shares, countries, "no_pais").select(
        "co_ano",
        "cod_pais",
        "no_pais",
        "exports",
        "place",
        "share",
        "cumulative_share",
        lag_by_period("place", "cod_pais").alias("prior_place"),
    )


def country_concentration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yearly export concentration across partners as `v_country_concentration`."""
    return publish_temp_view(
        country_concentration(Tables(spark, data_dir).fact), "v_country_concentration"
    )


def top_partner_by_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's largest export partner, published as `v_top_partner_by_year`."""
    tables = Tables(spark, data_dir)
    return publish_temp_view(
        top_partner_by_year(tables.fact, tables.countries), "v_top_partner_by_year"
    )


def partner_ranking_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly ranking of export partners."""
    tables = Tables(spark, data_dir)
    return partner_ranking(tables.fact, tables.countries)
