"""Recommend partners for a product based on where other products in its chapter are exported."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.lookups import with_hierarchy
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize

# Market count at which a chapter's own distribution and the global prior have equal weight.
_PRIOR_MARKETS = 100


def suggest_new_markets(
    fact: DataFrame, products: DataFrame, hierarchy: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` partners that each exported product has not yet been sold to.

    A partner's `score` is its share of the chapter's markets (product-partner pairs), smoothed
    toward its share of all markets. All partners are scored once per chapter, not per product.
    Each product takes the top of its chapter's ranking, excluding its existing partners.
    """
    export_pairs = (
        fact.filter(F.col("vl_fob_expo") > 0).select("co_ncm", "cod_pais").distinct()
    )
    markets = materialize(with_hierarchy(export_pairs, products, hierarchy, "co_sh2"))
    buyers = markets.groupBy("co_ncm", "co_sh2").agg(
        F.collect_list("cod_pais").alias("buyers")
    )
    candidates = F.filter(
        "ranked", lambda entry: ~F.array_contains("buyers", entry.cod_pais)
    )
    return (
        buyers.join(_rank_partners(markets), F.equal_null("co_sh2", "chapter"))
        .select(
            "co_ncm", F.posexplode(F.slice(candidates, 1, k)).alias("index", "entry")
        )
        .select(
            "co_ncm",
            (F.col("index") + 1).alias("place"),
            "entry.cod_pais",
            "entry.score",
        )
    )


def _rank_partners(markets: DataFrame) -> DataFrame:
    """Return a `ranked` array of all partners and their scores per `chapter`, highest first."""
    aggregations = [
        F.map_from_entries(F.collect_list(F.struct("cod_pais", "count"))).alias(
            "by_partner"
        ),
        F.sum("count").alias("markets"),
    ]
    global_counts = (
        markets.groupBy("cod_pais").count().agg(F.struct(aggregations)).scalar()
    )
    chapter_counts = (
        markets.groupBy("co_sh2", "cod_pais")
        .count()
        .groupBy("co_sh2")
        .agg(*aggregations)
    )

    def score_partner(partner: Column) -> Column:
        observed_count = F.zeroifnull(F.try_element_at("by_partner", partner.key))
        prior_count = _PRIOR_MARKETS * partner.value / F.col("overall.markets")
        score = (observed_count + prior_count) / (F.col("markets") + _PRIOR_MARKETS)
        return F.struct(-score, partner.key.alias("cod_pais"), score.alias("score"))

    ranked = F.sort_array(
        F.transform(F.map_entries("overall.by_partner"), score_partner)
    )
    return chapter_counts.withColumn("overall", global_counts).select(
        F.col("co_sh2").alias("chapter"), ranked.alias("ranked")
    )


def suggest_new_markets_query(
    spark: SparkSession, data_dir: str, until: int = 2020
) -> DataFrame:
    """Suggest five new partner countries per product, based on exports through the year `until`."""
    tables = Tables(spark, data_dir)
    history = tables.fact.filter(F.col("co_ano") <= until)
    return suggest_new_markets(history, tables.products, tables.hierarchy)
