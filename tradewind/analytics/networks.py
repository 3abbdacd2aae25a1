"""Trade graph analytics: state and partner centrality, and product clustering by export route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.operators.graphs import nearest_neighbour_components, page_rank
from tradewind.operators.lookups import filter_classified_products
from tradewind.operators.overlap import find_nearest_neighbours
from tradewind.operators.totals import unpivot_flows, group_total, sum_trade_by
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize
from tradewind.trade import EXPORT


def trade_centrality(fact_df: DataFrame, iterations: int = 30) -> DataFrame:
    """Compute yearly PageRank for states and partners, with edges from exporter to importer."""
    state_node = F.concat(F.lit("state:"), "sg_uf_ncm")
    partner_node = F.concat(F.lit("partner:"), F.col("cod_pais").cast("string"))
    is_export = F.col("flow") == EXPORT
    flows_df = unpivot_flows(sum_trade_by(fact_df, "co_ano", "sg_uf_ncm", "cod_pais"))
    edges_df = flows_df.filter(F.col("trade_value") > 0).select(
        "co_ano",
        F.when(is_export, state_node).otherwise(partner_node).alias("source"),
        F.when(is_export, partner_node).otherwise(state_node).alias("target"),
        F.col("trade_value").cast("double").alias("weight"),
    )
    node_parts = F.split("node", ":", 2)
    return page_rank(edges_df, "co_ano", iterations).select(
        "co_ano", node_parts[0].alias("node_type"), node_parts[1].alias("code"), "score"
    )


def product_families(
    fact_df: DataFrame, products_df: DataFrame, hierarchy_df: DataFrame
) -> DataFrame:
    """Cluster product headings by shared export routes (state-partner pairs).

    Each heading is linked to its nearest neighbour by Jaccard similarity of their route sets.
    A family is a connected component of that graph, identified by its smallest heading code.
    """
    exports_df = filter_classified_products(
        fact_df.filter(F.col("vl_fob_expo") > 0), products_df, hierarchy_df, "co_sh4"
    )
    routes_df = exports_df.select(
        "co_sh4", F.xxhash64("sg_uf_ncm", "cod_pais")
    ).distinct()
    routes_df = materialize(routes_df.toDF("member", "basket"))
    neighbours_df = (
        routes_df.select("member")
        .distinct()
        .join(find_nearest_neighbours(routes_df), "member", "left")
    )
    edges_df = materialize(neighbours_df.withColumnRenamed("member", "node"))
    return edges_df.join(nearest_neighbour_components(edges_df), "node").select(
        F.col("node").alias("co_sh4"),
        F.col("nearest").alias("nearest_sh4"),
        "similarity",
        F.min("node").over(Window.partitionBy("root")).alias("family"),
        group_total(F.lit(1), "root").alias("family_size"),
    )


def trade_centrality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score states and partners by PageRank centrality in each year's trade network."""
    return trade_centrality(Tables(spark, data_dir).fact)


def product_families_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product headings into families with similar export routes."""
    tables = Tables(spark, data_dir)
    return product_families(tables.fact, tables.products, tables.hierarchy)
