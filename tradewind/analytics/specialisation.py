"""State export specialisation: revealed comparative advantage, similarity and complexity."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.money import ratio, share_at_least
from tradewind.operators.lookups import filter_classified_products, filter_known_states
from tradewind.operators.overlap import overlap_matrix
from tradewind.operators.totals import group_total, positive_export_totals
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize

_STATE = ["co_ano", "sg_uf_ncm"]


def _export_baskets(fact_df: DataFrame, *item_keys: str) -> DataFrame:
    """Return positive `exports` per year, state and item, with `state_total` and `year_total`."""
    item_exports_df = materialize(positive_export_totals(fact_df, *_STATE, *item_keys))
    state_totals_df = item_exports_df.groupBy(_STATE).agg(
        F.sum("exports").alias("state_total")
    )
    totals_df = state_totals_df.withColumn(
        "year_total", group_total("state_total", "co_ano")
    )
    return item_exports_df.join(materialize(totals_df), _STATE)


def revealed_advantage(
    fact_df: DataFrame, products_df: DataFrame, hierarchy_df: DataFrame
) -> DataFrame:
    """Compute the Balassa index: a heading's state export share divided by its national share."""
    baskets_df = _export_baskets(
        filter_classified_products(fact_df, products_df, hierarchy_df, "co_sh4"),
        "co_sh4",
    )
    national_share = ratio(group_total("exports", "co_ano", "co_sh4"), "year_total")
    advantage = ratio("exports", "state_total") / national_share
    return baskets_df.select(*_STATE, "co_sh4", "exports", advantage.alias("advantage"))


def state_similarity(fact_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Compute the Finger-Kreinin index per year and pair of known states that share a market.

    A market is a product-partner pair. The index sums the smaller of the two states' export
    shares in each market, so 1 means identical export distributions across markets.
    """
    market_keys = ("co_ncm", "cod_pais")
    baskets_df = _export_baskets(filter_known_states(fact_df, states_df), *market_keys)
    shares_df = baskets_df.withColumn("share", ratio("exports", "state_total"))
    overlap_df = overlap_matrix(
        shares_df, "co_ano", market_keys, "sg_uf_ncm", "share", min_members=2
    )
    return overlap_df.where(F.col("member_a") < F.col("member_b")).select(
        "co_ano",
        F.col("member_a").alias("state_a"),
        F.col("member_b").alias("state_b"),
        F.col("shared").alias("shared_markets"),
        F.least("overlap", F.lit(1.0)).alias("similarity"),
    )


def export_complexity(
    fact_df: DataFrame, states_df: DataFrame, iterations: int = 20
) -> DataFrame:
    """Score known states per year using Hidalgo and Hausmann's method of reflections.

    A product's score is the mean score of the states that specialise in it; a state's score is the
    mean score of the products it specialises in. Both steps are linear, so they combine into one
    state-by-state matrix. Spark builds that matrix once, and the iterations use only the matrix.
    """

    def compute_complexity(overlap_pdf: pd.DataFrame) -> pd.DataFrame:
        weights_pdf = overlap_pdf.pivot(
            index="member_a", columns="member_b", values="overlap"
        ).fillna(0)
        diagonal_pdf = overlap_pdf[
            overlap_pdf["member_a"] == overlap_pdf["member_b"]
        ].set_index("member_a")
        diversity = diagonal_pdf["shared"][weights_pdf.index].to_numpy()
        scores = diversity.astype(float)
        for _ in range(iterations):
            scores = weights_pdf.to_numpy() @ scores / diversity
            std_dev = scores.std()
            scores = (
                (scores - scores.mean()) / std_dev
                if std_dev >= 1e-9
                else np.zeros_like(scores)
            )
        return pd.DataFrame(
            {
                "co_ano": overlap_pdf["co_ano"].iloc[0],
                "sg_uf": weights_pdf.index,
                "diversity": diversity,
                "complexity": np.where(np.abs(scores) < 1e-6, 0.0, scores),
            }
        )

    baskets_df = _export_baskets(filter_known_states(fact_df, states_df), "co_ncm")
    amount_cols = map(F.col, ("exports", "state_total", "product_total", "year_total"))
    specialisations_df = (
        baskets_df.withColumn(
            "product_total", group_total("exports", "co_ano", "co_ncm")
        )
        .where(share_at_least(*amount_cols))
        .withColumn("rarity", 1 / group_total(F.lit(1), "co_ano", "co_ncm"))
    )
    return (
        overlap_matrix(specialisations_df, "co_ano", ["co_ncm"], "sg_uf_ncm", "rarity")
        .groupBy("co_ano")
        .applyInPandas(
            compute_complexity,
            "co_ano bigint, sg_uf string, diversity bigint, complexity double",
        )
    )


def revealed_advantage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's revealed comparative advantage by year and product heading."""
    tables = Tables(spark, data_dir)
    return revealed_advantage(tables.fact, tables.products, tables.hierarchy)


def state_similarity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise export similarity between states across product-partner markets."""
    tables = Tables(spark, data_dir)
    return state_similarity(tables.fact, tables.states)


def export_complexity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's yearly export complexity score."""
    tables = Tables(spark, data_dir)
    return export_complexity(tables.fact, tables.states)
