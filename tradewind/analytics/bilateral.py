"""Bilateral trade metrics: trade balances and intra-industry trade by partner."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.money import zero_if_null, add_amounts, ratio, total
from tradewind.operators.series import with_run_start
from tradewind.operators.totals import sum_trade_by, with_balance
from tradewind.sources.tables import Tables


def bilateral_balance(fact_df: DataFrame) -> DataFrame:
    """Compute the trade balance, running balance and deficit streak per state, partner and year.

    The streak counts consecutive deficit years and resets after a year with no trade for the pair.
    """
    pair_keys = ["sg_uf_ncm", "cod_pais"]
    in_deficit = F.col("balance") < 0
    balances_df = with_balance(sum_trade_by(fact_df, *pair_keys, "co_ano"))
    runs_df = with_run_start(balances_df, pair_keys, "co_ano", in_deficit)
    streak_length = F.col("co_ano") - F.col("run_start") + 1
    return runs_df.select(
        *pair_keys,
        "co_ano",
        "balance",
        F.sum("balance")
        .over(Window.partitionBy(pair_keys).orderBy("co_ano"))
        .alias("running_balance"),
        F.when(in_deficit, streak_length).otherwise(0).alias("deficit_years"),
    )


def intra_industry_trade(fact_df: DataFrame) -> DataFrame:
    """Compute the Grubel-Lloyd index per year and partner.

    The index is the share of trade in which exports and imports of the same product overlap.
    Negative product totals caused by corrections are treated as 0.
    """
    product_totals_df = sum_trade_by(
        fact_df, "co_ano", "cod_pais", "co_ncm"
    ).withColumns(
        {
            name: zero_if_null(F.when(F.col(name) > 0, F.col(name)))
            for name in ("exports", "imports")
        }
    )
    matched_value = F.least("exports", "imports")
    return (
        product_totals_df.groupBy("co_ano", "cod_pais")
        .agg(
            add_amounts(total("exports"), total("imports")).alias("total_trade"),
            add_amounts(total(matched_value), total(matched_value)).alias(
                "matched_trade"
            ),
            F.count_if(matched_value > 0).alias("two_way_products"),
        )
        .withColumn("two_way_share", ratio("matched_trade", "total_trade"))
    )


def bilateral_balance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly trade balance for each state and partner."""
    return bilateral_balance(Tables(spark, data_dir).fact)


def two_way_trade_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intra-industry (two-way) share of trade per year and partner."""
    return intra_industry_trade(Tables(spark, data_dir).fact)
