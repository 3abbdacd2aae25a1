"""Transport mode and freight cost analytics, using source columns not in the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.money import add_amounts, ratio, total
from tradewind.operators.ranking import top_code_by
from tradewind.operators.totals import group_total
from tradewind.sources.tables import Tables


def transport_mix(flows_df: DataFrame) -> DataFrame:
    """Compute value, weight, share and top customs office per flow, year, state and mode."""
    group_keys = ["flow", "co_ano", "sg_uf_ncm"]
    office_totals_df = (
        flows_df.dropna(subset=group_keys)
        .groupBy(*group_keys, "co_via", "co_urf")
        .agg(
            total("vl_fob").alias("trade_value"), F.sum("kg_liquido").alias("weight_kg")
        )
    )
    mode_totals_df = office_totals_df.groupBy(*group_keys, "co_via").agg(
        total("trade_value").alias("trade_value"),
        F.zeroifnull(F.sum("weight_kg")).alias("weight_kg"),
        top_code_by("co_urf", "trade_value").alias("main_office"),
    )
    share = ratio("trade_value", group_total("trade_value", *group_keys))
    return mode_totals_df.select(
        *group_keys,
        "co_via",
        "trade_value",
        "weight_kg",
        share.alias("value_share"),
        "main_office"
    )


def freight_margin(imports_df: DataFrame) -> DataFrame:
    """Compute the freight and insurance margin on imports per year, partner and transport mode.

    Rows with null freight are excluded because they would dilute the margin.
    """
    totals_df = (
        imports_df.dropna(subset=["co_ano", "co_pais", "vl_frete"])
        .filter(F.col("vl_fob") > 0)
        .groupBy("co_ano", "co_pais", "co_via")
        .agg(
            total("vl_fob").alias("goods"),
            total("vl_frete").alias("freight"),
            total("vl_seguro").alias("insurance"),
        )
    )
    charges = add_amounts("freight", "insurance")
    landed_value = add_amounts("goods", charges)
    margin = ratio(charges, "goods")
    return totals_df.withColumns({"landed_value": landed_value, "margin": margin})


def transport_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's trade by transport mode, with the top customs office per mode."""
    return transport_mix(Tables(spark, data_dir).flows)


def freight_margin_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight and insurance costs relative to the value of imports."""
    return freight_margin(Tables(spark, data_dir).imports)
