"""Estimate net weight from quantity or value, to impute missing weights or validate declared ones.

The model is three small lookup tables of medians, so it is robust to order-of-magnitude errors.
"""

from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.money import ratio
from tradewind.operators.joins import LookupTable
from tradewind.operators.order_statistics import binned_quartiles
from tradewind.sources.tables import Tables

# Bin width for log rates. Estimates are accurate to half a bin, or about 1%.
_LOG_STEP = 0.02
# Maximum interquartile range of the log rate for a unit to count as a weight unit for any product.
_WEIGHT_UNIT_SPREAD = 0.1


def estimate_net_weight(training: DataFrame, df: DataFrame) -> DataFrame:
    """Add `estimated_kg` to rows with a positive value, without using their declared weight.

    Uses the first available estimate: quantity times the product's weight per unit; quantity
    converted from a weight unit; value times the product's weight per dollar; value times the
    geometric mean weight per dollar across products.
    """
    valid_training = training.filter((F.col("vl_fob") > 0) & (F.col("kg_liquido") > 0))
    quantity = F.when(F.col("qt_estat") > 0, F.col("qt_estat"))
    log_per_unit = F.log(ratio("kg_liquido", quantity))
    log_per_dollar = F.log(ratio("kg_liquido", "vl_fob"))

    def build_rate_lookup(
        group_cols: list[str], log_rate: Column, output_col: str, max_iqr: float = inf
    ) -> LookupTable:
        quartiles = binned_quartiles(valid_training, group_cols, log_rate, _LOG_STEP)
        stable_rates = quartiles.filter(F.col("high") - F.col("low") <= max_iqr)
        return LookupTable(
            stable_rates.select(*group_cols, F.exp("median").alias(output_col))
        )

    by_product_unit = build_rate_lookup(["co_ncm", "co_unid"], log_per_unit, "item_kg")
    by_unit = build_rate_lookup(
        ["co_unid"], log_per_unit, "unit_kg", _WEIGHT_UNIT_SPREAD
    )
    by_product = build_rate_lookup(["co_ncm"], log_per_dollar, "dollar_kg")
    fallback_rate = by_product.rows.agg(
        F.exp(F.zeroifnull(F.avg(F.log("dollar_kg"))))
    ).scalar()
    from_quantity = quantity * F.coalesce("item_kg", "unit_kg")
    from_value = F.col("vl_fob") * F.coalesce("dollar_kg", fallback_rate)
    with_rates, row_struct = df, F.struct(df.columns)
    for lookup in (by_product_unit, by_unit, by_product):
        with_rates = lookup.join_to(
            with_rates, lookup.rows.columns[:-1], "left", spread_by=row_struct
        )
    return with_rates.select(
        *df.columns, F.coalesce(from_quantity, from_value).alias("estimated_kg")
    )


def estimate_net_weight_query(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Estimate net weight for one year's import rows, training on earlier years' files."""
    imports = Tables(spark, data_dir).imports
    target_rows = imports.filter((F.col("file_year") == year) & (F.col("vl_fob") > 0))
    return estimate_net_weight(
        imports.filter(F.col("file_year") < year), target_rows
    ).select(
        "co_mes",
        "co_ncm",
        "sg_uf_ncm",
        "co_pais",
        "vl_fob",
        "kg_liquido",
        "estimated_kg",
    )
