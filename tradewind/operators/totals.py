"""Aggregations of the trade fact table. Duplicate rows are included and null amounts count as 0."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.columns import ColumnOrName
from tradewind.functions.money import subtract_amounts, total
from tradewind.trade import EXPORT, IMPORT


def trade_sums() -> list[Column]:
    """Return aggregate expressions that sum fact rows into `exports` and `imports`."""
    return [
        total("vl_fob_expo").alias("exports"),
        total("vl_fob_impo").alias("imports"),
    ]


def rollup_sums() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated `exports` and `imports`."""
    return [total("exports").alias("exports"), total("imports").alias("imports")]


def sum_trade_by(fact: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum `exports` and `imports` per group."""
    return fact.groupBy(*keys).agg(*trade_sums())


def sum_and_count_trade_by(fact: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count `fact_rows` and sum `exports` and `imports` per group."""
    return fact.groupBy(*keys).agg(F.count("*").alias("fact_rows"), *trade_sums())


def positive_export_totals(fact: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum `exports` per group, including negative corrections, and keep only positive totals."""
    # Import-only rows do not affect the sums, and filtering them out roughly halves the shuffle.
    export_rows = fact.filter(F.col("vl_fob_expo") != 0)
    totals = export_rows.groupBy(*keys).agg(total("vl_fob_expo").alias("exports"))
    return totals.filter(F.col("exports") > 0)


def with_balance(totals: DataFrame) -> DataFrame:
    """Add `balance`, exports minus imports."""
    return totals.withColumn("balance", subtract_amounts("exports", "imports"))


def unpivot_flows(totals: DataFrame) -> DataFrame:
    """Unpivot `exports` and `imports` into two rows of `flow` and `trade_value`."""
    keys = [name for name in totals.columns if name not in ("exports", "imports")]
    measures = [F.col("exports").alias(EXPORT), F.col("imports").alias(IMPORT)]
    return totals.unpivot(keys, measures, "flow", "trade_value")


def group_total(amount: ColumnOrName, *partition_cols: str) -> Column:
    """Return a window sum per group. Use on aggregates whose group size a code list bounds."""
    return F.sum(amount).over(Window.partitionBy(*partition_cols))
