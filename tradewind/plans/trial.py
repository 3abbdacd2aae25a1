"""Helpers for running a job on a scratch copy of the fact table and summarising the result."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.money import zero_if_null
from tradewind.operators.totals import sum_and_count_trade_by
from tradewind.sources.tables import Tables
from tradewind.storage.warehouse import Warehouse


def create_scratch_warehouse(tables: Tables) -> Warehouse:
    """Create a scratch warehouse containing a copy of the fact table."""
    warehouse = Warehouse.scratch(tables.spark)
    warehouse.fact.overwrite(tables.fact)
    return warehouse


def summarise_stored_years(
    warehouse: Warehouse, outcome_col: str, outcomes: Mapping[int, int | str]
) -> DataFrame:
    """Return each year in `outcomes` with its outcome and current fact row count and totals."""
    year_structs = [
        F.struct(
            F.lit(year).cast("bigint").alias("co_ano"),
            F.lit(outcome).alias(outcome_col),
        )
        for year, outcome in outcomes.items()
    ]
    years = warehouse.spark.range(1, numPartitions=1).select(
        F.inline(F.array(year_structs))
    )
    fact = warehouse.fact.read().filter(F.col("co_ano").isin(list(outcomes)))
    return years.join(
        sum_and_count_trade_by(fact, "co_ano"), "co_ano", "left"
    ).withColumns(
        {
            "fact_rows": F.zeroifnull("fact_rows"),
            "exports": zero_if_null("exports"),
            "imports": zero_if_null("imports"),
        }
    )
