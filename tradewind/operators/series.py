"""Time series operators for years, months or releases: distinct periods, gap filling and runs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.errors import InputValidationError
from tradewind.functions.columns import ColumnOrName, number_array
from tradewind.functions.money import zero_if_null, total
from tradewind.functions.periods import has_valid_month, month_number, month_of, year_of

# 10,000 years of monthly periods.
_MAX_PERIODS = 120_000


def collect_distinct_periods(df: DataFrame, period_col: str) -> list:
    """Collect the sorted, distinct, non-null years, months or dates in `period_col`.

    Using these as literals enables partition pruning in later scans. A column with more than
    `_MAX_PERIODS` distinct values is considered corrupt and raises `InputValidationError`.
    """
    rows = (
        df.select(period_col)
        .dropna()
        .distinct()
        .orderBy(period_col)
        .take(_MAX_PERIODS + 1)
    )
    if len(rows) > _MAX_PERIODS:
        raise InputValidationError(
            f"{period_col} has more than {_MAX_PERIODS} different values"
        )
    return [row[period_col] for row in rows]


def monthly_totals(flows: DataFrame, *series_keys: str) -> DataFrame:
    """Sum `trade_value` per series and `month` number, excluding rows with an invalid month."""
    valid_flows = flows.filter(has_valid_month())
    return valid_flows.groupBy(*series_keys, month_number().alias("month")).agg(
        total("vl_fob").alias("trade_value")
    )


def fill_missing_months(
    totals: DataFrame, series_keys: Sequence[str], months: Iterable[int]
) -> DataFrame:
    """Return one row per series and month number in `months`, filling gaps with 0."""
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "trade_value")))
    series_maps = totals.groupBy(*series_keys).agg(by_month.alias("by_month"))
    return series_maps.withColumn(
        "month", F.explode(number_array(months, "bigint"))
    ).select(
        *series_keys,
        "month",
        year_of("month").alias("co_ano"),
        month_of("month").alias("co_mes"),
        zero_if_null(F.try_element_at("by_month", "month")).alias("trade_value"),
    )


def with_run_start(
    df: DataFrame,
    series_keys: Sequence[str],
    position_col: str,
    *value_cols: ColumnOrName,
) -> DataFrame:
    """Add `run_start`, the first position of each row's run (gaps and islands).

    A run is a series' rows at consecutive positions with equal `value_cols`. A series must have at
    most one row per position, so each window is bounded by the number of calendar periods.
    """
    window = Window.partitionBy(*series_keys).orderBy(position_col)
    continues_run = F.lag(position_col).over(window) == F.col(position_col) - 1
    for value_col in value_cols:
        continues_run &= F.equal_null(F.lag(value_col).over(window), value_col)
    starts = df.withColumn(
        "run_start", F.when(continues_run, None).otherwise(F.col(position_col))
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("run_start", F.max("run_start").over(cumulative_window))
