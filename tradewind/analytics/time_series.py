"""Monthly time series and price indices, built from source rows as only they have month and weight.

Source rows are aggregated to one total per series and period before any window function runs, so
each window partition is bounded by the number of calendar periods.
"""

from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.money import growth, add_amounts, ratio, total
from tradewind.functions.periods import (
    lag_by_period,
    month_of,
    months_of_years,
    year_of,
)
from tradewind.operators.lookups import filter_classified_products, with_hierarchy
from tradewind.operators.series import (
    fill_missing_months,
    monthly_totals,
    collect_distinct_periods,
)
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize


def monthly_trend(
    flows: DataFrame, products: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Return monthly trade per flow and chapter with its rolling 12-month sum and 12-month lag."""
    series_keys = ["flow", "co_sh2"]
    by_chapter = with_hierarchy(flows, products, hierarchy, "co_sh2")
    totals = materialize(monthly_totals(by_chapter, *series_keys))
    rolling_window = (
        Window.partitionBy(series_keys).orderBy("month").rangeBetween(-11, 0)
    )
    return fill_missing_months(
        totals, series_keys, collect_distinct_periods(totals, "month")
    ).select(
        *series_keys,
        "co_ano",
        "co_mes",
        "trade_value",
        F.sum("trade_value").over(rolling_window).alias("rolling_12"),
        lag_by_period("trade_value", *series_keys, period="month", by=12).alias(
            "year_before"
        ),
    )


def year_to_date(flows: DataFrame) -> DataFrame:
    """Compute current and prior year-to-date trade per flow, partner and month."""
    series_keys = ["flow", "co_pais"]
    totals = materialize(monthly_totals(flows.dropna(subset="co_pais"), *series_keys))
    months = collect_distinct_periods(totals, "month")
    with_prior_months = sorted({*months, *(month - 12 for month in months)})
    ytd_window = Window.partitionBy(*series_keys, "co_ano").orderBy("month")
    prior_ytd = F.col("prior_ytd_value")
    return (
        fill_missing_months(totals, series_keys, with_prior_months)
        .withColumn("ytd_value", F.sum("trade_value").over(ytd_window))
        .withColumn(
            "prior_ytd_value",
            lag_by_period("ytd_value", *series_keys, period="month", by=12),
        )
        .where(F.col("month").isin(months))
        .withColumn("growth", F.when(prior_ytd > 0, growth("ytd_value", prior_ytd)))
        .drop("month", "trade_value")
    )


def seasonal_adjustment(
    flows: DataFrame,
    products: DataFrame,
    hierarchy: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Apply classical multiplicative seasonal adjustment to monthly trade per flow and chapter.

    A calendar month's `seasonal_factor` is its mean ratio to the centred 12-month moving average.
    """
    series_keys = ["flow", "co_sh2"]
    period_flows = flows.where(F.col("co_ano").between(first_year, last_year))
    totals = monthly_totals(
        filter_classified_products(period_flows, products, hierarchy, "co_sh2"),
        *series_keys,
    )
    months = months_of_years(first_year, last_year)

    def centred_sum(half_width: int) -> Column:
        window = (
            Window.partitionBy(series_keys)
            .orderBy("month")
            .rowsBetween(-half_width, half_width)
        )
        return F.sum("trade_value").over(window)

    has_trend = F.col("month").between(months[0] + 6, months[-1] - 6) & (
        F.col("trend") > 0
    )
    calendar_month_window = Window.partitionBy(*series_keys, "co_mes")
    factor = F.avg(F.when(has_trend, ratio("trade_value", "trend"))).over(
        calendar_month_window
    )
    adjusted = F.when(
        F.col("seasonal_factor") > 0, ratio("trade_value", "seasonal_factor")
    )
    return (
        fill_missing_months(totals, series_keys, months)
        .withColumn(
            "trend", ratio(add_amounts(centred_sum(6), centred_sum(5)), F.lit(24))
        )
        .withColumn("seasonal_factor", factor)
        .withColumn("adjusted_value", adjusted)
        .drop("month", "trend")
    )


def partner_level_shifts(
    flows: DataFrame, first_year: int, last_year: int, min_months: int = 6
) -> DataFrame:
    """Detect a single change point in mean monthly trade per flow and partner.

    The split minimises squared error with at least `min_months` in each segment. Ties resolve to
    the earliest month.
    """
    months = months_of_years(first_year, last_year)
    n_months = len(months)
    if not 1 <= min_months <= n_months // 2:
        raise ValueError(
            f"{n_months} months cannot be split into two stretches of {min_months}"
        )

    def find_change_point(entries: list[dict]) -> tuple[int, float, float]:
        # Use fractions: squared sums overflow Spark decimals, and doubles break ties arbitrarily.
        values = {entry["month"]: Fraction(entry["trade_value"]) for entry in entries}
        cumsum = [0, *accumulate(values.get(month, 0) for month in months)]
        split = max(
            range(min_months, n_months - min_months + 1),
            key=lambda k: (n_months * cumsum[k] - k * cumsum[n_months]) ** 2
            / (k * (n_months - k)),
        )
        mean_before = cumsum[split] / split
        mean_after = (cumsum[n_months] - cumsum[split]) / (n_months - split)
        return months[split], float(mean_before), float(mean_after)

    @F.pandas_udf("month bigint, mean_before double, mean_after double")
    def change_point_udf(series: pd.Series) -> pd.DataFrame:
        change_points = [find_change_point(entries) for entries in series]
        return pd.DataFrame(
            change_points, columns=["month", "mean_before", "mean_after"]
        )

    period_flows = flows.where(F.col("co_ano").between(first_year, last_year)).dropna(
        subset="co_pais"
    )
    return (
        monthly_totals(period_flows, "flow", "co_pais")
        .groupBy("flow", "co_pais")
        .agg(F.collect_list(F.struct("month", "trade_value")).alias("entries"))
        .withColumn("shift", change_point_udf("entries"))
        .select(
            "flow",
            "co_pais",
            year_of("shift.month").alias("shift_year"),
            month_of("shift.month").alias("shift_month"),
            "shift.mean_before",
            "shift.mean_after",
        )
    )


def price_volume_index(
    flows: DataFrame, products: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Decompose each chapter's yearly value change into a Laspeyres price index and a volume index.

    Only products traded in both years are included. Prices are in dollars per kilogram.
    """
    product_keys = ["flow", "co_ncm"]
    yearly_totals = (
        flows.dropna(subset=["co_ano", "co_ncm"])
        .where((F.col("vl_fob") > 0) & (F.col("kg_liquido") > 0))
        .groupBy(*product_keys, "co_ano")
        .agg(
            total("vl_fob").alias("value"),
            F.sum(F.col("kg_liquido").cast("double")).alias("kg"),
        )
    )
    matched = yearly_totals.withColumns(
        {
            "prior_value": lag_by_period("value", *product_keys),
            "prior_kg": lag_by_period("kg", *product_keys),
        }
    ).dropna(subset="prior_value")
    repriced_prior_basket = F.sum(ratio("value", "kg") * F.col("prior_kg"))
    return (
        with_hierarchy(matched, products, hierarchy, "co_sh2")
        .groupBy("flow", "co_sh2", "co_ano")
        .agg(
            F.count("*").alias("products"),
            ratio(repriced_prior_basket, F.sum("prior_value")).alias("price_index"),
            ratio(F.sum("value"), repriced_prior_basket).alias("volume_index"),
        )
    )


def monthly_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trade per chapter with its rolling 12-month total."""
    tables = Tables(spark, data_dir)
    return monthly_trend(tables.flows, tables.products, tables.hierarchy)


def year_to_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date trade per partner with the same period of the prior year."""
    return year_to_date(Tables(spark, data_dir).flows)


def seasonal_adjustment_query(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2025
) -> DataFrame:
    """Compute seasonally adjusted monthly trade per chapter."""
    tables = Tables(spark, data_dir)
    dimensions = (tables.products, tables.hierarchy)
    return seasonal_adjustment(tables.flows, *dimensions, first_year, last_year)


def partner_level_shifts_query(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2025
) -> DataFrame:
    """Find the date of the largest level shift in monthly trade with each partner."""
    return partner_level_shifts(Tables(spark, data_dir).flows, first_year, last_year)


def price_volume_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each chapter's yearly change in trade value into price and volume."""
    tables = Tables(spark, data_dir)
    return price_volume_index(tables.flows, tables.products, tables.hierarchy)
