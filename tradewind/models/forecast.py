"""Forecast a year's monthly trade per chapter as level * growth * seasonality.

Small chapters are noisy, so each series' growth and seasonality are shrunk toward the flow-level
estimates. Series with more source rows get less shrinkage.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.money import zero_if_null, total
from tradewind.functions.periods import has_valid_month
from tradewind.operators.lookups import filter_classified_products
from tradewind.operators.totals import group_total
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize

_SERIES_KEYS = ["flow", "co_sh2"]

# Source row counts at which the series estimate and the flow-level prior have equal weight.
_SEASON_PRIOR_ROWS = 200
_GROWTH_PRIOR_ROWS = 2000
# Weight of a year in the level estimate, relative to the following year.
_DECAY = 0.3
# A year with this fraction of its flow's typical annual row count gets half weight.
_HALF_WEIGHT_COVERAGE = 0.05


def forecast_monthly_trade(
    flows: DataFrame, products: DataFrame, hierarchy: DataFrame, year: int
) -> DataFrame:
    """Return `actual_value` and a `forecast_value` from earlier years for each month of `year`."""
    valid_flows = flows.filter(has_valid_month() & (F.col("co_ano") <= year))
    monthly_totals = materialize(
        filter_classified_products(valid_flows, products, hierarchy, "co_sh2")
        .groupBy(*_SERIES_KEYS, "co_ano", "co_mes")
        .agg(total("vl_fob").alias("amount"), F.count("*").alias("rows"))
    )
    history = monthly_totals.filter(F.col("co_ano") < year).withColumns(
        {
            "age": year - F.col("co_ano"),
            "value": F.greatest(F.col("amount").cast("double"), F.lit(0)),
        }
    )
    actuals = monthly_totals.filter(F.col("co_ano") == year).select(
        *_SERIES_KEYS, "co_mes", "amount"
    )
    return (
        _estimate_seasonality(history)
        .join(_estimate_levels(history), _SERIES_KEYS, "left")
        .join(actuals, [*_SERIES_KEYS, "co_mes"], "left")
        .select(
            *_SERIES_KEYS,
            "co_mes",
            zero_if_null("amount").alias("actual_value"),
            F.zeroifnull(F.col("level") * F.col("season")).alias("forecast_value"),
        )
    )


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Estimate `season`, each calendar month's share of a series' annual trade."""
    calendar = F.explode(F.sequence(F.lit(1), F.lit(12).cast("bigint"))).alias("co_mes")
    month_spine = history.select(_SERIES_KEYS).distinct().select("*", calendar)
    monthly_totals = (
        history.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(*_SERIES_KEYS, "co_mes")
        .agg(F.zeroifnull(F.sum("value")).alias("value"), F.sum("rows").alias("rows"))
    )
    series_share = F.try_divide("value", group_total("value", *_SERIES_KEYS))
    flow_share = F.try_divide(
        group_total("value", "flow", "co_mes"), group_total("value", "flow")
    )
    season = _shrink_to_prior(
        series_share, flow_share, group_total("rows", *_SERIES_KEYS), _SEASON_PRIOR_ROWS
    )
    return monthly_totals.select(*_SERIES_KEYS, "co_mes", season.alias("season"))


def _estimate_levels(history: DataFrame) -> DataFrame:
    """Estimate `level`, a series' annual total, as a weighted mean of growth-adjusted past years.

    Years are weighted by recency and by `trust`, which rises smoothly with the flow's row count for
    that year. Sparse years therefore have little effect on the forecast, but none is excluded.
    """
    coverage = F.col("coverage")
    typical_coverage = group_total(F.col("rows") * coverage, "flow") / group_total(
        "rows", "flow"
    )
    trust_by_age = F.collect_set(F.struct("age", "trust")).over(
        Window.partitionBy("flow")
    )
    annual_totals = (
        history.groupBy(*_SERIES_KEYS, "age")
        .agg(F.sum("value").alias("value"), F.sum("rows").alias("rows"))
        .withColumn("coverage", group_total("rows", "flow", "age").cast("double"))
        .withColumn(
            "trust", coverage / (coverage + _HALF_WEIGHT_COVERAGE * typical_coverage)
        )
        .withColumn("trusts", F.sort_array(trust_by_age))
    )

    def estimate_growth(*group_cols: str) -> Column:
        later, earlier = (
            F.col("value")
            * F.col("trust")
            * F.map_from_entries("trusts")[F.col("age") + offset]
            for offset in (1, -1)
        )
        return F.try_divide(
            F.zeroifnull(group_total(later, *group_cols)),
            group_total(earlier, *group_cols),
        )

    flow_growth = F.coalesce(estimate_growth("flow"), F.lit(1))
    blended = _shrink_to_prior(
        estimate_growth(*_SERIES_KEYS),
        flow_growth,
        group_total("rows", *_SERIES_KEYS),
        _GROWTH_PRIOR_ROWS,
    )
    # Damp the trend: the larger the change, the smaller the fraction expected to persist.
    damped_growth = 1 + (blended - 1) / (1 + F.abs(blended - 1))
    total_weight = F.aggregate(
        "trusts",
        F.lit(0.0),
        lambda acc, year: acc + year.trust * F.pow(_DECAY, year.age),
    )
    weight = F.try_divide(
        F.col("trust") * F.pow(damped_growth * _DECAY, "age"), total_weight
    )
    contributions = annual_totals.withColumn("part", F.col("value") * weight)
    return contributions.groupBy(_SERIES_KEYS).agg(F.sum("part").alias("level"))


def _shrink_to_prior(
    estimate: Column, prior: Column, n_rows: Column, prior_rows: int
) -> Column:
    return F.coalesce(
        (n_rows * estimate + prior_rows * prior) / (n_rows + prior_rows), prior
    )


def forecast_monthly_trade_query(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast a year's monthly trade per chapter and return it alongside the actuals."""
    tables = Tables(spark, data_dir)
    return forecast_monthly_trade(tables.flows, tables.products, tables.hierarchy, year)
