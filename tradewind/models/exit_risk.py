"""Predict next-year export lane exits using logistic regression on lane size and past activity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.operators.series import collect_distinct_periods
from tradewind.operators.totals import positive_export_totals
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize
from tradewind.trade import LANE_KEYS

# Activity features count the active years in each lookback window, excluding the current year.
_LOOKBACK_YEARS = (1, 3, 8)
_FEATURES = ["log_size", *(f"active_{lookback}" for lookback in _LOOKBACK_YEARS)]


def predict_lane_exit_risk(
    fact: DataFrame, year: int, half_life: float = 2.0
) -> DataFrame:
    """Return the next-year exit `risk` and the `exited` outcome for each lane active in `year`.

    The model trains on lanes from all earlier years whose outcome was known by `year`. To account
    for drift, sample weights decay with age, halving every `half_life` years.
    """
    features = _build_lane_features(fact.filter(F.col("co_ano") <= year + 1))
    lanes = materialize(features.filter(F.col("co_ano") <= year))
    outcome_known = (F.col("co_ano") + 1).isin(
        collect_distinct_periods(lanes, "co_ano")
    )
    risk = _fit_exit_model(
        lanes.filter(outcome_known), F.pow(0.5, (year - F.col("co_ano")) / half_life)
    )
    current_lanes = lanes.filter(F.col("co_ano") == year)
    return current_lanes.select(*LANE_KEYS, "exports", "exited", risk.alias("risk"))


def _build_lane_features(fact: DataFrame) -> DataFrame:
    def count_active_years(start: int, end: int) -> Column:
        lane_window = Window.partitionBy(*LANE_KEYS).orderBy("co_ano")
        return F.count("*").over(lane_window.rangeBetween(start, end))

    return positive_export_totals(fact, *LANE_KEYS, "co_ano").withColumns(
        {
            "exited": count_active_years(1, 1) == 0,
            "log_size": F.round(F.log("exports"), 1),
            **{
                f"active_{lookback}": count_active_years(-lookback, -1)
                for lookback in _LOOKBACK_YEARS
            },
        }
    )


def _fit_exit_model(examples: DataFrame, year_weight: Column) -> Column:
    """Fit the model and return the exit probability as a Column, or 0.5 without training data.

    Features have low cardinality, so identical examples are aggregated into weighted rows and the
    optimizer iterates over a small table. Sorting that table makes the fit deterministic.
    """
    label = F.col("exited").cast("double").alias("label")
    counts = examples.groupBy(label, *_FEATURES, "co_ano").count()
    weighted = counts.withColumn("weight", F.col("count") * year_weight).filter(
        F.col("weight") > 0
    )
    training = materialize(weighted.orderBy("label", *_FEATURES, "co_ano"))
    if training.isEmpty():
        return F.lit(0.5)
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, family="binomial"
    )
    model = regression.fit(
        training.withColumn("features", array_to_vector(F.array(_FEATURES)))
    )
    terms = (
        float(coef) * F.col(name) for coef, name in zip(model.coefficients, _FEATURES)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def lane_exit_risk_query(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Predict which export lanes active in `year` will stop trading the following year."""
    return predict_lane_exit_risk(Tables(spark, data_dir).fact, year)
