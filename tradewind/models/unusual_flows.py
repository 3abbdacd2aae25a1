"""Anomaly scoring to identify source rows that need review before a load.

Each feature of a row is scored by its surprisal in nats: roughly the log of how much less likely
its value is than a typical value among comparable rows. Feature scores are additive, which makes
the total explainable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.columns import fingerprint
from tradewind.operators.lookups import join_skewed_lookup
from tradewind.operators.order_statistics import binned_quartiles
from tradewind.operators.totals import group_total
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize
from tradewind.trade import EXPORT_FLOWS

# Categorical features: (columns to condition on, columns whose combination is scored).
_CODE_ASPECTS = {
    "route": (("flow", "co_ncm"), ("sg_uf_ncm", "co_pais")),
    "transport": (("flow", "sg_uf_ncm"), ("co_via", "co_urf")),
    "unit": (("co_ncm",), ("co_unid",)),
}
# Numeric features: (SQL expression, minimum per-product spread on the log scale).
# Without this floor, any deviation for a product with few or identical rows would look extreme.
_AMOUNT_ASPECTS = {
    "price": ("try_divide(double(vl_fob), kg_liquido)", 0.3),
    "unit_weight": ("try_divide(kg_liquido, qt_estat)", 0.2),
    "value": ("double(vl_fob)", 1.0),
}
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# A non-positive value or weight is treated as a one-in-a-thousand event.
_NON_POSITIVE_ANOMALY_SCORE = 6.9


def unusual_flow_scores(flows: DataFrame) -> DataFrame:
    """Add an anomaly `score`, per-feature scores, and the top-scoring feature as `main_reason`.

    `price` (dollars per kilogram), `unit_weight` (kilograms per unit of quantity) and `value` are
    compared with the product's baseline. `route` and `unit` are conditioned on the product, and
    `transport` (mode and customs office) on the state. `sign` flags a non-positive value or weight.

    The input is scanned three times: for amount histograms, for code counts, and for scoring.
    """
    scored = flows.withColumn("_product", fingerprint("co_ncm"))
    scored = join_skewed_lookup(
        scored, materialize(_compute_amount_baselines(flows)), "_product", "usual"
    )
    scored = scored.withColumns(
        {feature: _amount_anomaly_score(feature) for feature in _AMOUNT_ASPECTS}
    )
    code_scores = materialize(_score_code_anomalies(flows))
    for feature, (context_cols, scored_cols) in _CODE_ASPECTS.items():
        lookup = code_scores.filter(F.col("aspect") == feature).withColumnRenamed(
            "surprise", feature
        )
        keyed = scored.withColumn("_codes", fingerprint(*context_cols, *scored_cols))
        scored = join_skewed_lookup(keyed, lookup, "_codes", feature)
    is_non_positive = (F.col("vl_fob") <= 0) | (F.col("kg_liquido") <= 0)
    scored = scored.withColumn(
        "sign", F.when(is_non_positive, _NON_POSITIVE_ANOMALY_SCORE).otherwise(0)
    )
    features = [*_AMOUNT_ASPECTS, *_CODE_ASPECTS, "sign"]
    feature_scores = F.array(features)
    max_index = F.array_position(feature_scores, F.array_max(feature_scores)).cast(
        "int"
    )
    return scored.withColumn("score", sum(map(F.col, features))).select(
        *flows.columns,
        "score",
        F.when(F.col("score") > 0, F.element_at(F.lit(features), max_index)).alias(
            "main_reason"
        ),
        *[F.col(feature).alias(f"{feature}_score") for feature in features],
    )


def _scaled_amount(feature: str) -> Column:
    """Return the log amount divided by its minimum spread; null unless the amount is positive."""
    amount_expr, min_spread = _AMOUNT_ASPECTS[feature]
    return F.log(F.expr(amount_expr)) / min_spread


def _compute_amount_baselines(flows: DataFrame) -> DataFrame:
    """Return a `usual` struct per product with the `median` and `spread` of each scaled amount."""
    amounts = [_scaled_amount(feature).alias(feature) for feature in _AMOUNT_ASPECTS]
    product_amounts = flows.filter(F.isnotnull("co_ncm")).select("co_ncm", *amounts)
    unpivoted = product_amounts.unpivot("co_ncm", None, "aspect", "amount")
    quartiles = binned_quartiles(unpivoted, ["co_ncm", "aspect"], F.col("amount"), 0.5)
    spread = F.greatest((F.col("high") - F.col("low")) / _NORMAL_IQR, F.lit(1.0))
    summary = F.struct("median", spread.alias("spread"))
    feature = F.col("aspect")
    baselines = [
        F.max(F.when(feature == name, summary)).alias(name) for name in _AMOUNT_ASPECTS
    ]
    return quartiles.groupBy(fingerprint("co_ncm").alias("_product")).agg(
        F.max("rows").alias("count"), F.struct(baselines).alias("usual")
    )


def _amount_anomaly_score(feature: str) -> Column:
    """Score an amount against its product's baseline, returning 0 if either is missing."""
    baseline = F.col("usual")[feature]
    deviation = (_scaled_amount(feature) - baseline["median"]) / baseline["spread"]
    # Student's t with nine degrees of freedom: its tails fit trade data better than a normal's.
    return F.zeroifnull(5 * F.log1p(deviation * deviation / 9))


def _score_code_anomalies(flows: DataFrame) -> DataFrame:
    """Score each code combination by how much rarer it is than average in its conditioning group.

    Null is treated as a regular category and scored by its frequency.
    """
    combinations = [
        F.struct(
            F.lit(feature).alias("aspect"),
            fingerprint(*context_cols).alias("given"),
            fingerprint(*context_cols, *scored_cols).alias("_codes"),
        )
        for feature, (context_cols, scored_cols) in _CODE_ASPECTS.items()
    ]
    group_cols = ["aspect", "given"]
    counts = (
        flows.select(F.inline(F.array(combinations)))
        .groupBy(*group_cols, "_codes")
        .count()
    )
    log_count = F.log("count")
    mean_log_count = group_total(F.col("count") * log_count, *group_cols) / group_total(
        "count", *group_cols
    )
    return counts.withColumn(
        "surprise", F.greatest(F.round(mean_log_count - log_count, 9), F.lit(0.0))
    )


def unusual_flow_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and its main reason for every export and import row."""
    return unusual_flow_scores(
        Tables(spark, data_dir).flows.select("flow", *EXPORT_FLOWS.columns)
    )
