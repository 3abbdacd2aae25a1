"""Infer the successors of retired product codes, which no source table records.

In the fact table, a recoding appears as one code becoming inactive just as another in the same
heading appears on the same routes (state and partner pairs). A code that is no longer classified in
the dimensions may belong to any heading. Only codes that share a route are paired, so the matching
cost is bounded by the number of codes and routes, regardless of the size of the fact table.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.columns import number_array
from tradewind.operators.graphs import find_roots
from tradewind.operators.lookups import join_dimension, with_hierarchy
from tradewind.operators.series import collect_distinct_periods
from tradewind.operators.totals import rollup_sums, group_total, sum_trade_by
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize

# Prior probability that a retired code was recoded, and the prior's weight as a pseudo-count.
_RECODED, _RECODED_WEIGHT = 0.05, 20
# Probability that a successor retains a given route.
_ROUTE_RETENTION_RATE = 0.4


def infer_successor_codes(
    fact: DataFrame,
    products: DataFrame,
    hierarchy: DataFrame,
    evidence_years: int = 3,
    max_gap: int = 2,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Return the most likely successor `new_ncm` for each retired `old_ncm` that has a candidate.

    A code is retired once it has been absent for `max_gap` loaded years. A candidate must first
    appear within that gap, have the same heading if both codes are classified, and in its first
    `evidence_years` use a route from the retired code's last `evidence_years`. `route_overlap` is
    the Jaccard similarity of those two route sets.

    `confidence` is the probability that the link is a true match. It is higher when few products
    use the shared routes or many codes were recoded that year, and lower when candidates compete.
    Several old codes may merge into one. `current_ncm` is resolved by transitively following links
    with at least `min_confidence`.
    """
    loaded_years = collect_distinct_periods(fact, "co_ano")

    def year_index(year_col: str) -> Column:
        return F.array_position(number_array(loaded_years, "bigint"), F.col(year_col))

    usage = materialize(
        with_hierarchy(
            _summarise_route_usage(fact), products, hierarchy, "co_sh4", "co_sh6"
        )
    )
    is_retired = year_index("last_year") <= len(loaded_years) - max_gap
    old = usage.filter(
        is_retired & (year_index("last_year") - year_index("last_use") < evidence_years)
    )
    is_new = year_index("first_year") > 1
    new = usage.filter(
        is_new & (year_index("first_use") - year_index("first_year") < evidence_years)
    )

    gap = F.sequence(year_index("last_year") + 1, year_index("last_year") + max_gap)
    old = _build_join_side(old, "old", "new", "last_year").withColumn(
        "handover", F.explode(gap)
    )
    old = old.withColumn("retired", _count_distinct_over("old_ncm", "last_year"))
    new = _build_join_side(new, "new", "old", "first_year", "users")
    candidate_count = _count_distinct_over("new_ncm", "scope", "first_year")
    new = new.withColumns(
        {"handover": year_index("first_year"), "rivals": candidate_count}
    )
    shared_routes = old.join(new, ["scope", "handover", "route"])
    links = materialize(
        _reweight_by_year(_select_best_candidates(shared_routes, usage.count()))
    )
    return _with_current_code(
        links, links.filter(F.col("confidence") >= min_confidence)
    )


def _summarise_route_usage(fact: DataFrame) -> DataFrame:
    """Return the first and last year of use for each code and route.

    Also adds the code's overall year range and `users`, the number of codes on the route.
    """
    usage = fact.groupBy(
        "co_ncm", F.xxhash64("sg_uf_ncm", "cod_pais").alias("route")
    ).agg(F.min("co_ano").alias("first_use"), F.max("co_ano").alias("last_use"))
    code_window = Window.partitionBy("co_ncm")
    return usage.withColumns(
        {
            "first_year": F.min("first_use").over(code_window),
            "last_year": F.max("last_use").over(code_window),
            "users": group_total(F.lit(1), "route"),
        }
    )


def _build_join_side(
    usage: DataFrame, side: str, other_side: str, *extra_cols: str
) -> DataFrame:
    """Build one side of the candidate join, replicating each route per `scope` join key.

    Two classified codes match on their heading. Any other pair matches on exactly one fallback
    scope.
    """
    classified_scopes = F.array(
        F.col("co_sh4").cast("string"), F.lit(f"{other_side} unplaced")
    )
    unclassified_scopes = F.array(F.lit(f"{side} unplaced"), F.lit("both unplaced"))
    prefixed = usage.select(
        *(
            F.col(f"co_{level}").alias(f"{side}_{level}")
            for level in ("ncm", "sh6", "sh4")
        ),
        group_total(F.lit(1), "co_ncm").alias(f"{side}_routes"),
        F.when(F.isnull("co_sh4"), unclassified_scopes)
        .otherwise(classified_scopes)
        .alias("scope"),
        "route",
        *extra_cols,
    )
    return prefixed.withColumn("scope", F.explode("scope"))


def _count_distinct_over(code_col: str, *partition_cols: str) -> Column:
    return F.size(F.collect_set(code_col).over(Window.partitionBy(*partition_cols)))


def _select_best_candidates(shared_routes: DataFrame, usage_count: int) -> DataFrame:
    random_match_prob = 1 - F.pow(1 - F.col("users") / usage_count, "new_routes")
    route_evidence = F.log1p(
        _ROUTE_RETENTION_RATE / (1 - _ROUTE_RETENTION_RATE) / random_match_prob
    )
    prior = math.log(_RECODED / (1 - _RECODED)) - F.log("rivals")
    log_odds = (
        prior
        + F.col("old_routes") * math.log(1 - _ROUTE_RETENTION_RATE)
        + F.sum(route_evidence)
    )
    pair_cols = [
        name for name in shared_routes.columns if name not in ("route", "users")
    ]
    candidates = shared_routes.groupBy(pair_cols).agg(
        F.count("*").alias("shared_routes"),
        F.round(log_odds, 9).alias("log_odds"),
        (F.col("old_sh6") == F.col("new_sh6")).alias("same_subheading"),
    )

    code_window = Window.partitionBy("old_ncm")
    rank_window = code_window.orderBy(
        F.desc("log_odds"), F.desc("same_subheading"), "new_ncm"
    )
    union_size = F.col("old_routes") + F.col("new_routes") - F.col("shared_routes")
    return (
        candidates.withColumn(
            "odds", F.exp(F.col("log_odds") - F.max("log_odds").over(code_window))
        )
        .withColumn(
            "confidence",
            1 / (F.sum("odds").over(code_window) + F.exp(-F.col("log_odds"))),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(
            "old_ncm",
            "new_ncm",
            F.coalesce("old_sh4", "new_sh4").alias("co_sh4"),
            "last_year",
            "first_year",
            "same_subheading",
            "shared_routes",
            (F.col("shared_routes") / union_size).alias("route_overlap"),
            "confidence",
            "retired",
        )
    )


def _reweight_by_year(links: DataFrame) -> DataFrame:
    """Replace the global recoding prior with a yearly rate, as codes change in batch revisions."""
    confidence = F.col("confidence")
    smoothed_count = group_total(confidence, "last_year") + _RECODED * _RECODED_WEIGHT
    rate = smoothed_count / (F.col("retired") + _RECODED_WEIGHT)
    match_weight = confidence * rate / _RECODED
    non_match_weight = (1 - confidence) * (1 - rate) / (1 - _RECODED)
    return links.withColumn(
        "confidence", match_weight / (match_weight + non_match_weight)
    ).drop("retired")


def _with_current_code(links: DataFrame, confident_links: DataFrame) -> DataFrame:
    edges = confident_links.select(
        F.col("old_ncm").alias("node"), F.col("new_ncm").alias("parent")
    )
    roots = edges.select(F.col("parent").alias("node"), "parent").join(
        edges, "node", "left_anti"
    )
    resolved = join_dimension(
        links, "old_ncm", find_roots(edges.union(roots.distinct())), "node", "root"
    )
    return resolved.withColumn("current_ncm", F.coalesce("root", "old_ncm")).drop(
        "root"
    )


def recoded_product_series(fact: DataFrame, succession: DataFrame) -> DataFrame:
    """Aggregate yearly trade by `current_ncm`, keeping each series continuous across recodings.

    `codes` is the number of product codes aggregated into each row.
    """
    code_totals = sum_trade_by(fact, "co_ncm", "co_ano")
    yearly = join_dimension(code_totals, "co_ncm", succession, "old_ncm", "current_ncm")
    return yearly.groupBy(
        F.coalesce("current_ncm", "co_ncm").alias("current_ncm"), "co_ano"
    ).agg(F.count("*").alias("codes"), *rollup_sums())


def product_code_succession_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map retired product codes to their inferred successors."""
    tables = Tables(spark, data_dir)
    return infer_successor_codes(tables.fact, tables.products, tables.hierarchy)


def recoded_product_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's yearly trade, including trade under its retired codes."""
    succession = product_code_succession_query(spark, data_dir)
    return recoded_product_series(Tables(spark, data_dir).fact, succession)
