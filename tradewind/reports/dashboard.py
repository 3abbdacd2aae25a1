"""Dashboard chart data, precomputed for every value of the state filter.

`state_filter` is a code from the state dimension, or null for the national total, which includes
unknown states. The fact table is pre-aggregated by state, so it is scanned only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.labels import chapter_label, first_clause, geo_code
from tradewind.functions.money import growth
from tradewind.functions.periods import lag_by_period
from tradewind.operators.lookups import (
    filter_known_states,
    with_country,
    with_hierarchy,
    with_labels,
    with_state,
)
from tradewind.operators.ranking import top_per_group
from tradewind.operators.totals import (
    unpivot_flows,
    rollup_sums,
    sum_trade_by,
    with_balance,
)
from tradewind.sources.tables import Tables


def filter_by_state(
    fact: DataFrame, states: DataFrame, state: str | None = None
) -> DataFrame:
    """Filter fact rows to one known state, or return all rows if `state` is None."""
    if state is None:
        return fact
    return filter_known_states(fact.filter(F.col("sg_uf_ncm") == state), states)


def filter_by_years(
    fact: DataFrame, first_year: int | None, last_year: int | None
) -> DataFrame:
    """Filter fact rows to an inclusive year range. Pass None to leave either end unbounded."""
    if first_year is not None:
        fact = fact.filter(F.col("co_ano") >= first_year)
    return fact if last_year is None else fact.filter(F.col("co_ano") <= last_year)


def aggregate_by_state_filter(
    per_state: DataFrame, states: DataFrame, *keys: str
) -> DataFrame:
    """Roll up totals per `sg_uf_ncm` and `keys` into totals per `state_filter` and `keys`."""
    filter_values = F.array_distinct(F.array(F.lit(None), "sg_uf"))
    return (
        with_state(per_state, states, "sg_uf")
        .withColumn("state_filter", F.explode(filter_values))
        .groupBy("state_filter", *keys)
        .agg(*rollup_sums())
    )


def kpi_totals(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the export, import and balance KPIs. A null `year_filter` means all years."""
    per_state = sum_trade_by(fact, "sg_uf_ncm", "co_ano")
    per_state = per_state.withColumn(
        "year_filter", F.explode(F.array(F.lit(None), "co_ano"))
    )
    return with_balance(aggregate_by_state_filter(per_state, states, "year_filter"))


def period_comparison(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Compare each year's exports and imports with those of the previous calendar year."""
    per_year = aggregate_by_state_filter(
        sum_trade_by(fact, "sg_uf_ncm", "co_ano"), states, "co_ano"
    )
    return per_year.withColumns(
        {
            f"prior_{name}": lag_by_period(name, "state_filter")
            for name in ("exports", "imports")
        }
    ).withColumns(
        {
            "export_growth": growth("exports", "prior_exports"),
            "import_growth": growth("imports", "prior_imports"),
        }
    )


def top_partners(
    fact: DataFrame, states: DataFrame, countries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` partners per flow across all years, grouped by name."""
    enriched = with_country(
        sum_trade_by(fact, "sg_uf_ncm", "cod_pais"), countries, "no_pais"
    )
    return _top_labels(enriched, states, "no_pais", k)


def top_products(
    fact: DataFrame,
    states: DataFrame,
    products: DataFrame,
    hierarchy: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` products per flow across all years, grouped by short subheading label."""
    label = first_clause("no_sh6_por").alias("no_sh6_por")
    enriched = with_hierarchy(
        sum_trade_by(fact, "sg_uf_ncm", "co_ncm"), products, hierarchy, label
    )
    return _top_labels(enriched, states, "no_sh6_por", k)


def top_chapters(
    fact: DataFrame,
    states: DataFrame,
    products: DataFrame,
    hierarchy: DataFrame,
    labels: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` chapters per year and flow, grouped by English chart label."""
    enriched = with_labels(
        with_hierarchy(fact, products, hierarchy, "co_sh2", "no_sh2_ing"), labels
    )
    per_state = sum_trade_by(
        enriched, "sg_uf_ncm", "co_ano", chapter_label("ing").alias("no_sh2_ing")
    )
    return _top_labels(per_state, states, "no_sh2_ing", k, "co_ano")


def _top_labels(
    per_state: DataFrame, states: DataFrame, label_col: str, k: int, *keys: str
) -> DataFrame:
    """Return the top `k` labels by positive `trade_value`, per state filter, `keys` and flow."""
    totals = unpivot_flows(
        aggregate_by_state_filter(per_state, states, *keys, label_col)
    ).filter(F.col("trade_value") > 0)
    partition_cols = ["state_filter", *keys, "flow"]
    top = top_per_group(totals, partition_cols, "trade_value", label_col, k)
    return top.select(*partition_cols, "place", label_col, "trade_value")


def state_totals(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Sum trade by state geo code for the map. Unknown states share one row with null names."""
    geo_uf = geo_code("sg_uf").alias("geo_uf")
    enriched = with_state(
        sum_trade_by(fact, "sg_uf_ncm"), states, geo_uf, "no_uf", "no_regiao"
    )
    return with_balance(
        enriched.groupBy("geo_uf", "no_uf", "no_regiao").agg(*rollup_sums())
    )


def drilldown(
    fact: DataFrame, countries: DataFrame, products: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Aggregate `filter_by_state` output by year, partner name and chapter for the detail page."""
    enriched = with_country(
        with_hierarchy(fact, products, hierarchy, "co_sh2"), countries, "no_pais"
    )
    return with_balance(sum_trade_by(enriched, "co_ano", "no_pais", "co_sh2"))


def kpi_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total exports, imports and balance for every state and year filter combination."""
    tables = Tables(spark, data_dir)
    return kpi_totals(tables.fact, tables.states)


def period_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trade year over year, nationally and per state."""
    tables = Tables(spark, data_dir)
    return period_comparison(tables.fact, tables.states)


def top_partners_query(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` export and import partners, nationally and per state."""
    tables = Tables(spark, data_dir)
    fact = filter_by_years(tables.fact, first_year, last_year)
    return top_partners(fact, tables.states, tables.countries, k)


def top_products_query(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` exported and imported products, nationally and per state."""
    tables = Tables(spark, data_dir)
    fact = filter_by_years(tables.fact, first_year, last_year)
    return top_products(fact, tables.states, tables.products, tables.hierarchy, k)


def top_chapters_query(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
    k: int = 10,
) -> DataFrame:
    """Return each year's top `k` product chapters, nationally and per state."""
    tables = Tables(spark, data_dir)
    dimensions = (tables.states, tables.products, tables.hierarchy, tables.labels)
    return top_chapters(
        filter_by_years(tables.fact, first_year, last_year), *dimensions, k
    )


def state_totals_query(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Return exports, imports and balance per state, keyed by geo code for the map."""
    tables = Tables(spark, data_dir)
    return state_totals(
        filter_by_years(tables.fact, first_year, last_year), tables.states
    )


def state_drilldown_query(
    spark: SparkSession,
    data_dir: str,
    state: str = "KA",
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Return one state's trade by year, partner and product chapter."""
    tables = Tables(spark, data_dir)
    filtered = filter_by_state(
        filter_by_years(tables.fact, first_year, last_year), tables.states, state
    )
    return drilldown(filtered, tables.countries, tables.products, tables.hierarchy)
