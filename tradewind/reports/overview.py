"""Overview page data for one filter selection, computed in a single scan of the required years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.labels import first_clause, geo_code
from tradewind.operators.lookups import with_country, with_hierarchy, with_state
from tradewind.operators.ranking import with_rank
from tradewind.operators.totals import unpivot_flows, trade_sums
from tradewind.sources.tables import Tables


def report_overview(
    tables: Tables,
    first_year: int,
    last_year: int,
    state: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Return ranked labels per flow for the `total`, `partner`, `product` and `map` charts.

    `place` is the label's rank. `prior_value` is its trade in the preceding period of equal length,
    or null if it had no rows then. Partners and products are limited to the top `k` with positive
    trade. The map ignores the state filter; without a `state`, all charts cover the whole country.
    """
    if last_year < first_year:
        raise ValueError(f"the years {first_year} to {last_year} are no period")
    fact = tables.fact.filter(
        F.col("co_ano").between(2 * first_year - last_year - 1, last_year)
    )
    fact_with_period = fact.withColumn("current", F.col("co_ano") >= first_year)
    zero_totals = tables.spark.sql(
        "SELECT 'total' chart, true current, 0 exports, 0 imports"
    )
    entries = _chart_entries(fact_with_period, tables, state).unionByName(
        zero_totals, allowMissingColumns=True
    )

    value = F.col("trade_value")
    totals = unpivot_flows(entries).groupBy("flow", "chart", "label")
    totals = totals.agg(
        F.sum(F.when(F.col("current"), value)).alias("trade_value"),
        F.sum(F.when(~F.col("current"), value)).alias("prior_value"),
    )
    shows_all_labels = F.col("chart").isin("total", "map")
    return (
        with_rank(
            totals.filter(value.isNotNull()), ["flow", "chart"], "trade_value", "label"
        )
        .filter(shows_all_labels | ((value > 0) & (F.col("place") <= k)))
        .select("flow", "chart", "place", "label", "trade_value", "prior_value")
    )


def _chart_entries(
    fact_with_period: DataFrame, tables: Tables, state: str | None
) -> DataFrame:
    """Sum trade by code, then explode each total into one labelled row per applicable `chart`."""
    base_keys = ["current", "sg_uf_ncm"]
    by_code = fact_with_period.groupingSets(
        [[*base_keys, "cod_pais"], [*base_keys, "co_ncm"]],
        *base_keys,
        "cod_pais",
        "co_ncm",
    )
    totals = by_code.agg(*trade_sums(), (F.grouping("co_ncm") == 1).alias("by_partner"))
    enriched = with_country(
        with_state(totals, tables.states, "sg_uf"), tables.countries, "no_pais"
    )
    product = first_clause("no_sh6_por").alias("product")
    enriched = with_hierarchy(enriched, tables.products, tables.hierarchy, product)

    by_partner = F.col("by_partner")
    matches_state = F.lit(True) if state is None else F.col("sg_uf") == state
    charts = {
        "total": (by_partner & matches_state, F.lit(None).cast("string")),
        "partner": (by_partner & matches_state, F.col("no_pais")),
        "product": (~by_partner & matches_state, F.col("product")),
        "map": (by_partner, geo_code("sg_uf")),
    }
    entries = [
        F.when(condition, F.struct(F.lit(chart).alias("chart"), label.alias("label")))
        for chart, (condition, label) in charts.items()
    ]
    exploded_entries = F.inline(F.array_compact(F.array(entries)))
    return enriched.select(exploded_entries, "current", "exports", "imports")


def report_overview_query(
    spark: SparkSession,
    data_dir: str,
    state: str | None = "VO",
    first_year: int = 2023,
    last_year: int = 2025,
    k: int = 5,
) -> DataFrame:
    """Return one state's KPIs, top partners and products, and the map, with prior-period values."""
    return report_overview(Tables(spark, data_dir), first_year, last_year, state, k)
