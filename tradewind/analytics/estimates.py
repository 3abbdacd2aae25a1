"""Fast approximate analytics based on sketches and samples."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.columns import number_array
from tradewind.functions.money import total
from tradewind.operators.heavy_hitters import heavy_hitters
from tradewind.operators.lookups import with_hierarchy
from tradewind.operators.sampling import sample_per_group
from tradewind.operators.series import collect_distinct_periods
from tradewind.sources.tables import Tables
from tradewind.specs import TableSpec
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import AMOUNT, LANE_KEYS

# 2 ** 14 registers give a 16 kB sketch with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size retains about 25,000 values, with a rank error below 0.04%.
_QUANTILE_SKETCH_SIZE = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

LANE_SKETCHES = TableSpec(
    "lane_sketches",
    {"co_ano": "bigint", "fact_rows": "bigint", "lanes": "binary"},
    partition_by=("co_ano",),
)


def _hll_sketch(*columns: str) -> Column:
    """Aggregate the distinct combinations of `columns` into a HyperLogLog sketch."""
    return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on input order. After a self-union it depends only
    # on the registers, so duplicate or reordered rows do not affect the result.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_export_breadth(fact_df: DataFrame) -> DataFrame:
    """Estimate distinct export products, partners and product-partner pairs per state and year."""
    return (
        fact_df.filter(F.col("vl_fob_expo") > 0)
        .groupBy("co_ano", "sg_uf_ncm")
        .agg(
            total("vl_fob_expo").alias("exports"),
            _estimate_distinct_count(_hll_sketch("co_ncm")).alias("products"),
            _estimate_distinct_count(_hll_sketch("cod_pais")).alias("partners"),
            _estimate_distinct_count(_hll_sketch("co_ncm", "cod_pais")).alias(
                "markets"
            ),
        )
    )


def store_lane_sketches(
    warehouse: Warehouse, fact_df: DataFrame, years: Iterable[int] | None = None
) -> None:
    """Write one HyperLogLog sketch of lanes per year.

    If `years` is given (e.g. after a reload), replace only those partitions. Otherwise, overwrite
    the table with all years in `fact_df`.
    """
    table = warehouse.table(LANE_SKETCHES)
    agg_exprs = (
        F.count("*").alias("fact_rows"),
        _hll_sketch(*LANE_KEYS).alias("lanes"),
    )
    sketches_df = fact_df.groupBy("co_ano").agg(*agg_exprs)
    if years is None:
        table.overwrite(sketches_df)
    else:
        years = list(years)
        table.replace_partitions(years, sketches_df.filter(F.col("co_ano").isin(years)))


def estimate_distinct_lanes(sketches_df: DataFrame) -> DataFrame:
    """Estimate yearly, rolling five-year and cumulative distinct lane counts from sketches."""
    years = number_array(collect_distinct_periods(sketches_df, "co_ano"), "bigint")
    year_offset = F.col("through") - F.col("co_ano")
    windows_df = sketches_df.withColumn("through", F.explode(years)).filter(
        year_offset >= 0
    )

    def estimate_lane_count(in_window: Column) -> Column:
        return _estimate_distinct_count(
            F.hll_union_agg(F.when(in_window, F.col("lanes")))
        )

    return windows_df.groupBy(F.col("through").alias("co_ano")).agg(
        F.sum(F.when(year_offset == 0, F.col("fact_rows"))).alias("fact_rows"),
        estimate_lane_count(year_offset == 0).alias("lanes_year"),
        estimate_lane_count(year_offset < 5).alias("lanes_5_years"),
        estimate_lane_count(year_offset >= 0).alias("lanes_ever"),
    )


def approx_value_quantiles(
    flows_df: DataFrame, products_df: DataFrame, hierarchy_df: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of row values with a small rank error.

    The sketch stores integer cents, so each estimate is an exact value from its group, with no
    precision loss for large amounts.
    """
    valid_df = flows_df.dropna(subset=["co_ano", "vl_fob"])
    enriched_df = with_hierarchy(valid_df, products_df, hierarchy_df, "co_sh2")
    sketch = F.kll_sketch_agg_bigint(
        (F.col("vl_fob") * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )
    quantile_cents = {
        name: F.kll_sketch_get_quantile_bigint(sketch, F.lit(fraction)).cast(
            "decimal(18,0)"
        )
        for name, fraction in _QUANTILES.items()
    }
    return enriched_df.groupBy("flow", "co_ano", "co_sh2").agg(
        F.count("*").alias("row_count"),
        *[
            (amount / 100).cast(AMOUNT).alias(name)
            for name, amount in quantile_cents.items()
        ],
    )


def approx_export_breadth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, partner and market counts per state and year."""
    return approx_export_breadth(Tables(spark, data_dir).fact)


def approx_lanes_over_years_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per year and merge them to estimate multi-year distinct lane counts."""
    warehouse = Warehouse.scratch(spark)
    store_lane_sketches(warehouse, Tables(spark, data_dir).fact)
    return estimate_distinct_lanes(warehouse.table(LANE_SKETCHES).read())


def approx_value_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of source row values per flow, year and chapter."""
    tables = Tables(spark, data_dir)
    return approx_value_quantiles(tables.flows, tables.products, tables.hierarchy)


def approx_busiest_markets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product-partner pairs that account for at least 0.02% of all import rows."""
    imports_df = Tables(spark, data_dir).imports
    return heavy_hitters(imports_df, ["co_ncm", "co_pais"], support=2e-4, error=5e-5)


def sample_fact_query(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted sample of the fact table with equal row counts per year."""
    return sample_per_group(Tables(spark, data_dir).fact, ["co_ano"], size, seed)
