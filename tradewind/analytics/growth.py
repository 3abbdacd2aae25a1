"""Decomposition of year-over-year export growth."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.money import subtract_amounts, zero_if_null, ratio, total
from tradewind.functions.periods import lag_by_period
from tradewind.operators.lookups import filter_classified_products
from tradewind.operators.raking import rake
from tradewind.operators.ranking import top_code_by
from tradewind.operators.series import collect_distinct_periods
from tradewind.operators.totals import group_total, sum_trade_by
from tradewind.sources.tables import Tables
from tradewind.trade import LANE_KEYS


def current_and_prior_year_exports(fact_df: DataFrame, *keys: str) -> DataFrame:
    """Sum current (`now`) and prior-year (`before`) exports per `co_ano` and `keys`, floored at 0.

    Each fact row is exploded into its own year and the next, so one shuffle replaces a self-join.
    Keys without positive exports in either year are dropped.
    """
    export_value = F.col("vl_fob_expo")
    exploded_df = fact_df.filter(export_value != 0).withColumn(
        "age", F.explode(F.lit([0, 1]))
    )

    def non_negative_sum(year_offset: int) -> Column:
        return zero_if_null(
            F.greatest(
                F.sum(F.when(F.col("age") == year_offset, export_value)), F.lit(0)
            )
        )

    return (
        exploded_df.groupBy((F.col("co_ano") + F.col("age")).alias("co_ano"), *keys)
        .agg(non_negative_sum(0).alias("now"), non_negative_sum(1).alias("before"))
        .filter((F.col("now") > 0) | (F.col("before") > 0))
    )


def growth_margins(fact_df: DataFrame) -> DataFrame:
    """Decompose each state's year-over-year export change by `margin`.

    Lanes active in both years are `continuing`. New and lost lanes belong to the partner margin
    if the state exported the product in both years, and to the product margin otherwise.
    """
    lanes_df = current_and_prior_year_exports(fact_df, *LANE_KEYS)
    existing_lane_status = F.when(F.col("now") == 0, "lost").otherwise("continuing")
    lane_status = F.when(F.col("before") == 0, "new").otherwise(existing_lane_status)
    product_keys = ["co_ano", "sg_uf_ncm", "co_ncm"]
    status_totals_df = lanes_df.groupBy(*product_keys, lane_status.alias("fate")).agg(
        F.count("*").alias("lanes"),
        subtract_amounts(total("now"), total("before")).alias("change"),
    )
    # A product with more than one lane status must have been exported in both years.
    margin_level = F.when(
        group_total(F.lit(1), *product_keys) > 1, "partner"
    ).otherwise("product")
    margin = F.concat_ws(
        "_", "fate", F.when(F.col("fate") != "continuing", margin_level)
    )
    loaded_years = collect_distinct_periods(fact_df, "co_ano")
    comparable_years = [year for year in loaded_years if year - 1 in loaded_years]
    return (
        status_totals_df.filter(F.col("co_ano").isin(comparable_years))
        .withColumn("margin", margin)
        .groupBy("co_ano", "sg_uf_ncm", "margin")
        .agg(F.sum("lanes").alias("lanes"), total("change").alias("export_change"))
    )


def state_shift_share(fact_df: DataFrame) -> DataFrame:
    """Compare state exports with projections at overall and per-product national growth rates.

    The difference between `at_national_growth` and `at_product_growth` is the product mix effect;
    the remaining difference to `exports` is the state's competitive effect.
    """
    product_exports_df = current_and_prior_year_exports(fact_df, "sg_uf_ncm", "co_ncm")
    product_exports_df = product_exports_df.filter(
        F.col("co_ano").isin(collect_distinct_periods(fact_df, "co_ano"))
    )

    def project_exports(*keys: str) -> Column:
        return F.col("before") * ratio(
            group_total("now", *keys), group_total("before", *keys)
        )

    state_totals_df = (
        product_exports_df.withColumn(
            "at_product_growth", project_exports("co_ano", "co_ncm")
        )
        .groupBy("co_ano", "sg_uf_ncm")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("before", "now", "at_product_growth")
            ]
        )
    )
    return state_totals_df.select(
        "co_ano",
        "sg_uf_ncm",
        F.col("before").alias("prior_exports"),
        F.col("now").alias("exports"),
        project_exports("co_ano").alias("at_national_growth"),
        "at_product_growth",
    ).filter(F.col("prior_exports") > 0)


def leader_changes(
    fact_df: DataFrame, products_df: DataFrame, hierarchy_df: DataFrame
) -> DataFrame:
    """Find the years in which a heading's top export partner differs from the previous year's."""
    exports_df = filter_classified_products(
        fact_df.filter(F.col("vl_fob_expo") != 0), products_df, hierarchy_df, "co_sh4"
    )
    partner_totals_df = sum_trade_by(exports_df, "co_sh4", "co_ano", "cod_pais")
    leaders_df = partner_totals_df.groupBy("co_sh4", "co_ano").agg(
        top_code_by("cod_pais", "exports").alias("new_leader"),
        F.max("exports").alias("new_leader_exports"),
        F.map_from_entries(F.collect_list(F.struct("cod_pais", "exports"))).alias(
            "by_partner"
        ),
    )
    return (
        leaders_df.filter(F.col("new_leader_exports") > 0)
        .withColumn("old_leader", lag_by_period("new_leader", "co_sh4"))
        .filter(F.col("old_leader") != F.col("new_leader"))
        .select(
            "co_sh4",
            "co_ano",
            "old_leader",
            "new_leader",
            "new_leader_exports",
            zero_if_null(F.try_element_at("by_partner", "old_leader")).alias(
                "old_leader_exports"
            ),
        )
    )


def expected_lane_exports(
    fact_df: DataFrame, year: int, iterations: int = 10
) -> DataFrame:
    """Fit prior-year lane exports to the product, state and partner totals of `year` by raking.

    A lane above its `expected_exports` outperformed its product, state and partner trends.
    """
    two_years_df = fact_df.filter(F.col("co_ano").between(year - 1, year))
    lanes_df = current_and_prior_year_exports(two_years_df, *LANE_KEYS).filter(
        F.col("co_ano") == year
    )
    fitted_df = rake(lanes_df, "before", "now", LANE_KEYS, iterations)
    return fitted_df.filter(F.col("before") > 0).select(
        *LANE_KEYS,
        F.col("before").alias("base_exports"),
        F.col("estimate").alias("expected_exports"),
        F.col("now").alias("actual_exports"),
    )


def growth_margins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's export change into continuing, partner and product margins."""
    return growth_margins(Tables(spark, data_dir).fact)


def state_shift_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each state's export growth to national, product mix and competitive effects."""
    return state_shift_share(Tables(spark, data_dir).fact)


def leader_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a product heading's top export partner changed."""
    tables = Tables(spark, data_dir)
    return leader_changes(tables.fact, tables.products, tables.hierarchy)


def expected_lane_exports_query(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compare each lane's actual exports with the value expected from the year's totals."""
    return expected_lane_exports(Tables(spark, data_dir).fact, year)
