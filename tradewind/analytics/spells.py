"""Duration and survival analysis of export relationships."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.columns import number_array
from tradewind.functions.money import total
from tradewind.operators.series import collect_distinct_periods, with_run_start
from tradewind.operators.totals import positive_export_totals
from tradewind.sources.tables import Tables
from tradewind.trade import LANE_KEYS


def export_spells(fact: DataFrame) -> DataFrame:
    """Return each lane's export spells: runs of consecutive years with positive exports.

    Years are indexed by their position among the loaded years, so a year that was never loaded
    neither breaks nor extends a spell. A spell is `ongoing` if it includes the latest year.
    """
    loaded_years = collect_distinct_periods(fact, "co_ano")
    year_no = F.array_position(number_array(loaded_years, "bigint"), F.col("co_ano"))
    active_lanes = positive_export_totals(fact, *LANE_KEYS, "co_ano").withColumn(
        "year_no", year_no
    )
    return (
        with_run_start(active_lanes, LANE_KEYS, "year_no")
        .groupBy(*LANE_KEYS, "run_start")
        .agg(
            F.min("co_ano").alias("first_year"),
            F.max("co_ano").alias("last_year"),
            F.count("*").alias("spell_years"),
            total("exports").alias("exports"),
            (F.max("year_no") == len(loaded_years)).alias("ongoing"),
        )
        .drop("run_start")
    )


def spell_survival(spells: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves per partner: the probability that a spell exceeds `spell_years`.

    Ongoing spells are right-censored: they count as at risk for their observed duration, but never
    as ended.
    """
    duration_counts = spells.groupBy(
        "cod_pais", F.col("spell_years").alias("length")
    ).agg(F.count("*").alias("spells"), F.count_if(~F.col("ongoing")).alias("ended"))
    is_final_year = F.col("spell_years") == F.col("length")
    life_table = (
        duration_counts.withColumn(
            "spell_years", F.explode(F.sequence(F.lit(1), "length"))
        )
        .groupBy("cod_pais", "spell_years")
        .agg(
            F.sum("spells").alias("at_risk"),
            F.sum(F.when(is_final_year, F.col("ended")).otherwise(0)).alias("ended"),
        )
    )
    cumulative_window = Window.partitionBy("cod_pais").orderBy("spell_years")
    hazard = F.col("ended") / F.col("at_risk")
    return life_table.withColumn(
        "survival", F.product(1 - hazard).over(cumulative_window)
    )


def export_spells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of consecutive years in which a state exported a product to a partner."""
    return export_spells(Tables(spark, data_dir).fact)


def spell_survival_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for export relationships with each partner."""
    return spell_survival(export_spells(Tables(spark, data_dir).fact))
