"""Per-year health checks for the fact table, to run after loads and before trend analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.columns import any_null, number_array
from tradewind.operators.series import collect_distinct_periods
from tradewind.sources.tables import Tables
from tradewind.trade import FACT


def check_fact_health(fact: DataFrame) -> DataFrame:
    """Count the data quality issues in each stored year that a repair or reload would fix.

    `surplus_rows` counts rows beyond the first per key and `repeated_keys` counts duplicated keys.
    `null_rows` and `negative_rows` count rows with a null or negative measure. `null_key_rows` can
    only come from writes that bypassed the load jobs, which reject null keys.
    `years_missing_before` is the gap since the previous stored year, which needs a backfill.
    """
    measures = list(FACT.measures.values())
    per_key = fact.groupBy(*FACT.key_names).agg(
        F.count("*").alias("rows"),
        F.count_if(any_null(measures)).alias("null_rows"),
        F.count_if(F.least(*measures) < 0).alias("negative_rows"),
    )
    loaded_years = number_array(collect_distinct_periods(fact, "co_ano"), "bigint")
    previous_year = F.array_max(
        F.filter(loaded_years, lambda year: year < F.col("co_ano"))
    )
    return (
        per_key.groupBy("co_ano")
        .agg(
            F.sum("rows").alias("fact_rows"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
            F.sum(F.col("rows") - 1).alias("surplus_rows"),
            F.sum("null_rows").alias("null_rows"),
            F.sum("negative_rows").alias("negative_rows"),
            F.sum(any_null(FACT.key_names).cast("int") * F.col("rows")).alias(
                "null_key_rows"
            ),
        )
        .withColumn(
            "years_missing_before", F.zeroifnull(F.col("co_ano") - previous_year - 1)
        )
    )


def fact_health_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate or null keys, null or negative measures, and year gaps in the fact table."""
    return check_fact_health(Tables(spark, data_dir).fact)
