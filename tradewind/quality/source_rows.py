"""Load audits, reload previews and outlier detection for source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.columns import first_match
from tradewind.functions.money import ratio, total
from tradewind.operators.facts import fact_keys, has_non_null_keys, matches_file_year
from tradewind.operators.joins import LookupTable
from tradewind.operators.order_statistics import exact_median
from tradewind.operators.partitioning import key_bucket, summarise_by_key
from tradewind.operators.series import collect_distinct_periods
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize
from tradewind.trade import EXPORT, FACT, IMPORT


def load_audit(flows: DataFrame) -> DataFrame:
    """Reconcile each yearly file's row counts and values by status: kept, null key or wrong year.

    Row counts and values are pre-aggregated map-side. Only the duplicate and distinct key counts
    need co-located rows, so a second pass shuffles the valid rows once for both. Neither a hot key
    nor a heavily duplicated row overloads a single task.
    """
    keys = ["file_year", *(key.source for key in FACT.lane)]
    year_status = F.when(matches_file_year(FACT), "kept").otherwise("other_year")
    status = F.when(has_non_null_keys(FACT), year_status).otherwise("null_key")
    bucket = key_bucket(flows.sparkSession, keys)
    bucket_stats = materialize(
        flows.groupBy(
            "flow", "file_year", status.alias("fate"), bucket.alias("bucket")
        ).agg(
            F.count("*").alias("rows"),
            F.sum("vl_fob").alias("value"),
            F.count_if(F.isnull("vl_fob")).alias("null_values"),
        )
    )

    def count_distinct_per_key(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy("flow", *keys)
            .agg(F.count("*").alias("distinct_rows"))
        )

    def sum_for_status(target_status: str, count_col: str = "rows") -> Column:
        return F.sum(
            F.when(F.col("fate") == target_status, F.col(count_col)).otherwise(0)
        )

    # A valid row's year always matches its file's year, so deduplication does not need it.
    valid = flows.filter(has_non_null_keys(FACT) & matches_file_year(FACT)).drop(
        FACT.year.source
    )
    is_valid = F.col("fate") == "kept"
    per_key = summarise_by_key(
        valid, keys, bucket_stats.filter(is_valid), count_distinct_per_key
    )
    distinct_counts = per_key.groupBy("flow", "file_year").agg(
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("*").alias("distinct_keys"),
    )
    counts = bucket_stats.unionByName(distinct_counts, allowMissingColumns=True)
    return counts.groupBy("flow", "file_year").agg(
        F.sum("rows").alias("rows_read"),
        sum_for_status("null_key").alias("null_key_rows"),
        sum_for_status("other_year").alias("other_year_rows"),
        sum_for_status("kept").alias("kept_rows"),
        total(F.when(is_valid, F.col("value"))).alias("kept_value"),
        total(F.when(~is_valid, F.col("value"))).alias("lost_value"),
        sum_for_status("kept", "null_values").alias("null_value_rows"),
        (sum_for_status("kept") - F.zeroifnull(F.sum("distinct_rows"))).alias(
            "repeat_rows"
        ),
        F.zeroifnull(F.sum("distinct_keys")).alias("fact_keys"),
    )


def preview_reload(fact: DataFrame, flows: DataFrame) -> DataFrame:
    """Summarise the fact keys a reload would insert, delete, update or keep, per `flows` year."""
    existing = fact.filter(
        F.col("co_ano").isin(collect_distinct_periods(flows, "file_year"))
    ).select(
        *FACT.key_names,
        F.lit(False).alias("is_new"),
        F.col("vl_fob_expo").alias("old_exports"),
        F.col("vl_fob_impo").alias("old_imports"),
    )
    incoming = flows.filter(has_non_null_keys(FACT) & matches_file_year(FACT)).select(
        *fact_keys(FACT),
        F.lit(True).alias("is_new"),
        F.when(F.col("flow") == EXPORT, F.col("vl_fob")).alias("new_exports"),
        F.when(F.col("flow") == IMPORT, F.col("vl_fob")).alias("new_imports"),
    )
    amount_cols = ("old_exports", "new_exports", "old_imports", "new_imports")
    sums = [total(name).alias(name) for name in amount_cols]
    per_key = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*FACT.key_names)
        .agg(
            F.bool_and("is_new").alias("only_new"),
            F.bool_or("is_new").alias("any_new"),
            *sums,
        )
    )
    is_changed = (F.col("old_exports") != F.col("new_exports")) | (
        F.col("old_imports") != F.col("new_imports")
    )
    outcome = first_match(
        {
            "inserted": F.col("only_new"),
            "deleted": ~F.col("any_new"),
            "changed": is_changed,
            "unchanged": ~is_changed,
        }
    )
    return per_key.groupBy("co_ano", outcome.alias("outcome")).agg(
        F.count("*").alias("fact_keys"), *sums
    )


def find_unit_value_outliers(
    flows: DataFrame, factor: float = 10, min_rows: int = 5
) -> DataFrame:
    """Return rows priced per kilogram more than `factor` times above or below the product median.

    Such outliers usually come from a mistyped weight or value. The median is computed per flow,
    year and product, for groups with at least `min_rows` priced rows.
    """
    group_cols = ["flow", "co_ano", "co_ncm"]
    output_cols = [
        "flow",
        "co_ano",
        "co_mes",
        "co_ncm",
        "sg_uf_ncm",
        "co_pais",
        "vl_fob",
        "kg_liquido",
    ]
    priced = (
        flows.dropna(subset=group_cols)
        .filter((F.col("vl_fob") > 0) & (F.col("kg_liquido") > 0))
        .select(output_cols)
        .withColumn("unit_value", ratio("vl_fob", "kg_liquido"))
    )
    medians = exact_median(priced, group_cols, "unit_value").filter(
        F.col("rows") >= min_rows
    )
    price = F.col("unit_value")
    median = F.col("median")
    return (
        LookupTable(medians)
        .join_to(priced, group_cols, spread_by=F.struct(output_cols))
        .filter((price > factor * median) | (median > factor * price))
        .select(*priced.columns, median.alias("median_value"))
    )


def load_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source row counts and values of each yearly file."""
    return load_audit(Tables(spark, data_dir).flows)


def reload_preview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored fact table with a new source extract before reloading it."""
    tables = Tables(spark, data_dir)
    return preview_reload(tables.fact, tables.flows)


def unit_value_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows whose price per kilogram is far from the product median."""
    return find_unit_value_outliers(Tables(spark, data_dir).flows)
