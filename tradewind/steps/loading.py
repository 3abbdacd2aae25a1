"""Step-by-step queries that transform the yearly files into fact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.money import zero_if_null, total
from tradewind.operators.facts import fact_keys, has_non_null_keys
from tradewind.sources import flow_files
from tradewind.sources.tables import Tables
from tradewind.specs import MONEY
from tradewind.trade import FACT, TRADE


def year_source_query(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """List the source files for one year's load, with their data line counts."""
    lines_df = flow_files.filter_lines_by_years(Tables(spark, data_dir).lines, [year])
    return flow_files.count_data_lines(lines_df)


def csv_scan_pruned_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five required columns from each valid line, with its file path and line number."""
    lines_df = Tables(spark, data_dir).lines
    parsed_df = flow_files.parse_lines(
        lines_df, flow_files.materialize_file_layouts(lines_df)
    )
    return parsed_df.filter(F.isnull("fault")).select(
        "file_path", "line_no", *TRADE.files.columns
    )


def drop_null_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop source rows with a null in any of the four keys, as the fact load does."""
    return (
        Tables(spark, data_dir)
        .flows.filter(has_non_null_keys(FACT))
        .select("flow", *TRADE.files.columns)
    )


def fact_rename_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the key columns of the filtered source rows to match the fact schema."""
    return drop_null_keys_query(spark, data_dir).select(
        "flow", *fact_keys(FACT), "vl_fob"
    )


def decimal_cast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast `vl_fob` in the renamed rows to the fact table's decimal type."""
    return fact_rename_query(spark, data_dir).withColumn(
        "vl_fob", F.col("vl_fob").cast(MONEY)
    )


def aggregate_flow_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum values by flow and key, returning 0 when all values in a group are null."""
    renamed_df = fact_rename_query(spark, data_dir)
    return renamed_df.groupBy("flow", *FACT.key_names).agg(
        total("vl_fob").alias("vl_fob")
    )


def merge_flows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the sums into one column per flow; null where a key has no rows for that flow."""
    agg_exprs = [
        F.sum(F.when(F.col("flow") == flow, zero_if_null("vl_fob"))).alias(measure)
        for flow, measure in FACT.measures.items()
    ]
    return fact_rename_query(spark, data_dir).groupBy(*FACT.key_names).agg(*agg_exprs)


def zero_fill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing flow totals with 0 and flag keys that occur in only one flow as `one_way`."""
    is_one_way = F.isnull("vl_fob_expo") | F.isnull("vl_fob_impo")
    fill_exprs = {measure: zero_if_null(measure) for measure in FACT.measures.values()}
    return (
        merge_flows_query(spark, data_dir)
        .withColumn("one_way", is_one_way)
        .withColumns(fill_exprs)
    )
