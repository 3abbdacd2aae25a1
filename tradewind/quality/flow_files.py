"""Detect invalid lines and schema drift in the yearly text files."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.delimited import unquote, strip_byte_order_mark
from tradewind.operators.ranking import top_per_group
from tradewind.sources import flow_files
from tradewind.sources.tables import Tables
from tradewind.specs import Dataset, TableSpec
from tradewind.storage.scratch import materialize
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import TRADE

QUARANTINE = TableSpec(
    "quarantined_lines",
    {
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "line_text": "string",
    },
)


def find_invalid_lines(lines: DataFrame, dataset: Dataset = TRADE) -> DataFrame:
    """Return lines that cannot be loaded into the fact table, with their location and `reason`."""
    parsed = flow_files.parse_lines(
        lines, flow_files.materialize_file_layouts(lines, dataset), dataset
    )
    invalid = parsed.filter(F.col("fault").isNotNull()).withColumnRenamed(
        "fault", "reason"
    )
    return invalid.select(*QUARANTINE.columns)


def quarantine_flow_lines(warehouse: Warehouse, lines: DataFrame) -> int:
    """Overwrite the quarantine table with the invalid lines and return their count."""
    return warehouse.table(QUARANTINE).overwrite(
        find_invalid_lines(lines, warehouse.dataset)
    )


def detect_header_drift(lines: DataFrame, dataset: Dataset = TRADE) -> DataFrame:
    """Compare each yearly file's header with the most common header for its flow.

    Loads tolerate added and reordered columns, but either may be the first sign that the source
    has changed what a column means.
    """
    separator = re.escape(dataset.files.dialect.separator)
    column_names = F.transform(
        F.split(strip_byte_order_mark(F.col("header")), separator), unquote
    )
    files = materialize(
        flow_files.with_header(
            flow_files.count_data_lines(lines, dataset), lines
        ).select(
            "file_path",
            "flow",
            "data_lines",
            F.coalesce(column_names, F.array()).alias("names"),
        )
    )
    layouts = files.groupBy("flow", F.col("names").alias("usual")).agg(
        F.count("*").alias("files"), F.min("file_path").alias("first_path")
    )
    baseline = top_per_group(layouts, ["flow"], "files", "first_path").select(
        "flow", "usual"
    )
    required = F.lit([name.upper() for name in dataset.files.columns])
    same_order = F.array_intersect("names", "usual") == F.array_intersect(
        "usual", "names"
    )
    return files.join(baseline, "flow").select(
        "file_path",
        "flow",
        _to_sorted_csv(F.array_except(required, "names")).alias("missing_required"),
        _to_sorted_csv(F.array_except("names", "usual")).alias("added_columns"),
        (~same_order).alias("reordered"),
        "data_lines",
    )


def _to_sorted_csv(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")


def quarantine_flow_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid lines to a quarantine table and return its contents."""
    warehouse = Warehouse.scratch(spark)
    quarantine_flow_lines(warehouse, Tables(spark, data_dir).lines)
    return warehouse.table(QUARANTINE).read()


def flow_header_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the yearly file headers for schema drift."""
    return detect_header_drift(Tables(spark, data_dir).lines)
