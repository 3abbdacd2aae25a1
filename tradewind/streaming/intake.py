"""Ingest yearly text files on arrival: load valid lines into a typed table, quarantine the rest."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.money import zero_if_null
from tradewind.quality.flow_files import QUARANTINE
from tradewind.sources.flow_files import infer_file_layouts, parse_lines
from tradewind.sources.landed import read_lines
from tradewind.sources.tables import Tables
from tradewind.specs import TableSpec
from tradewind.storage.scratch import cached
from tradewind.storage.warehouse import Warehouse
from tradewind.streaming.runner import StreamJob, replay
from tradewind.trade import FLOW_LINES, TRADE

_FILE_COLUMNS = {
    "batch": "bigint",
    "file_path": "string",
    "flow": "string",
    "file_year": "bigint",
}

INGESTED_FILES = TableSpec(
    "intake_files",
    {**_FILE_COLUMNS, "width": "int", "positions": "array<int>", "complete": "boolean"},
    partition_by=("batch",),
)
ACCEPTED_LINES = TableSpec(
    "accepted_lines",
    {**_FILE_COLUMNS, "line_no": "bigint", **TRADE.files.columns},
    partition_by=("batch",),
)
REJECTED_LINES = TableSpec(
    "rejected_lines", _FILE_COLUMNS | QUARANTINE.columns, partition_by=("batch",)
)


def intake_job(warehouse: Warehouse, lines: DataFrame) -> StreamJob:
    """Create a job that ingests numbered lines. Each file must arrive within one micro-batch."""
    return StreamJob(warehouse, "intake", lines, _create_batch_handler(warehouse))


def create_text_ingestion_job(
    warehouse: Warehouse, landing_dir: str, max_files: int = 500
) -> StreamJob:
    """Create a job that ingests new text files under `landing_dir`, up to `max_files` per batch.

    The stream only lists new files. Each micro-batch then reads them in parallel splits.
    """
    ingest_batch = _create_batch_handler(warehouse)
    file_stream = (
        warehouse.spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files)
        .load(landing_dir)
    )

    def ingest_files(files_df: DataFrame, batch_id: int) -> None:
        # Spark readers treat paths as glob patterns, so special characters must be escaped.
        if paths := [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path) for file in files_df.collect()
        ]:
            ingest_batch(read_lines(files_df.sparkSession, paths), batch_id)

    return StreamJob(warehouse, "intake", file_stream.select("path"), ingest_files)


def _create_batch_handler(warehouse: Warehouse) -> Callable[[DataFrame, int], None]:
    """Return an idempotent handler that overwrites the batch's own partition in each table."""
    files_table, accepted_table, rejected_table = map(
        warehouse.table, (INGESTED_FILES, ACCEPTED_LINES, REJECTED_LINES)
    )

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        files_table.overwrite(
            infer_file_layouts(lines).withColumn("batch", F.lit(batch_id))
        )
        layouts_df = files_table.read().filter(F.col("batch") == batch_id)
        with cached(
            parse_lines(lines, layouts_df).withColumn("batch", F.lit(batch_id))
        ) as parsed_df:
            is_invalid = F.col("fault").isNotNull()
            accepted_table.overwrite(parsed_df.filter(~is_invalid))
            rejected_table.overwrite(
                parsed_df.filter(is_invalid).withColumnRenamed("fault", "reason")
            )

    return ingest_batch


def summarize_ingestion(warehouse: Warehouse) -> DataFrame:
    """Return file, accepted line and rejected line counts and accepted value by flow and year."""
    group_keys = ["flow", "file_year"]

    def count_rows(spec: TableSpec, alias: str, *extra_aggs: Column) -> DataFrame:
        return (
            warehouse.table(spec)
            .read()
            .groupBy(group_keys)
            .agg(F.count("*").alias(alias), *extra_aggs)
        )

    accepted_value = F.sum("vl_fob").alias("accepted_value")
    return (
        count_rows(INGESTED_FILES, "files")
        .join(
            count_rows(ACCEPTED_LINES, "accepted_lines", accepted_value),
            group_keys,
            "left",
        )
        .join(count_rows(REJECTED_LINES, "rejected_lines"), group_keys, "left")
        .select(
            *group_keys,
            "files",
            F.zeroifnull("accepted_lines").alias("accepted_lines"),
            F.zeroifnull("rejected_lines").alias("rejected_lines"),
            zero_if_null("accepted_value").alias("accepted_value"),
        )
    )


def stream_file_intake_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all yearly text files as a stream and summarize the accepted and rejected lines."""
    warehouse = Warehouse.scratch(spark)
    file_hash = F.hash("file_path")
    replay(
        Tables(spark, data_dir), [FLOW_LINES], file_hash, partial(intake_job, warehouse)
    )
    return summarize_ingestion(warehouse)
