"""Read files from a landing directory as whole files or text lines for the parsers."""

import io
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.storage.scratch import materialize


def read_whole_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read each file's `file_path` and `content`. Intended for small lookup files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return files_df.select(F.col("path").alias("file_path"), "content")


def scan_lines(
    spark: SparkSession, paths: str | Sequence[str], file_glob: str = "*"
) -> DataFrame:
    """Scan the same lines as `read_lines` directly from the files, with a null `line_no`.

    Each header is emitted again as line 1, by reading only the start of its file. Loads need no
    other line numbers, so they make a single pass without materializing or shuffling the text.
    """

    def read_header(uri: str) -> str:
        filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8", "replace"
        ) as stream:
            return stream.readline().removesuffix("\n")

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            header_lines = pa.array(
                map(read_header, batch["file_path"].to_pylist()), pa.string()
            )
            yield batch.append_column("line_text", header_lines)

    def load_files(file_format: str) -> DataFrame:
        return spark.read.load(
            paths, file_format, pathGlobFilter=file_glob, recursiveFileLookup=True
        )

    files_df = load_files("binaryFile").select("_metadata.file_path")
    headers_df = files_df.mapInArrow(add_headers, "file_path string, line_text string")
    headers_df = headers_df.select(
        "file_path", F.lit(1).cast("bigint").alias("line_no"), "line_text"
    )
    return headers_df.union(
        load_files("text").select("_metadata.file_path", F.lit(None), "value")
    )


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], file_glob: str = "*"
) -> DataFrame:
    """Read UTF-8 files matching `file_glob` into `file_path`, `line_no` and `line_text`.

    Large files are read as parallel input splits. Each split assigns sequential row IDs, which are
    converted to line numbers using the line counts of the preceding splits. The lines are
    materialized so the numbering is stable across reads. Only jobs that report the location of
    invalid lines need this; loads use `scan_lines`.
    """
    text_df = spark.read.text(paths, pathGlobFilter=file_glob, recursiveFileLookup=True)
    lines_df = materialize(
        text_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            ),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    split_stats_df = lines_df.groupBy("file_path", "file_block_start", "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = materialize(
        split_stats_df.select(
            "file_path", "split", (last_line_no - F.col("last_serial")).alias("shift")
        )
    )
    return (
        lines_df.drop("file_path")
        .join(offsets_df, "split")
        .select(
            "file_path",
            (F.col("serial") + F.col("shift")).alias("line_no"),
            "line_text",
        )
    )
