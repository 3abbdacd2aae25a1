"""Streaming I/O for archive files within tasks, so no file is loaded whole or shuffled."""

import gzip
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 4 << 20


def list_archives(spark: SparkSession, directory: str, extension: str) -> DataFrame:
    """Recursively list `*.<extension>` and `*.<extension>.gz` files as URIs in a `file` column."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.option(
        "pathGlobFilter", f"*.{{{extension},{extension}.gz}}"
    ).load(directory)
    return files_df.select(F.col("_metadata.file_path").alias("file"))


def map_files(
    files_df: DataFrame, process_file: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map `process_file` over the rows of `files_df`, emitting size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in process_file(file)
        ):
            rows.append(row)
            batch_bytes += sum(
                len(value) for value in row.values() if isinstance(value, (str, bytes))
            )
            if batch_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.mapInArrow(process_partition, schema)


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing it if it starts with the gzip magic bytes."""
    filesystem, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None)
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


@contextmanager
def create_archive(uri: str) -> Iterator[BinaryIO]:
    """Write a file atomically via a temp file, so failed or duplicate task attempts are safe."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes, tolerating a truncated file or an overstated length header."""
    chunks = []
    try:
        while length > 0 and (chunk := stream.read1(min(length, _BATCH_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
    except EOFError:
        pass
    return b"".join(chunks)


def read_line(stream: BinaryIO) -> bytes:
    """Read the next line, returning empty bytes at EOF even if the file is truncated."""
    try:
        return stream.readline()
    except EOFError:
        return b""


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
