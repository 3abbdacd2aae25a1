"""Serialize WARC (ISO 28500) records and read WARC archives into DataFrames."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.archives.files import (
    list_archives,
    map_files,
    open_archive,
    read_line,
    read_up_to,
)
from tradewind.operators.joins import salted_join

_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, url string, date string, refers_to string, "
    "http_head string, payload_bytes long, payload_digest string, intact boolean"
)


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used after `sha1:` in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (including the blank line) and payload.

    A block that is not an HTTP response is treated entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = re.search(rb"\n\r?\n", block)
    head_end = separator.end() if separator else len(block)
    return block[:head_end], block[head_end:]


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, adding block length and digest headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": str(len(block)),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"
    return zlib.compress(record, level=4, wbits=zlib.MAX_WBITS + 16)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block, skipping other bytes."""
    while line := read_line(stream):
        if not line.startswith(b"WARC/"):
            continue
        headers, name = {}, None
        while line := read_line(stream).decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip()
        content_length = headers.get("content-length", "")
        yield headers, read_up_to(
            stream, int(content_length) if content_length.isdecimal() else 0
        )


def read_warc(
    spark: SparkSession, directory: str, include_payloads: bool = True
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a directory, one row per record.

    `payload_bytes` and `payload_digest` are computed from the bytes read, except that revisit
    records use their declared digest. A record is `intact` if it matches its declared length and
    SHA-1 digests. The `payload` column is omitted when `include_payloads` is false. An empty
    directory produces an empty DataFrame.
    """

    def read_records(file_row: dict) -> Iterator[dict]:
        with open_archive(file_row["file"]) as stream:
            for headers, block in parse_records(stream):
                yield file_row | _record_to_row(headers, block)

    schema = _RECORD_SCHEMA + (", payload binary" if include_payloads else "")
    return map_files(list_archives(spark, directory, "warc"), read_records, schema)


def with_originals(df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record that each revisit refers to.

    The struct is null for all other records.
    """
    is_revisit = F.col("refers_to").isNotNull()
    originals_df = df.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    revisits_df = salted_join(
        df.filter(is_revisit), originals_df, "refers_to", "record_id", "left"
    )
    return df.filter(~is_revisit).unionByName(revisits_df, allowMissingColumns=True)


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, payload = split_http(block) if is_http else (b"", block)
    payload_digest = sha1_base32(payload)
    if headers.get("warc-type") == "revisit":
        payload_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    digests = {
        "warc-payload-digest": payload_digest,
        "warc-block-digest": sha1_base32(block),
    }
    digests_match = all(
        headers[name] == f"sha1:{digest}"
        for name, digest in digests.items()
        if headers.get(name, "").startswith("sha1:")
    )
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "http_head": http_head.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": payload_digest,
        "intact": digests_match and headers.get("content-length") == str(len(block)),
        "payload": payload,
    }
