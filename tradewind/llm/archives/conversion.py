"""Convert legacy ARC files to WARC with payload deduplication.

Each file is streamed twice: once to index its records and once to rewrite them. In between, Spark
finds duplicate payloads in the index. Only digests and headers are shuffled, never payloads.
"""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.errors import InputValidationError
from tradewind.llm.archives.arc import VERSION_BLOCK_PREFIX, ArcReader, ArcRecord
from tradewind.llm.archives.files import (
    create_archive,
    list_archives,
    map_files,
    open_archive,
)
from tradewind.llm.archives.warc import serialize_record, sha1_base32, split_http
from tradewind.operators.joins import salted_join
from tradewind.storage.folders import Folder
from tradewind.storage.scratch import materialize, materialize_job

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INDEX_SCHEMA = (
    "file string, position long, record_id string, url string, date string, http_head string, "
    "payload_bytes long, payload_digest string"
)
_SUMMARY_SCHEMA = "source string, target string, records long, revisits long, truncated long, skipped_bytes long"


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    order_by: Column | str = "date",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert each ARC file under `source` to a `.warc.gz` under `target`, which must be empty.

    HTTP and DNS captures become `response` records, other captures `resource`, and version blocks
    `warcinfo`. Record IDs are deterministic name-based UUIDs. Responses with identical payloads of
    at least `min_revisit_bytes` are deduplicated: the first by `order_by` keeps the payload and the
    rest become `revisit` records. `order_by` may reference `url`, `date` and `http_head`; nulls
    sort first, and file name and position break ties.

    Returns one row per file: `source`, `target`, and counts of `records`, `revisits`, records
    `truncated` by EOF, and `skipped_bytes` outside any record. Payloads of any length, including 0,
    are converted in full. Zero-byte files and empty directories produce no output.
    """
    if Folder(spark, target).names():
        raise InputValidationError(f"{target} is not empty")
    source_root = Folder(spark, source).uri
    target_root = Folder(spark, target).create().uri
    files = list_archives(spark, source, "arc")

    def get_rel_path(file_uri: str) -> str:
        return unquote(file_uri).removeprefix(f"{source_root}/")

    def index_archive(row: dict) -> Iterator[dict]:
        return _index_responses(row["file"], get_rel_path(row["file"]))

    def convert_archive(row: dict) -> Iterator[dict]:
        rel_path = get_rel_path(row["file"])
        target_uri = quote(
            f"{target_root}/{rel_path.removesuffix('.arc.gz')}.warc.gz", safe=":/@"
        )
        originals = {
            entry["position"]: entry["original"] for entry in row["revisits"] or ()
        }
        yield _convert_file(row["file"], rel_path, target_uri, originals)

    def run_conversion() -> DataFrame:
        responses = map_files(files, index_archive, _INDEX_SCHEMA)
        responses = responses.filter(F.col("payload_bytes") >= min_revisit_bytes)
        revisits = _find_revisits(
            materialize(responses.withColumn("rank", _as_column(order_by)))
        )
        tasks = files.join(revisits, "file", "left").repartition(
            max(len(files.inputFiles()), 1)
        )
        return map_files(tasks, convert_archive, _SUMMARY_SCHEMA)

    return materialize_job(spark, run_conversion)


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _find_revisits(responses: DataFrame) -> DataFrame:
    """Return the positions of each file's duplicate responses, with their original records.

    The size of each `revisits` array is bounded by the file's record count.
    """
    first_response = F.min(
        F.struct("rank", "file", "position", "record_id", "url", "date")
    )
    payloads = responses.groupBy("payload_digest").agg(
        first_response.dropFields("rank", "file", "position").alias("original"),
        F.count("*").alias("n"),
    )
    locations = responses.select("payload_digest", "file", "position", "record_id")
    duplicates = salted_join(
        locations, payloads.filter(F.col("n") > 1), "payload_digest", "record_id"
    )
    return (
        duplicates.filter(F.col("record_id") != F.col("original.record_id"))
        .groupBy("file")
        .agg(F.collect_list(F.struct("position", "original")).alias("revisits"))
    )


def _index_responses(file_uri: str, rel_path: str) -> Iterator[dict]:
    with open_archive(file_uri) as stream:
        for position, record in enumerate(ArcReader(stream)):
            if _record_type(record) == "response":
                http_head, payload = split_http(record.content)
                digest = sha1_base32(payload)
                yield {
                    "file": file_uri,
                    "position": position,
                    "record_id": _record_id(rel_path, position, record, digest),
                    "url": _escape_url(record.url),
                    "date": record.date,
                    "http_head": http_head.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": digest,
                }


def _convert_file(
    file_uri: str, rel_path: str, target: str, originals: dict[int, dict]
) -> dict:
    counts = Counter(records=0, revisits=len(originals), truncated=0)
    with open_archive(file_uri) as stream, create_archive(target) as out:
        reader = ArcReader(stream)
        for position, record in enumerate(reader):
            out.write(
                serialize_record(
                    *_convert_record(
                        rel_path, position, record, originals.get(position)
                    )
                )
            )
            counts["records"] += 1
            counts["truncated"] += record.truncated
    return {
        "source": file_uri,
        "target": target,
        **counts,
        "skipped_bytes": reader.skipped_bytes,
    }


def _convert_record(
    rel_path: str, position: int, record: ArcRecord, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Convert an ARC record to WARC header fields and a content block."""
    http_head, payload = split_http(record.content)
    warc_type = _record_type(record)
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": _record_id(rel_path, position, record, digest),
        "WARC-Date": record.date,
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": (
            "application/http;msgtype=response" if http_head else record.content_type
        ),
    }
    if warc_type == "warcinfo":
        return fields, record.content
    fields |= {
        "WARC-Target-URI": _escape_url(record.url),
        "WARC-IP-Address": (
            None if record.address in ("-", "0.0.0.0") else record.address
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original is None:
        return fields, record.content
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields, http_head


def _record_type(record: ArcRecord) -> str:
    if record.content.startswith(b"HTTP/") or re.match(r"(?i)https?:|dns:", record.url):
        return "response"
    return "warcinfo" if record.url.startswith(VERSION_BLOCK_PREFIX) else "resource"


def _record_id(rel_path: str, position: int, record: ArcRecord, digest: str) -> str:
    record_key = f"{rel_path} {position} {record.url} {record.date} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_key)}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
