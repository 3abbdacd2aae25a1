"""Test ARC-to-WARC conversion by converting synthetic archives and reading them back."""

import gzip
import io

import pytest

from tradewind.errors import InputValidationError
from tradewind.llm.archives.arc import ArcReader
from tradewind.llm.archives.conversion import convert_archives
from tradewind.llm.archives.warc import (
    serialize_record,
    parse_records,
    read_warc,
    with_originals,
)

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics both ARC and WARC record headers.
FAKE_HEADER_PAYLOAD = b"\nhttp://decoy.example/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"


def arc_record(version, url, content, date="19961104142103", kind="text/html"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def version_block(version):
    content = f"{version} 0 Example\nURL IP-address Archive-date\n".encode()
    return arc_record(version, "filedesc://old.arc", content, kind="text/plain")


def convert(spark, base_dir, files, output_subdir="warc", **options):
    (base_dir / "arc").mkdir(exist_ok=True)
    for name, content in files.items():
        (base_dir / "arc" / name).parent.mkdir(exist_ok=True)
        (base_dir / "arc" / name).write_bytes(content)
    summary = convert_archives(
        spark, str(base_dir / "arc"), str(base_dir / output_subdir), **options
    )
    return summary.collect(), read_warc(spark, str(base_dir / output_subdir))


@pytest.mark.parametrize("version", [1, 2])
def test_headers_are_read_by_version_and_content_by_length(version):
    with_spaces = arc_record(
        version,
        "http://a.example/x y",
        FAKE_HEADER_PAYLOAD,
        "199611041421",
        "text/html; q=1",
    )
    other_archive = version_block(3 - version) + arc_record(
        3 - version, "ftp://b.example/", b""
    )
    records = list(
        ArcReader(io.BytesIO(version_block(version) + with_spaces + other_archive))
    )
    assert [record.version for record in records] == [
        version,
        version,
        3 - version,
        3 - version,
    ]
    page = records[1]
    assert (page.url, page.content_type) == ("http://a.example/x y", "text/html; q=1")
    assert (page.date, page.content) == ("1996-11-04T14:21:00Z", FAKE_HEADER_PAYLOAD)
    assert (records[3].content_type, records[3].content) == ("text/html", b"")


def test_warc_record_has_the_standard_layout():
    record = gzip.decompress(
        serialize_record({"WARC-Type": "resource", "Absent": None}, b"abc")
    )
    assert record == (
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
        b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    assert [block for _, block in parse_records(io.BytesIO(record * 2))] == [
        b"abc",
        b"abc",
    ]


def test_conversion_preserves_and_deduplicates_payloads(spark, tmp_path):
    large_payload = bytes(range(256)) * 40_000
    v1_records = [
        version_block(1),
        arc_record(
            1,
            "http://a.example/late copy",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
            "20050101000000",
        ),
        arc_record(1, "http://a.example/long", HTTP_HEADER + large_payload),
        arc_record(1, "ftp://a.example/file", FAKE_HEADER_PAYLOAD),
        arc_record(1, "http://a.example/empty", HTTP_HEADER),
    ]
    v2_records = [
        version_block(2),
        arc_record(2, "http://b.example/original", HTTP_HEADER + FAKE_HEADER_PAYLOAD),
        arc_record(2, "http://b.example/empty", HTTP_HEADER),
    ]
    files = {
        "a 1%.arc": b"".join(v1_records),
        "deep/b.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    summary, records_df = convert(spark, tmp_path, files)
    assert sorted((file.records, file.revisits) for file in summary) == [(3, 1), (5, 1)]
    rows = with_originals(records_df, "url", "payload").collect()
    assert all(row.intact for row in rows) and len({row.record_id for row in rows}) == 8
    actual = {
        row.url: (
            row.record_type,
            row.original and row.original.url,
            (row.original or row).payload,
        )
        for row in rows
        if row.record_type != "warcinfo"
    }
    assert actual == {
        "http://a.example/late%20copy": (
            "revisit",
            "http://b.example/original",
            FAKE_HEADER_PAYLOAD,
        ),
        "http://a.example/long": ("response", None, large_payload),
        "ftp://a.example/file": ("resource", None, FAKE_HEADER_PAYLOAD),
        "http://a.example/empty": ("response", None, b""),
        "http://b.example/original": ("response", None, FAKE_HEADER_PAYLOAD),
        "http://b.example/empty": ("revisit", "http://a.example/empty", b""),
    }

    summary, rerun_df = convert(spark, tmp_path, {}, "again", min_revisit_bytes=1)
    assert sum(file.revisits for file in summary) == 1
    assert {row[0] for row in rerun_df.select("record_id").collect()} == {
        r.record_id for r in rows
    }
    with pytest.raises(InputValidationError):
        convert(spark, tmp_path, {})


def test_corruption_is_counted_without_losing_valid_records(spark, tmp_path):
    # Intentionally malformed: an invalid line, a file truncated mid-record, and an empty file.
    valid, to_truncate = (
        arc_record(1, f"http://{host}.example/", HTTP_HEADER + host.encode() * 99)
        for host in "ab"
    )
    files = {
        "noisy.arc": version_block(1) + b"garbage\n" + valid + to_truncate[:-20],
        "cut.arc.gz": gzip.compress(version_block(1))
        + gzip.compress(to_truncate, 0)[:-40],
        "empty.arc": b"",
    }
    summary, records_df = convert(spark, tmp_path, files)
    counts = sorted(
        (file.records, file.truncated, file.skipped_bytes) for file in summary
    )
    assert counts == [(2, 1, 0), (3, 1, 8)]
    assert records_df.filter("intact").count() == 5


def test_reader_detects_digest_mismatch(spark, tmp_path):
    record = gzip.decompress(serialize_record({"WARC-Type": "resource"}, b"abc"))
    (tmp_path / "bad.warc").write_bytes(record + record.replace(b"abc", b"abd"))
    assert [row.intact for row in read_warc(spark, str(tmp_path)).collect()] == [
        True,
        False,
    ]


def test_handles_empty_directory(spark, tmp_path):
    summary, records_df = convert(spark, tmp_path, {})
    assert summary == [] and records_df.count() == 0
