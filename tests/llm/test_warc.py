"""Tests for WARC write/read round trips and corrupt record handling."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from courtledger.llm import definitions, queries, warc, warc_records
from tests.llm.support import EDGE_CASE_TEXTS, run_sql, table
from tests.support.tables import assert_same_rows, collect_sorted_tuples

SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(payload: bytes, **headers) -> bytes:
    default_headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": warc_records.digest(payload),
    }
    return warc_records.compress_record(default_headers | headers, payload, 6)


def read(*members: bytes, max_record_bytes: int = 1 << 20) -> list[warc_records.Record]:
    return list(warc_records.read(io.BytesIO(b"".join(members)), max_record_bytes))


def test_corpus_round_trip_matches_reference_sql(spark, small):
    expected = run_sql(small.folder, definitions.WARC_ROUND_TRIP)
    assert_same_rows(queries.warc_round_trip(spark, small.folder), expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Include a synthetic page that mimics a WARC record and a URL that attempts header injection.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        *EDGE_CASE_TEXTS[2:8],
    ]
    rows = [
        (n, "http://a.test/\r\nPage-ID: 7", html, "own") for n, html in enumerate(htmls)
    ]
    pages = table(spark, f"{SCHEMA}, payload string", rows).repartition(3)
    output_dir = str(tmp_path / "a folder")
    warc.write(pages, output_dir)
    restored_df = warc.restore_pages(warc.read(spark, output_dir))
    escaped_url = "http://a.test/%0D%0APage-ID:%207"
    assert collect_sorted_tuples(restored_df) == [
        (n, escaped_url, html or "") for n, html in enumerate(htmls)
    ]


def test_duplicates_become_revisits_of_max_id_unless_payload_is_small(spark, tmp_path):
    ids_and_htmls = [
        (1, "long"),
        (3, "long"),
        (3, "long"),
        (None, "long"),
        (4, "x"),
        (5, "x"),
    ]
    pages = table(spark, SCHEMA, [(n, None, html) for n, html in ids_and_htmls])
    warc.write(pages, str(tmp_path), min_revisit_bytes=2)
    records = warc.read(spark, str(tmp_path))
    assert collect_sorted_tuples(
        records, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        *[(None, "revisit", 3, 4), (1, "revisit", 3, 4)],
        *[(3, "response", None, 4)] * 2,
        *[(4, "response", None, 1), (5, "response", None, 1)],
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(tmp_path).iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == 6 and decompressed.count(b"long") == 2
    with pytest.raises(FileExistsError):
        warc.write(pages, str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write(table(spark, SCHEMA, []), str(tmp_path / "new"))
    assert warc.read(spark, str(tmp_path / "new")).isEmpty()


def test_small_and_large_records_round_trip_through_hadoop_filesystem(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.archives.link./in", tmp_path.as_uri())
    rows = [
        (n, "about:blank", html)
        for n, html in enumerate(["é", "x" * (17 << 20), "", "é"])
    ]
    warc.write(table(spark, SCHEMA, rows), "viewfs://archives/in/new")
    assert (
        collect_sorted_tuples(
            warc.restore_pages(warc.read(spark, "viewfs://archives/in/new"))
        )
        == rows
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("new/*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)


def test_record_offsets_align_with_gzip_members():
    payloads = [
        random.Random(size).randbytes(size) for size in (0, 1, 16_000, 70_000, 5)
    ]
    members = [make_gzip_member(payload) for payload in payloads]
    records = read(*members)
    assert [record.payload for record in records] == payloads
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(5)
    ]


def make_corrupt_record(old: bytes, new: bytes) -> bytes:
    """Return a valid gzip member containing a deliberately corrupted WARC record."""
    return gzip.compress(
        gzip.decompress(make_gzip_member(b"hello")).replace(old, new), mtime=0
    )


@pytest.mark.parametrize(
    "error, damaged",
    {
        "bad_block_digest": make_corrupt_record(b"hello", b"jello"),
        "bad_length": make_corrupt_record(b"Content-Length: 5", b"Content-Length: 4"),
        "bad_header": make_corrupt_record(b"WARC/1.1", b"HTTP/1.1"),
        "bad_payload_digest": make_gzip_member(
            b"hello", **{"WARC-Payload-Digest": "sha1:AAAA"}
        ),
        "bad_gzip": make_gzip_member(b"hello")[:-8] + bytes(8),
        "too_large": make_gzip_member(bytes(2 << 20)),
    }.items(),
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(error, damaged):
    records = read(make_gzip_member(b"before"), damaged, make_gzip_member(b"after"))
    assert [(record.error, record.payload) for record in records] == [
        (None, b"before"),
        (error, None),
        (None, b"after"),
    ]


def test_truncated_archive_ends_with_error_record():
    assert [
        record.error
        for record in read(make_gzip_member(b"a"), make_gzip_member(b"b")[:-9])
    ] == [None, "truncated"]


@pytest.mark.parametrize("label", ["sha1", "SHA-1", "sha256", "sha-256"])
def test_verifies_digest_for_algorithm_name_variants(label):
    declared_digest = hashlib.new(
        label.lower().replace("-", ""), b"original"
    ).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": f"{label}:{declared_digest}",
    }
    # The second payload deliberately does not match the declared digest.
    members = [
        warc_records.compress_record(headers, block, 1)
        for block in (b"original", b"altered")
    ]
    records = warc_records.read(io.BytesIO(b"".join(members)), 1 << 20)
    assert [record.error for record in records] == [None, "bad_payload_digest"]
