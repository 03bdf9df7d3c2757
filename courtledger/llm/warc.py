"""Read and write WARC archives, streaming each file in a single task."""

import gzip
import io
import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtledger.llm import warc_records
from courtledger.llm.batches import map_batches
from courtledger.operators.rows import first_row, join_summary
from courtledger.sources.folders import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_BatchEncoder = Callable[[pa.RecordBatch], list[bytes]]

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write(
    pages_df: DataFrame, folder: str, min_revisit_bytes: int = 0, level: int = 4
) -> None:
    """Write one WARC record per row (page_id, url, html) to a new folder, one file per task.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest page_id is written as a response and the
    rest as revisit records. Rows tied for the highest ID are all responses, and a null ID ranks
    lowest. A null url becomes about:blank, other columns are ignored, and empty input writes no
    records. Executor failures do not produce partial or duplicate output files.
    """
    target = Folder(pages_df.sparkSession, folder)
    if target.last_name(""):
        raise FileExistsError(f"{folder} is not empty.")
    target.create()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_batch(batch: pa.RecordBatch) -> list[bytes]:
        return [_encode_page_record(date, level, **row) for row in batch.to_pylist()]

    write_fn = _write_from_tasks if _can_stream(target.uri()) else _write_through_spark
    write_fn(_with_revisit_targets(pages_df, min_revisit_bytes), encode_batch, target)


def read(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one row per record, verifying digests.

    For a revisit record, ``payload`` is null but ``payload_bytes`` and ``payload_digest`` describe
    the original payload. A record that is corrupt or exceeds ``max_record_bytes`` has an ``error``
    and no payload; subsequent records are still read. Files are streamed unless only Spark can
    access the storage, in which case each file is loaded into memory in full.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    can_stream = _can_stream(Folder(spark, path).uri())

    def read_file(path: str, content: bytes | None = None) -> Iterator[dict]:
        with _open(path) if can_stream else io.BytesIO(content) as stream:
            for record in warc_records.read(stream, max_record_bytes):
                yield _record_to_row(path, record, with_payloads)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        return _to_record_batches(row for file in files for row in read_file(**file))

    input_df = (
        files_df.select("path") if can_stream else files_df.select("path", "content")
    )
    return input_df.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Rebuild (page_id, url, html) from valid records; html is null if the original is missing."""
    record_type = F.col("record_type")
    valid_df = records_df.where(F.col("error").isNull())
    responses_df = valid_df.where(record_type == "response")
    originals_df = first_row(responses_df, ["payload_digest"], ["path", "offset"])
    revisits_df = join_summary(
        valid_df.where(record_type == "revisit").drop("payload"),
        originals_df.select("payload_digest", "payload"),
        ["payload_digest"],
        "left",
    )
    html = F.col("payload").cast("string").alias("html")
    return responses_df.unionByName(revisits_df).select("page_id", "url", html)


def _with_revisit_targets(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return page payloads, with ``refers_to`` set to the original page ID for duplicates."""
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("content_hash", F.sha2("payload", 256))
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content_hash")
        .agg(F.max("page_id").alias("refers_to"))
    )
    original_id = F.when(
        ~F.col("refers_to").eqNullSafe(F.col("page_id")), F.col("refers_to")
    )
    joined_df = join_summary(payloads_df, originals_df, ["content_hash"], "left")
    return joined_df.withColumn("refers_to", original_id)


def _encode_page_record(
    date: str,
    level: int,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content_hash: str,
    refers_to: int | None,
) -> bytes:
    def make_record_id(target_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_id}/{content_hash}').urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": warc_records.digest(payload),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_records.head("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        return warc_records.compress_record(headers, block + payload, level)
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = make_record_id(refers_to)
    headers["Refers-To-Page-ID"] = refers_to
    return warc_records.compress_record(headers, block, level)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def _open(uri: str) -> io.BufferedReader:
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES)


def _can_stream(uri: str) -> bool:
    """Return whether tasks can access ``uri`` directly through Arrow."""
    try:
        fs, path = _resolve_filesystem(uri)
        return fs.get_file_info(path).type != FileType.NotFound
    except (ImportError, OSError, ValueError):
        return False


def _write_from_tasks(rows: DataFrame, members: _BatchEncoder, target: Folder) -> None:
    """Write each partition to a hidden temporary file, then rename it.

    Every task attempt uses the same final name, so retries are idempotent.
    """
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            fs, folder = _resolve_filesystem(uri)
            temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.writelines(
                    b"".join(members(batch)) for batch in chain([first], batches)
                )
            name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            fs.move(temp_path, f"{folder}/{name}")
            yield pa.record_batch({"name": [name]})

    map_batches(rows, write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def _write_through_spark(
    rows: DataFrame, members: _BatchEncoder, target: Folder
) -> None:
    """Write archives with Spark's text sink, which preserves bytes but requires a row separator.

    A gzip member under 16 MiB uncompressed ends in a zero byte, so that byte is stripped and
    written back as the separator. Larger members are followed by an empty member to end in zero.
    """

    def encode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = (
                member + _EMPTY_MEMBER if member[-1] else member
                for member in members(batch)
            )
            yield pa.record_batch({"line": [member[:-1] for member in padded]})

    lines_df = map_batches(rows, encode_lines, "line binary").select(
        F.col("line").cast("string")
    )
    lines_df.write.mode("append").text(target.path, compression="none", lineSep="\0")
    for name in target.sizes("part-*.txt"):
        target.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _record_to_row(path: str, record: warc_records.Record, with_payload: bool) -> dict:
    get_header = record.headers.get
    payload = record.payload
    content_length = warc_records.integer(record.http_headers.get("content-length"))
    return {
        "path": path,
        "offset": record.offset,
        "error": record.error,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "page_id": warc_records.integer(get_header("page-id")),
        "refers_to": warc_records.integer(get_header("refers-to-page-id")),
        "payload_bytes": content_length if payload is None else len(payload),
        "payload_digest": get_header("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload": payload if with_payload else None,
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["payload"] or b"")
        if batch_bytes >= _BATCH_BYTES or len(batch) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
