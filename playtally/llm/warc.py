"""Read WARC web archives (ISO 28500) into DataFrames of records."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_to_timestamp, when

from playtally.llm.tasks import Columns, map_partitions, map_rows

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"

# Maps output column names to WARC header field names.
_WARC_FIELDS = {
    "warc_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
}
_HEAD_SCHEMA = f"digest binary, {' string, '.join(_WARC_FIELDS)} string, complete boolean, status int, headers {HEADERS_SCHEMA}"
_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_CONTINUATION_RE = re.compile(r"\r?\n[ \t]+")
_FIELD_RE = re.compile(r"\n([^:\s]+):([^\r\n]*)")
_STATUS_RE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b")
_CONTENT_LENGTH_RE = re.compile(rb"\ncontent-length:[ \t]*([0-9]{1,18})", re.IGNORECASE)
_RECORD_BATCH_SIZE = 64


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes of each `record` from the plain or gzipped WARC files at `path`.

    Each task holds one raw file in memory at a time and decompresses it record by record. A truncated file
    yields the records before the truncation point.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for content in (content for batch in batches for content in batch["content"]):
            records = _split_records(content.as_buffer())
            while chunk := list(islice(records, _RECORD_BATCH_SIZE)):
                yield {"record": chunk}

    return map_partitions(
        spark.read.format("binaryFile").load(path).select("content"),
        split_files,
        "record binary",
    )


def _split_records(content: pa.Buffer) -> Iterator[bytes]:
    raw = pa.BufferReader(content)
    stream = (
        gzip.GzipFile(fileobj=raw)
        if content[:2] == b"\x1f\x8b"
        else io.BufferedReader(raw)
    )
    try:
        for header in stream:
            if header.startswith(b"WARC/"):
                while (line := stream.readline()).strip():
                    header += line
                length_match = _CONTENT_LENGTH_RE.search(header)
                yield header + line + stream.read(
                    int(length_match[1]) if length_match else 0
                )
    except EOFError:
        return


def _split_head_and_body(data: bytes) -> tuple[bytes, bytes]:
    separator = _BLANK_LINE_RE.search(data)
    return (
        (data[: separator.start()], data[separator.end() :])
        if separator
        else (data, b"")
    )


def _parse_header_fields(header: bytes) -> list[tuple[str, str]]:
    unfolded = _CONTINUATION_RE.sub(" ", header.decode(errors="replace"))
    return [
        (name.lower(), value.strip()) for name, value in _FIELD_RE.findall(unfolded)
    ]


def _parse_record(record: bytes) -> dict:
    header, body = _split_head_and_body(record if record.startswith(b"WARC/") else b"")
    fields = dict(reversed(_parse_header_fields(header)))
    length_match = _CONTENT_LENGTH_RE.search(header)
    block = body[: int(length_match[1])] if length_match else body
    status_match = _STATUS_RE.match(block)
    http_header, payload = _split_head_and_body(block) if status_match else (b"", block)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    return {
        "digest": xxhash.xxh3_128_digest(record),
        **{
            name: fields.get(field, "").strip("<>") or None
            for name, field in _WARC_FIELDS.items()
        },
        "complete": bool(length_match)
        and len(block) == int(length_match[1])
        and not is_partial,
        "status": status_match and int(status_match[1]),
        "headers": _parse_header_fields(http_header),
        "payload": payload,
    }


def _parse_records(records: DataFrame, schema: str) -> DataFrame:
    def parse_batch(values: pa.Array) -> Columns:
        rows = [_parse_record(record or b"") for record in values.to_pylist()]
        return {name: [row[name] for row in rows] for name in rows[0]}

    return map_rows(records, col("record").cast("binary"), parse_batch, schema, keep=())


def parse_record_headers(records: DataFrame) -> DataFrame:
    """Parse the metadata of each `record`, omitting the payload.

    `digest` is a hash of the record's bytes. `warc_type`, `record_id`, `url`, `date`, `profile` and `refers_to`
    come from the WARC header and are null if missing or invalid; a date without a time zone is invalid.
    `complete` is true if the block has its declared length and is neither truncated nor segmented.
    `status` and `headers` (with lowercase names) come from the enclosed HTTP response, if any.
    """
    date_with_tz = when(col("date").rlike(r"T.*(Z|[+-]\d\d:\d\d)$"), col("date"))
    return _parse_records(records, _HEAD_SCHEMA).withColumn(
        "date", try_to_timestamp(date_with_tz)
    )


def parse_record_payloads(records: DataFrame) -> DataFrame:
    """Return the `digest` and `payload` of each `record`. The payload is the raw bytes after the HTTP headers."""
    return _parse_records(records, "digest binary, payload binary")
