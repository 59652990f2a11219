"""Streaming WARC parser that produces one row per record."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadrank.llm.text import BLOCK_BYTES, each_value

MAGIC = b"WARC/"
HEADER_TERMINATOR = b"\r\n\r\n"
TYPICAL_HEADER_BYTES = 1024
VERSION_PATTERN = re.compile(rb"\d+\.\d+\r\n")
FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")

# Maps output columns to the WARC header fields they are copied from.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
RECORD_SCHEMA = pa.schema(
    {name: pa.string() for name in ("file", *HEADER_COLUMNS)}
    | {
        "concurrent_to": pa.list_(pa.string()),
        "http_line": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files under ``path``.

    Spark decompresses each file and splits it at every potential record boundary. A task then
    reassembles the chunks using ``Content-Length``, buffering one record at a time. Only
    uncompressed files are loaded fully into memory.

    ``http_line`` and ``fields`` hold the start line and headers of an HTTP message, or the fields
    of a metadata record, with field names lowercased. ``payload`` is the rest of the block,
    unmodified. Unparseable bytes and truncated records produce a row with ``error`` set, and
    parsing resumes at the next record. Empty files produce no rows.
    """
    options = {"recursiveFileLookup": True}
    compressed = spark.read.text(
        path, lineSep=MAGIC.decode(), pathGlobFilter="*.warc.gz", **options
    )
    # Without wholetext, Spark would split an uncompressed file across tasks, possibly mid-payload.
    uncompressed = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.warc", **options
    )
    columns = F.col("_metadata.file_path"), F.col("value").cast("binary")
    chunks = compressed.select(*columns).union(uncompressed.select(*columns))
    return chunks.mapInArrow(_parse_files, from_arrow_schema(RECORD_SCHEMA))


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*map(each_value, batch.columns)))
    records, n_bytes = [], 0
    for file_path, file_rows in groupby(rows, key=lambda row: row[0]):
        for record in parse_records(
            chunk for _, data in file_rows for chunk in data.split(MAGIC)
        ):
            records.append(record | {"file": file_path})
            n_bytes += len(record["payload"]) + TYPICAL_HEADER_BYTES
            if n_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse records from the chunks of a single file split on ``MAGIC``."""
    chunks = iter(chunks)
    for chunk in chunks:
        if not VERSION_PATTERN.match(chunk):
            if chunk.strip():
                yield {"payload": chunk, "error": "not a record"}
            continue
        buffer = bytearray(chunk)
        while (
            HEADER_TERMINATOR not in buffer
            and (next_chunk := next(chunks, None)) is not None
        ):
            buffer += MAGIC + next_chunk
        header, _, block = buffer.partition(HEADER_TERMINATOR)
        fields = _fields(header)
        raw_length = dict(fields).get("content-length", "")
        if not (raw_length.isascii() and raw_length.isdigit() and len(raw_length) < 19):
            yield _parse_record(fields, block) | {"error": "no length"}
            continue
        length = int(raw_length)
        while len(block) < length and (next_chunk := next(chunks, None)) is not None:
            block += MAGIC + next_chunk
        length_matches = len(block) >= length and not block[length:].strip()
        yield _parse_record(fields, block[:length]) | {
            "error": None if length_matches else "wrong length"
        }


def _parse_record(fields: list[tuple[str, str]], block: bytearray) -> dict:
    warc_headers = dict(fields)
    record = {column: warc_headers.get(name) for column, name in HEADER_COLUMNS.items()}
    record["concurrent_to"] = [
        value for name, value in fields if name == "warc-concurrent-to"
    ]
    content_type = warc_headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        http_head, _, block = block.partition(HEADER_TERMINATOR)
        start_line, _, headers = http_head.partition(b"\r\n")
        record |= {
            "http_line": start_line.decode(errors="replace"),
            "fields": _fields(headers),
        }
    elif content_type.startswith("application/warc-fields"):
        record["fields"], block = _fields(block), b""
    return record | {"payload": bytes(block)}


def _fields(lines: bytes | bytearray) -> list[tuple[str, str]]:
    """Parse ``name: value`` fields, unfolding indented continuation lines."""
    unfolded = FOLDED_LINE_PATTERN.sub(" ", lines.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip().lower(), value.strip(" \t\r"))
        for name, colon, value in parts
        if colon
    ]
