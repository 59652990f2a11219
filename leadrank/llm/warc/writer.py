"""Write captured pages as WARC transactions: a request, a response or revisit, and metadata."""

from __future__ import annotations

import gzip
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.concurrency import run_concurrently
from leadrank.llm.bounds import maybe_broadcast
from leadrank.llm.text import each_value
from leadrank.operators.grouping import salted_lookup_join
from leadrank.sources.folder import Folder
from leadrank.sources.scratch import as_scratch_table

MIN_REVISIT_BYTES = 1000
CRLF = "\r\n"

# Standard WARC profile for a revisit with the same payload as the record it refers to.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# A gzip member ends with its little-endian uncompressed size. Below 16 MiB the last byte is zero,
# so Spark's text writer can emit it as the line separator. This lets binary archives use Spark's
# file systems and commit protocol, so failed or retried tasks leave no partial or duplicate files.
MAX_MEMBER_BYTES = (1 << 24) - 1


def write_warc(
    captures: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write captures to a new directory of ``.warc.gz`` files, compressing each record separately.

    ``captures`` must have ``capture_id``, ``url``, ``captured_at``, ``content_type``, a binary
    ``payload`` and a ``metadata`` string map; other columns are ignored. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the capture with the largest id stores the payload and
    the rest become revisits of it. Record ids derive from capture ids, so reruns write identical
    records.

    Null payloads default to empty, null URLs to ``about:blank`` and null timestamps to the epoch.
    Null metadata values are omitted. Line breaks in URLs and values are percent-encoded. Rows with
    a null id are skipped. Duplicate rows produce duplicate records, which assembly deduplicates.
    """
    normalized = captures.filter("capture_id IS NOT NULL").select(
        "capture_id",
        _escape_newlines(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        _format_utc_timestamp("captured_at").alias("date"),
        _escape_newlines(F.col("content_type")).alias("content_type"),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
        "metadata",
    )
    with_digest = normalized.withColumn("digest", F.sha1("payload"))
    revisits = maybe_broadcast(_find_revisit_originals(with_digest, min_revisit_bytes))
    with_original = with_digest.join(revisits, "capture_id", "left")
    compressed = F.arrow_udf(_compress, "binary")(
        _build_request(), _build_response(), _metadata()
    )
    with_original.select(compressed.cast("string")).write.text(
        path, lineSep="\0", compression="none"
    )

    folder = Folder(captures.sparkSession, path)
    run_concurrently(
        captures.sparkSession,
        lambda name: folder.rename(name, name.removesuffix(".txt") + ".warc.gz"),
        folder.matches("part-*.txt"),
    )


def _find_revisit_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Find the captures to write as revisits and the ``original`` each one refers to."""
    original = F.struct("capture_id", "url", "date").alias("original")
    candidates = as_scratch_table(
        captures.filter(F.length("payload") >= min_bytes).select("digest", original),
        "payloads",
    )
    latest = F.max("original").alias("original")
    digest_groups = candidates.groupBy("digest").agg(latest, F.count("*").alias("n"))
    capture_digests = candidates.select("original.capture_id", "digest")
    duplicates = salted_lookup_join(
        capture_digests, digest_groups.filter("n > 1"), ["digest"], ["capture_id"]
    )
    revisits = duplicates.filter("capture_id != original.capture_id")
    return revisits.select("capture_id", "original").distinct()


def _build_request() -> Column:
    url_pattern = r"^(?:[^:/?#]+://([^/?#]*))?/?([^#]*)"
    host, target = (F.regexp_extract("url", url_pattern, group) for group in (1, 2))
    request_line = F.format_string(
        "GET /%s HTTP/1.1", F.replace(target, F.lit(" "), F.lit("%20"))
    )
    fields = {
        "WARC-Concurrent-To": _record_id("capture_id", "response"),
        "Content-Type": "application/http; msgtype=request",
    }
    return _build_record(
        "request", fields, _format_headers(request_line, {"Host": host})
    )


def _build_response() -> Column:
    is_revisit = F.col("original").isNotNull()
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id("original.capture_id", "response"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": F.col("content_type"),
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    return _build_record(
        "response",
        fields,
        F.concat(_format_headers("HTTP/1.1 200 OK", http_headers), body),
    )


def _metadata() -> Column:
    lines = F.transform(
        F.map_entries("metadata"),
        lambda entry: _format_header_field(
            _escape_newlines(entry["key"]), _escape_newlines(entry["value"])
        ),
    )
    fields = {
        "WARC-Concurrent-To": _record_id("capture_id", "response"),
        "Content-Type": "application/warc-fields",
    }
    return _build_record("metadata", fields, F.concat_ws("", lines).cast("binary"))


def _build_record(
    record_type: str, fields: Mapping[str, Column | str], block: Column
) -> Column:
    common_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id("capture_id", record_type),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
    }
    header = _format_headers(
        "WARC/1.1", {**common_fields, **fields, "Content-Length": F.length(block)}
    )
    return F.concat(header, block, F.lit(2 * CRLF.encode()))


def _format_headers(
    start_line: Column | str, fields: Mapping[str, Column | str]
) -> Column:
    """Format a header block: the start line, one line per non-null field, and a blank line."""
    lines = [
        _format_header_field(F.lit(name), F.lit(value))
        for name, value in fields.items()
    ]
    return F.concat_ws("", F.lit(start_line), F.lit(CRLF), *lines, F.lit(CRLF)).cast(
        "binary"
    )


def _format_header_field(name: Column, value: Column) -> Column:
    return F.concat(name, F.lit(": "), value.cast("string"), F.lit(CRLF))


def _escape_newlines(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _record_id(capture_id_col: str, record_type: str) -> Column:
    """Build a deterministic, name-based UUID from the capture id and record type."""
    digest = F.md5(
        F.concat(F.lit(f"{record_type} of "), F.col(capture_id_col).cast("string"))
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_utc_timestamp(timestamp_col: str) -> Column:
    seconds = F.coalesce(
        F.unix_seconds(F.col(timestamp_col).cast("timestamp")), F.lit(0)
    )
    utc_timestamp = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def _compress(requests: pa.Array, responses: pa.Array, metadata: pa.Array) -> pa.Array:
    """Compress each transaction into gzip members, omitting the last member's final zero byte."""

    def gzip_records(*records: bytes) -> bytes:
        return b"".join(
            gzip.compress(
                record[start : start + MAX_MEMBER_BYTES], compresslevel=6, mtime=0
            )
            for record in records
            for start in range(0, len(record), MAX_MEMBER_BYTES)
        )

    transactions = map(gzip_records, *map(each_value, (requests, responses, metadata)))
    return pa.array((transaction[:-1] for transaction in transactions), pa.binary())
