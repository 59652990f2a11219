"""The pages and the corrupt archive in this file are synthetic test data."""

import gzip
import random
import zlib
from datetime import UTC, datetime

import pytest

from leadrank.llm.warc import assemble_captures, read_warc, resolve_revisits, write_warc
from tests.llm.corpus import collect_by_id, collect_concurrently

CAPTURE_SCHEMA = (
    "capture_id long, url string, captured_at timestamp, content_type string, payload binary, "
    "metadata map<string, string>, original string"
)
LINKED_RECORD_SCHEMA = "record_id string, record_type string, concurrent_to array<string>, capture_id string"

DUPLICATE_PAYLOAD = b"x" * 1000
PAYLOADS = {
    1: DUPLICATE_PAYLOAD,
    2: DUPLICATE_PAYLOAD,
    9: DUPLICATE_PAYLOAD,
    3: DUPLICATE_PAYLOAD[1:],
    4: DUPLICATE_PAYLOAD[1:],
    5: None,
    6: b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nWARWARC/WARC",
    7: random.Random(0).randbytes(300_000) + b"\0" * (1 << 24),
}


def record(record_type, record_id, block=b"", content_length=None):
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n"
    )
    return (
        f"{header}Content-Length: {content_length or len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.fixture(scope="module")
def archive(spread_out, tmp_path_factory):
    captured_at = datetime(2024, 1, 30, 1, 2, 3, tzinfo=UTC)
    rows = [
        (
            key,
            f"http://example.org/{key}",
            captured_at,
            "text/html",
            payload,
            {"id": str(key)},
            "extra",
        )
        for key, payload in [
            *PAYLOADS.items(),
            (1, DUPLICATE_PAYLOAD),
            (None, b"no id"),
        ]
    ]
    rows.append(
        (8, None, None, None, b"", {"id": "8", "gap": None, "note": "a\r\nb"}, None)
    )
    archive_dir = tmp_path_factory.mktemp("warc") / "archive"
    write_warc(
        spread_out.createDataFrame(rows, CAPTURE_SCHEMA).repartition(2),
        str(archive_dir),
    )
    return archive_dir


@pytest.fixture(scope="module")
def results(spark, archive):
    def assemble_from_rows(rows, **limits):
        linked_records = [
            (record_id, record_type, links, "extra")
            for record_id, record_type, *links in rows
        ]
        return assemble_captures(
            spark.createDataFrame(linked_records, LINKED_RECORD_SCHEMA).coalesce(2),
            **limits,
        )

    link_style_rows = [
        ("a", "response"),
        ("a-request", "request", "a"),
        ("a-request", "request", "a"),
        ("a-notes", "metadata", "a-request"),
        ("a-text", "conversion", "a-notes", "missing"),
        ("b", "revisit", "b-request", "a"),
        ("b-request", "request"),
        ("shared", "metadata", "b", "a"),
        ("orphan", "request", "lost"),
        (None, None),
    ]
    hot_key_rows = [
        ("hot", "response"),
        *((f"note {i}", "metadata", "hot") for i in range(99)),
    ]
    return collect_concurrently(
        spark,
        {
            "archive": lambda: assemble_captures(read_warc(spark, str(archive))),
            "styles": lambda: assemble_from_rows(link_style_rows),
            "crowd": lambda: assemble_from_rows(hot_key_rows, max_records=10),
            "no rows": lambda: assemble_from_rows([]),
        },
    )


def test_captures_round_trip(results):
    captures = {
        int(dict(row.metadata[0].fields)["id"]): row for row in results["archive"]
    }
    assert len(results["archive"]) == len(captures) == 9
    for key, payload in PAYLOADS.items():
        response, (request,) = captures[key].response, captures[key].requests
        assert response.url == f"http://example.org/{key}"
        assert response.date == "2024-01-30T01:02:03Z"
        assert request.http_line == f"GET /{key} HTTP/1.1"
        assert request.fields == [("host", "example.org")]
        actual = (
            response.record_type,
            response.refers_to,
            response.payload,
            response.error,
        )
        if key in (1, 2):
            assert actual == ("revisit", captures[9].capture_id, b"", None)
        else:
            assert actual == ("response", None, payload or b"", None)
    assert captures[8].response.url == "about:blank"
    assert dict(captures[8].metadata[0].fields) == {"id": "8", "note": "a%0D%0Ab"}


def test_each_record_is_a_separate_gzip_member(archive):
    members = []
    for path in archive.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert sum(member.startswith(b"WARC/1.1\r\n") for member in members) == 3 * 10
    assert len(members) == 3 * 10 + 1, "only the record over 16 MiB takes two"


def test_links_are_resolved_bidirectionally_and_transitively(results):
    def get_record_ids(records):
        return [warc_record.record_id for warc_record in records]

    captures = collect_by_id(results["styles"], "capture_id")
    linked_ids = {
        key: tuple(map(get_record_ids, row[-3:])) for key, row in captures.items()
    }
    assert linked_ids.pop("a") == (["a-request"], ["a-notes", "shared"], ["a-text"])
    assert linked_ids.pop("b") == (["b-request"], [], [])
    assert (
        linked_ids.pop("orphan") == (["orphan"], [], [])
        and captures["orphan"].response is None
    )
    assert list(linked_ids.values()) == [([], [], [None])]
    assert captures["a"].response.capture_id == "extra"
    assert results["no rows"] == []


def test_oversized_capture_is_split_across_rows(results):
    sizes = [len(row.metadata) for row in results["crowd"]]
    assert sum(sizes) == 99 and max(sizes) < 25
    assert [(row.part, row.n_parts) for row in results["crowd"] if row.response] == [
        (0, 10)
    ]


def test_revisits_resolve_to_original_capture(spark):
    rows = [("a", None, 7), ("b", "a", 0), ("c", "lost", 0)]
    captures_df = spark.createDataFrame(
        rows, "capture_id string, refers_to string, size int"
    )
    resolved_df = resolve_revisits(captures_df, ["size"]).select(
        "capture_id", "original.size"
    )
    assert dict(resolved_df.collect()) == {"a": None, "b": 7, "c": None}


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    content = (
        b"junk"
        + record("resource", "a", b"WARC/")
        + record("resource", "b", b"x", "many")
    )
    content += record("resource", "c", b"fine") + record(
        "resource", "d", b"cut off", 500
    )
    (tmp_path / "plain.warc").write_bytes(content)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(content))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [(row.record_id, row.error) for row in rows] == 2 * [
        (None, "not a record"),
        ("<a>", None),
        ("<b>", "no length"),
        ("<c>", None),
        ("<d>", "wrong length"),
    ]
    assert rows[1].payload == rows[6].payload == b"WARC/"


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(spark.createDataFrame([], CAPTURE_SCHEMA), f"{tmp_path}/archive")
    assert read_warc(spark, f"{tmp_path}/archive").count() == 0
