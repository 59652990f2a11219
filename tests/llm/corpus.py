"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Mapping
from operator import call

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadrank.concurrency import run_concurrently

SYLLABLES = "ba co de fi gu ha ke lo mi nu pa re si to vu wa xe yo zi an en or".split()

# Common edge cases: null, empty, blank, unusual whitespace, multi-byte and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c\x1cd",
    "É é 😀 中文\n\n",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    extra_columns: Iterable[str] = (),
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with the given extra literal columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_exprs = [F.lit("extra").alias(name) for name in extra_columns]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_exprs)


def collect_by_id(rows: Iterable[Row], key: str = "doc_id") -> dict:
    rows = list(rows)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"a {key} appears twice"
    return rows_by_key


def collect_concurrently(
    spark: SparkSession, cases: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, list[Row]]:
    """Collect several test cases concurrently, as each is too small to keep the cores busy."""
    return dict(
        zip(
            cases,
            run_concurrently(spark, lambda case: call(case).collect(), cases.values()),
        )
    )
