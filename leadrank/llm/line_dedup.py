"""Deduplicate repeated runs of lines with a suffix array, keeping the first occurrence.

Documents are encoded as sequences of line ids. A unique line cannot be part of a repeat, so only
the segments between unique lines are indexed. Identical segments, such as boilerplate and fully
duplicated documents, are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from leadrank.llm.suffix_array import (
    POSITION_COLUMNS,
    SUFFIXES_PER_TASK,
    find_longest_previous_matches,
    build_lcp_array,
    assign_ordered_ids,
    suffix_array,
)
from leadrank.llm.text import WHITE_SPACE, each_value, filter_valid_doc_ids, encode_utf8
from leadrank.operators.grouping import salted_lookup_join
from leadrank.sources.scratch import as_scratch_table

RUN_FIELDS = ("place", "length", "source_doc", "source_place")
EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_removed_lines": pa.int64(),
        "removed_runs": pa.list_(pa.struct({name: pa.int64() for name in RUN_FIELDS})),
    }
)


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 1,
    min_chars: int = 50,
    suffixes_per_task: int = SUFFIXES_PER_TASK,
    common_documents: int = 5,
) -> DataFrame:
    """Remove each maximal run of lines that has an earlier occurrence in the corpus.

    An occurrence is earlier if it starts in a document with a smaller ``doc_id``, or earlier in
    the same document, so the first occurrence of every line is kept. A run is removed if it has at
    least ``min_lines`` lines and ``min_chars`` characters. ``min_chars`` only protects coincidental
    repeats, such as a rare "Yes."; it does not apply to lines found in ``common_documents`` or
    more documents. Lines are split on ``\\n`` and trimmed before comparison. Blank lines are not
    counted, do not break a run, and are removed only from inside a run.

    Returns the input with ``text`` cleaned, plus ``n_removed_lines`` and ``removed_runs``, which
    overwrite existing columns with those names. Each run has its first line's index among the
    non-blank lines (``place``), its ``length``, and the ``source_doc`` and ``source_place`` of an
    earlier occurrence. Null or blank texts and rows with a null ``doc_id`` are unchanged. A text
    with all its lines removed is left blank. Duplicate rows count as one document and all get the
    same result. Empty input produces empty output.
    """
    segments = _find_repeated_runs(_find_repeated_lines(documents, common_documents))
    matches = _matches(segments.drop("common"), suffixes_per_task)
    common_lines = segments.where(F.size("common") > 0).select("doc_id", "common")
    runs = (
        matches.select("doc_id", F.struct(*RUN_FIELDS).alias("match"))
        .unionByName(common_lines, allowMissingColumns=True)
        .groupBy(F.col("doc_id").alias("_edited"))
        .agg(
            F.sort_array(F.collect_list("match")).alias("_matches"),
            F.flatten(F.collect_list("common")).alias("_common"),
        )
        .where(F.size("_matches") > 0)
    )
    nested = documents.select(F.struct("*").alias("row"))
    joined = nested.join(runs, F.col("row.doc_id") == F.col("_edited"), "left")

    def edit_batch(
        texts: pa.Array, matches: pa.Array, common_positions: pa.Array
    ) -> pa.Array:
        edits = [
            _remove_matches(
                text, doc_matches or [], set(positions or ()), min_lines, min_chars
            )
            for text, doc_matches, positions in zip(
                *map(each_value, (texts, matches, common_positions))
            )
        ]
        return pa.array(edits, EDIT_RESULT_TYPE)

    text_to_edit = encode_utf8(F.when(F.col("_matches").isNotNull(), F.col("row.text")))
    edit = F.arrow_udf(edit_batch, from_arrow_type(EDIT_RESULT_TYPE))(
        text_to_edit, "_matches", "_common"
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.col("edit.text").cast("string"), "row.text")
    )
    for name in ("n_removed_lines", "removed_runs"):
        row = row.withField(name, F.col("edit")[name])
    return (
        joined.select("row", edit.alias("edit"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _matches(segments: DataFrame, suffixes_per_task: int) -> DataFrame:
    """Find the longest previous match at each position where a maximal repeated run can start."""
    first_occurrences = segments.groupBy("digest").agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("first")
    )
    annotated = as_scratch_table(
        salted_lookup_join(
            segments, first_occurrences, ["digest"], POSITION_COLUMNS
        ).drop("digest"),
        "stretches",
    )
    is_first = F.col("first") == F.struct(*POSITION_COLUMNS)
    length = F.size("symbols").cast("long")
    duplicates = annotated.where(~is_first).select(*POSITION_COLUMNS, length, "first.*")
    symbols = (
        annotated.where(is_first)
        .select(
            *POSITION_COLUMNS,
            length.alias("length"),
            F.posexplode("symbols").alias("at", "symbol"),
        )
        .select(
            "doc_id",
            (F.col("place") + F.col("at")).alias("place"),
            (F.col("length") - F.col("at")).alias("remaining"),
            "symbol",
        )
    )
    matches = find_longest_previous_matches(
        build_lcp_array(suffix_array(symbols)), suffixes_per_task
    )
    return matches.unionByName(duplicates.toDF("doc_id", *RUN_FIELDS))


def _find_repeated_lines(documents: DataFrame, common_documents: int) -> DataFrame:
    """Return the position, ``symbol`` and ``common`` flag of every non-unique line."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    digests = F.transform(F.array_remove(trimmed, ""), _digest)
    lines = as_scratch_table(
        filter_valid_doc_ids(documents).select(
            "doc_id", F.posexplode(digests).alias("place", "digest")
        ),
        "lines",
    )
    repeated = (
        lines.groupBy("digest")
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("doc_id").alias("n_documents"),
        )
        .where("n_copies > 1")
        .select("digest", (F.col("n_documents") >= common_documents).alias("common"))
    )
    line_ids = assign_ordered_ids(repeated, ["digest"], "symbol")
    return salted_lookup_join(lines, line_ids, ["digest"], POSITION_COLUMNS).drop(
        "digest"
    )


def _find_repeated_runs(lines: DataFrame) -> DataFrame:
    """Group consecutive repeated lines into maximal segments.

    Each segment has its start position, its ``symbols`` and the positions of its ``common`` lines.
    """
    deduplicated = (
        lines.repartition("doc_id")
        .groupBy(POSITION_COLUMNS)
        .agg(
            F.min("symbol").alias("symbol"),
            F.min_by("common", "symbol").alias("common"),
        )
    )
    common_positions = F.collect_list(F.when(F.col("common"), F.col("place"))).alias(
        "common"
    )
    segment_id = F.col("place") - F.rank().over(
        Window.partitionBy("doc_id").orderBy("place")
    )
    symbols = F.sort_array(F.collect_list(F.struct("place", "symbol")))["symbol"]
    segments = (
        deduplicated.withColumn("stretch", segment_id)
        .groupBy("doc_id", "stretch")
        .agg(
            F.min("place").cast("long").alias("place"),
            symbols.alias("symbols"),
            common_positions,
        )
        .select(*POSITION_COLUMNS, "symbols", "common")
        .withColumn("digest", _digest(F.col("symbols").cast("string")))
    )
    return as_scratch_table(segments, "stretches")


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _iter_common_runs(match: dict, common_positions: set[int]) -> Iterator[dict]:
    """Yield the maximal runs within a match whose lines are all in ``common_positions``."""
    start, source_start = match["place"], match["source_place"]
    for is_common, group in groupby(
        pos in common_positions for pos in range(start, start + match["length"])
    ):
        length = len(list(group))
        if is_common:
            yield match | {
                "place": start,
                "length": length,
                "source_place": source_start,
            }
        start, source_start = start + length, source_start + length


def _iter_maximal_matches(matches: list[dict]) -> Iterator[dict]:
    """Yield the matches not contained in another match, ordered by start position."""
    max_end = 0
    for match in sorted(matches, key=lambda match: (match["place"], -match["length"])):
        if (end := match["place"] + match["length"]) > max_end:
            max_end = end
            yield match


def _remove_matches(
    text: bytes,
    matches: list[dict],
    common_positions: set[int],
    min_lines: int,
    min_chars: int,
) -> dict:
    """Remove long matches, and runs of common lines within short matches, from a text.

    The returned ``text`` is null if nothing was removed.
    """
    lines = text.split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    runs = []
    for match in _iter_maximal_matches(
        [m for m in matches if m["place"] + m["length"] <= len(nonblank_indices)]
    ):
        # Each line has at least one character, so checking the first ``min_chars`` lines is enough.
        leading_indices = nonblank_indices[
            match["place"] : match["place"] + min(match["length"], min_chars)
        ]
        n_chars = sum(
            len(lines[index].strip().decode(errors="replace"))
            for index in leading_indices
        )
        runs.extend(
            [match]
            if n_chars >= min_chars
            else _iter_common_runs(match, common_positions)
        )
    removed_runs = list(
        _iter_maximal_matches([run for run in runs if run["length"] >= min_lines])
    )
    removed_indices, prev_end = set(), 0
    for run in removed_runs:
        first = nonblank_indices[run["place"]]
        last = nonblank_indices[run["place"] + run["length"] - 1]
        removed_indices.update(range(max(first, prev_end), last + 1))
        prev_end = last + 1
    retained_lines = (
        line for index, line in enumerate(lines) if index not in removed_indices
    )
    return {
        "text": b"\n".join(retained_lines) if removed_runs else None,
        "n_removed_lines": len(removed_indices.intersection(nonblank_indices)),
        "removed_runs": removed_runs,
    }
