"""Distributed suffix array, LCP array and repeat detection over segments of symbols.

The input has one row per symbol: ``doc_id``, ``place`` (its index in the document), ``symbol``
(a non-negative long) and ``remaining`` (the number of symbols from here to the end of its segment).
A suffix ends where its segment ends. One position is *earlier* than another if it sorts first by
``(doc_id, place)``. Windows never span more than one document.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadrank.operators.grouping import salted_lookup_join, union_all
from leadrank.operators.ordering import with_row_number
from leadrank.sources.scratch import as_scratch_table

POSITION_COLUMNS = ["doc_id", "place"]
END_SENTINEL = -1
SUFFIXES_PER_TASK = 16_384


def assign_ordered_ids(
    keys: DataFrame, order_by: list[str], id_column: str
) -> DataFrame:
    """Assign ascending ids to distinct keys, materialized because they depend on partitioning."""
    with_ids = keys.orderBy(*order_by).withColumn(
        id_column, F.monotonically_increasing_id()
    )
    return as_scratch_table(with_ids, "names")


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Add each suffix's 1-based lexicographic ``rank``, using prefix doubling with discarding.

    Each iteration doubles the prefix length and assigns lexicographic names (order-preserving ids)
    by sorting on the names of the two halves. ``names`` lists a suffix's names for lengths 1, 2, 4
    and so on. A segment leaves the loop once longer prefixes cannot break any of its ties.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    segment_window = Window.partitionBy("doc_id", F.col("place") + F.col("remaining"))

    def materialize_level(
        df: DataFrame, prefix_length: int, names: Column, tied: Column
    ) -> DataFrame:
        second_half = F.when(
            F.col("remaining") > prefix_length,
            F.lead("name", prefix_length).over(doc_window),
        )
        columns = {
            "names": names,
            "next": second_half.otherwise(END_SENTINEL),
            "tied": tied,
        }
        projected = df.withColumns(columns).select(
            *POSITION_COLUMNS, "remaining", "name", *columns
        )
        return as_scratch_table(projected, "suffixes")

    active = materialize_level(
        symbols.withColumnRenamed("symbol", "name"), 1, F.array("name"), F.lit(True)
    )
    resolved = []
    for prefix_length in (2**level for level in count(1)):
        is_unresolved = (F.count("*") > 1) & (F.max("remaining") > prefix_length)
        pairs = active.groupBy("name", "next").agg(is_unresolved.alias("undecided"))
        pair_ids = assign_ordered_ids(pairs, ["name", "next"], "doubled")
        renamed = materialize_level(
            salted_lookup_join(
                active, pair_ids, ["name", "next"], POSITION_COLUMNS
            ).withColumn("name", F.col("doubled")),
            prefix_length,
            F.array_append("names", F.col("name")),
            F.bool_or("undecided").over(segment_window),
        )
        resolved.append(
            renamed.filter("NOT tied").select(*POSITION_COLUMNS, "remaining", "names")
        )
        active = renamed.filter("tied")
        if active.isEmpty():
            break
    order_by = [F.asc(column) for column in ("names", *POSITION_COLUMNS)]
    return as_scratch_table(
        with_row_number(union_all(resolved), "rank", order_by), "suffix-array"
    )


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return each suffix's ``rank``, position, first ``symbol`` and ``lcp`` with its predecessor.

    The names of two adjacent suffixes bound their LCP within a factor of two. If a pair is the
    previous position's pair shifted by one symbol, its LCP is one less than that pair's. Only the
    remaining, irreducible values require comparing symbols, and they sum to O(n log n)
    (Karkkainen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    is_reducible = (
        (F.lag("at_least").over(doc_window) > 1)
        & (F.lag("other_doc").over(doc_window) == F.col("other_doc"))
        & (F.lag("other_place").over(doc_window) + 1 == F.col("other_place"))
    )
    pairs = as_scratch_table(
        _pair_adjacent_suffixes(suffixes).withColumn(
            "irreducible", ~F.coalesce(is_reducible, F.lit(False))
        ),
        "neighbours",
    )
    with_mismatches = pairs.join(
        _find_first_mismatches(pairs), POSITION_COLUMNS, "left"
    )
    match_end = F.when(
        F.col("irreducible"), F.col("place") + F.coalesce("mismatch", "at_most")
    )
    lcp = F.last(match_end, ignorenulls=True).over(doc_window) - F.col("place")
    return with_mismatches.select("rank", *POSITION_COLUMNS, "symbol", lcp.alias("lcp"))


def find_longest_previous_matches(
    lcps: DataFrame, suffixes_per_task: int = SUFFIXES_PER_TASK
) -> DataFrame:
    """Find the ``length`` of each suffix's longest prefix that also starts at an earlier position.

    This is the depth of the innermost LCP interval containing an earlier suffix, whose position is
    returned as ``source_doc`` and ``source_place``. Positions without a match are omitted.

    Intervals are first resolved within fixed-size slices of the array to avoid skew from very
    common symbols. Each slice then forwards at most one suffix per interval that crosses its
    boundaries, and a second pass resolves those in the same way.
    """
    unmatched = lcps.withColumns(
        {
            name: F.lit(0).cast("long")
            for name in ("length", "source_doc", "source_place")
        }
    ).withColumns(
        {"open": F.lit(True), "slice": F.floor(F.col("rank") / suffixes_per_task)}
    )
    schema = unmatched.schema.toNullable()
    slice_matches = as_scratch_table(
        unmatched.groupBy("slice").applyInArrow(_resolve, schema), "matches"
    )
    cross_slice_matches = (
        slice_matches.filter("open").groupBy("symbol").applyInArrow(_resolve, schema)
    )
    matches = (
        slice_matches.filter("NOT open")
        .unionByName(cross_slice_matches)
        .filter("length > 0")
    )
    return matches.select(*POSITION_COLUMNS, "length", "source_doc", "source_place")


def _pair_adjacent_suffixes(suffixes: DataFrame) -> DataFrame:
    """Join each suffix to its predecessor by rank and compute bounds on their LCP."""
    predecessors = suffixes.select(
        (F.col("rank") + 1).alias("rank"),
        F.col("doc_id").alias("other_doc"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("place", "remaining", "names")
        ),
    )
    matching_levels = F.filter(
        F.zip_with("names", "other_names", lambda a, b: a == b),
        lambda is_equal: is_equal,
    )
    mismatch_bound = F.pow(
        F.lit(2), F.coalesce(F.array_size(matching_levels), F.lit(0))
    ).cast("long")
    min_remaining = F.least("remaining", "other_remaining")
    return suffixes.join(predecessors, "rank", "left").select(
        "rank",
        *POSITION_COLUMNS,
        F.col("names")[0].alias("symbol"),
        "other_doc",
        "other_place",
        F.least(F.shiftright(mismatch_bound, 1), min_remaining).alias("at_least"),
        F.least(mismatch_bound - 1, min_remaining).alias("at_most"),
    )


def _find_first_mismatches(pairs: DataFrame) -> DataFrame:
    """Find each irreducible pair's first mismatch by comparing symbols between its LCP bounds."""
    comparisons = pairs.filter("irreducible AND at_least < at_most").select(
        *POSITION_COLUMNS,
        "other_doc",
        "other_place",
        F.explode(F.sequence("at_least", F.col("at_most") - 1)).alias("offset"),
    )
    for doc_column, position_column, symbol_column in (
        ("doc_id", "place", "own"),
        ("other_doc", "other_place", "other"),
    ):
        symbols = pairs.select(*POSITION_COLUMNS, "symbol").toDF(
            doc_column, "at", symbol_column
        )
        shifted = comparisons.withColumn("at", F.col(position_column) + F.col("offset"))
        comparisons = shifted.join(symbols, [doc_column, "at"])
    return (
        comparisons.filter("own != other")
        .groupBy(POSITION_COLUMNS)
        .agg(F.min("offset").alias("mismatch"))
    )


def _resolve(suffixes: pa.Table) -> pa.Table:
    """Update the longest matches among consecutive suffixes and flag unresolved ones as ``open``.

    An open suffix's ``lcp`` is replaced by its LCP with the previous open suffix.
    """
    ordered = suffixes.sort_by("rank")
    columns = {name: ordered[name].to_numpy().copy() for name in ordered.column_names}
    corpus_rank = np.argsort(np.lexsort((columns["place"], columns["doc_id"])))
    lcp = columns["lcp"]
    forward_order = np.arange(len(corpus_rank))
    for scan_order, scan_lcp in (
        (forward_order, lcp),
        (forward_order[::-1], np.r_[0, lcp[:0:-1]]),
    ):
        source_idx, lengths = _find_nearest_earlier(
            corpus_rank[scan_order].tolist(), scan_lcp.tolist()
        )
        is_longer = lengths > columns["length"][scan_order]
        matched = scan_order[is_longer]
        sources = scan_order[source_idx[is_longer]]
        columns["length"][matched] = lengths[is_longer]
        columns["source_doc"][matched] = columns["doc_id"][sources]
        columns["source_place"][matched] = columns["place"][sources]

    left_boundary_lcp = np.minimum.accumulate(lcp)
    right_boundary_lcp = np.minimum.accumulate(
        np.r_[np.iinfo(np.int64).max, lcp[:0:-1]]
    )[::-1]
    columns["open"] = (
        np.maximum(left_boundary_lcp, right_boundary_lcp) > columns["length"]
    )
    open_idx = np.flatnonzero(columns["open"])
    lcp[open_idx] = np.minimum.reduceat(lcp, np.r_[0, open_idx[:-1] + 1])
    return pa.table(columns)


def _find_nearest_earlier(
    corpus_rank: list[int], lcp: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's nearest preceding entry that is earlier in the corpus, and their LCP."""
    source_idx = [-1] * len(corpus_rank)
    lengths = [0] * len(corpus_rank)
    for i in range(1, len(corpus_rank)):
        candidate, match_length = i - 1, lcp[i]
        while match_length and corpus_rank[candidate] > corpus_rank[i]:
            candidate, match_length = source_idx[candidate], min(
                match_length, lengths[candidate]
            )
        if match_length:
            source_idx[i], lengths[i] = candidate, match_length
    return np.array(source_idx), np.array(lengths)
