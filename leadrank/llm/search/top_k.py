"""Partition an exact search into tiles, each pairing a query block with a candidate segment.

Candidates are sorted by descending norm and split into segments. Every query block starts with
the first segment, which gives each query a score threshold (``bars``). A block is then joined only
with segments whose norms are large enough to meet one of its thresholds. Neither side is broadcast
or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.llm.search.buckets import (
    INT64_INFO,
    FLOAT_TOLERANCE,
    Vectors,
    search_segment,
)
from leadrank.llm.shards import pack_columns, unpack_columns
from leadrank.llm.text import each_value
from leadrank.operators.grouping import top_per_group
from leadrank.operators.ordering import with_row_number
from leadrank.sources.scratch import as_scratch_table

BLOCK_SCHEMA = "block long, longest double, vectors struct<ids: binary, values: binary>"
SEEDED_SCHEMA = (
    "block long, shortest_useful double, bars binary, hits array<array<long>>"
)
HIT_COLUMNS = ("query_id", "vec_id", "score")

# The first segment is joined with every query block, so replicate it up to this many times.
SEED_COPIES = 256


@dataclass(frozen=True)
class SearchSettings:
    """Partitioning settings for the search. They do not affect the result.

    Attributes:
        query_block: Number of queries searched together.
        segment: Number of candidates a query block is compared with in one task.
        bucket: Number of candidates of similar norm pruned with one local threshold.
    """

    query_block: int = 512
    segment: int = 4096
    bucket: int = 512


def quantized(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return F.when(F.abs(as_double) < float("inf"), F.floor(as_double * scale))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. With
    ``exclude_self``, a query never matches the candidate with the same id. Ties go to the smaller
    id, and if there are fewer than ``k`` candidates, all are returned. Rows with a null id, vector
    or component are dropped, and duplicate rows count once. Vectors with fewer dimensions,
    including empty ones, are zero-padded. Scores are clamped to the range of a long. The result
    is empty if either input is empty.
    """
    blocks = _build_blocks_by_norm(queries, settings.query_block)
    segments = _build_blocks_by_norm(candidates, settings.segment).toDF(
        "segment", "longest", "against"
    )
    n_segments = segments.count()

    def search_tile(
        block: dict, packed_thresholds: bytes | None, segment: dict
    ) -> tuple[Vectors, np.ndarray]:
        query_vectors, candidate_vectors = _unpack_vectors(block, segment)
        thresholds = (
            np.full(len(query_vectors), INT64_INFO.min)
            if packed_thresholds is None
            else unpack_columns(packed_thresholds, 1)[0]
        )
        return query_vectors, search_segment(
            query_vectors,
            thresholds,
            candidate_vectors,
            k,
            settings.bucket,
            exclude_self,
        )

    def search_first_segment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block, segment in _iter_rows(batches):
            query_vectors, (query_idx, vec_ids, scores) = search_tile(
                block, None, segment
            )
            thresholds = np.full(len(query_vectors), INT64_INFO.min)
            is_last = np.diff(query_idx, append=len(query_vectors)) > 0
            is_kth_hit = is_last & (
                np.bincount(query_idx, minlength=len(query_vectors))[query_idx] == k
            )
            thresholds[query_idx[is_kth_hit]] = scores[is_kth_hit]
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "shortest_useful": [
                        (thresholds / np.maximum(query_vectors.norms, 1)).min()
                        * (1 - FLOAT_TOLERANCE)
                    ],
                    "bars": [pack_columns(thresholds)],
                    "hits": [[query_vectors.ids[query_idx], vec_ids, scores]],
                }
            )

    def search_remaining_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _iter_rows(batches):
            query_vectors, (query_idx, vec_ids, scores) = search_tile(*tile)
            yield pa.record_batch(
                [query_vectors.ids[query_idx], vec_ids, scores], names=HIT_COLUMNS
            )

    first_tiles = _join_first_segment(blocks, segments)
    seeded = as_scratch_table(
        first_tiles.mapInArrow(search_first_segment, SEEDED_SCHEMA), "bars"
    )
    seed_hits = seeded.select(
        *(F.col("hits")[i].alias(name) for i, name in enumerate(HIT_COLUMNS))
    )
    hits = seed_hits.select(F.inline(F.arrays_zip(*HIT_COLUMNS)))
    if n_segments > 1:
        tiles = _build_candidate_tiles(
            blocks.join(seeded.drop("hits"), "block"), segments, n_segments
        )
        hits = hits.unionByName(
            tiles.mapInArrow(search_remaining_segments, hits.schema)
        )
    ranked = top_per_group(
        hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _build_blocks_by_norm(vectors: DataFrame, block_size: int) -> DataFrame:
    """Pack valid vectors into one row per ``block_size`` vectors, by descending norm."""
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = as_scratch_table(
        typed.withColumn("norm", F.sqrt(squared_norm)).dropna().distinct(), "vectors"
    )
    ordered = with_row_number(
        valid_vectors.drop("vector"), "position", [F.desc("norm"), F.asc("vec_id")]
    )
    block_id = F.floor((F.col("position") - 1) / block_size).alias("block")
    assignments = ordered.select("vec_id", "norm", block_id)
    blocks = valid_vectors.join(assignments, ["vec_id", "norm"]).groupBy("block")
    return as_scratch_table(
        blocks.applyInArrow(_pack_vectors, BLOCK_SCHEMA), "vector-blocks"
    )


def _join_first_segment(blocks: DataFrame, segments: DataFrame) -> DataFrame:
    """Pair every query block with the first segment using a salted join."""
    n_copies = min(max(blocks.count(), 1), SEED_COPIES)
    salt = F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1))).alias("copy")
    replicated_segment = segments.filter("segment = 0").select("against", salt)
    salted_blocks = blocks.withColumn("copy", F.col("block") % n_copies)
    return salted_blocks.join(replicated_segment.hint("merge"), "copy").select(
        "block", "vectors", "against"
    )


def _build_candidate_tiles(
    blocks: DataFrame, segments: DataFrame, n_segments: int
) -> DataFrame:
    """Pair each block with the later segments whose maximum norm can meet one of its thresholds.

    Tiles are selected on metadata alone, so the vectors of pruned tiles are never shuffled.
    """
    later_segments = F.explode(F.sequence(F.lit(1), F.lit(n_segments - 1))).alias(
        "segment"
    )
    last_segments = (
        blocks.select("block", "shortest_useful", later_segments)
        .join(segments.select("segment", "longest"), "segment")
        .filter("longest >= shortest_useful")
        .groupBy("block")
        .agg(F.max("segment").alias("last"))
    )
    required_segments = F.explode(F.sequence(F.lit(1), "last")).alias("segment")
    tiles = blocks.join(last_segments, "block").select(
        "vectors", "bars", required_segments
    )
    return tiles.join(segments.hint("merge"), "segment").select(
        "vectors", "bars", "against"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(each_value, batch.columns))


def _pack_vectors(rows: pa.Table) -> pa.Table:
    ordered = rows.sort_by([("norm", "descending"), ("vec_id", "ascending")])
    lengths = pc.list_value_length(ordered["vector"]).to_numpy()
    values = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
        ordered["vector"]
    )
    vectors = {
        "ids": pack_columns(ordered["vec_id"].to_numpy()),
        "values": pack_columns(values.ravel()),
    }
    return pa.table(
        {
            "block": ordered["block"][:1],
            "longest": ordered["norm"][:1],
            "vectors": [vectors],
        }
    )


def _unpack_vectors(*blocks: dict[str, bytes]) -> list[Vectors]:
    """Unpack each block's vectors and zero-pad them to a common dimension."""
    ids = [unpack_columns(block["ids"], 1)[0] for block in blocks]
    values = [
        unpack_columns(block["values"], 1).reshape(len(vec_ids), -1)
        for block, vec_ids in zip(blocks, ids)
    ]
    dimension = max(matrix.shape[1] for matrix in values)
    padded = [
        np.pad(matrix, ((0, 0), (0, dimension - matrix.shape[1]))) for matrix in values
    ]
    return [
        Vectors(vec_ids, np.linalg.norm(rows, axis=1), rows)
        for vec_ids, rows in zip(ids, padded)
    ]
