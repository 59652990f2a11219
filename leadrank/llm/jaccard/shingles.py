"""Convert texts to shingle sets sorted in a global order, least frequent first.

Every shingle in the corpus is counted. A shingle unique to one document cannot contribute to an
overlap, so it only counts toward the set's size. The rest are encoded as *tokens*: integers whose
top byte is the logarithm of their frequency, so that rare shingles sort first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from leadrank.llm.bounds import collect_most_frequent
from leadrank.llm.jaccard.settings import JoinSettings
from leadrank.llm.shards import (
    SHARD_SCHEMA,
    pack_columns,
    reduce_by_shard,
    cogroup_by_shard,
    scatter,
    shard_count,
    assign_shards,
)
from leadrank.llm.text import each_value, iter_text_blocks, hash_windows, hash_words
from leadrank.sources.scratch import as_scratch_table

SUMMARY_SCHEMA = (
    "doc_id long, size long, digest binary, common array<long>, times array<long>"
)
SET_SCHEMA = "doc_id long, size long, copies long, kin long, tokens binary"

FREQUENCY_SHIFT, SHARD_SHIFT = 56, 32

# A shingle found in this many documents of one block may be a hot key that overloads a task.
MIN_BLOCK_FREQUENCY = 4


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. A text under ``width`` words forms one shingle."""
    word_hashes = hash_words(text.lower().split())
    shingles = np.sort(hash_windows(word_hashes, min(width, len(word_hashes))))
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Materialize the ``size`` and ``digest`` of each document's shingle set.

    The first row of each block also lists the shingles that are frequent within that block.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = [
                hash_shingles(text, width) for text in each_value(block["text"])
            ]
            shingles, counts = np.unique_counts(np.concatenate(shingle_sets))
            is_common = counts >= MIN_BLOCK_FREQUENCY
            list_offsets = pa.array(
                [0] + [is_common.sum()] * len(shingle_sets), pa.int32()
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "size": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                    ],
                    "common": pa.ListArray.from_arrays(
                        list_offsets, shingles[is_common]
                    ),
                    "times": pa.ListArray.from_arrays(list_offsets, counts[is_common]),
                }
            )

    return as_scratch_table(
        texts.mapInArrow(summarize_batches, SUMMARY_SCHEMA), "set-summaries"
    )


def build_candidate_sets(
    texts: DataFrame, summaries: DataFrame, classes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return packed, sorted ``tokens`` for each distinct set with enough shared shingles to link.

    ``classes`` has one row per group of identical sets: a representative ``doc_id``, the set's
    ``size`` and its number of ``copies``. Highly similar sets are likely to get the same family
    key, ``kin``.
    """
    n_shards = shard_count(summaries.agg(F.sum("size")).first()[0] or 0)
    hot = _broadcast_hot_shingles(summaries, settings.max_hot_shingles)
    postings = texts.mapInArrow(
        partial(_emit_postings, hot, n_shards, settings.width), SHARD_SCHEMA
    )
    tokens = reduce_by_shard(
        postings, 2, partial(_tokenize_shared_shingles, hot, n_shards), SHARD_SCHEMA
    )

    def shard_by_doc_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            yield scatter(assign_shards(columns[0], n_shards), *columns)

    sharded_classes = classes.select("doc_id", "size", "copies").mapInArrow(
        shard_by_doc_id, SHARD_SCHEMA
    )
    candidate_sets = cogroup_by_shard(
        sharded_classes, tokens, (3, 2), partial(_collect_sets, settings), SET_SCHEMA
    )
    return as_scratch_table(candidate_sets, "sets")


def _broadcast_hot_shingles(summaries: DataFrame, limit: int) -> Broadcast[pd.Series]:
    """Broadcast approximate counts of hot shingles. They affect token order, never the result."""
    block_counts = summaries.select(F.inline(F.arrays_zip("common", "times")))
    total_counts = block_counts.groupBy("common").agg(F.sum("times").alias("times"))
    top_shingles = collect_most_frequent(total_counts, "times", limit).sort_by("common")
    counts = pd.Series(
        top_shingles["times"].to_numpy(), index=top_shingles["common"].to_numpy()
    )
    return summaries.sparkSession.sparkContext.broadcast(counts)


def _emit_postings(
    hot: Broadcast[pd.Series],
    n_shards: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Shard postings by shingle for counting.

    Hot shingles already have a count, so they are sharded by ``doc_id`` to avoid skew.
    """
    for block in iter_text_blocks(batches):
        shingle_sets = [
            hash_shingles(text, width) for text in each_value(block["text"])
        ]
        doc_id = np.repeat(
            block["doc_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
        )
        shingles = np.concatenate(shingle_sets)
        is_hot = hot.value.index.get_indexer(shingles) >= 0
        yield scatter(
            assign_shards(np.where(is_hot, doc_id, shingles), n_shards),
            doc_id,
            shingles,
        )


def _tokenize_shared_shingles(
    hot: Broadcast[pd.Series],
    n_shards: int,
    shard: int,
    doc_id: np.ndarray,
    shingles: np.ndarray,
) -> pa.RecordBatch:
    """Encode shingles found in multiple documents as tokens and reshard them by ``doc_id``."""
    distinct, inverse, frequency = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    shingle_ids = (shard << SHARD_SHIFT) + np.cumsum(frequency > 1)
    hot_indices = hot.value.index.get_indexer(distinct)
    is_hot = hot_indices >= 0
    frequency[is_hot] = hot.value.to_numpy()[hot_indices[is_hot]]
    shingle_ids[is_hot] = (n_shards << SHARD_SHIFT) + hot_indices[is_hot]
    tokens = (np.log2(frequency).astype(np.int64) << FREQUENCY_SHIFT) + shingle_ids
    is_shared = (frequency > 1)[inverse]
    return scatter(
        assign_shards(doc_id[is_shared], n_shards),
        doc_id[is_shared],
        tokens[inverse[is_shared]],
    )


def _collect_sets(
    settings: JoinSettings, classes: np.ndarray, found: np.ndarray
) -> pa.RecordBatch:
    doc_ids, tokens = found[:, np.argsort(found[0], kind="stable")]
    starts, stops = (
        np.searchsorted(doc_ids, classes[0], side) for side in ("left", "right")
    )
    is_candidate = settings.suffices(stops - starts, classes[1])
    token_sets = [
        np.unique(tokens[start:stop])
        for start, stop in zip(starts[is_candidate], stops[is_candidate])
    ]
    return pa.record_batch(
        {
            **dict(zip(("doc_id", "size", "copies"), classes[:, is_candidate])),
            "kin": pa.array(
                [_compute_family_key(token_set) for token_set in token_sets], pa.int64()
            ),
            "tokens": pa.array(
                [pack_columns(token_set) for token_set in token_sets], pa.binary()
            ),
        }
    )


def _compute_family_key(tokens: np.ndarray) -> int:
    """Return a MinHash over the tokens in the same frequency bucket as the set's median token.

    This ignores both a near-duplicate's edits (less frequent) and boilerplate (more frequent).
    """
    median_bucket = tokens[len(tokens) // 2] >> FREQUENCY_SHIFT
    return tokens[np.searchsorted(tokens, median_bucket << FREQUENCY_SHIFT)]
