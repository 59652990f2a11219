"""Index-level skipping: generate candidate pairs by scanning posting lists block by block.

A token's posting list is split into blocks by set size, and each block is sorted by the token's
position in the set. A later position means a smaller ``reach``, the largest set size an entry can
match. Once an entry's reach is below the probing set's size, the rest of its block is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.llm.arrays import expand_ranges
from leadrank.llm.bounds import salt_groups
from leadrank.llm.jaccard.settings import JoinSettings
from leadrank.llm.shards import shard_count

# Packs a list or block index and a size into one sort key, with the size in the low 32 bits.
KEY_STRIDE = 1 << 32

PROBES_PER_STEP = 1024


def find_candidate_pairs(entries: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return family pairs ``left < right`` that share a prefix token and meet both size bounds.

    ``entries`` has ``family``, ``token``, ``size`` and ``reach``. Long posting lists are salted
    into tiles, and each pair of tiles is probed separately, so no task holds an unbounded list.
    """
    salted = salt_groups(entries, "token", F.lit(1), settings.list_entries, "family")
    tile, other_tile = F.col("part"), F.col("other")
    list_id = F.xxhash64(
        "token", F.least(tile, other_tile), F.greatest(tile, other_tile)
    )
    postings = salted.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    ).select(
        F.pmod(list_id, F.lit(shard_count(entries.count()))).alias("shard"),
        list_id.alias("list"),
        F.signum(tile - other_tile).cast("byte").alias("side"),
        "family",
        "size",
        "reach",
    )
    return (
        postings.groupBy("shard")
        .applyInArrow(_probe_shard, "left long, right long")
        .distinct()
    )


def probe_posting_lists(
    list_ids: np.ndarray, size: np.ndarray, reach: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all entry pairs in the same list where neither size exceeds the other's ``reach``."""
    order = np.lexsort((-reach, size, list_ids))
    size = size[order]
    reach = np.minimum(reach[order], KEY_STRIDE - 1)
    list_offset = np.unique(list_ids[order], return_inverse=True)[1] * KEY_STRIDE
    block_keys, block_start, block_idx = np.unique(
        list_offset + size, return_index=True, return_inverse=True
    )
    position_keys = block_idx * KEY_STRIDE - reach
    running_max_reach = np.maximum.accumulate((list_offset + reach)[block_start])

    first_block = np.searchsorted(running_max_reach, list_offset + size)
    end_block = np.searchsorted(
        block_keys, list_offset + np.minimum(size, reach), "right"
    )
    for start in range(0, len(order), PROBES_PER_STEP):
        batch = slice(start, start + PROBES_PER_STEP)
        probe_idx, probed_blocks = expand_ranges(first_block[batch], end_block[batch])
        probe_idx += start
        scan_end = np.searchsorted(
            position_keys, probed_blocks * KEY_STRIDE - size[probe_idx], "right"
        )
        scan_idx, candidate_idx = expand_ranges(
            block_start[probed_blocks], np.minimum(scan_end, probe_idx)
        )
        yield order[probe_idx[scan_idx]], order[candidate_idx]


def _probe_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = pa.Table.from_batches(batches)
    list_ids, side, family, size, reach = (
        entries[name].to_numpy() for name in ("list", "side", "family", "size", "reach")
    )
    for probe_idx, candidate_idx in probe_posting_lists(list_ids, size, reach):
        # Emit pairs from the same tile only when that tile is joined with itself.
        mask = side[probe_idx] + side[candidate_idx] == 0
        pairs = np.sort([family[probe_idx[mask]], family[candidate_idx[mask]]], axis=0)
        yield pa.record_batch(list(np.unique(pairs, axis=1)), names=["left", "right"])
