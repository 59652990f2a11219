"""Shuffle one entry per word of a corpus without creating one Spark row per word.

An entry is a few integers. A task partitions its entries by shard and emits one compressed row per
shard. Spark shuffles and groups those rows, and the receiving task gets plain NumPy columns.
The number of shards grows with the data, so that a shard always fits in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from leadrank.llm.arrays import find_run_starts
from leadrank.llm.text import each_value

SHARD_SCHEMA = "shard long, entries binary"

ENTRIES_PER_SHARD = 1_000_000
MIN_SHARDS = 128
# Bounds the size of tables with one value per shard. Past this limit, the shards grow instead.
MAX_SHARDS = 1 << 22

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def shard_count(n_entries: int) -> int:
    return min(max(math.ceil(n_entries / ENTRIES_PER_SHARD), MIN_SHARDS), MAX_SHARDS)


def assign_shards(keys: np.ndarray, n_shards: int | np.ndarray) -> np.ndarray:
    """Assign keys to shards with Fibonacci hashing, so that patterned keys still spread evenly."""
    hashes = (keys.astype(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(32)
    return hashes.view(np.int64) % n_shards


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns. The first is delta-encoded, so it is best sorted."""
    table = np.array(columns, dtype="<i8")
    table[0, 1:] -= columns[0][:-1]
    byte_planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    return zstandard.compress(np.ascontiguousarray(byte_planes).tobytes(), 1)


def unpack_columns(packed: bytes, n_columns: int) -> np.ndarray:
    """Decompress ``n_columns`` packed columns into an array with one row per column."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    byte_planes = data.reshape(n_columns, 8, len(data) // (8 * n_columns))
    table = byte_planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
    np.cumsum(table[0], out=table[0])
    return table


def scatter(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per non-empty shard, preserving their order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(shard_ids[order])
    packed = [
        pack_columns(*(column[indices] for column in columns))
        for indices in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids[order[starts]], pa.int64()),
            "entries": pa.array(packed, pa.binary()),
        }
    )


def gather(rows: pa.Table, n_columns: int) -> np.ndarray:
    """Unpack rows produced by ``scatter`` and concatenate their entries into columns."""
    parts: Iterable[np.ndarray] = (
        unpack_columns(packed, n_columns) for packed in each_value(rows["entries"])
    )
    return np.concatenate([np.empty((n_columns, 0), np.int64), *parts], axis=1)


def reduce_by_shard(
    sharded: DataFrame,
    n_columns: int,
    reducer: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group packed rows by shard and call ``reducer(shard, *columns)`` once per shard."""

    def reduce_group(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [reducer(rows["shard"][0].as_py(), *gather(rows, n_columns))]
        )

    return sharded.groupBy("shard").applyInArrow(reduce_group, schema)


def cogroup_by_shard(
    left: DataFrame,
    right: DataFrame,
    column_counts: tuple[int, int],
    reducer: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by shard and call ``reducer`` with the columns of each side."""

    def reduce_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                reducer(
                    gather(left_rows, column_counts[0]),
                    gather(right_rows, column_counts[1]),
                )
            ]
        )

    return (
        left.groupBy("shard")
        .cogroup(right.groupBy("shard"))
        .applyInArrow(reduce_cogroup, schema)
    )
