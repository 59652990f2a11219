"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

import numpy as np


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order, followed by each value array's per-key sums."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return [
        keys[order[starts]],
        *(np.add.reduceat(values[order], starts) for values in value_arrays),
    ]


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``(i, value)`` with ``starts[i] <= value < stops[i]``, as two arrays."""
    lengths = np.maximum(stops - starts, 0)
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - np.cumsum(lengths))[range_ids],
    )
