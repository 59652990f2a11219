"""Bin packing by minimum bin slack (Gupta and Ho, 1999) on a histogram of lengths.

Bins are packed sequentially, each as tightly as the remaining items allow. As in the variant of
Fleszar and Hindi (2002), each bin includes the longest remaining item, saving short items to fill
gaps. A packing pattern is reused while enough items remain, so the cost depends on the bin
capacity rather than the number of items.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping


def pack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (item count per length) and the number of bins that use it."""
    remaining = dict(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        free_capacity = capacity - longest
        candidates = (
            lengths[index]
            for index in reversed(range(bisect_right(lengths, free_capacity)))
        )
        length_counts = (
            (length, remaining[length] - (length == longest)) for length in candidates
        )
        pattern = solve_subset_sum(length_counts, free_capacity)
        pattern[longest] += 1
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, n_bins


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return the multiset with the largest sum up to ``capacity``, from (length, count) pairs.

    Bit ``s`` of the bitset is set if the sum ``s`` is reachable. Copies of a length are added in
    chunks of 1, 2, 4 and so on (binary splitting), with one shift per chunk. Backtracking through
    the earlier bitsets recovers the selected chunks, preferring those earlier in the input.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    steps = []
    for length, available in length_counts:
        usable = min(available, capacity // length)
        chunk_size = 1
        while usable:
            count = min(chunk_size, usable)
            steps.append((length, count, reachable))
            reachable |= (reachable << length * count) & capacity_mask
            usable = usable - count
            chunk_size = chunk_size * 2
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected
