"""Min-cost flow from membership patterns to source quotas.

    start --(steps of increasing cost)--> pattern --(if a member)--> source --(quota)--> end

Using a pattern for ``e`` epochs costs ``size * e**2``, approximated piecewise linearly in steps of
a fraction of an epoch. The cost is convex, so the min-cost flow spreads repetition as evenly as
possible.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence

STEPS_PER_EPOCH = 16

Pattern = Source = Hashable


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int],
    sources_by_pattern: Mapping[Pattern, Sequence[Source]],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[Source, Counter[Pattern]]:
    """Return the flow each source receives from each pattern in a min-cost maximum flow.

    Uses the successive shortest path algorithm. Only arcs leaving the start node have a cost, so
    the shortest path always begins with the cheapest step that can still reach an unmet quota.
    """
    flows: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    remaining_quotas, active_patterns = dict(quotas), list(sizes)
    for step in range(max_repeats * STEPS_PER_EPOCH):
        blocked_patterns = set()
        for pattern in active_patterns:
            size = sizes[pattern]
            capacity = (
                size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH
            )
            while capacity and (
                path := _find_augmenting_path(
                    pattern, sources_by_pattern, flows, remaining_quotas
                )
            ):
                capacity -= _augment(path, capacity, flows, remaining_quotas)
            if capacity:
                blocked_patterns.add(pattern)
        active_patterns = [
            pattern for pattern in active_patterns if pattern not in blocked_patterns
        ]
    return flows


def _find_augmenting_path(
    start: Pattern,
    sources_by_pattern: Mapping[Pattern, Sequence[Source]],
    flows: Mapping[Source, Counter[Pattern]],
    remaining_quotas: Mapping[Source, int],
) -> list[tuple[Pattern, Source]]:
    """Return the forward arcs of an augmenting path to an unmet quota, or an empty list.

    Adding flow to each arc frees capacity in the next arc's pattern.
    """
    queue = deque([(start, [])])
    seen_patterns = {start}
    seen_sources = set()
    while queue:
        pattern, path = queue.popleft()
        for source in sources_by_pattern[pattern]:
            if remaining_quotas[source] > 0:
                return [*path, (pattern, source)]
        for source in sources_by_pattern[pattern]:
            if source not in seen_sources:
                seen_sources.add(source)
                neighbors = [
                    neighbor
                    for neighbor in +flows[source]
                    if neighbor not in seen_patterns
                ]
                seen_patterns.update(neighbors)
                queue.extend(
                    (neighbor, [*path, (pattern, source)]) for neighbor in neighbors
                )
    return []


def _augment(
    path: list[tuple[Pattern, Source]],
    capacity: int,
    flows: Mapping[Source, Counter[Pattern]],
    remaining_quotas: dict[Source, int],
) -> int:
    """Augment the flow along a path by its bottleneck capacity and return that amount."""
    reversed_arcs = [
        (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
    ]
    last_source = path[-1][1]
    bottleneck = min(
        capacity,
        remaining_quotas[last_source],
        *(flows[source][pattern] for pattern, source in reversed_arcs),
    )
    for pattern, source in path:
        flows[source][pattern] += bottleneck
    for pattern, source in reversed_arcs:
        flows[source][pattern] -= bottleneck
    remaining_quotas[last_source] -= bottleneck
    return bottleneck
