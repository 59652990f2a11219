import random
from collections import Counter
from functools import partial
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadrank.llm.mixing import (
    MixSettings,
    cycled_weights,
    flow,
    mix_sources,
    source_quotas,
)
from tests.llm.corpus import collect_by_id, collect_concurrently
from tests.support import make_df

RNG = random.Random(10)
PATTERNS = [["a"], ["b"], ["b"], ["a", "b"], ["b", "a", "a"], ["b", "c"], [None]]
ROWS = [(doc_id, RNG.randint(1, 40), RNG.choice(PATTERNS)) for doc_id in range(700)]
EDGE_CASE_ROWS = [
    (-1, None, ["a"]),
    (-2, 0, ["a"]),
    (-3, 0, None),
    (-4, 0, []),
    (None, 9, []),
    ROWS[0],
]


@pytest.fixture(scope="module")
def results(spark, spread_out):
    def run_mix(session, rows, **overrides):
        input_df = session.createDataFrame(
            rows, "doc_id long, size long, sources array<string>"
        )
        corpus_df = input_df.coalesce(2).selectExpr(
            "*", "'extra' AS pattern", "'extra' AS copies"
        )
        mix = mix_sources(
            corpus_df,
            partial(cycled_weights, cycle=(5, 2, 1)),
            MixSettings(**overrides),
        )
        copy_counts_df = mix.apply(corpus_df).groupBy("doc_id", "pattern").count()
        return mix.documents.join(copy_counts_df, "doc_id", "left")

    return collect_concurrently(
        spark,
        {
            "mix": lambda: run_mix(spark, ROWS + EDGE_CASE_ROWS),
            "relaid": lambda: run_mix(spread_out, EDGE_CASE_ROWS + ROWS[::-1]),
            "reseeded": lambda: run_mix(spark, ROWS, seed=1),
            "too much": lambda: run_mix(spark, ROWS, budget_share=50),
            "no rows": lambda: run_mix(spark, []),
        },
    )


def test_sampled_sizes_approximate_source_weights(results):
    sampled_sizes = Counter()
    for row in results["mix"]:
        assert (
            set(row.counted_for) <= set(row.sources)
            and row.copies == len(row.counted_for) <= 3
        )
        for source in row.counted_for:
            sampled_sizes[source] += row.size
    total_size = sum(size for _, size, _ in ROWS)
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert sampled_sizes == pytest.approx(
        {key: total_size * weight / 13 for key, weight in weights.items()}, abs=50
    )


def test_shared_documents_are_assigned_to_minimize_oversampling(results):
    shared_docs = [row for row in results["mix"] if row.sources == ["a", "b"]]
    assert {source for row in shared_docs for source in row.counted_for} == {"a"}
    assert max(row.copies for row in results["mix"] if None not in row.sources) == 1


def test_mix_depends_on_seed_but_not_partitioning_or_row_order(results):
    assert collect_by_id(results["mix"]) == collect_by_id(results["relaid"])
    assert any(
        row != collect_by_id(results["mix"])[row.doc_id]
        for row in results["reseeded"][:50]
    )


def test_applying_mix_replicates_full_rows(results):
    for row in results["mix"]:
        assert (row["count"] or 0, row.pattern) == (
            row.copies,
            "extra" if row.copies else None,
        )


def test_invalid_rows_are_not_sampled_and_copies_are_capped(results):
    assert [row.copies for row in results["mix"] if row.doc_id < 0] == [0] * 4
    assert {row.copies for row in results["too much"]} == {3}
    assert results["no rows"] == []


def test_excess_quota_from_capped_sources_is_redistributed(spark):
    sources_df = make_df(
        spark,
        source=["tiny", "small", "large", None, "unwanted"],
        source_size=[10, 100, 1000, 1000, 1000],
        weight=[5, 2, 1, 2, 0],
    )
    targets = {
        row.source: row.target for row in source_quotas(sources_df, 1230, 3).collect()
    }
    assert targets == {"tiny": 30, "small": 300, "large": 300, None: 600, "unwanted": 0}


@settings(max_examples=60)
@given(
    st.lists(
        st.sampled_from(["x", "y", "xy", "yz"]), min_size=1, max_size=3, unique=True
    ),
    st.lists(st.integers(1, 2), min_size=3, max_size=3),
    st.lists(st.integers(0, 4), min_size=3, max_size=3),
)
def test_solver_finds_min_cost_max_flow(patterns, sizes, quotas):
    sizes, quotas = dict(zip(patterns, sizes)), dict(zip("xyz", quotas))
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def evaluate_flow(amounts):
        pattern_flow, source_flow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            pattern_flow[pattern] += amount
            source_flow[source] += amount
        feasible = source_flow <= Counter(quotas) and all(
            pattern_flow[key] <= 2 * sizes[key] for key in pattern_flow
        )
        cost = sum(
            unit / sizes[key]
            for key in pattern_flow
            for unit in range(1, pattern_flow[key] + 1)
        )
        return feasible, pattern_flow.total(), -cost

    allocations = flow.solve_min_cost_flow(
        sizes, {pattern: pattern for pattern in patterns}, quotas, 2
    )
    actual = evaluate_flow([allocations[source][pattern] for pattern, source in arcs])
    assert actual == max(map(evaluate_flow, product(range(5), repeat=len(arcs))))
