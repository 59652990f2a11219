import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadrank.llm.jaccard import JoinSettings, jaccard_join
from leadrank.llm.jaccard.families import Family
from leadrank.llm.jaccard.index import probe_posting_lists
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_concurrently,
    documents,
    generate_text,
    split_words,
)

# Low limits split families, tile posting lists and treat only some frequent shingles as hot.
LOW_LIMIT_SETTINGS = JoinSettings(
    family_sets=4, family_tokens=400, list_entries=3, max_hot_shingles=60
)
LOW_THRESHOLD_SETTINGS = JoinSettings(width=2, percent=50, family_sets=6)


def generate_corpus():
    rng = random.Random(3)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = [f"edit{rng.randrange(4)}"]
        return words

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "two words more",
    ]
    for length, n_copies in ((40, 8), (70, 45), (200, 12), (5000, 2)):
        original = generate_text(rng, length).split()
        texts += [
            " ".join(apply_random_edits(original, rng.randint(0, 3)))
            for _ in range(n_copies)
        ]
    # Add a transitive chain with disjoint ends, a common passage and a pair with similarity exactly 0.8.
    chain_words = generate_text(rng, 300).split()
    shared_passage = generate_text(rng, 60)
    threshold_words = generate_text(rng, 14).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        shared_passage + generate_text(rng, rng.randint(1, 40)) for _ in range(25)
    ]
    texts += [" ".join(threshold_words[:length]) for length in (14, 12, 10)]
    rng.shuffle(texts)
    return {7 * i - 100: text for i, text in enumerate(texts)}


def brute_force_components(texts, join_settings):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - join_settings.width + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + join_settings.width]) for start in starts
        }
    component_ids, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= join_settings.percent * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in component_ids.items()
            }
    return sorted(
        (key, len(shingles[key]), component_ids[key], degrees[key]) for key in shingles
    )


TEXTS = generate_corpus()


@pytest.fixture(scope="module")
def results(spread_out):
    rows = [*TEXTS.items(), *list(TEXTS.items())[:30], (None, "two words")]
    corpus_df = documents(spread_out, rows, ["size", "digest", "component_id"])
    return collect_concurrently(
        spread_out,
        {
            "usual": lambda: jaccard_join(corpus_df),
            "cramped": lambda: jaccard_join(corpus_df, LOW_LIMIT_SETTINGS),
            "loose": lambda: jaccard_join(corpus_df, LOW_THRESHOLD_SETTINGS),
            "no rows": lambda: jaccard_join(documents(spread_out, [])),
        },
    )


@pytest.mark.parametrize(
    ("case", "rule"),
    [
        ("usual", JoinSettings()),
        ("cramped", LOW_LIMIT_SETTINGS),
        ("loose", LOW_THRESHOLD_SETTINGS),
    ],
)
def test_degrees_and_components_match_brute_force(results, case, rule):
    assert sorted(results[case]) == brute_force_components(TEXTS, rule)


def test_empty_input_returns_no_rows(results):
    assert results["no rows"] == []


@settings(max_examples=100)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 9), st.integers(0, 12)), min_size=1
    )
)
def test_posting_list_candidates_match_brute_force(entries):
    pairs = [
        pair
        for batch in probe_posting_lists(*np.array(entries).T)
        for pair in zip(*batch)
    ]
    assert sorted(map(sorted, pairs)) == [
        [i, j]
        for (i, a), (j, b) in combinations(enumerate(entries), 2)
        if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
    ]


SETS_STRATEGY = st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=6)


@settings(max_examples=100)
@given(SETS_STRATEGY, SETS_STRATEGY)
def test_pivot_based_matches_are_exact_for_arbitrary_sets(left, right):
    def build_family(sets):
        sizes = np.array([len(token_set) for token_set in sets])
        return Family.around_pivot(
            sizes, sizes, sizes, [np.array(sorted(token_set)) for token_set in sets]
        )

    expected = [[2 * len(a & b) >= len(a | b) for b in right] for a in left]
    assert (
        build_family(left).links(build_family(right), LOW_THRESHOLD_SETTINGS).tolist()
        == expected
    )
