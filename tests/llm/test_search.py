import math

import numpy as np
import pyarrow as pa

from leadrank.llm.search import SearchSettings, buckets, quantized, top_inner_products
from leadrank.llm.search.buckets import (
    INT64_INFO,
    CoordinateRanges,
    Vectors,
    search_segment,
)
from tests.llm.corpus import collect_concurrently
from tests.support import make_df

SMALL_TILE_SETTINGS = SearchSettings(query_block=7, segment=40, bucket=16)


def generate_vectors():
    rng = np.random.default_rng(8)
    scaled = rng.normal(size=(300, 4)) * rng.lognormal(2, 1, (300, 1))
    edge_cases = [None, [1, None], [], [0] * 4, [5], [-(2**40), 1, 2, 3], [2**62] * 4]
    return dict(
        enumerate(edge_cases + [[30, -30, 1, 0]] * 40 + scaled.astype(int).tolist())
    )


VECTORS = generate_vectors()


def brute_force_top_k(queries, candidates, k, exclude_self=True):
    def filter_valid(vectors):
        return {
            key: vector
            for key, vector in vectors.items()
            if vector is not None and None not in vector
        }

    rows = []
    for query_id, query in filter_valid(queries).items():
        scores = {
            vec_id: max(
                min(sum(a * b for a, b in zip(query, vector)), INT64_INFO.max),
                INT64_INFO.min,
            )
            for vec_id, vector in filter_valid(candidates).items()
            if vec_id != query_id or not exclude_self
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def test_search_matches_brute_force(spark):
    def make_vectors_df(vectors):
        values = pa.array(list(vectors.values()) * 2, pa.list_(pa.int64()))
        df = make_df(
            spark, vec_id=pa.array(list(vectors) * 2, pa.int64()), vector=values
        )
        return df.selectExpr("*", "'extra' AS norm", "'extra' AS block")

    queries = {
        key: vector for key, vector in VECTORS.items() if key < 10 or key % 5 == 0
    }
    random_vectors = dict(list(VECTORS.items())[47:])
    three_vectors = {1: [1, 2], 2: [-3, -4], 3: [1, 2]}
    cases = {
        "odd": (queries, VECTORS, 5, True),
        "skipping segments": (
            dict(list(random_vectors.items())[::6]),
            random_vectors,
            3,
            False,
        ),
        "fewer than k": (three_vectors, three_vectors, 5, True),
        "no candidates": (three_vectors, {}, 5, True),
        "no queries": ({}, three_vectors, 5, True),
    }
    searches = {
        name: lambda case=case: top_inner_products(
            *map(make_vectors_df, case[:2]), *case[2:], SMALL_TILE_SETTINGS
        )
        for name, case in cases.items()
    }
    for name, rows in collect_concurrently(spark, searches).items():
        assert sorted(rows) == brute_force_top_k(*cases[name]), name


def sort_by_norm(values):
    norms = np.linalg.norm(values, axis=1)
    return Vectors(np.arange(len(values)), norms, values)[
        np.argsort(-norms, kind="stable")
    ]


def test_norm_and_coordinate_pruning_are_applied_and_exact(monkeypatch):
    rng = np.random.default_rng(9)
    directions = rng.normal(size=(6000, 3))
    scales = np.where(np.arange(6000) < 4000, 1000, 300) / np.linalg.norm(
        directions, axis=1
    )
    segment = sort_by_norm((directions * scales[:, None]).astype(np.int64))
    queries, recorded_masks = segment[::200], []

    class CoordinateRangesSpy(CoordinateRanges):
        def candidates(self, mask):
            recorded_masks.append(mask)
            return super().candidates(mask)

    monkeypatch.setattr(buckets, "CoordinateRanges", CoordinateRangesSpy)
    query_indices, vec_ids, scores = search_segment(
        queries, np.full(30, INT64_INFO.min), segment, 2, 500, True
    )
    vector_dicts = (
        dict(zip(vectors.ids.tolist(), vectors.values.tolist()))
        for vectors in (queries, segment)
    )
    expected = [(row[0], *row[2:]) for row in brute_force_top_k(*vector_dicts, 2)]
    assert sorted(zip(queries.ids[query_indices], vec_ids, scores)) == sorted(expected)
    assert len(recorded_masks) == 8, "the buckets of short vectors are never opened"
    assert not recorded_masks[0].any() and recorded_masks[-1].all()


def test_quantization_rounds_down_and_nulls_non_finite_values(spark):
    df = make_df(spark, vector=[[0.999, -0.001, math.nan, -math.inf, None], None])
    assert [row[0] for row in df.select(quantized("vector", 256)).collect()] == [
        [255, -1, None, None, None],
        None,
    ]
