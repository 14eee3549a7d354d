"""Tests for exact top-k search, checked against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from forkline.llm.pivot_search import build_index, search
from tests.llm.corpus import make_df, with_extra_columns
from tests.support import collect_rows, count_shuffled_rows


def make_vectors_df(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows)


def brute_force(points, query_ids, k):
    for query_id in query_ids:
        scores = points @ points[query_id]
        ranked_ids = sorted(
            (vec_id for vec_id in range(len(points)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def make_clustered_points(rng, count):
    return rng.normal(size=(16, 8))[rng.integers(16, size=count)] * 100 + rng.normal(
        size=(count, 8)
    )


DISTRIBUTIONS = {
    "clusters": lambda rng: make_clustered_points(rng, 900),
    "uneven lengths": lambda rng: rng.normal(size=(900, 3))
    * rng.lognormal(3, 1, size=(900, 1)),
    "ties and a flood of copies": lambda rng: np.where(
        rng.random((900, 1)) < 0.4, 2, rng.integers(-2, 3, (900, 4))
    ),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_results_match_brute_force(spark, either_size, shape):
    points = np.floor(DISTRIBUTIONS[shape](np.random.default_rng(1))).astype(float)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, pivot_count=6, segment_size=70)
    result_df = search(
        index,
        vectors_df.filter("vec_id % 9 = 0"),
        k=5,
        block_size=40,
        ring_size=8,
        blocks_per_task=2,
    )
    assert sorted(collect_rows(result_df)) == list(
        brute_force(points, range(0, 900, 9), 5)
    )
    assert index.segments.filter("length(ids) > 8 * 70").isEmpty()


def test_bounds_prune_distant_segments(spark):
    rng = np.random.default_rng(2)

    def measure_shuffled_rows(points):
        vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
        return count_shuffled_rows(
            search(
                build_index(vectors_df, segment_size=50),
                vectors_df.filter("vec_id % 10 = 0"),
                k=3,
            )
        )

    clustered = make_clustered_points(rng, 2000)
    assert 3 * measure_shuffled_rows(
        clustered / np.linalg.norm(clustered, axis=1, keepdims=True)
    ) < measure_shuffled_rows(rng.normal(size=(2000, 64)))


def test_small_norm_queries_preserve_ranking_and_pruning(spark):
    points = np.floor(make_clustered_points(np.random.default_rng(3), 2000))
    index = build_index(
        make_vectors_df(spark, enumerate(points.tolist())), segment_size=50
    )

    def search_scaled_queries(scale):
        return search(
            index,
            make_vectors_df(
                spark, [(n, list(points[n] * scale)) for n in range(0, 2000, 10)]
            ),
            k=3,
        )

    small_norm_df = search_scaled_queries(2**-10)
    assert count_shuffled_rows(small_norm_df) < 1.2 * count_shuffled_rows(
        search_scaled_queries(1)
    )
    expected = [row[:3] for row in brute_force(points, range(0, 2000, 10), 3)]
    assert sorted(collect_rows(small_norm_df, "query_id", "rank", "vec_id")) == expected


def test_handles_edge_case_vectors_duplicate_ids_and_column_name_collisions(spark):
    invalid_rows = [
        (4, None),
        (5, [1, None]),
        (6, [math.nan, 1]),
        (7, [math.inf, 1]),
        (None, [9, 9]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            (0, [1, 2]),
            (0, [1, 2]),
            (1, [3]),
            (2, []),
            (3, [-1, -1]),
            (3, [5, 5]),
            *invalid_rows,
        ],
    )
    vectors_df = with_extra_columns(
        vectors_df, "id", "vector", "pivot", "score", "rank"
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2, 3)"), k=5
    )
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 0.0),
        (0, 3, 3, -3.0),
    ]


@pytest.mark.parametrize(("indexed", "asked"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_queries_or_candidates(spark, indexed, asked):
    vectors_df = make_vectors_df(spark, [(0, [1, 2])])
    assert search(
        build_index(vectors_df.limit(indexed)), vectors_df.limit(asked), k=5
    ).isEmpty()
