"""Test the iterative and approximate graph operators against in-memory reference implementations."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from forkline.operators.graph.communities import detect_communities
from forkline.operators.graph.components import connected_components
from forkline.operators.graph.pagerank import pagerank
from forkline.operators.graph.similarity import similar_cities
from forkline.settings import BLOCK_EDGES
from tests.support import assert_same_rows, configured, collect_rows


def make_cuisine_graph(spark, weights: Counter):
    edges = [
        {"city": city, "cuisine": cuisine, "weight": weight}
        for (city, cuisine), weight in weights.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(edges))


def make_regional_weights(num_cities: int) -> Counter:
    """Generate edge weights for three regional clusters, one shared cuisine and two isolated edge-case components."""
    rng = Random(21)
    weights = Counter({("Twin", "Twin"): 2, ("", "Lone Fare"): 1})
    for n in range(num_cities):
        cuisines = [
            "Bread",
            f"fare {rng.randrange(3)}.0",
            *(f"fare {n % 3}.{k}" for k in range(6)),
        ]
        weights.update(
            (f"city {n}", rng.choice(cuisines)) for _ in range(rng.randrange(15, 40))
        )
    return weights


def test_connected_components_converges_on_long_chain(spark):
    chain = [
        (f"town {n + offset:03}", f"fare {n}") for n in range(60) for offset in (0, 1)
    ]
    edges = spark.createDataFrame(
        [*chain, *chain, ("fare 1", "town 000"), ("Zed", "town 000")], ["src", "dst"]
    )
    vertex_counts = Counter(
        collect_rows(connected_components(edges), "type", "component", "component_size")
    )
    assert vertex_counts == {
        ("city", "town 000", 121): 61,
        ("cuisine", "town 000", 121): 60,
        ("city", "Zed", 3): 2,
        ("cuisine", "Zed", 3): 1,
    }


def test_pagerank_matches_power_iteration_without_broadcasts(spark, as_if_large):
    weights = make_regional_weights(12)
    vertices = sorted(
        {
            vertex
            for city, cuisine in weights
            for vertex in ((city, "city"), (cuisine, "cuisine"))
        }
    )
    adjacency = np.zeros((len(vertices), len(vertices)), int)
    for (city, cuisine), weight in weights.items():
        adjacency[
            vertices.index((city, "city")), vertices.index((cuisine, "cuisine"))
        ] = weight
    adjacency += adjacency.T
    degrees, scores = adjacency.sum(axis=0), np.full(len(vertices), 1 / len(vertices))
    for _ in range(6):
        scores = 0.15 / len(vertices) + 0.85 * adjacency @ (scores / degrees)
    expected = [
        (*vertex, int(degrees[n]), scores[n]) for n, vertex in enumerate(vertices)
    ]
    assert_same_rows(
        collect_rows(pagerank(make_cuisine_graph(spark, weights), iterations=6)),
        expected,
    )


def test_detect_communities_recovers_regions_and_reports_modularity(spark):
    weights = make_regional_weights(45)
    rows = collect_rows(detect_communities(make_cuisine_graph(spark, weights)))
    labels = {
        (name, vertex_type): community for name, vertex_type, community, _ in rows
    }
    internal_weight = 0
    degrees = Counter()
    total_weight = weights.total()
    for (city, cuisine), weight in weights.items():
        internal_weight += weight * (labels[city, "city"] == labels[cuisine, "cuisine"])
        degrees[labels[city, "city"]] += weight
        degrees[labels[cuisine, "cuisine"]] += weight
    modularity = internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )

    assert (
        len(rows)
        == len(labels)
        == len({city for city, _ in weights}) + len({cuisine for _, cuisine in weights})
    )
    assert [row[3] for row in rows] == pytest.approx([modularity] * len(rows))
    assert modularity > 0.4
    assert Counter(labels.values())[labels["Twin", "city"]] == 2


@pytest.mark.parametrize("tolerance", [0.05, 1e-9])
def test_similar_cities_approximate_exact_top_k(spark, tolerance):
    weights = make_regional_weights(200)
    vectors = pd.Series(weights).unstack(fill_value=0)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T

    scores_by_city = {city: [] for city in vectors.index}
    result = similar_cities(make_cuisine_graph(spark, weights), tolerance=tolerance)
    for city, _, other_city, similarity in sorted(collect_rows(result)):
        assert city != other_city
        assert similarity == pytest.approx(cosines.loc[city, other_city])
        scores_by_city[city].append(similarity)

    assert scores_by_city.pop("Twin") == scores_by_city.pop("") == []
    errors = [
        max(cosines[city].drop(city).nlargest(5) - scores)
        for city, scores in scores_by_city.items()
    ]
    assert np.mean(np.array(errors) <= tolerance) >= 0.985


def make_town_weights(n_towns: int, n_cuisines: int) -> Counter:
    """Give each town one to three equally weighted cuisines, so that many towns have identical vectors."""
    rng = Random(22)
    return Counter(
        (f"town {n}", f"fare {k}")
        for n in range(n_towns)
        for k in rng.sample(range(n_cuisines), 1 + n % 3)
    )


def compute_ranking_errors(result, weights: Counter) -> np.ndarray:
    """Return each city's largest similarity gap to the exact top five, compared rank by rank.

    Also assert that the reported cosine similarities are exact and that no pair is duplicated.
    """
    vectors = pd.Series(weights).unstack(fill_value=0)
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)
    pdf = result.toPandas()
    actual_scores = np.zeros((len(unit_vectors), 5))
    city_idx = vectors.index.get_indexer(pdf.city)
    other_idx = vectors.index.get_indexer(pdf.other_city)
    assert (
        np.allclose(pdf.similarity, cosines[city_idx, other_idx])
        and not pdf.duplicated(["city", "other_city"]).any()
    )
    actual_scores[city_idx, pdf.rank_no - 1] = pdf.similarity
    return (-np.sort(-cosines, axis=1)[:, :5] - actual_scores).max(axis=1)


def test_similar_cities_stay_accurate_with_duplicate_vectors(spark):
    weights = make_town_weights(5000, 50)
    assert (
        compute_ranking_errors(
            similar_cities(make_cuisine_graph(spark, weights)), weights
        ).max()
        <= 0.05
    )


def test_similar_cities_are_exact_at_zero_tolerance_despite_poor_initial_candidates(
    spark, as_if_large, monkeypatch
):
    for name in ("_LEADERS", "_AHEAD", "_BREADTH", "_SEEDS"):
        monkeypatch.setattr(f"forkline.operators.graph.similarity.{name}", 1)
    weights = make_regional_weights(60) + make_town_weights(150, 6)
    weights.update(
        {
            (f"{city} doubled", cuisine): 2 * weight
            for (city, cuisine), weight in weights.items()
        }
    )
    assert (
        compute_ranking_errors(
            similar_cities(make_cuisine_graph(spark, weights), tolerance=0), weights
        ).max()
        < 1e-9
    )


def test_similar_cities_on_dense_graph_do_not_materialize_all_pairs(
    spark, most_rows_stored
):
    rng, num_towns = Random(23), 600
    cuisine_lists = [
        [*rng.sample(range(30), 10), rng.randrange(30, 200)] for _ in range(num_towns)
    ]
    weights = Counter(
        (f"town {n}", f"fare {k}")
        for n, cuisines in enumerate(cuisine_lists)
        for k in cuisines
    )
    with configured(spark, {BLOCK_EDGES.key: 1500}):
        result = similar_cities(make_cuisine_graph(spark, weights))
    assert most_rows_stored() <= 60 * num_towns
    assert compute_ranking_errors(result, weights).max() < 1e-9
