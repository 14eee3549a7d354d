"""Test the recommender and nearest neighbour search against brute-force reference implementations."""

from __future__ import annotations

import math
import re
import time
from collections import Counter, defaultdict
from random import Random

import pandas as pd
import pyarrow as pa
import pytest

from forkline.operators.nearby import find_nearest_neighbours
from forkline.operators.search import recommend
from forkline.operators.search.patterns import CuisineListIndex
from forkline.operators.search.pools import Catalog, BucketedCatalog
from forkline.operators.search.requests import distinct_searches, with_search_keys
from forkline.operators.search.tiles import Tiles, assign_tiles
from forkline.plans.stored import materialize_with_stats
from forkline.settings import BROADCAST_BYTES, TILE_LISTINGS, TILE_SEARCHES, WINDOW_ROWS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    configured,
    get_physical_plan,
    make_restaurant_rows,
    make_restaurants,
    collect_rows,
    make_table,
)


def _make_catalog() -> list[dict]:
    """Generate a skewed catalog: most restaurants are in one city, and a third have identical attributes."""
    rng = Random(11)
    random_listings = [
        {
            "city": rng.choice(["Alby"] * 8 + ["Brill", "alby"]),
            "cuisines": rng.choice(
                ["Soup", "Soup, Pie", "Pie (Hot)", "Pie Hot", "soup"]
            ),
            "rating": rng.choice([0, 3.5, 3.9, 4, 4.1, round(rng.uniform(2, 4.4), 2)]),
            "cost": rng.choice([100, 500, 1000, rng.randrange(2000)]),
            "votes": rng.choice([0, 10, rng.randrange(40), rng.randrange(5000)]),
        }
        for _ in range(600)
    ]
    return rng.sample(random_listings + [{}] * 300, 900)


def _make_requests() -> list[dict]:
    rng = Random(12)
    return [
        {
            "request_id": n,
            "requested_at": timestamp_at(n),
            "city": rng.choice(["Alby"] * 9 + ["Brill", "Nowhere", None]),
            "budget": rng.choice([1000, 500, -1, None] + [rng.randrange(2500)] * 8),
            "min_rating": rng.choice(
                [0.0] * 8 + [3.5, 4.1, 4.9, rng.uniform(3, 4.5), None, math.nan]
            ),
            "cuisine": rng.choice(
                ["All"] * 5
                + ["", None, "Soup", "^Pie|soup", "Pie (Hot)", "Pie (", "Cake"]
            ),
        }
        for n in range(400)
    ]


CATALOG = _make_catalog()
REQUESTS = _make_requests()


def find_candidates(request: dict, catalog: pd.DataFrame) -> pd.DataFrame:
    city_listings = catalog[catalog.city == request["city"]]
    try:
        pattern = re.compile(
            "" if request["cuisine"] in (None, "All") else request["cuisine"]
        )
    except re.error:
        return city_listings[:0]
    return city_listings.loc[
        [bool(pattern.search(text)) for text in city_listings.cuisines]
    ]


def filter_by_budget_and_rating(request: dict, listings: pd.DataFrame) -> pd.DataFrame:
    if request["budget"] is None or request["min_rating"] is None:
        return listings[:0]
    return listings[
        (listings.cost <= request["budget"])
        & (listings.rating >= request["min_rating"])
    ]


@pytest.fixture(scope="module")
def catalog() -> pd.DataFrame:
    return pd.DataFrame(make_restaurant_rows(CATALOG))


@pytest.fixture(scope="module")
def ranked(catalog) -> dict[int, list[tuple]]:
    """Return each request's expected matches in rank order, as (restaurant_id, votes_pct, score)."""
    rankings = {}
    for request in REQUESTS:
        matches = filter_by_budget_and_rating(
            request, find_candidates(request, catalog)
        )
        votes_pct = matches.votes.rank(pct=True)
        scored = zip(
            matches.restaurant_id,
            votes_pct,
            0.7 * matches.rating + 0.3 * votes_pct,
            strict=True,
        )
        rankings[request["request_id"]] = sorted(
            scored, key=lambda match: (-round(match[2], 9), match[0])
        )
    return rankings


@pytest.fixture
def inputs(spark):
    return make_table(
        spark, "recommend_requests", REQUESTS + REQUESTS[:50]
    ), make_restaurants(spark, CATALOG)


def test_recommendations(inputs, ranked, either_size):
    expected = [
        (request_id, rank_no, *match, rank_no <= 15)
        for request_id, matches in ranked.items()
        for rank_no, match in enumerate(matches[:20], 1)
    ]
    result = recommend.recommend(*inputs)
    assert_same_rows(
        collect_rows(
            result,
            "request_id",
            "rank_no",
            "restaurant_id",
            "votes_pct",
            "score",
            "shown",
        ),
        expected,
    )


def test_match_counts(inputs, catalog, ranked, either_size):
    in_range = [
        len(
            filter_by_budget_and_rating(
                request, catalog[catalog.city == request["city"]]
            )
        )
        for request in REQUESTS
    ]
    expected = [
        (n, count, len(ranked[n]), min(len(ranked[n]), 20))
        for n, count in enumerate(in_range)
    ]
    assert_same_rows(collect_rows(recommend.count_matches(*inputs)), expected)


def test_fallbacks(inputs, catalog, ranked, either_size):
    expected = []
    for n, request in enumerate(REQUESTS):
        if not ranked[n] and not any(
            pd.isna(request[name]) for name in ("city", "budget", "min_rating")
        ):
            pdf = find_candidates(request, catalog)
            min_budget = min(
                pdf.cost[pdf.rating >= request["min_rating"]], default=None
            )
            expected.append(
                (
                    n,
                    len(pdf),
                    min_budget,
                    max(pdf.rating[pdf.cost <= request["budget"]], default=None),
                )
            )
    assert_same_rows(collect_rows(recommend.suggest_fallbacks(*inputs)), expected)


def test_exposure(inputs, ranked, either_size):
    match_counts, ranks = Counter(), defaultdict(list)
    for matches in ranked.values():
        match_counts.update(match[0] for match in matches)
        for rank_no, match in enumerate(matches[:15], 1):
            ranks[match[0]].append(rank_no)
    expected = [
        (
            n,
            count,
            len(ranks[n]),
            ranks[n].count(1),
            sum(ranks[n]) / len(ranks[n]) if ranks[n] else None,
        )
        for n, count in match_counts.items()
    ]
    assert_same_rows(
        collect_rows(recommend.compute_exposure(*inputs).drop("city")), expected
    )


def get_tile_sizes(requests, catalog) -> list[tuple[int, int]]:
    """Return the number of listing rows and search rows shuffled to each tile."""
    searches = materialize_with_stats(distinct_searches(with_search_keys(requests)))
    tiles = assign_tiles(Catalog.of(catalog).members(searches.rows), searches)
    return collect_rows(
        tiles.apply(
            lambda a, b: pa.table({"a": [len(a)], "b": [len(b)]}), "a long, b long"
        )
    )


def test_tile_sizes_are_bounded_despite_city_skew_and_duplicates(
    spark, inputs, as_if_large
):
    sizes = get_tile_sizes(*inputs)
    assert max(num_listings for num_listings, _ in sizes) < 1.5 * TILE_LISTINGS.of(
        spark
    )
    assert max(num_searches for _, num_searches in sizes) < 1.5 * TILE_SEARCHES.of(
        spark
    )


def test_shuffle_size_scales_linearly_with_hot_city_listings_and_searches(spark):
    def count_shuffled_rows(size: int) -> int:
        rng = Random(size)

        def sample_cuisine() -> str:
            return f"Fare {rng.randrange(size // 50)};"

        listings = [
            {
                "cuisines": sample_cuisine(),
                "cost": 500 * rng.randrange(8),
                "rating": rng.randrange(5),
                "votes": n,
            }
            for n in range(size)
        ]
        requests = [
            {
                "city": "Alby",
                "budget": rng.randrange(5000),
                "min_rating": rng.uniform(0, 4),
                "cuisine": cuisine,
            }
            for _ in range(size // 4)
            for cuisine in ("All", sample_cuisine())
        ]
        return sum(
            map(
                sum,
                get_tile_sizes(
                    make_table(spark, "recommend_requests", requests),
                    make_restaurants(spark, listings),
                ),
            )
        )

    with configured(spark, {TILE_LISTINGS.key: 200}):
        assert count_shuffled_rows(8000) / count_shuffled_rows(4000) == pytest.approx(
            2, abs=0.1
        )


@pytest.fixture
def overlapping_pools(spark):
    """Return ten requests with distinct cuisine patterns and 200 listings that match every pattern."""
    requests = [
        {
            "request_id": n,
            "city": "Alby",
            "budget": 1000,
            "min_rating": 0.0,
            "cuisine": f"Soup|Fare {n}",
        }
        for n in range(10)
    ]
    return make_table(spark, "recommend_requests", requests), make_restaurants(
        spark, [{"votes": n} for n in range(200)]
    )


def test_listing_matching_multiple_patterns_is_shuffled_once(overlapping_pools):
    assert get_tile_sizes(*overlapping_pools) == [(200, 10)]


def test_exposure_does_not_materialize_listing_pattern_pairs(
    overlapping_pools, most_rows_stored
):
    rows = collect_rows(
        recommend.compute_exposure(*overlapping_pools),
        "restaurant_id",
        "times_matched",
        "times_shown",
    )
    assert sorted(rows) == [(n, 10, 10 * (n > 185)) for n in range(1, 201)]
    assert most_rows_stored() == 200


def test_search_prunes_bands_that_cannot_contain_top_results(spark, monkeypatch):
    rng = Random(15)
    search_counts = []
    original_apply = Tiles.apply

    def spy_apply(tiles, func, schema):
        search_counts.append(tiles.searches.count())
        return original_apply(tiles, func, schema)

    monkeypatch.setattr(Tiles, "apply", spy_apply)
    listings = [
        {"rating": rng.randrange(50) / 10, "votes": max(n, 50)} for n in range(1000)
    ]
    requests = make_table(
        spark,
        "recommend_requests",
        [{"request_id": 1, "city": "Alby", "budget": 500, "min_rating": 1.0}],
    )
    with configured(spark, {TILE_LISTINGS.key: 5}):
        result = recommend.recommend(
            requests,
            BucketedCatalog(make_restaurants(spark, listings)).around(requests),
        )

    matches = pd.DataFrame(make_restaurant_rows(listings)).query("rating >= 1")
    matches["worse"] = -(
        0.7 * matches.rating + 0.3 * matches.votes.rank(pct=True)
    ).round(9)
    expected_ids = matches.sort_values(["worse", "restaurant_id"]).restaurant_id[:20]
    assert sorted(collect_rows(result, "rank_no", "restaurant_id")) == list(
        enumerate(expected_ids, 1)
    )
    assert search_counts[0] > 180 and search_counts[-1] < 25


def test_bucketed_catalog_prunes_partitions_to_requested_cities(spark, inputs):
    requests, catalog = inputs
    pruned = BucketedCatalog(catalog).around(requests.where("city = 'Brill'"))
    assert collect_rows(pruned.listings.select("city").distinct()) == [("Brill",)]
    assert "PartitionFilters" in get_physical_plan(pruned.listings)


def haversine_km(a: dict, b: dict) -> float:
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b[key] - a[key]) / 2) for key in ("latitude", "longitude")
    )
    cos_lat_product = math.cos(math.radians(a["latitude"])) * math.cos(
        math.radians(b["latitude"])
    )
    return (
        2
        * 6371
        * math.asin(
            min(1.0, math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )


def test_nearest_neighbours(spark, either_size):
    rng = Random(13)

    def make_cluster(
        latitude: float, longitude: float, spread: float, count: int, city: str = "Alby"
    ) -> list[dict]:
        return [
            {
                "city": city,
                "latitude": latitude + rng.uniform(-spread, spread),
                "longitude": (longitude + rng.uniform(-spread, spread) + 180) % 360
                - 180,
            }
            for _ in range(count)
        ]

    locations = [
        *make_cluster(50, 10, 0, 150),
        *make_cluster(50, 10, 1e-7, 30),
        *make_cluster(50, 10, 1e-3, 100),
        *make_cluster(50, 10, 0.1, 100),
        *make_cluster(50, 10, 0.01, 3, "Brill"),
        *make_cluster(-17, 180, 0.02, 40),
        *(
            {"latitude": 89.995, "longitude": longitude}
            for longitude in (-170, -60, 5, 100, 131)
        ),
        *[{"latitude": 0, "longitude": 0}, {"latitude": 91}] * 2,
    ]
    rng.shuffle(locations)
    valid_rows = [
        row for row in make_restaurant_rows(locations) if row["latitude"] not in (0, 91)
    ]
    expected = []
    for row in valid_rows:
        distances = [
            (haversine_km(row, other), other["restaurant_id"])
            for other in valid_rows
            if other["city"] == row["city"]
        ]
        neighbours = sorted(
            (round(km, 6), n, km)
            for km, n in distances
            if km <= 2 and n != row["restaurant_id"]
        )
        expected += [
            (row["restaurant_id"], rank_no, n, km)
            for rank_no, (_, n, km) in enumerate(neighbours[:3], 1)
        ]
    assert_same_rows(
        collect_rows(find_nearest_neighbours(make_restaurants(spark, locations))),
        expected,
    )


@pytest.mark.parametrize("limits", [{}, {BROADCAST_BYTES.key: 0, WINDOW_ROWS.key: 50}])
def test_neighbour_pairs_are_not_materialized(spark, most_rows_stored, limits):
    locations = [{"latitude": 50 + n / 1000} for n in range(100)] + [
        {"latitude": 50}
    ] * 25
    with configured(spark, limits):
        assert len(
            collect_rows(find_nearest_neighbours(make_restaurants(spark, locations)))
        ) == 3 * len(locations)
    assert most_rows_stored() <= len(locations)


def test_nearest_neighbours_with_null_and_duplicate_keys(spark, either_size):
    rows = [(n, "Alby", 50.0, 10.0) for n in (1, 2, 3, 4, 4, 5, 5)]
    rows += [(n, "Brill", 50.0, 10.0) for n in (None, 6, 7, 8, 9)]
    rows += [(n, None, 50.0, 10.0) for n in range(10, 16)]
    rows += [(5, "", 50.0, 10.0), (16, "", 50.0, 10.0), (17, "Alby", None, 10.0)]
    locations = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["restaurant_id", "city", "latitude", "longitude"])
    )
    neighbours = [
        (1, [2, 3, 4]),
        (2, [1, 3, 4]),
        (3, [1, 2, 4]),
        (4, [1, 2, 3]),
        (5, [1, 2, 3]),
        (5, [1, 2, 3]),
    ]
    neighbours += [
        (6, [7, 8]),
        (7, [6, 8]),
        (8, [6, 7]),
        (9, [6, 7]),
        (5, [16]),
        (16, [5]),
    ]
    expected = [
        (n, rank_no, other, 0.0)
        for n, others in neighbours
        for rank_no, other in enumerate(others, 1)
    ]
    assert_same_rows(collect_rows(find_nearest_neighbours(locations)), expected)
    assert find_nearest_neighbours(locations.where("latitude IS NULL")).isEmpty()


@pytest.mark.parametrize("pattern", ["(.*)*!", r"(\w+\W*)*!$", "(.|.)" * 40 + "!"])
def test_cuisine_index_avoids_catastrophic_backtracking(pattern):
    cuisines = ", ".join(["Crêpes"] * 28)
    start_time = time.monotonic()
    assert CuisineListIndex(pa.array([cuisines, cuisines + "!"])).search(
        pattern
    ).tolist() == [False, True]
    assert time.monotonic() - start_time < 1


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_cuisine_index_matches_re_search():
    rng = Random(14)
    cuisine_lists = [
        "Soup",
        "Soup, Pie",
        "Pie (Hot)",
        "Pie Hot",
        "soup",
        "Sou",
        "Souppp",
        "Éclair",
        "a|b",
        "",
    ]
    cuisine_lists += ["Pie\n", "Pie\u00a0Hot", "É", "٣", "ſoup"]
    tokens = [
        "Soup",
        "Pie",
        "Hot",
        "p",
        "Écl",
        ", ",
        " ",
        "(?i)",
        "{0}",
        "[op]",
        r"\(",
        r"\w",
        *"|||^$().*+?",
    ]
    tokens += [
        r"\s",
        r"\D",
        r"\b",
        r"\B",
        r"\Z",
        r"[^\w]",
        r"[\W]",
        "{,2}",
        "[[:alpha:]]",
        "(?=p)",
    ]
    index = CuisineListIndex(pa.array(cuisine_lists))
    for pattern in (
        "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(5000)
    ):
        try:
            expected = [
                bool(re.search(pattern, cuisines)) for cuisines in cuisine_lists
            ]
        except re.error:
            expected = [False] * len(cuisine_lists)
        assert index.search(pattern).tolist() == expected, pattern
