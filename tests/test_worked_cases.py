"""Small test cases with hand-computed expected results, independent of the project's SQL.

The chat questions and exports are synthetic test data.
"""

from __future__ import annotations

import math
from random import Random

import pytest

from forkline.ml.drift import compute_input_drift
from forkline.operators import (
    cities,
    delivery,
    demand,
    events,
    insights,
    quality,
    revisions,
)
from forkline.operators.mentions import find_mentions
from forkline.plans.stored import materialize
from forkline.sources.exports import parse_deliveries
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event,
    export_bytes,
    listings,
    messages,
    make_record,
    make_restaurants,
    collect_rows,
    count_shuffled_rows,
    make_table,
)

HOUR, DAY = 3600, 86_400


def test_city_scorecard(spark):
    rows = [
        {"name": "Top", "rating": 5, "cost": 900, "votes": 10, "cuisines": "Soup, Pie"},
        {"name": "Busy", "rating": 3, "cost": 300, "votes": 30},
        {"name": "New", "rating": 0, "cost": 100, "votes": 0},
        {"name": "Tie", "rating": 5, "cost": 100, "votes": 0},
        {"name": "Lone", "city": "Brill", "votes": 0},
    ]
    expected = [
        ("Alby", 4, 1, 3.25, 3.5, 200.0, 2, "Top", "New", "Busy"),
        ("Brill", 1, 0, 4.0, None, 500.0, 1, "Lone", "Lone", "Lone"),
    ]
    assert_same_rows(
        collect_rows(cities.build_city_scorecards(make_restaurants(spark, rows))),
        expected,
    )


def test_pareto_frontier(spark):
    cost_rating_pairs = [(100, 3), (100, 3), (100, 2), (200, 3), (300, 4.5), (400, 4)]
    rows = [{"cost": cost, "rating": rating} for cost, rating in cost_rating_pairs] + [
        {"city": "Brill", "rating": 1}
    ]
    assert sorted(
        collect_rows(
            cities.find_pareto_frontier(make_restaurants(spark, rows)), "restaurant_id"
        )
    ) == [(1,), (2,), (5,), (7,)]


def test_restaurant_chains(spark):
    branches = [
        ("Pie Hut", "Alby", 3),
        ("pie  hut", "Brill", 5),
        ("Pie Hut", "Brill", 0),
        *[("Solo", "Alby", 4)] * 2,
    ]
    restaurants_df = make_restaurants(
        spark,
        [
            {"name": name, "city": city, "rating": rating}
            for name, city, rating in branches
        ],
    )
    assert collect_rows(cities.find_restaurant_chains(restaurants_df)) == [
        ("pie hut", 3, 2, 4.0, "Brill")
    ]


def test_location_outliers(spark):
    coordinates = [(50, 10)] * 3 + [(50.5, 10), (10, 50), (52, 10), (0, 0)]
    restaurants_df = make_restaurants(
        spark, [{"latitude": lat, "longitude": lon} for lat, lon in coordinates]
    )
    assert sorted(
        collect_rows(
            quality.find_location_outliers(restaurants_df), "restaurant_id", "swapped"
        )
    ) == [(5, True), (6, False)]


def test_rating_changes(spark):
    rating_revisions = [
        (1, 30, "4.5"),
        (2, 10, "4.0"),
        (3, 20, "pending"),
        (4, 30, "3"),
        (4, 30, "3"),
    ]
    rows = [
        {
            "revision_id": n,
            "restaurant_id": 1,
            "revised_at": timestamp_at(seconds),
            "aggregate_rating": rating,
        }
        for n, seconds, rating in rating_revisions
    ]
    changes_df = revisions.find_rating_changes(
        listings(spark, {}), make_table(spark, "listing_revisions", rows)
    )
    assert sorted(
        collect_rows(changes_df, "revision_id", "previous_rating", "rating")
    ) == [(1, 4, 4.5), (4, 4.5, 3)]


def test_delivery_report(spark):
    mixed_csv = export_bytes(
        [
            make_record(),
            make_record(),
            ["short"],
            make_record(city="NA"),
            make_record(votes="many"),
        ]
    )
    contents = [mixed_csv, mixed_csv, b"City\nAlby\n", None]
    rows = [
        {"file_id": n, "delivered_at": timestamp_at(n), "csv_bytes": content}
        for n, content in enumerate(contents)
    ]
    files_df = make_table(spark, "listing_files", rows)
    assert sorted(
        collect_rows(
            quality.build_delivery_report(files_df, parse_deliveries(files_df))
        )
    ) == [
        (0, 2, 0, 1, 1, 1, None),
        (1, 2, 0, 1, 1, 1, 0),
        (2, 0, 1, 0, 0, 0, None),
        (3, 0, 0, 0, 0, 0, None),
    ]


def test_cuisine_rankings_per_file_shuffle_each_pair_only_twice(spark):
    pairs = [
        {"city": f"Town {city}", "cuisines": f"Fare {cuisine}"}
        for city in range(6)
        for cuisine in range(5)
    ]
    records_df = listings(spark, *pairs * 40).selectExpr(
        "*", "int(restaurant_id <= 30) AS file_id"
    )
    rankings_df = insights.rank_cuisines(
        materialize(records_df.coalesce(1)), per=["file_id"]
    )
    assert count_shuffled_rows(rankings_df) == 2 * 2 * len(pairs)


def test_cuisine_rankings_with_null_and_duplicate_files(spark):
    edge_case_records = [
        make_record(city=None, cuisines="Pie, Soup, Soup", aggregate_rating="1"),
        make_record(cuisines="Soup, "),
    ]
    invalid_records = [
        make_record(cuisines=None),
        make_record(votes="NA"),
        make_record(aggregate_rating="good"),
        ["short"],
    ]
    contents = [
        (None, export_bytes(edge_case_records + invalid_records)),
        *[(1, export_bytes([make_record()]))] * 2,
    ]
    contents += [(2, export_bytes(invalid_records)), (3, b""), (4, None)]
    files_df = make_table(
        spark,
        "listing_files",
        [{"file_id": n, "csv_bytes": content} for n, content in contents],
    )
    assert_same_rows(
        collect_rows(
            insights.rank_cuisines(
                parse_deliveries(files_df).filter("complete"), per=["file_id"]
            )
        ),
        [
            (None, "city_cuisine", 1, "Alby", "", 1, 4.0),
            (None, "city_cuisine", 2, "Alby", "Soup", 1, 4.0),
            (None, "popularity", 1, None, "Soup", 3, 2.0),
            (None, "popularity", 2, None, "", 1, 4.0),
            (None, "popularity", 3, None, "Pie", 1, 1.0),
            (None, "cuisine_rating", 1, None, "", 1, 4.0),
            (None, "cuisine_rating", 2, None, "Soup", 3, 2.0),
            (None, "cuisine_rating", 3, None, "Pie", 1, 1.0),
            (1, "city_cuisine", 1, "Alby", "Soup", 2, 4.0),
            (1, "popularity", 1, None, "Soup", 2, 4.0),
            (1, "cuisine_rating", 1, None, "Soup", 2, 4.0),
        ],
    )


def test_rising_pairs(spark):
    searches = (
        [(0, "Soup")] * 2
        + [(DAY, "Soup")] * 3
        + [(DAY, "Pie")] * 2
        + [(2 * DAY, "Soup")] * 3
    )
    payloads = [
        make_event("recommendation", seconds, city="Alby", cuisine=cuisine)
        for seconds, cuisine in searches
    ]
    events_df = events.decode(messages(spark, payloads))
    rising_pairs_df = demand.rising_pairs(
        events_df, make_restaurants(spark, [{}, {"votes": 99}, {"rating": 1}])
    ).orderBy("day", "rank_no")
    assert collect_rows(
        rising_pairs_df, "cuisine", "event_count", "rise", "restaurant_id"
    ) == [
        ("Soup", 2, 2, 2),
        ("Pie", 2, 2, None),
        ("Soup", 3, 1, 2),
    ]


@pytest.mark.parametrize("seconds_apart", [300, 3])
def test_outage_detection_ignores_spurious_matches_and_random_losses(
    spark, seconds_apart
):
    rng = Random(5)
    outages = [range(10 * HOUR, 14 * HOUR), range(50 * HOUR, 53 * HOUR)]

    def is_delivered(request_index: int, second: int) -> bool:
        return (
            request_index % 10 == 3
            if any(second in outage for outage in outages)
            else rng.random() > 0.05
        )

    delivery_statuses = [
        (second, is_delivered(n, second))
        for n, second in enumerate(range(0, 4 * DAY, seconds_apart))
    ]
    high_loss_df = delivery.find_high_loss_periods(
        spark.createDataFrame(delivery_statuses, ["asked", "delivered"])
    )
    periods = sorted(
        collect_rows(
            high_loss_df.selectExpr(
                "unix_seconds(first_lost)", "unix_seconds(last_lost)"
            )
        )
    )
    assert periods == [
        (outage.start, outage.stop - seconds_apart) for outage in outages
    ]


def test_mentions(spark):
    catalog_df = make_restaurants(
        spark, [{"cuisines": "Hot Pie, Pie, pie, Pie Soup, (X)"}, {"city": "PIE"}]
    )
    texts = [
        "HOT   pie soup",
        "pies in alby2 or éalby",
        "pie, hot pie",
        "a(x) (x)",
        None,
        "so " * 20_000 + "Alby",
    ]
    question_rows = [
        {"question_id": n, "question": text} for n, text in enumerate(texts)
    ]
    assert sorted(
        collect_rows(
            find_mentions(
                make_table(spark, "chat_questions", question_rows * 2), catalog_df
            )
        )
    ) == [
        (0, "cuisine", "hot pie", 1),
        (0, "cuisine", "pie soup", 1),
        (2, "city", "pie", 1),
        (2, "cuisine", "hot pie", 1),
        (2, "cuisine", "pie", 1),
        (3, "cuisine", "(x)", 1),
        (5, "city", "alby", 1),
    ]


def test_input_drift(spark):
    request_rows = [
        {"prediction_id": n, "requested_at": timestamp_at(), "votes": votes}
        for n, votes in enumerate([10, 11, 11, 99])
    ]
    requests_df = make_table(spark, "prediction_requests", request_rows * 2)
    catalog_df = make_restaurants(spark, [{}, {}])
    psi = (1 / 3 - 3 / 4) * math.log(4 / 9) + (2 / 3 - 1 / 4) * math.log(8 / 3)
    assert_same_rows(
        collect_rows(compute_input_drift(requests_df, catalog_df)),
        [(timestamp_at().date(), "votes", 4, 3, psi)],
    )
    assert compute_input_drift(requests_df, catalog_df.limit(0)).isEmpty()


def test_json_numbers_outside_double_range_remain_numeric_literals(spark):
    decoded_df = events.flatten_messages(
        messages(
            spark,
            [b'{"rating": 1e999, "cost": -1e999}', b'{"rating": "\\"Infinity\\""}'],
        )
    )
    assert collect_rows(decoded_df, "rating", "cost") == [
        ("1e999", "-1e999"),
        ('"Infinity"', None),
    ]
