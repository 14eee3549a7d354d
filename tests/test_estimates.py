"""Sketches, samples and question topics against exact counts. The chat questions are made up for the tests."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from forkline.operators import assistant, estimates
from forkline.operators.events import decode
from tests.support import (
    timestamp_at,
    make_event,
    messages,
    make_restaurant_rows,
    make_restaurants,
    collect_rows,
    make_table,
)


def test_distinct_counts_stay_accurate_beyond_sketch_size(spark):
    df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, '', string(id % 3)) AS city",
        "string(id % 60000) AS name",
        "string(id % 10000) AS cuisines",
    )
    estimated = dict(collect_rows(estimates.distinct_counts(df)))
    exact = {
        "cities": 3,
        "names": 60_000,
        "cuisine_lists": 10_000,
        "city_cuisine_lists": 30_000,
    }
    assert estimated == pytest.approx(exact, rel=0.03)
    assert (
        dict(collect_rows(estimates.distinct_counts(df.union(df).repartition(3))))
        == estimated
    )
    assert dict(
        collect_rows(estimates.distinct_counts(df.filter("name = 'none'")))
    ) == dict.fromkeys(exact, 0)


def test_weekly_reach_counts_distinct_values_per_trailing_week(spark):
    rng, days = Random(31), [0, 1, 5, 7, 8, 20]
    rows = [
        (
            rng.choice(days),
            rng.choice([None, "", f"town {rng.randrange(90)}"]),
            f"q {rng.randrange(200)}",
        )
        for _ in range(500)
    ]
    payloads = [
        make_event(
            "any",
            day * 86_400 + 5,
            city=city,
            query=rng.choice([text, f" {text.upper()}"]),
        )
        for day, city, text in rows
    ]
    payloads += [make_event("ping", 40 * 86_400), b'{"city": "Timeless"}', b"{"]

    def count_weekly_distinct(day: int, column_index: int) -> int:
        return len(
            {row[column_index] for row in rows if 0 <= day - row[0] < 7} - {None}
        )

    expected = [
        (
            timestamp_at(day * 86_400).date(),
            count_weekly_distinct(day, 1),
            count_weekly_distinct(day, 2),
        )
        for day in (*days, 40)
    ]
    assert (
        sorted(collect_rows(estimates.weekly_reach(decode(messages(spark, payloads)))))
        == expected
    )


def test_frequent_queries_finds_heavy_hitters_despite_long_tail(spark):
    events_df = spark.range(200_000).selectExpr(
        "if(id < 100000, 'chat_query', 'other') AS kind",
        """CASE WHEN id % 1000 < 300 THEN 'Best  FOOD' WHEN id % 1000 < 305 THEN ' ' WHEN id % 1000 < 308 THEN 'rare'
                WHEN id % 1000 < 310 THEN NULL ELSE string(id) END AS query""",
    )
    rows = collect_rows(estimates.frequent_queries(events_df))
    assert {text: estimate for text, estimate, _ in rows} == pytest.approx(
        {"best food": 30_000, "": 500}, abs=99
    )
    assert {total for *_, total in rows} == {99_800}
    assert (
        collect_rows(estimates.frequent_queries(events_df.filter("query IS NULL")))
        == []
    )


def test_city_quantiles_are_within_rank_error(spark):
    rng = Random(32)
    overrides = [
        {
            "cost": rng.expovariate(0.01),
            "votes": rng.choice([-1, 0, 0, rng.randrange(99)]),
        }
        for _ in range(6000)
    ]
    overrides.append({"city": "Lone"})
    rows = collect_rows(estimates.city_quantiles(make_restaurants(spark, overrides)))
    assert len(rows) == 6
    for city, measure, count, *quantiles in rows:
        values = [
            row[measure]
            for row in make_restaurant_rows(overrides)
            if row["city"] == city
        ]
        assert count == len(values)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.01) * count
            )


def test_city_sample_is_uniform_and_independent_of_row_order(spark):
    restaurants_df = make_restaurants(
        spark, [{"city": f"town {n // 200}"} for n in range(4000)] + [{"city": "Lone"}]
    )
    sample = sorted(
        collect_rows(
            estimates.sample_by_city(restaurants_df), "restaurant_id", "city", "weight"
        )
    )
    assert Counter(row[1:] for row in sample) == {
        ("Lone", 1.0): 1,
        **{(f"town {n}", 4.0): 50 for n in range(20)},
    }
    assert sum((row[0] - 1) % 200 < 100 for row in sample) / len(
        sample
    ) == pytest.approx(0.5, abs=0.05)
    assert (
        sorted(
            collect_rows(
                estimates.sample_by_city(restaurants_df.repartition(3)),
                "restaurant_id",
                "city",
                "weight",
            )
        )
        == sample
    )


def test_unanswered_questions_are_grouped_by_shared_phrase(spark):
    places = ["Oven", "the Mill", "Pie Hut", "Böhm"]
    questions = [f"When does {place} close?" for place in places] + [
        "when does  OVEN close?"
    ]
    questions += [f"table for {size} tonight" for size in (2, 4, 12)] + [
        "best table for 2",
        "???",
        "",
        None,
    ]
    rows = [
        {"question_id": n, "asked_at": timestamp_at(), "question": text}
        for n, text in enumerate(questions)
    ]
    topics = sorted(
        collect_rows(
            assistant.unanswered_topics(
                make_table(spark, "chat_questions", rows + rows[:2]), examples=1
            )
        )
    )
    assert topics == [
        (1, "when does", 5, 5 / 9, 4, ["when does oven close?"]),
        (2, "table for", 3, 3 / 9, 3, ["table for 2 tonight"]),
        (3, assistant.NO_WORDS, 1, 1 / 9, 1, ["???"]),
    ]
