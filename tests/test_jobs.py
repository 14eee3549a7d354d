"""Tests for the side outputs of the batch jobs: secondary tables and published events."""

from __future__ import annotations

from forkline.jobs import catalog, messaging, serving
from forkline.operators.events import decode
from forkline.schemas import DEFAULT_TOPIC
from forkline.sources.batch_tables import KeyedTable
from forkline.sources.brokers import FolderBroker
from tests.support import (
    assert_same_rows,
    timestamp_at,
    listings,
    make_restaurants,
    collect_rows,
    make_table,
)


def test_merge_handles_late_and_replayed_revisions(spark, tmp_path):
    def merge(*revisions: tuple) -> list[tuple]:
        columns = ("revision_id", "restaurant_id", "revised_at", "city")
        df = make_table(
            spark,
            "listing_revisions",
            (dict(zip(columns, row, strict=True)) for row in revisions),
        )
        merged = catalog.merge_revisions(listings(spark, {}, {}), df, str(tmp_path))
        return sorted(
            collect_rows(merged, "restaurant_id", "city", "revision_id", "outcome")
        )

    first = [
        (1, 1, timestamp_at(60), None),
        (2, 9, timestamp_at(0), "New"),
        (3, None, timestamp_at(0), "Lost"),
    ]
    assert merge(*first) == [
        (1, None, 1, "updated"),
        (2, "Alby", None, "kept"),
        (9, "New", 2, "inserted"),
    ]
    second = [
        (4, 1, timestamp_at(0), "Stale"),
        (5, 9, timestamp_at(0), "Newer"),
        (6, 2, None, "Timeless"),
    ]
    assert merge(*first, *second) == [
        (1, None, 1, "updated"),
        (2, "Alby", None, "kept"),
        (9, "Newer", 5, "inserted"),
    ]
    rejected = KeyedTable(
        spark, f"{tmp_path}/rejected_revisions", ["revision_id"]
    ).read()
    assert sorted(collect_rows(rejected, "revision_id")) == [(3,), (6,)]


def test_publish_is_idempotent_and_records_unsent_events(spark, tmp_path):
    events = [
        {"event_type": "a"},
        {"event_type": "b", "topic": "audit"},
        {"event_type": None},
    ]
    rows = [
        {"outbox_id": n, "queued_at": timestamp_at(), **event}
        for n, event in enumerate(events)
    ]
    broker = FolderBroker(str(tmp_path / "topics"))
    for snapshot in (rows[:1], rows * 2, rows):
        messaging.publish(
            make_table(spark, "outbox_events", snapshot),
            str(tmp_path),
            broker,
            topic="main",
        )
    assert collect_rows(decode(broker.read(spark, "main")), "msg_key", "kind") == [
        (b"a", "a")
    ]
    assert collect_rows(decode(broker.read(spark, "audit")), "msg_key", "kind") == [
        (b"b", "b")
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/unsent"), "outbox_id") == [(2,)]


def test_requests_without_matches_still_publish_events(spark, tmp_path):
    rows = [
        {
            "request_id": n,
            "requested_at": timestamp_at(),
            "city": city,
            "budget": 500,
            "min_rating": 4.0,
        }
        for n, city in enumerate(["Alby", "Nowhere", None])
    ]
    broker = FolderBroker(str(tmp_path / "topics"))
    requests = make_table(spark, "recommend_requests", rows * 2)
    serving.recommend_all(requests, listings(spark, *[{}] * 25), str(tmp_path), broker)
    published = collect_rows(
        decode(broker.read(spark, DEFAULT_TOPIC)),
        "city",
        "budget",
        "min_rating",
        "results",
    )
    assert_same_rows(
        published,
        [
            ("Alby", 500.0, 4.0, 20.0),
            ("Nowhere", 500.0, 4.0, 0.0),
            (None, 500.0, 4.0, 0.0),
        ],
    )


def test_answer_all_tolerates_broker_outage_and_publishes_once_on_recovery(
    spark, tmp_path, caplog
):
    def run_job(count: int, broker: FolderBroker | None) -> int:
        """The questions are made up for the test."""
        rows = [
            {"question_id": n, "asked_at": timestamp_at(), "question": "best?"}
            for n in range(count)
        ]
        answers = serving.answer_all(
            make_table(spark, "chat_questions", rows),
            listings(spark, {}),
            str(tmp_path),
            broker,
        )
        assert collect_rows(answers, "answer") == [("Plain Place",)] * count
        return serving.get_outbox(spark, str(tmp_path), "chat_query").unsent().count()

    healthy_broker = FolderBroker(f"{tmp_path}/topics")
    unreachable_broker = FolderBroker("unreachable:///topics")
    assert [
        run_job(2, unreachable_broker),
        run_job(2, unreachable_broker),
        run_job(3, None),
    ] == [2, 2, 3]
    assert [run_job(1, healthy_broker), run_job(3, healthy_broker)] == [0, 0]
    assert healthy_broker.read(spark, DEFAULT_TOPIC).count() == 3
    assert "3 events are kept as unsent" in caplog.text
