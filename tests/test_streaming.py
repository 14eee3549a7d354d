"""Tests that streaming jobs produce the same tables regardless of batch boundaries and restarts."""

from __future__ import annotations

import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from forkline import settings
from forkline.jobs.compaction import compact_archive
from forkline.queries import inputs
from forkline.schemas import HEADER_TO_COLUMN
from forkline.sources.tables import stream_table
from forkline.streaming import (
    city_ratings,
    delivery,
    exports,
    messages,
    serving,
    totals,
)
from forkline.streaming.run import StreamRun
from tests.support import (
    DEFAULT_LISTING,
    assert_same_rows,
    timestamp_at,
    configured,
    make_event,
    export_bytes,
    listings,
    make_message_rows,
    make_record,
    make_restaurants,
    collect_rows,
    write_parquet_file,
)

HOUR, DAY = 3600, 86_400

# Maps each query name to its job and the job's inputs: streaming tables and the static catalog.
JOBS = {
    "stream_decode_events": (messages.decode_to_text, "topic_messages"),
    "stream_route_events": (messages.route, "topic_messages"),
    "stream_archive_events": (messages.archive, "topic_messages"),
    "replay_topic": (messages.consume, "topic_messages"),
    "stream_drop_resent_events": (messages.drop_resends, "topic_messages"),
    "stream_trending": (totals.trending, "topic_messages"),
    "stream_popular_queries": (totals.popular_queries, "topic_messages"),
    "stream_prediction_stats": (totals.prediction_stats, "topic_messages"),
    "stream_city_state": (totals.city_state, "topic_messages"),
    "stream_cuisine_insights": (totals.cuisine_graph, "topic_messages"),
    "stream_closed_hours": (totals.closed_hours, "topic_messages"),
    "stream_enrich_recommendations": (
        serving.enrich_recommendations,
        "topic_messages",
        inputs.restaurants,
    ),
    "stream_recommend_requests": (
        serving.answer_requests,
        "recommend_requests",
        inputs.restaurants,
    ),
    "stream_answer_questions": (
        serving.answer_questions,
        "chat_questions",
        inputs.restaurants,
    ),
    "stream_request_delivery": (
        delivery.check_delivery,
        "recommend_requests",
        "topic_messages",
    ),
    "stream_export_insights": (exports.rank_each_delivery, "listing_files"),
    "stream_refresh_city_ratings": (
        city_ratings.refresh_city_ratings,
        inputs.listings,
        "listing_revisions",
    ),
}


class CrashingRun(StreamRun):
    """A StreamRun that fails after writing a batch's output but before Spark commits the batch."""

    def for_each_batch(self, name, stream_df, batch_handler, mode="append"):
        def handle_and_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("planned crash")

        with pytest.raises(StreamingQueryException, match="planned crash"):
            super().for_each_batch(name, stream_df, handle_and_crash, mode)

    def append(self, **streams):
        """Fail a task mid-write, then write the batch successfully and delete its commit log entry."""
        ((name, stream_df),) = streams.items()
        with pytest.raises(StreamingQueryException, match="planned crash"):
            super().append(
                **{
                    name: stream_df.filter(
                        F.when(F.rand(0) < 0.5, F.raise_error("planned crash")).isNull()
                    )
                }
            )
        super().append(**streams)
        for commit_file in Path(self._progress_folder(name), "commits").glob("*1*"):
            commit_file.unlink()


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    """Use two shuffle partitions, since every stream start opens one state store per partition."""
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that publishes messages to a topic and returns the topic as a stream."""
    topic_dir = tmp_path / "inbox"

    def publish(*payloads: bytes | None, arrival_seconds: float = 0):
        file_index = len(list(topic_dir.glob("*")))
        write_parquet_file(
            topic_dir / f"{file_index}.parquet",
            "topic_messages",
            make_message_rows(payloads, 100 * file_index, arrival_seconds),
        )
        return stream_table(spark, "topic_messages", str(topic_dir))

    return publish


def test_archive_quarantines_invalid_messages_with_raw_payloads(send, run):
    stream = send(make_event("ping"), b"\xff", None)
    messages.archive(stream, run)
    assert collect_rows(messages.archive(stream, run), "kind") == [("ping",)]
    quarantined = collect_rows(
        run.append_table("quarantine").read(), "reason", "msg_value"
    )
    assert_same_rows(quarantined, [("not_utf8", b"\xff"), ("empty", None)])


def test_job_with_trigger_interval_runs_until_stopped(spark, send, run):
    stream = send(make_event("first"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            messages.archive, stream, replace(run, interval="100 milliseconds")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            send(make_event("second"))
            while (
                len(list(run.append_table("quarantine").batch_ids())) < 2
                and not future.done()
            ):
                time.sleep(0.1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(collect_rows(future.result(), "kind")) == [("first",), ("second",)]


def test_consumer_counts_and_skips_invalid_messages(send, run, caplog):
    messages.consume(send(b"{}", b"{"), run)
    with caplog.at_level(logging.INFO, "forkline"):
        assert collect_rows(messages.consume(send(b"[]"), run)) == [(0, 0, "{}", 101)]
    assert "Skipped 2 invalid messages" in caplog.text


def test_events_beyond_allowed_lateness_are_dropped(send, run):
    totals.prediction_stats(
        send(
            make_event("rating_prediction", 0), make_event("rating_prediction", 5 * DAY)
        ),
        run,
        "2 days",
    )
    late_stream = send(
        make_event("rating_prediction", 0), make_event("rating_prediction", 4 * DAY)
    )
    counts = collect_rows(
        totals.prediction_stats(late_stream, run, "2 days"), "day", "event_count"
    )
    assert sorted(counts) == [(timestamp_at(day * DAY).date(), 1) for day in (0, 4, 5)]


def test_hourly_window_closes_only_when_on_time_event_is_an_hour_past_its_end(
    spark, send, run
):
    stream = send(
        make_event("a", HOUR - 1),
        make_event("a", 2 * HOUR - 1),
        make_event("a", 9 * HOUR),
        arrival_seconds=2 * HOUR - 1,
    )
    assert collect_rows(totals.closed_hours(stream, run)) == []
    send(
        make_event("a", HOUR - 1),
        make_event("a", HOUR - 2),
        b"{}",
        arrival_seconds=2 * HOUR - 1,
    )
    closed_hours_df = totals.closed_hours(
        send(make_event("b", 2 * HOUR), arrival_seconds=2 * HOUR), run
    )
    assert collect_rows(closed_hours_df) == [
        (timestamp_at().replace(tzinfo=None), "a", 2)
    ]
    excluded = collect_rows(spark.read.parquet(f"{run.output}/set_aside"), "timeliness")
    assert sorted(excluded) == [("early",), ("late",), ("no_time",)]


def test_out_of_order_events_are_finalized_pending_or_excluded(spark, send, run):
    totals.closed_hours(send(make_event("a", 10), arrival_seconds=10), run)
    totals.closed_hours(send(make_event("a", 5 * HOUR), arrival_seconds=5 * HOUR), run)
    send(make_event("a", 20), arrival_seconds=20)
    send(make_event("a", 3 * HOUR), arrival_seconds=3 * HOUR)
    closed_hours_df = totals.closed_hours(
        send(make_event("a", 4 * HOUR), arrival_seconds=4 * HOUR), run
    )
    assert collect_rows(closed_hours_df, "event_count") == [(1,)]
    assert collect_rows(
        run.append_table("open_hours").read_batches([2]), "event_count"
    ) == [(1,), (1,)]
    assert (
        collect_rows(run.append_table("set_aside").read(), "timeliness")
        == [("after_close",)] * 2
    )


def corrupt_files(files) -> None:
    """Overwrite files with invalid content so that any job that reads them fails."""
    assert [file.write_text("made up for the test") for file in files]


def test_small_event_batch_reads_only_affected_time_buckets(spark, send, run, tmp_path):
    search_params = {"city": "Alby", "budget": 500, "min_rating": 4.0}
    request_rows = [
        {"request_id": n, "requested_at": timestamp_at(n * DAY - 1), **search_params}
        for n in range(6)
    ]
    write_parquet_file(
        tmp_path / "requests" / "0.parquet", "recommend_requests", request_rows
    )
    request_stream = stream_table(spark, "recommend_requests", f"{tmp_path}/requests")
    delivery.check_delivery(request_stream, send(), run)

    bucket_dirs = sorted(
        Path(run.output, "search_history").glob("bucket=*"),
        key=lambda path: int(path.name[7:]),
    )
    corrupt_files(
        file
        for bucket_dir in bucket_dirs[1:-1]
        for file in bucket_dir.rglob("*.parquet")
    )
    late_stream = send(
        make_event("recommendation", 5, **search_params),
        make_event("recommendation", 5 * DAY + 5, **search_params),
    )
    delivery_status_df = delivery.check_delivery(request_stream, late_stream, run)
    assert sorted(
        collect_rows(delivery_status_df.filter("delivered"), "request_id")
    ) == [(0,), (5,)]


def test_small_revision_batch_reads_and_compacts_only_affected_buckets(
    spark, run, tmp_path
):
    def apply_revision(revision_id: int) -> list[tuple]:
        revision = {
            "revision_id": revision_id,
            "restaurant_id": 7,
            "revised_at": timestamp_at(),
            **DEFAULT_LISTING,
            "city": f"c{revision_id}",
        }
        write_parquet_file(
            tmp_path / "revisions" / f"{revision_id}.parquet",
            "listing_revisions",
            [revision],
        )
        revision_stream = stream_table(
            spark, "listing_revisions", f"{tmp_path}/revisions"
        )
        return collect_rows(
            city_ratings.refresh_city_ratings(
                listings(spark, *[{}] * 80), revision_stream, run
            )
        )

    with configured(
        spark, {settings.BUCKET_ROWS.key: 10, settings.SNAPSHOT_INTERVAL.key: 2}
    ):
        apply_revision(0)
        bucket_dirs = Path(run.output, "listing_versions").glob("bucket=*")
        corrupt_files(
            file
            for bucket_dir in bucket_dirs
            if not any(bucket_dir.rglob("batch_id=0"))
            for file in bucket_dir.rglob("*.parquet")
        )
        apply_revision(1)
        assert sorted(apply_revision(2)) == [
            ("Alby", 79, 4.0, 500.0),
            ("c2", 1, 4.0, 500.0),
        ]


def test_archive_reads_in_batches_and_compaction_rewrites_only_days_with_new_data(
    spark, send, run, tmp_path
):
    def archive_and_compact() -> list[tuple]:
        messages.archive(
            stream_table(
                spark, "topic_messages", f"{tmp_path}/inbox", files_per_batch=1
            ),
            run,
        )
        return sorted(
            collect_rows(
                compact_archive(spark, f"{run.output}/events", f"{tmp_path}/days"),
                "kind",
            )
        )

    def list_compacted_files() -> set[Path]:
        return set(tmp_path.glob("days/events_by_day/*/*.parquet"))

    send(make_event("a"), make_event("b", DAY), b'{"event": "c"}')
    send(make_event("d", DAY))
    assert (
        archive_and_compact()
        == archive_and_compact()
        == [("a",), ("b",), ("c",), ("d",)]
    )
    assert list(run.append_table("events").batch_ids()) == [1, 0]
    previous_files = list_compacted_files()
    send(make_event("e"), b'{"event": "f"}', arrival_seconds=9 * DAY)
    assert archive_and_compact() == [(kind,) for kind in "abcdef"]
    assert len(list_compacted_files()) == 3 and [
        file.parent.name for file in list_compacted_files() & previous_files
    ] == ["day=2026-03-03"]


def test_ingest_maps_columns_by_header_reports_schema_mismatches_and_limits_batch_size(
    tmp_path, run
):
    values_by_header = dict(zip(HEADER_TO_COLUMN, make_record(), strict=True)) | {
        "Source": "x",
        "Note": "",
    }
    non_location_headers = [
        header
        for header in HEADER_TO_COLUMN
        if header not in ("Address", "Longitude", "Latitude")
    ]
    layouts = [
        [*HEADER_TO_COLUMN][::-1],
        ["Source", *HEADER_TO_COLUMN],
        non_location_headers,
        [*HEADER_TO_COLUMN][:-1],
        [*HEADER_TO_COLUMN, "Note"],
    ]
    (landing_dir := tmp_path / "landing").mkdir()
    for n, headers in enumerate(layouts):
        (landing_dir / f"{n}.csv").write_text(
            f"{','.join(headers)}\n{','.join(map(values_by_header.get, headers))}\n"
        )

    accepted_df = exports.ingest(str(landing_dir), run, files_per_batch=3)
    assert sorted(collect_rows(accepted_df, "file_id", "city", "rating", "votes")) == [
        (n, "Alby", 4, 10) for n in range(3)
    ]
    rejected = collect_rows(run.append_table("rejected").read(), "file_id", "reason")
    assert sorted(rejected) == [(3, "foreign_header"), (4, "missing_cell")]
    assert collect_rows(run.append_table("foreign_files").read(), "lacking") == [
        (["Votes"],)
    ]
    assert list(run.append_table("restaurants").batch_ids()) == [1, 0]


def test_ingest_loads_each_file_once_and_records_rejection_reasons(tmp_path, run):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert collect_rows(exports.ingest(str(landing_dir), run)) == []
    (landing_dir / "7.csv").write_bytes(
        export_bytes(
            [
                make_record(),
                ["short"],
                make_record(address="NA"),
                make_record(votes="1,200"),
            ]
        )
    )
    exports.ingest(str(landing_dir), run)
    (landing_dir / "march.csv").write_bytes(
        export_bytes([make_record(city="Cörn")], "\r\n")
    )
    os.utime(landing_dir / "march.csv", (DAY, DAY))
    exports.ingest(str(landing_dir), run)

    assert_same_rows(
        collect_rows(exports.ingest(str(landing_dir), run), "file_id", "city"),
        [(7, "Alby"), (None, "Cörn")],
    )
    rejected = collect_rows(run.append_table("rejected").read(), "file", "reason")
    assert sorted(reason for _, reason in rejected) == [
        "cell_count",
        "missing_cell",
        "not_a_number",
    ]
    assert all(file.endswith("/7.csv") for file, _ in rejected)
