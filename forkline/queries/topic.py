"""Event publishing and batch analytics over the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkline.jobs import compaction, messaging
from forkline.operators import delivery, demand, estimates, topic_health
from forkline.queries import inputs
from forkline.sources.brokers import FolderBroker
from forkline.sources.storage import scratch_folder
from forkline.streaming import messages


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outbox events to their topics as keyed JSON messages."""
    outbox = inputs.load_table(spark, data_dir, "outbox_events")
    return messaging.publish(
        outbox, scratch_folder(spark), FolderBroker(scratch_folder(spark))
    )


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each event to its analytics update."""
    return messaging.route(inputs.messages(spark, data_dir), scratch_folder(spark))


def event_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead-letter messages with their rejection reason and raw bytes."""
    return messaging.collect_dead_letters(
        inputs.messages(spark, data_dir), scratch_folder(spark)
    )


def event_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types that producers send, flagging those the flattened stream drops."""
    return topic_health.profile_field_usage(inputs.load_events(spark, data_dir))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load, offset gaps, invalid messages, duplicates and late events."""
    return topic_health.build_partition_report(inputs.messages(spark, data_dir))


def sender_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of statistically significant event loss, when most request events never reached the topic."""
    return delivery.detect_outages(
        inputs.load_requests(spark, data_dir),
        inputs.load_table(spark, data_dir, "prediction_requests"),
        inputs.load_table(spark, data_dir, "chat_questions"),
        inputs.load_events(
            spark, data_dir, "city", "budget", "min_rating", "votes", "cost", "query"
        ),
    )


def trending_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest-growing city-cuisine pairs per day, each with a featured restaurant."""
    events = inputs.load_events(spark, data_dir, "city", "cuisine")
    return demand.rising_pairs(events, inputs.restaurants(spark, data_dir))


def demand_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand with restaurant supply for each city and cuisine."""
    events = inputs.load_events(spark, data_dir, "city", "cuisine")
    return demand.demand_and_supply(events, inputs.restaurants(spark, data_dir))


def audit_logged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged searches and flag result counts that exceed what the current catalog returns."""
    events = inputs.load_events(
        spark, data_dir, "city", "budget", "min_rating", "results"
    )
    return demand.overstated_results(events, inputs.restaurants(spark, data_dir))


def logged_prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily RMSE of logged predictions against the ratings of comparable restaurants."""
    events = inputs.load_events(
        spark, data_dir, "votes", "cost", "prediction", "predicted_rating"
    )
    return demand.prediction_errors(events, inputs.restaurants(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, estimate distinct city and question counts over a trailing seven-day window."""
    return estimates.weekly_reach(inputs.load_events(spark, data_dir, "city", "query"))


def approx_frequent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent chat queries with approximate counts."""
    return estimates.frequent_queries(inputs.load_events(spark, data_dir, "query"))


def compact_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event archive, compact its batch files by day and summarize each day and partition."""
    run = inputs.create_stream_run(spark)
    messages.archive(inputs.stream(spark, data_dir, batches=8), run)
    return topic_health.summarize_daily_partitions(
        compaction.compact_archive(spark, run.append_table("events").path, run.output)
    )
