"""Streaming queries that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkline.ml import datasets, trees
from forkline.queries import inputs
from forkline.sources.storage import scratch_folder
from forkline.streaming import (
    city_ratings,
    delivery,
    exports,
    messages,
    serving,
    totals,
)


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into ten flat string columns."""
    return messages.decode_to_text(
        inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming event to its analytics update."""
    return messages.route(
        inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive typed events over several micro-batches, then restart the stream to show it is idempotent."""
    message_stream = inputs.stream(spark, data_dir, batches=8)
    run = inputs.create_stream_run(spark)
    messages.archive(message_stream, run)
    return messages.archive(message_stream, run)


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message's text with the offset from which its partition resumes."""
    return messages.consume(
        inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that were sent more than once."""
    return messages.drop_resends(
        inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendation events per day, city and cuisine."""
    return totals.trending(
        inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_popular_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts for each chat query."""
    return totals.popular_queries(
        inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for predicted ratings."""
    return totals.prediction_stats(
        inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each city's running event metrics and latest recommendation event."""
    return totals.city_state(
        inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_cuisine_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the city-cuisine graph, with weight and mean rating per edge and per cuisine."""
    return totals.cuisine_graph(
        inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized hourly event counts. Input is read as one micro-batch, so file order has no effect."""
    return totals.closed_hours(
        inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_enrich_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each recommendation event with catalog statistics for its city and cuisine."""
    restaurants = inputs.restaurants(spark, data_dir)
    return serving.enrich_recommendations(
        inputs.stream(spark, data_dir), restaurants, inputs.create_stream_run(spark)
    )


def stream_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each incoming request once with the recommendations shown in the UI."""
    requests = inputs.stream(spark, data_dir, "recommend_requests")
    return serving.answer_requests(
        requests, inputs.restaurants(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one assistant response for each incoming chat question."""
    questions = inputs.stream(spark, data_dir, "chat_questions")
    return serving.answer_questions(
        questions, inputs.restaurants(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each prediction event with a saved boosted model, keeping the logged value for comparison."""
    model_path = f"{scratch_folder(spark)}/model"
    labelled = datasets.labelled_listings(inputs.listings(spark, data_dir))
    trees.save_model(
        trees.fit_boosted(datasets.get_training_split(labelled)), model_path
    )
    return serving.rescore_predictions(
        inputs.stream(spark, data_dir), model_path, inputs.create_stream_run(spark)
    )


def stream_request_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each search request's event was delivered to the topic."""
    requests = inputs.stream(spark, data_dir, "recommend_requests")
    return delivery.check_delivery(
        requests, inputs.stream(spark, data_dir), inputs.create_stream_run(spark)
    )


def stream_export_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cuisine rankings for each incoming export file."""
    return exports.rank_each_delivery(
        inputs.stream(spark, data_dir, "listing_files"), inputs.create_stream_run(spark)
    )


def stream_refresh_city_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all listing revisions and return each city's restaurant count, mean rating and mean cost."""
    revisions = inputs.stream(spark, data_dir, "listing_revisions")
    return city_ratings.refresh_city_ratings(
        inputs.listings(spark, data_dir), revisions, inputs.create_stream_run(spark)
    )
