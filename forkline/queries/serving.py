"""Serving queries: recommendations, nearby restaurants and assistant responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkline.jobs import serving
from forkline.ml import datasets, trees
from forkline.operators import assistant, mentions, nearby
from forkline.operators.search import recommend
from forkline.queries import inputs
from forkline.sources.brokers import FolderBroker
from forkline.sources.storage import scratch_folder


def recommend_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 restaurants per request, ranked by rating and relative popularity."""
    requests = inputs.load_requests(spark, data_dir)
    listings = inputs.listings(spark, data_dir)
    return serving.recommend_all(
        requests, listings, scratch_folder(spark), FolderBroker(scratch_folder(spark))
    )


def recommend_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurants that match each request's filters."""
    return recommend.count_matches(
        inputs.load_requests(spark, data_dir), inputs.restaurants(spark, data_dir)
    )


def empty_request_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For requests with no matches, suggest a budget or minimum rating that would return results."""
    return recommend.suggest_fallbacks(
        inputs.load_requests(spark, data_dir), inputs.restaurants(spark, data_dir)
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each restaurant is shown in or omitted from recommendations."""
    return recommend.compute_exposure(
        inputs.load_requests(spark, data_dir), inputs.restaurants(spark, data_dir)
    )


def default_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute recommendations for each city and cuisine using the UI's default budget and rating."""
    return serving.precompute_default_lists(
        inputs.listings(spark, data_dir), scratch_folder(spark)
    )


def nearest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each restaurant's three nearest neighbours within two kilometres."""
    return nearby.find_nearest_neighbours(inputs.restaurants(spark, data_dir))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assistant's answer to each chat question."""
    questions = inputs.load_table(spark, data_dir, "chat_questions")
    listings = inputs.listings(spark, data_dir)
    return serving.answer_all(
        questions, listings, scratch_folder(spark), FolderBroker(scratch_folder(spark))
    )


def chat_intent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chat intents per day, including the share of unrecognized questions."""
    return assistant.daily_intents(inputs.load_table(spark, data_dir, "chat_questions"))


def unanswered_question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of questions that match no keyword, most frequent first."""
    return assistant.unanswered_topics(
        inputs.load_table(spark, data_dir, "chat_questions")
    )


def question_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the catalog cities and cuisines mentioned in each question."""
    return mentions.find_mentions(
        inputs.load_table(spark, data_dir, "chat_questions"),
        inputs.restaurants(spark, data_dir),
    )


def serve_while_broker_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests during a simulated broker outage and summarize the stored unsent events."""
    listings = inputs.listings(spark, data_dir)
    output_dir = scratch_folder(spark)
    unreachable_broker = FolderBroker("unreachable:///topics")
    forest = trees.fit_forest(
        datasets.get_training_split(inputs.restaurants(spark, data_dir))
    )
    serving.recommend_all(
        inputs.load_requests(spark, data_dir), listings, output_dir, unreachable_broker
    )
    serving.predict_all(
        inputs.load_table(spark, data_dir, "prediction_requests"),
        forest,
        output_dir,
        unreachable_broker,
    )
    serving.answer_all(
        inputs.load_table(spark, data_dir, "chat_questions"),
        listings,
        output_dir,
        unreachable_broker,
    )
    return serving.summarize_unsent_events(spark, output_dir)
