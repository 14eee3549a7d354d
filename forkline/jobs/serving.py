"""Batch jobs that serve the app's requests. Like the app, they publish an event for each response.

Broker availability never affects or blocks a response. If the broker is disabled or unavailable,
events stay in the job's outbox, and a later run publishes each of them once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.ml import trees
from forkline.operators import assistant, events
from forkline.operators.listings import clean_restaurants
from forkline.operators.search import recommend
from forkline.schemas import (
    CHAT_QUERY,
    DEFAULT_TOPIC,
    EVENT_KINDS,
    RATING_PREDICTION,
    RECOMMENDATION,
)
from forkline.sources.brokers import Broker
from forkline.sources.outbox import Outbox
from forkline.sources.tables import write_table


def get_outbox(spark: SparkSession, output: str, kind: str) -> Outbox:
    """Return the outbox for the given event kind."""
    return Outbox(spark, f"{output}/outbox/{kind}")


def recommend_all(
    requests: DataFrame,
    listings: DataFrame,
    output: str,
    broker: Broker | None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Write the top restaurants per request to `recommendations`. Requests with no matches still emit an event."""
    recommendations_df = write_table(
        recommend.recommend(requests, clean_restaurants(listings)),
        f"{output}/recommendations",
    )
    pages_df = recommend.with_result_pages(requests, recommendations_df)
    payload_columns = ["city", "budget", "min_rating", "results"]
    outbox_df = events.to_outbox_rows(
        pages_df, RECOMMENDATION, "request_id", "requested_at", payload_columns
    )
    get_outbox(recommendations_df.sparkSession, output, RECOMMENDATION).post(
        events.encode(outbox_df, topic), broker
    )
    return recommendations_df


def precompute_default_lists(listings: DataFrame, output: str) -> DataFrame:
    """Write recommendations for every city and cuisine, using the page defaults, to `default_recommendations`."""
    return write_table(
        recommend.build_default_recommendations(clean_restaurants(listings)),
        f"{output}/default_recommendations",
    )


def predict_all(
    requests: DataFrame,
    model: PipelineModel,
    output: str,
    broker: Broker | None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Predict a rating from each request's votes and cost, and write the results to `predictions`."""
    features_df = requests.distinct().withColumnRenamed("cost_for_two", "cost")
    predictions_df = write_table(
        trees.predict(model, features_df), f"{output}/predictions"
    )
    scored_df = predictions_df.dropna(subset="prediction")
    outbox_df = events.to_outbox_rows(
        scored_df,
        RATING_PREDICTION,
        "prediction_id",
        "requested_at",
        ["votes", "cost", "prediction"],
    )
    get_outbox(predictions_df.sparkSession, output, RATING_PREDICTION).post(
        events.encode(outbox_df, topic), broker
    )
    return predictions_df.select("prediction_id", "votes", "cost", "prediction")


def answer_all(
    questions: DataFrame,
    listings: DataFrame,
    output: str,
    broker: Broker | None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Write the assistant's answer to each question to `chat_answers`."""
    answers_df = assistant.with_answers(
        questions.distinct(),
        assistant.build_intent_replies(clean_restaurants(listings)),
    )
    saved_answers_df = write_table(answers_df, f"{output}/chat_answers")
    payload_columns = ["question AS query", "answer AS response"]
    outbox_df = events.to_outbox_rows(
        saved_answers_df, CHAT_QUERY, "question_id", "asked_at", payload_columns
    )
    get_outbox(saved_answers_df.sparkSession, output, CHAT_QUERY).post(
        events.encode(outbox_df, topic), broker
    )
    return saved_answers_df.select("question_id", "intent", "answer")


def summarize_unsent_events(spark: SparkSession, output: str) -> DataFrame:
    """Return the unsent events of all three jobs, with their response fields and the unsent count per event kind."""

    def summarize_outbox(kind: str) -> DataFrame:
        unsent_df = get_outbox(spark, output, kind).unsent()
        response_fields = F.inline(
            F.array(
                F.from_json(
                    "msg_value", "results long, prediction double, response string"
                )
            )
        )
        unsent_count = F.lit(unsent_df.count()).cast("bigint").alias("unsent")
        return unsent_df.select(
            F.lit(kind).alias("kind"),
            F.col("outbox_id").alias("source_id"),
            response_fields,
            unsent_count,
        )

    return reduce(DataFrame.union, map(summarize_outbox, EVENT_KINDS))
