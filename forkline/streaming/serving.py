"""Streaming jobs that enrich events and serve requests using the catalog or a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.ml import trees
from forkline.operators import assistant
from forkline.operators.events import decode, filter_by_kind, predicted_value
from forkline.operators.listings import aggregate_cuisine_supply
from forkline.operators.search.pools import BucketedCatalog
from forkline.operators.search.recommend import recommend, with_result_pages
from forkline.plans.copies import deduplicate_locally
from forkline.plans.lookup import lookup_join
from forkline.plans.stored import materialize, materialize_with_stats
from forkline.schemas import MESSAGE_ID_COLUMNS, RATING_PREDICTION, RECOMMENDATION
from forkline.streaming.run import StreamRun, cached


def enrich_recommendations(
    messages: DataFrame, restaurants: DataFrame, run: StreamRun
) -> DataFrame:
    """Append each recommendation event to `enriched` with the catalog statistics for its city and cuisine.

    The statistics are computed once per run rather than once per batch.
    """
    city_stats = materialize_with_stats(
        restaurants.groupBy("city").agg(
            F.count("*").alias("city_restaurants"), F.avg("rating").alias("city_rating")
        )
    )
    cuisine_stats = materialize_with_stats(
        aggregate_cuisine_supply(restaurants).toDF(
            "city", "cuisine", "cuisine_restaurants", "cuisine_rating"
        )
    )
    enriched = run.append_table("enriched")

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            joined = lookup_join(
                lookup_join(batch, city_stats, ["city"], "left"),
                cuisine_stats,
                ["city", "cuisine"],
                "left",
            )
            stat_cols = [
                "city_restaurants",
                "city_rating",
                "cuisine_restaurants",
                "cuisine_rating",
            ]
            result = joined.select(*batch.columns, *stat_cols).fillna(
                0, ["city_restaurants", "cuisine_restaurants"]
            )
            enriched.write(result, batch_id)

    fields = ["city", "cuisine", "rating"]
    recommendations = filter_by_kind(decode(messages, fields), RECOMMENDATION)
    run.for_each_batch(
        "enriched", recommendations.select(*MESSAGE_ID_COLUMNS, *fields), enrich_batch
    )
    return enriched.read()


def answer_requests(
    requests: DataFrame, restaurants: DataFrame, run: StreamRun
) -> DataFrame:
    """Deduplicate requests by id, and append each one's page of recommendations to `answers`."""
    catalog = BucketedCatalog(restaurants)
    answers = run.append_table("answers")

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        pages = with_result_pages(batch, recommend(batch, catalog.around(batch)))
        answers.write(pages.select("request_id", "restaurant_ids", "results"), batch_id)

    run.for_each_batch(
        "answers",
        deduplicate_locally(requests).dropDuplicates(["request_id"]),
        answer_batch,
    )
    return answers.read()


def answer_questions(
    questions: DataFrame, restaurants: DataFrame, run: StreamRun
) -> DataFrame:
    """Deduplicate questions by id, and append the assistant's answer to each one to `chat_replies`."""
    deduplicated = deduplicate_locally(questions).dropDuplicates(["question_id"])
    answers = assistant.with_answers(
        deduplicated, assistant.build_intent_replies(restaurants)
    )
    return run.append(chat_replies=answers.select("question_id", "intent", "answer"))


def rescore_predictions(
    messages: DataFrame, model_path: str, run: StreamRun
) -> DataFrame:
    """Append each prediction event to `rescored` with both its logged value and the saved model's prediction."""
    logged = filter_by_kind(
        decode(messages, ["votes", "cost", "prediction", "predicted_rating"]),
        RATING_PREDICTION,
    )
    logged = logged.select(
        *MESSAGE_ID_COLUMNS, "votes", "cost", predicted_value().alias("logged")
    )
    scored = trees.predict_each(trees.load_model(model_path), logged)
    return run.append(rescored=scored.withColumnRenamed("prediction", "rescored"))
