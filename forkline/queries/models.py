"""Queries for model training, evaluation and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkline.jobs import serving, training
from forkline.ml import (
    context,
    datasets,
    drift,
    segments,
    suggestions,
    trees,
    validation,
)
from forkline.queries import inputs
from forkline.sources.brokers import FolderBroker
from forkline.sources.storage import scratch_folder


def scaled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating model's labelled dataset, with both features scaled to unit standard deviation."""
    labelled = datasets.labelled_listings(inputs.listings(spark, data_dir))
    return datasets.with_unit_deviation(labelled).withColumnRenamed("rating", "label")


def train_boosted_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return each usable listing with its prediction and the test error."""
    predictions = training.train_boosted(
        inputs.listings(spark, data_dir), f"{scratch_folder(spark)}/model"
    )
    return predictions.withColumnRenamed("rating", "label")


def train_forest_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return each cleaned listing with its prediction and the test error."""
    return training.train_forest(
        inputs.listings(spark, data_dir), f"{scratch_folder(spark)}/model"
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating from each request's votes and cost using a random forest."""
    forest = trees.fit_forest(
        datasets.get_training_split(inputs.restaurants(spark, data_dir))
    )
    requests = inputs.load_table(spark, data_dir, "prediction_requests")
    return serving.predict_all(
        requests, forest, scratch_folder(spark), FolderBroker(scratch_folder(spark))
    )


def select_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-validation errors for the random forest, two boosted models and a mean baseline."""
    return validation.compare_models(inputs.restaurants(spark, data_dir))


def rating_model_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings with and without city and cuisine features to measure their contribution."""
    return training.evaluate_context(inputs.listings(spark, data_dir))


def estimate_unrated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a rating for each unrated restaurant."""
    return context.estimate_unrated(inputs.restaurants(spark, data_dir))


def rating_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag restaurants rated far above or below the rating predicted from their votes and cost."""
    return validation.detect_rating_outliers(inputs.restaurants(spark, data_dir))


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rated restaurants into five market segments."""
    return segments.market_segments(inputs.restaurants(spark, data_dir))


def suggest_cuisines_for_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five cuisines per city that it does not yet offer and is likely to rate highly."""
    return suggestions.suggest_cuisines(inputs.restaurants(spark, data_dir))


def prediction_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of the votes and costs in prediction requests against the restaurant catalog."""
    return drift.compute_input_drift(
        inputs.load_table(spark, data_dir, "prediction_requests"),
        inputs.restaurants(spark, data_dir),
    )
