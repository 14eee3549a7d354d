"""Accuracy tests for the models and approximate queries on the sample tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from forkline.operators.graph.structure import build_cuisine_edges
from forkline.queries import inputs
from forkline.queries.registry import QUERIES
from tests.support import collect_rows

pytestmark = pytest.mark.slow


@pytest.fixture
def result(spark, data_root):
    def run_query(name: str, scale: str = "sf0.01") -> pd.DataFrame:
        return QUERIES[name](spark, f"{data_root}/{scale}").toPandas()

    return run_query


def rmse(predicted, actual) -> float:
    return np.sqrt(np.mean(np.square(predicted - actual)))


def popularity_rating_gap(pdf: pd.DataFrame, prediction_col: str) -> float:
    return (
        pdf[prediction_col][pdf.votes >= 100].mean()
        - pdf[prediction_col][pdf.votes <= 2].mean()
    )


@pytest.mark.parametrize(
    "name", ["train_forest_rating_model", "train_boosted_rating_model"]
)
def test_tree_models_beat_mean_baseline(result, name):
    pdf = result(name).rename(columns={"label": "rating"})
    assert pdf.test_rmse[0] < 0.8 * rmse(
        pdf.rating[~pdf.is_test].mean(), pdf.rating[pdf.is_test]
    )


def test_predictions_track_ratings_of_listings_with_same_features(
    spark, data_root, result
):
    predictions_pdf = result("predict_ratings", "sf0.1")
    restaurants_pdf = inputs.restaurants(spark, f"{data_root}/sf0.1").toPandas()
    rating_stats_pdf = (
        restaurants_pdf.groupby(["votes", "cost"])
        .rating.agg(["mean", "size"])
        .query("size >= 10")
    )
    joined_pdf = predictions_pdf.join(rating_stats_pdf, ["votes", "cost"], "inner")
    assert (
        len(joined_pdf) >= 100
        and (joined_pdf.prediction - joined_pdf["mean"]).abs().mean() < 0.3
    )
    assert (
        predictions_pdf.prediction.dropna()
        .between(restaurants_pdf.rating.min(), restaurants_pdf.rating.max())
        .all()
    )
    assert popularity_rating_gap(predictions_pdf, "prediction") > 2


def test_rescored_events_distinguish_popular_from_unrated(result):
    assert popularity_rating_gap(result("stream_score_events"), "rescored") > 2


def test_every_tree_candidate_beats_mean_baseline(result):
    rmse_by_candidate = (
        result("select_rating_model").groupby("candidate").mean_rmse.first()
    )
    assert rmse_by_candidate.drop("mean").max() < 0.8 * rmse_by_candidate["mean"]


def test_context_features_reduce_rmse(result):
    pdf = result("rating_model_with_context")
    test_pdf = pdf[pdf.is_test]
    train_mean = pdf.rating[~pdf.is_test].mean()
    base_rmse = rmse(test_pdf.base_prediction, test_pdf.rating)
    assert (
        rmse(test_pdf.context_prediction, test_pdf.rating) / 0.95
        < base_rmse
        < rmse(train_mean, test_pdf.rating)
    )
    assert (
        result("estimate_unrated_listings")
        .eval("test_rmse < 0.95 * baseline_rmse")
        .all()
    )


def test_expected_ratings_are_accurate_and_unbiased(result):
    pdf = result("rating_surprises")
    assert (
        rmse(pdf.expected, pdf.rating) < 0.9 * pdf.rating.std()
        and abs(pdf.residual.mean()) < 0.05
    )


def test_segments_and_communities_are_cohesive(result):
    segments_pdf = result("restaurant_segments")
    assert (
        segments_pdf.segment.nunique() == 5 and np.mean(segments_pdf.distance**2) < 1.5
    )
    assert result("graph_communities").modularity[0] >= 0.15


def test_every_city_gets_five_suggestions(spark, data_root, result):
    n_cities = (
        inputs.restaurants(spark, f"{data_root}/sf0.01")
        .select("city")
        .distinct()
        .count()
    )
    assert (
        result("suggest_cuisines_for_cities").groupby("city").size().tolist()
        == [5] * n_cities
    )


def test_similar_cities_match_exact_cosine_similarity_within_tolerance(
    spark, data_root, result
):
    edges_pdf = build_cuisine_edges(
        inputs.restaurants(spark, f"{data_root}/sf0.1")
    ).toPandas()
    weights_pdf = edges_pdf.pivot(
        index="city", columns="cuisine", values="weight"
    ).fillna(0)
    unit_vectors = weights_pdf.to_numpy() / np.linalg.norm(
        weights_pdf, axis=1, keepdims=True
    )
    exact_similarities = -np.sort(
        np.eye(len(unit_vectors)) - unit_vectors @ unit_vectors.T, axis=1
    )[:, :5]
    actual_pdf = result("similar_cities", "sf0.1").pivot(
        index="city", columns="rank_no", values="similarity"
    )
    errors = (
        exact_similarities - actual_pdf.reindex(weights_pdf.index).fillna(0).to_numpy()
    )
    assert errors.min() > -1e-9 and np.mean(errors.max(axis=1) <= 0.05) >= 0.98


@pytest.mark.parametrize(("scale", "minutes_off"), [("sf0.01", 45), ("sf0.1", 5)])
def test_detects_both_outages_at_each_scale(spark, data_root, scale, minutes_off):
    actual = sorted(
        collect_rows(
            QUERIES["sender_outages"](spark, f"{data_root}/{scale}"),
            "first_lost",
            "last_lost",
        )
    )
    expected = [
        [datetime(2026, 3, day, hour) for hour in hours]
        for day, hours in ((7, (17, 21)), (19, (11, 14)))
    ]
    assert len(actual) == 2 and np.abs(np.subtract(actual, expected)).max() < timedelta(
        minutes=minutes_off
    )
