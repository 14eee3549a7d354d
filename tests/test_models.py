"""Test the models on synthetic listings with a known signal: holdout accuracy, round trips and reference parity."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from forkline.ml import context, datasets, segments, suggestions, validation
from forkline.queries import inputs, models, streams
from tests.support import (
    DEFAULT_LISTING,
    assert_same_rows,
    timestamp_at,
    make_event,
    make_message_rows,
    make_restaurants,
    collect_rows,
    write_parquet_file,
)

pytestmark = pytest.mark.slow

SYNTHETIC_LISTING_COUNT = 3000
OUTLIER_ID = SYNTHETIC_LISTING_COUNT
EDGE_CASE_LISTINGS = [
    {"aggregate_rating": "0.5", "votes": "900"},
    {
        "votes": "-1",
        "average_cost_for_two": "0",
        "aggregate_rating": "0",
        "city": "Unseen",
        "cuisines": "Unheard Of",
    },
    {"votes": "1e9", "average_cost_for_two": "1e12", "cuisines": ", "},
    {"average_cost_for_two": "1,200"},
    {"address": None},
    {"aggregate_rating": "pending"},
    {"votes": "NaN"},
]
CLEAN = SYNTHETIC_LISTING_COUNT + 3
LABELLED = SYNTHETIC_LISTING_COUNT + 5


def _make_synthetic_listing(rng: Random) -> dict[str, str]:
    """Generate a listing whose rating rises with votes, town ID and cuisine ID. Listings with few votes are unrated."""
    town_id = rng.randrange(30)
    votes = int(math.exp(rng.uniform(0, 7))) - 1
    cuisine_id = (town_id + rng.randrange(8)) % 12
    rating = (
        2
        + 0.2 * math.log1p(votes)
        + 0.02 * town_id
        + 0.06 * cuisine_id
        + rng.gauss(0, 0.1)
    )
    return {
        "city": f"town {town_id}",
        "cuisines": f"fare {cuisine_id}",
        "votes": str(votes),
        "average_cost_for_two": str(100 * rng.randrange(1, 8)),
        "aggregate_rating": f"{rating if votes > 3 else 0:.1f}",
    }


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    rng = Random(41)
    data_dir = tmp_path_factory.mktemp("planted")
    overrides = [
        _make_synthetic_listing(rng) for _ in range(SYNTHETIC_LISTING_COUNT)
    ] + EDGE_CASE_LISTINGS
    feature_pairs = [
        (0, 500),
        (500, 500),
        (500, 500),
        (10**12, -5),
        (None, 500),
        (500, None),
    ]
    requests = [
        {
            "prediction_id": n,
            "requested_at": timestamp_at(),
            "votes": votes,
            "cost_for_two": cost,
        }
        for n, (votes, cost) in enumerate(feature_pairs)
    ]
    logged_outputs = {"prediction": 0, "predicted_rating": 3}
    events = [
        make_event("rating_prediction", votes=votes, cost=cost, **logged_outputs)
        for votes, cost in feature_pairs
    ]
    tables = {
        "listings": [
            {"restaurant_id": n, **DEFAULT_LISTING, **row}
            for n, row in enumerate(overrides)
        ],
        "prediction_requests": requests + requests[:2],
        "topic_messages": make_message_rows([*events, make_event("chat_query"), None]),
    }
    for name, rows in tables.items():
        write_parquet_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def root_mean_square(values) -> float:
    return math.sqrt(np.mean(np.square(values)))


def assert_predictions_match_signal(predictions: list[float | None]) -> None:
    zero_votes, popular, popular_duplicate, extreme, *missing_features = predictions
    assert zero_votes == pytest.approx(0, abs=0.2)
    assert popular == popular_duplicate == pytest.approx(3.86, abs=0.25)
    assert 0 <= extreme <= 5
    assert missing_features == [None, None]


def fit_baseline_model(estimator, df):
    """Fit a plain Spark ML pipeline with unit weights as a baseline."""
    assembler = VectorAssembler(inputCols=datasets.FEATURES, outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(
        df.withColumn("weight", F.lit(1))
    )


@pytest.fixture
def forest_inputs(monkeypatch) -> list[tuple[int, int]]:
    """Record the training row count and total weight (source rows represented) of each random forest fit."""
    fit_stats = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, train_df):
        fit_stats.append(tuple(train_df.agg(F.count("*"), F.sum("weight")).first()))
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    return fit_stats


def make_rows_with_rating_spike(spark, num_rows: int):
    """Generate rows with 0 to 5 votes, where only those with exactly 3 votes have a high rating."""
    return spark.range(num_rows).selectExpr(
        "id AS restaurant_id",
        "double(id % 6) AS votes",
        "500D AS cost",
        "if(id % 6 = 3, 5D, 1D) AS rating",
    )


def test_results_are_empty_without_rated_restaurants(spark):
    unrated = make_restaurants(spark, [{"rating": 0}])
    assert (
        validation.detect_rating_outliers(unrated).isEmpty()
        and context.compare_with_base(unrated).isEmpty()
    )


def test_each_prediction_request_is_scored_once(spark, planted):
    rows = sorted(
        collect_rows(
            models.predict_ratings(spark, planted), "prediction_id", "prediction"
        )
    )
    assert_predictions_match_signal([prediction for _, prediction in rows])


def test_holdout_ratings_do_not_leak_into_context_model(spark, planted):
    original = datasets.with_test_split(
        inputs.restaurants(spark, planted).where("rating > 0")
    )
    perturbed = original.withColumn("rating", F.expr("if(is_test, 99, rating)"))
    predictions = (
        context.with_context_prediction(df, ~F.col("is_test"), True)
        for df in (original, perturbed)
    )
    assert_same_rows(
        *(collect_rows(df, "restaurant_id", "context_prediction") for df in predictions)
    )


def test_unrated_listings_get_an_estimate_even_in_unseen_cities(spark, planted):
    pdf = models.estimate_unrated_listings(spark, planted).toPandas()
    mean_by_city = pdf.groupby("city").estimated_rating.mean()
    assert len(pdf) == inputs.restaurants(spark, planted).where("rating = 0").count()
    assert pdf.estimated_rating.between(0.5, 5).all()
    assert mean_by_city["town 0"] < mean_by_city["Unseen"] < mean_by_city["town 28"]
    assert (pdf.test_rmse < 0.9 * pdf.baseline_rmse).all()


def test_popular_restaurant_with_low_rating_is_flagged_as_outlier(spark, planted):
    pdf = models.rating_surprises(spark, planted).toPandas().set_index("restaurant_id")
    threshold = 2.5 * root_mean_square(pdf.residual)
    assert pdf.verdict[OUTLIER_ID] == "below"
    expected = np.select(
        [pdf.residual > threshold, pdf.residual < -threshold],
        ["above", "below"],
        "usual",
    )
    assert pdf.verdict.tolist() == expected.tolist()
    assert root_mean_square(pdf.residual) < 0.8 * pdf.rating.std()


def test_segments_are_compact_and_ordered_by_rating(spark, planted):
    segmented = models.restaurant_segments(spark, planted)
    pdf = segmented.join(inputs.restaurants(spark, planted), "restaurant_id").toPandas()
    features = np.column_stack([pdf.rating, np.log1p(pdf.votes), np.log1p(pdf.cost)])
    features = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[pdf.index, pdf.segment - 1]
    )
    assert sorted(centroids[:, 0]) == centroids[:, 0].tolist()
    assert np.mean(distances.argmin(axis=1) == pdf.segment - 1) > 0.95
    assert np.mean(pdf.distance**2) < 1.5


@pytest.mark.parametrize("rating", [4, 0])
def test_identical_restaurants_form_at_most_one_segment(spark, rating):
    rows = collect_rows(
        segments.market_segments(make_restaurants(spark, [{"rating": rating}] * 2))
    )
    assert sorted(rows) == ([(1, 1, 0.0), (2, 1, 0.0)] if rating else [])


def test_suggested_cuisines_are_new_to_city_and_ratings_match_signal(spark, planted):
    pdf = (
        models.suggest_cuisines_for_cities(spark, planted)
        .where("city LIKE 'town %'")
        .toPandas()
    )
    assert pdf.groupby("city").size().tolist() == [5] * 30
    pdf = pdf[pdf.cuisine.str.startswith("fare")]
    town_ids, cuisine_ids = (
        pdf[name].str.split().str[1].astype(int) for name in ("city", "cuisine")
    )
    assert town_ids.nunique() == 30
    assert ((cuisine_ids - town_ids) % 12 >= 8).all()
    assert (
        np.corrcoef(pdf.expected_rating, 0.02 * town_ids + 0.06 * cuisine_ids)[0, 1]
        > 0.85
    )
    assert (pdf.test_rmse < 0.7 * pdf.baseline_rmse).all()


def test_candidates_include_top_five_missing_cuisines_per_city(spark):
    rng = Random(43)
    ratings = {
        (f"c{n}", f"f{n % 4}.{rng.randrange(5)}"): rng.uniform(1, 5)
        for n in range(24)
        for _ in range(9)
    }
    edges = spark.createDataFrame(
        [(*edge, rating) for edge, rating in ratings.items()],
        ["city", "cuisine", "rating"],
    )
    peers = [(f"c{n}", f"c{n + 1}", 0.9) for n in range(12)]
    model = suggestions.CuisinePreferenceModel.fit(
        edges, spark.createDataFrame(peers, ["city", "other_city", "similarity"])
    )

    def get_top_five(pairs) -> list[tuple]:
        scored = (
            model.predict(pairs)
            .toPandas()
            .sort_values(["city", "expected_rating"])
            .groupby("city")
            .tail(5)
        )
        return list(scored.itertuples(index=False))

    cities, cuisines = map(set, zip(*ratings, strict=True))
    missing_pairs = [
        (city, cuisine)
        for city in cities
        for cuisine in cuisines
        if (city, cuisine) not in ratings
    ]
    actual = get_top_five(model.contenders(edges, 5))
    assert len(actual) == 5 * 24 and actual == get_top_five(
        spark.createDataFrame(missing_pairs, ["city", "cuisine"])
    )


def test_candidates_are_pruned_when_a_similar_city_has_many_cuisines(
    spark, either_size
):
    rng = Random(45)
    towns = [f"town {n}" for n in range(20)]
    ratings = {("metropolis", f"fare {k}"): rng.choice([3.0, 4.0]) for k in range(200)}
    ratings |= {
        (town, f"fare {k}"): rng.choice([3.0, 5.0])
        for town in towns
        for k in rng.sample(range(180, 230), 4)
    }
    edges = spark.createDataFrame(
        [(*edge, rating) for edge, rating in ratings.items()],
        ["city", "cuisine", "rating"],
    )
    peers = spark.createDataFrame(
        [(town, "metropolis", 0.9) for town in towns],
        ["city", "other_city", "similarity"],
    )
    model = suggestions.CuisinePreferenceModel.fit(edges, peers)
    candidates = collect_rows(model.contenders(edges, 5).where("city != 'metropolis'"))
    assert len(set(candidates)) == len(candidates) <= 10 * len(towns)

    cuisines = {cuisine for _, cuisine in ratings}
    missing_pairs = [
        (town, cuisine)
        for town in towns
        for cuisine in cuisines
        if (town, cuisine) not in ratings
    ]
    scored = model.predict(
        spark.createDataFrame(missing_pairs, ["city", "cuisine"])
    ).toPandas()
    top_five = (
        scored.sort_values(["expected_rating", "cuisine"], ascending=[False, True])
        .groupby("city")
        .head(5)
    )
    assert (
        set(zip(top_five.city, top_five.cuisine, strict=True))
        <= set(candidates)
        <= set(missing_pairs)
    )


def test_suggest_cuisines_does_not_materialize_all_city_pairs(spark, most_rows_stored):
    rng, num_towns = Random(44), 600
    town_cuisines = {
        f"town {n}": [f"fare {k}" for k in rng.sample(range(30), 10)]
        for n in range(num_towns)
    }
    rows = [
        {"city": town, "cuisines": ", ".join(names), "rating": rng.uniform(1, 5)}
        for town, names in town_cuisines.items()
    ]
    suggested = collect_rows(
        suggestions.suggest_cuisines(make_restaurants(spark, rows)), "city", "cuisine"
    )
    assert len(set(suggested)) == 5 * num_towns and not any(
        cuisine in town_cuisines[town] for town, cuisine in suggested
    )
    assert most_rows_stored() <= 60 * num_towns
