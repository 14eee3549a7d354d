"""Jobs that train, evaluate and save rating models using an 80/20 train/test split of the listings."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.ml import context, trees
from forkline.ml.datasets import FEATURES, labelled_listings, rmse, with_test_split
from forkline.operators.listings import clean_restaurants
from forkline.plans.stored import materialize, materialize_with_stats

log = logging.getLogger(__name__)


def train_boosted(listings: DataFrame, model_path: str) -> DataFrame:
    """Train and save the scaler and boosted trees, and return every usable listing with its prediction."""
    return _train(labelled_listings(listings), trees.fit_boosted, model_path)


def train_forest(listings: DataFrame, model_path: str) -> DataFrame:
    """Train and save the app's random forest, and return every cleaned listing with its prediction."""
    return _train(clean_restaurants(listings), trees.fit_forest, model_path)


def _train(
    df: DataFrame, fit: Callable[[DataFrame], PipelineModel], model_path: str
) -> DataFrame:
    df = materialize(with_test_split(df.select("restaurant_id", "rating", *FEATURES)))
    model = fit(df.filter("NOT is_test"))
    trees.save_model(model, model_path)
    predictions_df = trees.predict(model, df).select(*df.columns, "prediction")
    test_rmse = predictions_df.agg(rmse("prediction")).first()[0]
    log.info(
        "Saved the rating model to %s. Its test RMSE is %s.", model_path, test_rmse
    )
    return predictions_df.withColumn("test_rmse", F.lit(test_rmse).cast("double"))


def evaluate_context(listings: DataFrame) -> DataFrame:
    """Log the test RMSE with and without city and cuisine features, and return both models' predictions."""
    comparison = materialize_with_stats(
        context.compare_with_base(clean_restaurants(listings)),
        base=rmse("base_prediction"),
        context=rmse("context_prediction"),
    )
    log.info(
        "The test RMSE is %(base)s from votes and cost, and %(context)s with context.",
        comparison.figures,
    )
    return comparison.rows
