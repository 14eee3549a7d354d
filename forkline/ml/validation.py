"""Cross-validation: choosing among the rating models, and finding ratings that no model expects."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.numbers import round_for_ranking
from forkline.ml import trees
from forkline.ml.datasets import FEATURES, assign_fold
from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import first_value
from forkline.plans.stored import materialize

Candidates = Mapping[str, Callable[[], Estimator]]

CANDIDATES: Candidates = {
    "forest": trees.random_forest,
    "boosted_5": partial(trees.boosted_trees, depth=5),
    "boosted_3": partial(trees.boosted_trees, depth=3),
    "mean": partial(trees.single_tree, depth=0),
}


def out_of_fold_predictions(
    rows: DataFrame, candidates: Candidates, folds: int
) -> DataFrame:
    """The rating points of each `fold`, with each `candidate`'s `prediction` after fitting on the other folds.

    The rows are read once. A fit is a long chain of short jobs, so the fits run side by side.
    """
    rows = materialize(
        rows.select(
            "restaurant_id", "rating", *FEATURES, assign_fold(folds).alias("fold")
        )
    )
    points = materialize(trees.rating_points(rows, by=["fold"]))
    if points.isEmpty():
        return points.selectExpr(
            "*", "double(NULL) AS prediction", "string(NULL) AS candidate"
        )

    @inheritable_thread_target(rows.sparkSession)
    def held_out(trial: tuple[str, int]) -> DataFrame:
        name, number = trial
        model = trees.fit(candidates[name](), rows.filter(F.col("fold") != number))
        scored = trees.predict_each(model, points.filter(F.col("fold") == number))
        return materialize(scored.withColumn("candidate", F.lit(name)))

    with ThreadPoolExecutor(len(candidates) * folds) as pool:
        return reduce(
            DataFrame.unionByName,
            pool.map(held_out, product(candidates, range(1, folds + 1))),
        )


def _root_mean_squared_error() -> Column:
    """Aggregate over rating points, equal to the error over the rows behind them."""
    squared = F.pow(F.col("prediction") - F.col("rating"), 2) + F.col("variance")
    return F.sqrt(F.sum(squared * F.col("weight")) / F.sum("weight"))


def compare_models(
    restaurants: DataFrame, candidates: Candidates = CANDIDATES, folds: int = 3
) -> DataFrame:
    """Each candidate's error on each fold, its mean error, and whether it is the one `chosen`."""
    errors = (
        out_of_fold_predictions(restaurants, candidates, folds)
        .groupBy("candidate", "fold")
        .agg(
            F.sum("weight").alias("test_rows"), _root_mean_squared_error().alias("rmse")
        )
    )
    errors = materialize(
        errors.withColumn(
            "mean_rmse", F.avg("rmse").over(Window.partitionBy("candidate"))
        )
    )
    best = first_value(
        errors, "candidate", [round_for_ranking("mean_rmse"), "candidate"]
    )
    return errors.withColumn("chosen", F.col("candidate") == best)


def detect_rating_outliers(
    restaurants: DataFrame, deviations: float = 2.5, folds: int = 3
) -> DataFrame:
    """Judge each rated restaurant against what a model that never saw it expects from its votes and cost."""
    rated = restaurants.filter("rating > 0")
    expectations = out_of_fold_predictions(
        rated, {"tree": partial(trees.single_tree, depth=5)}, folds
    )
    bound = deviations * expectations.agg(_root_mean_squared_error()).scalar()
    expected = expectations.select(
        "fold", *FEATURES, F.col("prediction").alias("expected")
    )
    residual = F.col("rating") - F.col("expected")
    return lookup_join(
        rated.withColumn("fold", assign_fold(folds)), expected, ["fold", *FEATURES]
    ).select(
        "restaurant_id",
        "rating",
        "expected",
        residual.alias("residual"),
        F.when(residual > bound, "above")
        .when(residual < -bound, "below")
        .otherwise("usual")
        .alias("verdict"),
    )
