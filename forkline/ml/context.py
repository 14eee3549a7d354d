"""Rating model with city and cuisine features.

City and cuisine have too many distinct values to one-hot encode, so they are target-encoded from the
training ratings and fed to a linear regression. Costs are in local currency, so they are measured
relative to the city average. Cities and cuisines unseen in training are treated as average.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.numbers import RANKING_DECIMALS, round_for_ranking
from forkline.functions.text import distinct_cuisines
from forkline.ml import trees
from forkline.ml.datasets import rmse, with_test_split
from forkline.operators.listings import explode_distinct_cuisines
from forkline.plans.lookup import lookup_join
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats

# Smoothing pseudo-counts: each encoding shrinks towards the mean as if this many average restaurants were added.
_CITY_PRIOR = 5
_CUISINE_PRIOR = 20


def _clamped_log1p(col_name: str) -> Column:
    return F.log1p(F.greatest(col_name, F.lit(0.0)))


def _smoothed_mean(deviation: Column, prior_count: int) -> Column:
    return round_for_ranking(F.sum(deviation) / (F.count("*") + prior_count))


@dataclass(frozen=True)
class ContextStats:
    """Global, per-city and per-cuisine statistics computed from the training data."""

    overall: dict[str, float]
    cities: MaterializedTable
    cuisines: MaterializedTable

    @classmethod
    def learn(cls, train_df: DataFrame) -> ContextStats:
        measures = {
            "rating": F.col("rating"),
            "log_cost": _clamped_log1p("cost"),
            "log_votes": _clamped_log1p("votes"),
        }
        mean_exprs = [
            round_for_ranking(F.avg(value)).alias(name)
            for name, value in measures.items()
        ]
        overall = train_df.agg(
            *mean_exprs,
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
        ).first()
        if overall.rating is None:
            raise ValueError("There are no rows to train a rating model on.")
        city_stats = materialize_with_stats(
            train_df.groupBy("city").agg(
                _smoothed_mean(F.col("rating") - overall.rating, _CITY_PRIOR).alias(
                    "city_rating"
                ),
                _smoothed_mean(
                    _clamped_log1p("votes") - overall.log_votes, _CITY_PRIOR
                ).alias("city_votes"),
                round_for_ranking(F.avg(_clamped_log1p("cost"))).alias("city_cost"),
            )
        )
        rating_residual = F.col("rating") - overall.rating - F.col("city_rating")
        cuisine_stats = materialize_with_stats(
            explode_distinct_cuisines(lookup_join(train_df, city_stats, ["city"]))
            .groupBy("cuisine")
            .agg(
                _smoothed_mean(rating_residual, _CUISINE_PRIOR).alias("cuisine_rating")
            )
        )
        return cls(overall.asDict(), city_stats, cuisine_stats)

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the numeric features to each restaurant, including those unseen in training."""
        exploded_df = (
            df.select("cuisines")
            .distinct()
            .withColumn("cuisine", F.explode(distinct_cuisines("cuisines")))
        )
        menu_ratings = (
            lookup_join(exploded_df, self.cuisines, ["cuisine"], "left")
            .groupBy("cuisines")
            .agg(
                round_for_ranking(F.avg(F.zeroifnull("cuisine_rating"))).alias(
                    "menu_rating"
                )
            )
        )
        enriched_df = lookup_join(
            lookup_join(df, self.cities, ["city"], "left"),
            menu_ratings,
            ["cuisines"],
            "left",
        )
        # tanh limits the influence of outliers such as zero or mistyped costs.
        relative_cost = F.tanh((_clamped_log1p("cost") - F.col("city_cost")) / 2)
        features_df = enriched_df.withColumns(
            {"relative_cost": relative_cost, "log_votes": _clamped_log1p("votes")}
        )
        return features_df.fillna(
            0.0, ["city_rating", "city_votes", "menu_rating", "relative_cost"]
        )


def with_context_prediction(
    df: DataFrame, is_training: Column, use_votes: bool
) -> DataFrame:
    """Fit on the training rows, then add `context_prediction` and the training `mean_rating` to every row."""
    stats = ContextStats.learn(df.filter(is_training))
    features_df = stats.describe(df)
    feature_cols = [
        "relative_cost",
        "city_rating",
        "menu_rating",
        *(["log_votes", "city_votes"] if use_votes else []),
    ]
    train_df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        features_df.filter(is_training)
    )
    model = LinearRegression(labelCol="rating", solver="normal", regParam=1e-4).fit(
        train_df
    )

    # Round the weights so predictions do not depend on floating-point summation order across the cluster.
    intercept, *weights = (
        round(float(value), RANKING_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    prediction = sum(
        (
            weight * F.col(name)
            for name, weight in zip(feature_cols, weights, strict=True)
        ),
        F.lit(intercept),
    )
    clamped = F.least(
        F.greatest(prediction, F.lit(stats.overall["lowest"])),
        F.lit(stats.overall["highest"]),
    )
    return features_df.select(
        *df.columns,
        clamped.alias("context_prediction"),
        F.lit(stats.overall["rating"]).alias("mean_rating"),
    )


def _materialize_split(restaurants: DataFrame) -> DataFrame:
    columns = ["restaurant_id", "city", "cuisines", "rating", "cost", "votes"]
    return materialize(with_test_split(restaurants.select(*columns)))


def compare_with_base(restaurants: DataFrame) -> DataFrame:
    """Return predictions from the boosted base model and the context model for each rated restaurant."""
    rated_df = _materialize_split(restaurants.filter("rating > 0"))
    if rated_df.isEmpty():
        null_predictions = (
            f"double(NULL) AS {model}_prediction" for model in ("base", "context")
        )
        return rated_df.selectExpr(
            "restaurant_id", "rating", "is_test", *null_predictions
        )
    is_training = ~F.col("is_test")
    base_model = trees.fit_boosted(rated_df.filter(is_training))
    return trees.predict(
        base_model, with_context_prediction(rated_df, is_training, use_votes=True)
    ).select(
        "restaurant_id",
        "rating",
        "is_test",
        F.col("prediction").alias("base_prediction"),
        "context_prediction",
    )


def estimate_unrated(restaurants: DataFrame) -> DataFrame:
    """Predict ratings for unrated restaurants (rating 0), with the test RMSE of the model and of a mean baseline.

    Votes are excluded because unrated restaurants have very few, regardless of their quality.
    """
    is_rated = F.col("rating") > 0
    split_df = _materialize_split(restaurants.filter("rating >= 0"))
    predictions = with_context_prediction(
        split_df, is_rated & ~F.col("is_test"), use_votes=False
    )
    metrics = predictions.filter(is_rated).agg(
        F.struct(
            rmse("context_prediction").alias("test_rmse"),
            rmse("mean_rating").alias("baseline_rmse"),
        )
    )
    return predictions.filter(~is_rated).select(
        "restaurant_id",
        "city",
        F.col("context_prediction").alias("estimated_rating"),
        F.inline(F.array(metrics.scalar())),
    )
