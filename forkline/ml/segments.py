"""Market segmentation of rated restaurants by rating, popularity and cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.ml.datasets import SEED, in_fixed_order
from forkline.plans.stored import MaterializedTable, materialize_with_stats

_FEATURE_COLUMNS = ("rating", "popularity", "price")


def market_segments(restaurants: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each rated restaurant's k-means `segment`, numbered by ascending mean rating, and centroid `distance`."""
    points = _standardise_features(restaurants)
    distinct_points = materialize_with_stats(
        points.groupBy(*_FEATURE_COLUMNS).agg(
            F.count("*").alias("weight"), F.min("restaurant_id").alias("first_id")
        )
    )
    if not distinct_points.count:
        return points.select(
            "restaurant_id", F.lit(1).alias("segment"), F.lit(0.0).alias("distance")
        )
    squared_distances = F.array(
        *map(_squared_distance, _fit_centroids(distinct_points, num_segments))
    )
    clustered_df = points.withColumn(
        "cluster", F.array_position(squared_distances, F.array_min(squared_distances))
    )
    means = sorted(
        clustered_df.groupBy("cluster").avg(*_FEATURE_COLUMNS).collect(),
        key=lambda mean: mean[1:],
    )

    def select_by_cluster(values: Sequence[Column | int]) -> Column:
        cases = zip(means, values, strict=True)
        return F.coalesce(
            *(F.when(F.col("cluster") == mean.cluster, value) for mean, value in cases)
        )

    return clustered_df.select(
        "restaurant_id",
        select_by_cluster(range(1, len(means) + 1)).alias("segment"),
        F.sqrt(
            select_by_cluster([_squared_distance(mean[1:]) for mean in means])
        ).alias("distance"),
    )


def _fit_centroids(
    points: MaterializedTable, num_segments: int
) -> list[Sequence[float]]:
    """Fit k-means on the distinct points, weighted by restaurant count, and return the centroids."""
    if points.count <= num_segments:
        return points.rows.select(*_FEATURE_COLUMNS).collect()
    kmeans = KMeans(k=num_segments, seed=SEED, weightCol="weight", maxIter=40, tol=2e-3)
    with in_fixed_order(points, ["first_id"]) as train_df:
        return kmeans.fit(
            train_df.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))
        ).clusterCenters()


def _standardise_features(restaurants: DataFrame) -> DataFrame:
    """Standardise rating, log votes and log cost to zero mean and unit variance. Constant features become 0."""
    eligible_df = restaurants.filter("rating > 0 AND votes >= 0 AND cost >= 0")
    unscaled = materialize_with_stats(
        eligible_df.selectExpr(
            "restaurant_id",
            "rating",
            "log1p(votes) AS popularity",
            "log1p(cost) AS price",
        ),
        **{f"mean_{feature}": F.avg(feature) for feature in _FEATURE_COLUMNS},
        **{
            f"deviation_{feature}": F.when(
                F.min(feature) < F.max(feature), F.stddev_samp(feature)
            )
            for feature in _FEATURE_COLUMNS
        },
    )

    def standardise(feature: str) -> Column:
        mean, stddev = (
            F.lit(unscaled.figures[f"{stat}_{feature}"]).cast("double")
            for stat in ("mean", "deviation")
        )
        return F.zeroifnull(F.try_divide(F.col(feature) - mean, stddev))

    return unscaled.rows.withColumns(
        {feature: standardise(feature) for feature in _FEATURE_COLUMNS}
    )


def _squared_distance(centre: Sequence[float]) -> Column:
    return sum(
        F.pow(F.col(feature) - float(coordinate), 2)
        for feature, coordinate in zip(_FEATURE_COLUMNS, centre, strict=True)
    )
