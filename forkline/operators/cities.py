"""Per-city restaurant analytics: scorecards, percentiles, value for money and correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.numbers import RANKING_DECIMALS, round_for_ranking
from forkline.functions.text import folded
from forkline.operators.listings import explode_distinct_cuisines
from forkline.plans.lookup import lookup_join
from forkline.plans.running import middle_values, percentile_ranks, running_max
from forkline.plans.stored import materialize


def top_restaurant_aggregates() -> list[Column]:
    """Return aggregates for the best-rated, cheapest and most popular restaurant names, breaking ties by lowest id."""
    sort_keys = {
        "best_name": -F.col("rating"),
        "cheapest_name": F.col("cost"),
        "popular_name": -F.col("votes"),
    }
    return [
        F.min_by("name", F.struct(key, "restaurant_id")).alias(name)
        for name, key in sort_keys.items()
    ]


def build_city_scorecards(restaurants: DataFrame) -> DataFrame:
    """Summarize each city: restaurant and cuisine counts, mean and vote-weighted rating, median cost and top restaurants."""
    restaurants = materialize(restaurants.drop("latitude", "longitude"))
    weighted_rating = F.sum(F.col("rating") * F.col("votes")) / F.sum("votes")
    city_stats = restaurants.groupBy("city").agg(
        F.count("*").alias("restaurants"),
        F.count_if(F.col("rating") == 0).alias("unrated"),
        F.avg("rating").alias("avg_rating"),
        F.when(F.sum("votes") > 0, weighted_rating).alias("weighted_rating"),
        F.struct(*top_restaurant_aggregates()).alias("standouts"),
    )
    cuisine_counts = (
        explode_distinct_cuisines(restaurants)
        .groupBy("city")
        .agg(F.count_distinct("cuisine").alias("cuisine_count"))
    )
    median_costs = (
        middle_values(restaurants, ["city"], "cost")
        .groupBy("city")
        .agg(F.avg("cost").alias("median_cost"))
    )
    scorecards = city_stats.join(median_costs, "city").join(
        cuisine_counts, "city", "left"
    )
    return (
        scorecards.fillna({"cuisine_count": 0})
        .select("*", "standouts.*")
        .drop("standouts")
    )


def find_restaurant_chains(restaurants: DataFrame, min_cities: int = 2) -> DataFrame:
    """Find names listed in at least `min_cities` cities, normalizing case and whitespace, with their best-rated city.

    A rating of 0 means unrated and is excluded from the averages.
    """
    valid_rating = F.nullif("rating", F.lit(0.0))
    chain_city_stats = restaurants.groupBy(folded("name").alias("chain"), "city").agg(
        F.count("*").alias("listed"),
        F.count(valid_rating).alias("rated"),
        F.sum(valid_rating).alias("rating_sum"),
    )
    city_rating = round_for_ranking(F.try_divide("rating_sum", "rated"))
    return (
        chain_city_stats.groupBy("chain")
        .agg(
            F.sum("listed").alias("restaurants"),
            F.count("*").alias("cities"),
            F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
            F.min_by(
                "city", F.when(F.col("rated") > 0, F.struct(-city_rating, "city"))
            ).alias("best_city"),
        )
        .filter(F.col("cities") >= min_cities)
    )


def votes_percentiles(restaurants: DataFrame) -> DataFrame:
    """Return each restaurant's exact percentile rank by votes, overall and within its city."""
    votes = materialize(restaurants.select("restaurant_id", "city", "votes"))
    overall_ranks = percentile_ranks(votes, [], "votes").withColumnRenamed(
        "votes_pct", "overall_pct"
    )
    city_ranks = percentile_ranks(votes, ["city"], "votes").withColumnRenamed(
        "votes_pct", "city_pct"
    )
    return lookup_join(
        lookup_join(votes, overall_ranks, ["votes"]), city_ranks, ["city", "votes"]
    ).select("restaurant_id", "city", "votes", "overall_pct", "city_pct")


def find_pareto_frontier(restaurants: DataFrame) -> DataFrame:
    """Return the restaurants on each city's Pareto frontier of cost and rating.

    Each has the highest rating at its cost and a higher rating than any cheaper restaurant.
    """
    max_rating_by_cost = restaurants.groupBy("city", "cost").agg(
        F.max("rating").alias("rating")
    )
    frontier = running_max(
        max_rating_by_cost, ["city"], ["cost"], F.col("rating")
    ).filter("before IS NULL OR rating > before")
    join_keys = ["city", "cost", "rating"]
    return lookup_join(
        restaurants, frontier.select(*join_keys), join_keys, "left_semi"
    ).select("restaurant_id", "city", "name", "cost", "rating")


def rating_correlations(restaurants: DataFrame) -> DataFrame:
    """Return the per-city Pearson correlation of rating with cost and with votes; null if either column is constant."""

    def correlate_with_rating(measure: str) -> Column:
        has_variance = (F.min(measure) < F.max(measure)) & (
            F.min("rating") < F.max("rating")
        )
        correlation = F.try_divide(
            F.covar_pop(measure, "rating"),
            F.stddev_pop(measure) * F.stddev_pop("rating"),
        )
        return F.when(has_variance, F.round(correlation, RANKING_DECIMALS)).alias(
            f"{measure}_corr"
        )

    return restaurants.groupBy("city").agg(
        F.count("*").alias("restaurants"),
        correlate_with_rating("cost"),
        correlate_with_rating("votes"),
    )
