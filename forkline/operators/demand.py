"""Compare user demand, logged search results and predictions against the restaurant catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.times import utc_day
from forkline.operators.events import filter_by_kind, predicted_value
from forkline.operators.listings import (
    explode_distinct_cuisines,
    aggregate_cuisine_supply,
)
from forkline.operators.search.recommend import RESULT_LIMIT, with_match_summary
from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import top_per_group
from forkline.plans.stored import materialize_with_stats
from forkline.schemas import MESSAGE_ID_COLUMNS, RATING_PREDICTION, RECOMMENDATION

_PAIR_KEYS = ["city", "cuisine"]


def rising_pairs(
    events: DataFrame, restaurants: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each day's city-cuisine pairs with the largest day-over-day increase, each with a featured restaurant."""
    daily_counts = (
        filter_by_kind(events, RECOMMENDATION, "event_time", *_PAIR_KEYS)
        .groupBy(utc_day("event_time").alias("day"), *_PAIR_KEYS)
        .agg(F.count("*").alias("event_count"))
    )
    pair_window = Window.partitionBy(*_PAIR_KEYS).orderBy("day")
    previous_day_count = F.when(
        F.lag("day").over(pair_window) == F.date_sub("day", 1),
        F.lag("event_count").over(pair_window),
    )
    increases = daily_counts.withColumn(
        "rise", F.col("event_count") - F.zeroifnull(previous_day_count)
    ).filter("rise > 0")
    top_pairs = materialize_with_stats(
        top_per_group(increases, ["day"], [F.desc("rise"), *_PAIR_KEYS], limit)
    )

    candidates = lookup_join(
        explode_distinct_cuisines(restaurants),
        top_pairs.bounding(top_pairs.rows.select(*_PAIR_KEYS)),
        _PAIR_KEYS,
        "left_semi",
    )
    featured = top_per_group(
        candidates, _PAIR_KEYS, [F.desc("rating"), F.desc("votes"), "restaurant_id"], 1
    )
    return top_pairs.rows.join(featured.drop("rank_no"), _PAIR_KEYS, "left").select(
        "day", "rank_no", *_PAIR_KEYS, "event_count", "rise", "restaurant_id", "name"
    )


def demand_and_supply(events: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compare recommendation event counts (demand) with restaurant counts (supply) per city and cuisine."""
    demand = (
        filter_by_kind(events, RECOMMENDATION, *_PAIR_KEYS)
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("demand"))
    )
    supply = aggregate_cuisine_supply(restaurants).withColumnRenamed(
        "restaurants", "supply"
    )
    joined = demand.join(supply, _PAIR_KEYS, "full").fillna(0, ["demand", "supply"])
    return joined.withColumn("demand_per_restaurant", F.try_divide("demand", "supply"))


def overstated_results(events: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Replay logged searches and flag those that reported more results than the current catalog can return.

    The app does not log the requested cuisine, so no cuisine filter is applied.
    """
    logged_searches = filter_by_kind(
        events, RECOMMENDATION, "city", "budget", "min_rating", "results"
    ).select(
        *MESSAGE_ID_COLUMNS,
        "city",
        "budget",
        "min_rating",
        F.lit(None).cast("string").alias("cuisine"),
        "results",
    )
    # Counts are capped at RESULT_LIMIT, so only that many of the cheapest restaurants per city and rating matter.
    cheapest = top_per_group(
        restaurants, ["city", "rating"], ["cost", "restaurant_id"], RESULT_LIMIT
    )
    possible_results = F.least("matches", F.lit(RESULT_LIMIT))
    return with_match_summary(logged_searches, cheapest).select(
        *MESSAGE_ID_COLUMNS,
        "city",
        F.col("results").alias("logged_results"),
        possible_results.alias("possible_results"),
        (F.col("results") > possible_results).alias("overstated"),
    )


def prediction_errors(events: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return daily RMSE and MAE of logged predictions against the mean rating of restaurants with equal votes and cost."""
    prediction_counts = (
        filter_by_kind(events, RATING_PREDICTION, "event_time")
        .filter(predicted_value().isNotNull())
        .groupBy(
            utc_day("event_time").alias("day"),
            "votes",
            "cost",
            predicted_value().alias("predicted"),
        )
        .count()
    )
    observed_ratings = restaurants.groupBy("votes", "cost").agg(
        F.avg("rating").alias("observed")
    )
    error = F.col("predicted") - F.col("observed")
    weight = F.col("count")
    compared_count = F.sum(F.when(error.isNotNull(), weight))
    return (
        lookup_join(prediction_counts, observed_ratings, ["votes", "cost"], "left")
        .groupBy("day")
        .agg(
            F.sum(weight).alias("predictions"),
            F.zeroifnull(compared_count).alias("compared"),
            F.sqrt(F.sum(weight * error * error) / compared_count).alias("rmse"),
            (F.sum(weight * F.abs(error)) / compared_count).alias("mae"),
        )
    )
