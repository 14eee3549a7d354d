"""Running event aggregations. Each accepts a batch or streaming DataFrame; the streaming jobs keep them up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.text import folded, split_cuisines
from forkline.functions.times import utc_day
from forkline.operators.events import (
    UNKNOWN_CITY,
    UNKNOWN_QUERY,
    kind_or_empty,
    filter_by_kind,
    predicted_value,
)
from forkline.plans.lookup import lookup_join
from forkline.schemas import (
    CHAT_QUERY,
    MESSAGE_ID_COLUMNS,
    RATING_PREDICTION,
    RECOMMENDATION,
)


def _aggregate_daily(
    events: DataFrame, keys: list[Column], *aggregates: Column
) -> DataFrame:
    """Aggregate per UTC day. Uses a tumbling window rather than a date so a watermark can evict old state."""
    totals = events.groupBy(F.window("event_time", "1 day"), *keys).agg(*aggregates)
    return totals.select(utc_day("window.start").alias("day"), *totals.columns[1:])


def daily_trending(events: DataFrame) -> DataFrame:
    """Count recommendation events and sum their reported results per day, city and cuisine."""
    return _aggregate_daily(
        filter_by_kind(events, RECOMMENDATION, "event_time"),
        [F.coalesce("city", F.lit(UNKNOWN_CITY)).alias("city"), F.col("cuisine")],
        F.count("*").alias("event_count"),
        F.sum(F.zeroifnull("results")).alias("total_results"),
    )


def daily_queries(events: DataFrame) -> DataFrame:
    """Return each chat query's daily count and latest timestamp, normalizing case and whitespace."""
    return _aggregate_daily(
        filter_by_kind(events, CHAT_QUERY, "event_time"),
        [F.coalesce(folded("query"), F.lit(UNKNOWN_QUERY)).alias("query_text")],
        F.count("*").alias("event_count"),
        F.timestamp_seconds(F.max(F.unix_seconds("event_time"))).alias("last_asked"),
    )


def daily_predictions(events: DataFrame) -> DataFrame:
    """Return the daily count, mean, min and max of predicted ratings. Predictions of 0 are included."""
    prediction = predicted_value()
    return _aggregate_daily(
        filter_by_kind(events, RATING_PREDICTION, "event_time"),
        [],
        F.count("*").alias("event_count"),
        F.count(prediction).alias("value_count"),
        F.avg(prediction).alias("avg_prediction"),
        F.min(prediction).alias("min_prediction"),
        F.max(prediction).alias("max_prediction"),
    )


def hourly_counts(
    events: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count events per kind and UTC hour, merging in any previous counts. `newest` is the latest epoch second."""
    epoch_seconds = F.unix_seconds("event_time")
    hour_start = F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(3600))
    ).alias("hour_start")
    increments = events.select(
        hour_start,
        kind_or_empty(),
        F.lit(1).alias("event_count"),
        epoch_seconds.alias("newest"),
    )
    aggregates = F.sum("event_count").alias("event_count"), F.max("newest").alias(
        "newest"
    )
    return (
        (
            increments
            if previous_counts is None
            else increments.unionByName(previous_counts)
        )
        .groupBy("hour_start", "kind")
        .agg(*aggregates)
    )


def city_activity(events: DataFrame) -> DataFrame:
    """Aggregate recommendation events per city, including the fields of the latest event."""
    epoch_seconds = F.unix_seconds("event_time")
    city_stats = (
        filter_by_kind(events, RECOMMENDATION, "event_time", "city")
        .groupBy("city")
        .agg(
            F.count("*").alias("event_count"),
            F.avg("rating").alias("avg_rating"),
            F.timestamp_seconds(F.min(epoch_seconds)).alias("first_seen"),
            F.max(
                F.struct(
                    epoch_seconds.alias("second"),
                    *MESSAGE_ID_COLUMNS,
                    "cuisine",
                    "rating",
                )
            ).alias("latest"),
        )
    )
    return city_stats.withColumns(
        {
            "last_seen": F.timestamp_seconds("latest.second"),
            "last_cuisine": F.col("latest.cuisine"),
            "last_rating": F.col("latest.rating"),
        }
    ).drop("latest")


def cuisine_edges(events: DataFrame) -> DataFrame:
    """Return the weight and mean rating of each city-cuisine edge in rated recommendation events."""
    return (
        filter_by_kind(events, RECOMMENDATION, "city", "cuisine", "rating", "votes")
        .select("city", F.explode(split_cuisines("cuisine")).alias("cuisine"), "rating")
        .groupBy("city", "cuisine")
        .agg(F.count("*").alias("entries"), F.avg("rating").alias("avg_rating"))
    )


def with_cuisine_totals(edges: DataFrame) -> DataFrame:
    """Add each cuisine's weight and mean rating across all cities to the output of `cuisine_edges`."""
    totals = edges.groupBy("cuisine").agg(
        F.sum("entries").alias("cuisine_entries"),
        (F.sum(F.col("avg_rating") * F.col("entries")) / F.sum("entries")).alias(
            "cuisine_rating"
        ),
    )
    return lookup_join(edges, totals, ["cuisine"]).select(
        *edges.columns, "cuisine_entries", "cuisine_rating"
    )
