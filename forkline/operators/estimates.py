"""Sketches and sampling for approximate, single-pass statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from forkline.functions.text import folded
from forkline.functions.times import utc_day
from forkline.operators.events import filter_by_kind
from forkline.operators.listings import MEASURE_COLUMNS
from forkline.plans.ranking import top_per_group
from forkline.schemas import CHAT_QUERY

# Sketches retain 2^14 hashes: exact up to that cardinality, with an average error of 0.8% beyond it.
_SKETCH_BITS = 14
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
_QUANTILE_ACCURACY = 1000
# This many counters keep the frequency estimation error below 0.03% of the total row count.
_MAX_TRACKED_TEXTS = 10_000
_MERGE_GROUPS = 256


def _build_theta_sketch(*columns: Column | str) -> Column:
    """Build a distinct-count sketch where the first column is non-null. Hash first, as the sketch skips empty strings."""
    return F.theta_sketch_agg(
        F.when(F.isnotnull(columns[0]), F.xxhash64(*columns)), _SKETCH_BITS
    )


def _merged_estimate(sketch: str) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, _SKETCH_BITS)).alias(
        sketch
    )


def _group_for_partial_merge(df: DataFrame, *keys: Column) -> GroupedData:
    """Group input partitions for a two-stage merge, so that no single task has to merge every sketch."""
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "merge_group", *keys
    )


def distinct_counts(restaurants: DataFrame) -> DataFrame:
    """Estimate the distinct counts of cities, names, cuisine lists and (city, cuisine list) pairs."""
    measures = {
        "cities": ["city"],
        "names": ["name"],
        "cuisine_lists": ["cuisines"],
        "city_cuisine_lists": ["city", "cuisines"],
    }
    sketches = _group_for_partial_merge(restaurants).agg(
        *(
            _build_theta_sketch(*columns).alias(name)
            for name, columns in measures.items()
        )
    )
    return sketches.agg(*map(_merged_estimate, measures)).unpivot(
        [], list(measures), "measure", "estimate"
    )


def weekly_reach(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct cities and queries over a trailing window of `window_days` for each day with events."""
    daily_sketches = _group_for_partial_merge(
        events.dropna(subset="event_time"), utc_day("event_time").alias("seen_on")
    ).agg(
        _build_theta_sketch("city").alias("cities"),
        _build_theta_sketch(folded("query")).alias("queries"),
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("seen_on", "age").alias("day"))
        .agg(
            _merged_estimate("cities"),
            _merged_estimate("queries"),
            F.min("age").alias("age"),
        )
        .filter("age = 0")
        .drop("age")
    )


def city_quantiles(restaurants: DataFrame) -> DataFrame:
    """Return approximate quantiles of rating, cost and votes per city. Values are observed, not interpolated."""
    city_stats = restaurants.groupBy("city").agg(
        F.count("*").alias("restaurants"),
        *(
            F.percentile_approx(
                name, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias(name)
            for name in MEASURE_COLUMNS
        ),
    )
    return city_stats.unpivot(
        ["city", "restaurants"], list(MEASURE_COLUMNS), "measure", "quantiles"
    ).select(
        "city",
        "measure",
        "restaurants",
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(_QUANTILES)
        ),
    )


def frequent_queries(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters that make up at least `min_share` of all chat queries, without shuffling the long tail.

    Counts are approximate, so the threshold is lowered by 10% to avoid false negatives. Queries
    just below `min_share` may be included.
    """
    threshold = 0.9 * min_share
    queries = filter_by_kind(events, CHAT_QUERY, "query")
    sketches = _group_for_partial_merge(
        queries.select(folded("query").alias("text"))
    ).agg(
        F.expr(f"approx_top_k_accumulate(text, {_MAX_TRACKED_TEXTS})").alias("sketch"),
        F.count("*").alias("asked"),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_TEXTS}), {_MAX_TRACKED_TEXTS})"
    )
    # Group by a constant because Spark fails to combine sketches on an empty partition.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(top_k.alias("leaders"), F.sum("asked").alias("total"))
        .select(F.inline("leaders").alias("query_text", "estimate"), "total")
        .filter(F.col("estimate") >= threshold * F.col("total"))
    )


def sample_by_city(
    restaurants: DataFrame, samples_per_city: int = 50, seed: int = 42
) -> DataFrame:
    """Draw a deterministic sample stratified by city; `weight` is the number of restaurants each row represents."""
    population = restaurants.select("restaurant_id", "city", "cost", "rating")
    sample = top_per_group(
        population,
        ["city"],
        [F.xxhash64(F.lit(seed), "restaurant_id"), "restaurant_id"],
        samples_per_city,
    )
    weights = population.groupBy("city").agg(
        F.greatest(F.count("*") / samples_per_city, F.lit(1.0)).alias("weight")
    )
    return sample.join(weights, "city").select(*population.columns, "weight")
