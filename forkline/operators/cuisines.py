"""Cuisine analytics: per-city rankings, co-occurrence and frequent itemsets."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.numbers import round_for_ranking
from forkline.functions.text import CUISINE_SEPARATOR, distinct_cuisines
from forkline.operators.listings import aggregate_cuisine_supply
from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import top_per_group
from forkline.plans.stored import materialize_with_stats


def rank_cuisines_by_city(restaurants: DataFrame, limit: int = 5) -> DataFrame:
    """Return each city's top-rated cuisines with each cuisine's mean rating across all cities."""
    supply = materialize_with_stats(aggregate_cuisine_supply(restaurants))
    overall_ratings = supply.rows.groupBy("cuisine").agg(
        (
            F.sum(F.col("avg_rating") * F.col("restaurants")) / F.sum("restaurants")
        ).alias("overall_rating")
    )
    order_by = [
        round_for_ranking("avg_rating").desc(),
        F.desc("restaurants"),
        "cuisine",
    ]
    top_cuisines = top_per_group(supply.rows, ["city"], order_by, limit)
    return lookup_join(
        top_cuisines, supply.summary(overall_ratings), ["cuisine"]
    ).select(
        "city", "rank_no", "cuisine", "restaurants", "avg_rating", "overall_rating"
    )


def compute_cuisine_cooccurrence(restaurants: DataFrame) -> DataFrame:
    """Return the restaurant count, mean rating and `lift` for each pair of cuisines served together.

    Restaurants are pre-aggregated by cuisine list before the list is exploded. Each cuisine is also
    paired with itself, so the same aggregation yields its marginal count.
    """
    cuisine_lists = materialize_with_stats(
        restaurants.groupBy("cuisines").agg(
            F.count("*").alias("listed"), F.sum("rating").alias("rating_sum")
        ),
        total=F.sum("listed"),
    )
    remaining_cuisines = F.slice("menu", F.col("position") + 1, F.size("menu"))
    pairs = materialize_with_stats(
        cuisine_lists.rows.withColumn(
            "menu", F.sort_array(distinct_cuisines("cuisines"))
        )
        .select("*", F.posexplode("menu").alias("position", "cuisine_a"))
        .withColumn("cuisine_b", F.explode(remaining_cuisines))
        .groupBy("cuisine_a", "cuisine_b")
        .agg(
            F.sum("listed").alias("restaurants"),
            (F.sum("rating_sum") / F.sum("listed")).alias("avg_rating"),
        )
    )
    self_pairs = pairs.rows.filter("cuisine_a = cuisine_b")
    cooccurrences = pairs.rows.filter("cuisine_a < cuisine_b")
    for side in ("a", "b"):
        marginal_counts = self_pairs.select(
            f"cuisine_{side}",
            F.col("restaurants").cast("double").alias(f"serving_{side}"),
        )
        cooccurrences = lookup_join(
            cooccurrences, pairs.summary(marginal_counts), [f"cuisine_{side}"]
        )
    expected_count = (
        F.col("serving_a") * F.col("serving_b") / cuisine_lists.figures["total"]
    )
    return cooccurrences.select(
        "cuisine_a",
        "cuisine_b",
        "restaurants",
        "avg_rating",
        (F.col("restaurants") / expected_count).alias("lift"),
    )


def frequent_combinations(
    restaurants: DataFrame, min_count: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Mine itemsets of two or more cuisines with at least `min_count` restaurants and `1 / support_denominator` support."""
    is_combination = F.size("items") > 1
    transactions = materialize_with_stats(
        restaurants.select(distinct_cuisines("cuisines").alias("items")),
        combinations=F.count_if(is_combination),
    )
    count_threshold = max(
        min_count, math.ceil(transactions.count / support_denominator)
    )
    # FPGrowth converts minSupport back to a count; subtracting 0.5 guards against floating-point error.
    min_support = min(
        1.0, (count_threshold - 0.5) / max(transactions.figures["combinations"], 1)
    )
    itemsets = (
        FPGrowth(minSupport=min_support)
        .fit(transactions.rows.filter(is_combination))
        .freqItemsets
    )
    return itemsets.filter(is_combination & (F.col("freq") >= count_threshold)).select(
        F.array_join(F.sort_array("items"), CUISINE_SEPARATOR).alias("cuisines"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("restaurants"),
        F.try_divide("freq", F.lit(transactions.count)).alias("support"),
    )
