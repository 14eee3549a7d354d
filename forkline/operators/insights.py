"""City and cuisine rankings, and metrics for the dashboard pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from forkline.functions.numbers import round_for_ranking
from forkline.functions.text import (
    is_missing,
    split_cuisines,
    null_if_empty,
    null_if_missing,
)
from forkline.operators.listings import with_measure
from forkline.operators.search.requests import ANY_CUISINE
from forkline.plans.ranking import first_value, top_n, top_per_group
from forkline.plans.running import with_row_number
from forkline.plans.stored import materialize_with_stats
from forkline.settings import shuffle_partitions

REPORT_ROWS = 20
CHART_ROWS = 10


def coerce_listing_numbers(listings: DataFrame) -> DataFrame:
    """Parse `avg_rating` and `avg_cost` after stripping all but digits and decimal points, dropping unparseable rows."""
    coerced_listings = listings.transform(
        with_measure, "rating", "strip_all"
    ).transform(with_measure, "cost", "strip_all")
    return coerced_listings.withColumnsRenamed(
        {"rating": "avg_rating", "cost": "avg_cost"}
    )


def rank_by_rating(coerced_listings: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Rank cities and full cuisine lists by average rating, in sections 'cities' and 'cuisines'.

    Listings with no city or no cuisines are grouped under a null label.
    """
    labels = F.stack(
        F.lit(2),
        F.lit("cities"),
        null_if_empty("city"),
        F.lit("cuisines"),
        null_if_empty("cuisines"),
    )
    group_stats = (
        coerced_listings.select(
            labels.alias("section", "label"), "avg_rating", "avg_cost"
        )
        .groupBy("section", "label")
        .agg(
            F.avg("avg_rating").alias("avg_rating"),
            F.count("*").alias("total_restaurants"),
            F.avg(F.when(F.col("section") == "cities", F.col("avg_cost"))).alias(
                "avg_cost"
            ),
        )
    )
    order = [
        round_for_ranking("avg_rating").desc(),
        F.desc("total_restaurants"),
        F.asc_nulls_last("label"),
    ]
    return top_per_group(group_stats, ["section"], order, limit).select(
        "section", "rank_no", "label", "avg_rating", "total_restaurants", "avg_cost"
    )


def rank_cuisines(listings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute three rankings of individual cuisines from raw listings, grouped by the `per` columns.

    'city_cuisine' holds the top-rated (city, cuisine) pairs, 'popularity' the most listed
    cuisines and 'cuisine_rating' the top-rated ones. A cuisine named twice in a list counts twice.

    Listings are pre-aggregated in parallel. Each `per` group is then ranked in a single task, from
    one row per (city, cuisine) pair.
    """
    pair_stats = (
        with_measure(listings.filter(~is_missing("votes", "cuisines")), "rating")
        .withColumn("city", null_if_missing("city"))
        .withColumn("cuisine", F.explode(split_cuisines("cuisines")))
        .groupBy(*per, "city", "cuisine")
        .agg(F.count("*").alias("entries"), F.sum("rating").alias("rating_sum"))
    )
    if per:
        # This is the last shuffle. An explicit count stops Spark from coalescing partitions before the rows fan out.
        pair_stats = pair_stats.repartition(
            shuffle_partitions(listings.sparkSession), *per
        )
    cuisine_window = Window.partitionBy(*per, "cuisine")
    window_columns = {
        "all_entries": F.sum("entries").over(cuisine_window),
        "all_ratings": F.sum("rating_sum").over(cuisine_window),
        "is_first": F.col("city").eqNullSafe(F.min("city").over(cuisine_window)),
    }
    # Use only each cuisine's first pair, so it appears once in each of the two cuisine-level rankings.
    sections = """stack(3,
        'city_cuisine', city IS NOT NULL, city, entries, rating_sum / entries,
        'popularity', is_first, NULL, all_entries, all_ratings / all_entries,
        'cuisine_rating', is_first, NULL, all_entries, all_ratings / all_entries
    ) AS (section, takes_part, city, entries, avg_rating)"""
    group_stats = (
        pair_stats.withColumns(window_columns)
        .selectExpr(*per, "cuisine", sections)
        .filter("takes_part")
    )
    section = F.col("section")
    measure = F.when(section == "popularity", F.col("entries")).otherwise(
        round_for_ranking("avg_rating")
    )
    return (
        top_per_group(
            group_stats,
            [*per, "section"],
            [measure.desc(), "city", "cuisine"],
            REPORT_ROWS,
        )
        .filter((section != "cuisine_rating") | (F.col("rank_no") <= CHART_ROWS))
        .select(*per, "section", "rank_no", "city", "cuisine", "entries", "avg_rating")
    )


def home_page(restaurants: DataFrame) -> DataFrame:
    """Return the top-rated and most-voted restaurants, with summary metrics on every row.

    Ties are broken by listing order. Only one scan is needed: an Observation collects the overall
    metrics, and the top-rated restaurants are first selected per city, which also gives the city count.
    """
    observation = Observation()
    columns = ["restaurant_id", "name", "city", "cuisines", "rating", "cost", "votes"]
    observed = restaurants.select(*columns).observe(
        observation, F.count("*").alias("n"), F.avg("rating").alias("mean")
    )
    sections = "stack(2, 'top_rated', city, rating, 'most_popular', NULL, votes) AS (section, scope, measure)"
    order = [F.desc("measure"), "restaurant_id"]
    top_restaurants = materialize_with_stats(
        top_per_group(
            observed.selectExpr(sections, "*"), ["section", "scope"], order, CHART_ROWS
        ),
        cities=F.count_if(F.expr("section = 'top_rated' AND rank_no = 1")),
    )
    metrics = observation.get if top_restaurants.count else {"n": 0, "mean": None}
    return top_per_group(top_restaurants.rows, ["section"], order, CHART_ROWS).select(
        "section",
        "rank_no",
        *columns,
        F.lit(top_restaurants.figures["cities"]).cast("bigint").alias("city_count"),
        F.lit(metrics["n"]).cast("bigint").alias("restaurant_count"),
        F.bround(F.lit(metrics["mean"]).cast("double"), 2).alias("avg_rating"),
    )


def _aggregate_by_facet(restaurants: DataFrame, *aggregations: Column) -> DataFrame:
    """Aggregate by city (`facet` 'city') and by full cuisine list ('cuisine') in a single pass."""
    facets = restaurants.withColumnRenamed("cuisines", "cuisine").unpivot(
        ["restaurant_id", "rating"], ["city", "cuisine"], "facet", "label"
    )
    return facets.groupBy("facet", "label").agg(*aggregations)


def analytics_page(restaurants: DataFrame) -> DataFrame:
    """Return each city's restaurant count, share and mean rating, plus the overall most common cuisine list and maximum rating."""
    is_city = F.col("facet") == "city"
    facets = materialize_with_stats(
        _aggregate_by_facet(
            restaurants,
            F.count("*").alias("restaurants"),
            F.avg("rating").alias("avg_rating"),
            F.max("rating").alias("max_rating"),
        ),
        total=F.sum(F.when(is_city, F.col("restaurants"))),
        max_rating=F.max("max_rating"),
    )
    cities = facets.rows.filter(is_city).withColumnRenamed("label", "city")
    largest_cities = top_n(cities, [F.desc("restaurants"), "city"], CHART_ROWS).select(
        "city", "rank_no"
    )
    top_city = first_value(
        cities, "city", [round_for_ranking("avg_rating").desc(), "city"]
    )
    most_common_cuisines = first_value(
        facets.rows.filter(~is_city), "label", [F.desc("restaurants"), "label"]
    )
    return cities.join(F.broadcast(largest_cities), "city", "left").select(
        "city",
        "restaurants",
        (F.col("restaurants") / facets.figures["total"]).alias("share"),
        "avg_rating",
        F.col("rank_no").alias("size_rank"),
        (F.col("city") == top_city).alias("is_top_city"),
        most_common_cuisines.alias("common_cuisines"),
        F.lit(facets.figures["max_rating"]).cast("double").alias("max_rating"),
    )


def picker_choices(restaurants: DataFrame) -> DataFrame:
    """Return the picker options: cities in order of first appearance, and 'All' followed by the sorted cuisine lists."""
    facet_choices = _aggregate_by_facet(
        restaurants, F.min("restaurant_id").alias("first_id")
    ).select(
        F.col("facet").alias("picker"),
        F.when(F.col("facet") == "city", F.col("first_id")).otherwise(1).alias("place"),
        F.col("label").alias("choice"),
    )
    any_cuisine_choice = restaurants.sparkSession.range(1, numPartitions=1).select(
        F.lit("cuisine").alias("picker"),
        F.col("id").alias("place"),
        F.lit(ANY_CUISINE).alias("choice"),
    )
    choices = with_row_number(
        facet_choices.unionByName(any_cuisine_choice), ["picker"], ["place", "choice"]
    )
    return choices.select("picker", "rank_no", "choice")


def cost_rating_points(restaurants: DataFrame) -> DataFrame:
    """Count restaurants per distinct (cost, rating) point for the cost-versus-rating chart."""
    return restaurants.groupBy("cost", "rating").agg(F.count("*").alias("restaurants"))
