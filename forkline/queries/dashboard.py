"""Reports and dashboard metrics for cities, cuisines and restaurants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkline.jobs import reports
from forkline.operators import cities, cuisines, estimates, insights
from forkline.queries import inputs
from forkline.sources.storage import scratch_folder


def restaurant_insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-rated cities and the 20 top-rated cuisine lists."""
    return reports.insights_report(
        inputs.listings(spark, data_dir), scratch_folder(spark)
    )


def cuisine_insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank individual cuisines by rating within a city, by popularity and by overall rating."""
    return reports.cuisine_report(
        inputs.listings(spark, data_dir), scratch_folder(spark)
    )


def home_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics with the ten top-rated and the ten most-voted restaurants."""
    return insights.home_page(inputs.restaurants(spark, data_dir))


def analytics_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's share, the largest cities, top city, most common cuisine list and highest rating."""
    return insights.analytics_page(inputs.restaurants(spark, data_dir))


def picker_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and cuisine picker options in display order."""
    return insights.picker_choices(inputs.restaurants(spark, data_dir))


def cost_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurants at each distinct point of the cost-versus-rating chart."""
    return insights.cost_rating_points(inputs.restaurants(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 50 restaurants per city for the cost-versus-rating chart."""
    return estimates.sample_by_city(inputs.restaurants(spark, data_dir))


def city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard for each city, with its best, cheapest and most popular restaurant."""
    return cities.build_city_scorecards(inputs.restaurants(spark, data_dir))


def restaurant_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurant names listed in multiple cities, with each chain's size, rating and best city."""
    return cities.find_restaurant_chains(inputs.restaurants(spark, data_dir))


def votes_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's exact percentile rank by votes, overall and within its city."""
    return cities.votes_percentiles(inputs.restaurants(spark, data_dir))


def cost_rating_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants on each city's Pareto frontier of cost and rating."""
    return cities.find_pareto_frontier(inputs.restaurants(spark, data_dir))


def cost_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of rating with cost and with votes in each city."""
    return cities.rating_correlations(inputs.restaurants(spark, data_dir))


def city_cuisine_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five top-rated cuisines, compared with the same cuisine across all cities."""
    return cuisines.rank_cuisines_by_city(inputs.restaurants(spark, data_dir))


def cuisine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for pairs of cuisines that are served together."""
    return cuisines.compute_cuisine_cooccurrence(inputs.restaurants(spark, data_dir))


def frequent_cuisine_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among the cuisines that restaurants offer."""
    return cuisines.frequent_combinations(inputs.restaurants(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for the dashboard."""
    return estimates.distinct_counts(inputs.restaurants(spark, data_dir))


def approx_city_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of cost, votes and rating for each city."""
    return estimates.city_quantiles(inputs.restaurants(spark, data_dir))
