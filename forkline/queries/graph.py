"""Queries over the city-cuisine graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkline.operators.graph import (
    communities,
    components,
    pagerank,
    similarity,
    structure,
)
from forkline.queries import inputs


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex for each city and each cuisine list."""
    return structure.build_vertices(inputs.listings(spark, data_dir))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per listing, from its city to its cuisine list, with its rating."""
    return structure.build_listing_edges(inputs.listings(spark, data_dir))


def graph_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six edge rankings across the full graph and the North Indian and South Indian subgraphs."""
    return structure.compute_rankings(graph_edges(spark, data_dir))


def north_south_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the North Indian and South Indian subgraphs for each city."""
    return structure.compare_subgraphs_by_city(graph_edges(spark, data_dir))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components: groups of cities that share no cuisine list with other groups."""
    return components.connected_components(graph_edges(spark, data_dir))


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each city and individual cuisine."""
    return pagerank.pagerank(
        structure.build_cuisine_edges(inputs.restaurants(spark, data_dir))
    )


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities and cuisines into food regions using community detection."""
    return communities.detect_communities(
        structure.build_cuisine_edges(inputs.restaurants(spark, data_dir))
    )


def similar_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's five approximate nearest neighbours by cuisine mix."""
    return similarity.similar_cities(
        structure.build_cuisine_edges(inputs.restaurants(spark, data_dir))
    )
