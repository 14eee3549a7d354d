"""Build graph vertices and edges, and rank them by degree and rating.

There are two graphs. In the listing graph, each rated listing is an edge from its city (`src`) to
its full cuisine list (`dst`). In the cuisine graph, a city has one edge to each individual cuisine,
weighted by the number of restaurants.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.numbers import round_for_ranking
from forkline.functions.text import null_if_empty
from forkline.operators.listings import explode_distinct_cuisines, with_measure
from forkline.plans.ranking import top_per_group

# Subgraphs used in the report. Each selects the edges whose cuisine list contains the given substring.
SUBGRAPHS = {"north": "North Indian", "south": "South Indian"}


def build_vertices(listings: DataFrame) -> DataFrame:
    """Return each distinct city and cuisine list as (`id`, `type`). Nulls and empty strings yield a null ID."""
    endpoints = listings.select(
        null_if_empty("city").alias("city"), null_if_empty("cuisines").alias("cuisine")
    )
    return (
        endpoints.unpivot([], ["city", "cuisine"], "type", "id")
        .select("id", "type")
        .distinct()
    )


def build_listing_edges(listings: DataFrame) -> DataFrame:
    """Build one edge per listing that has a city, cuisines and a numeric rating. Parallel edges are kept."""
    rated = with_measure(listings.filter("city != '' AND cuisines != ''"), "rating")
    return rated.selectExpr("restaurant_id", "city AS src", "cuisines AS dst", "rating")


def build_cuisine_edges(restaurants: DataFrame) -> DataFrame:
    """Build the cuisine graph's edge list as (`city`, `cuisine`, `weight`)."""
    return (
        explode_distinct_cuisines(restaurants)
        .groupBy("city", "cuisine")
        .agg(F.count("*").alias("weight"))
    )


def compute_rankings(
    edges: DataFrame, subgraphs: Mapping[str, str] = SUBGRAPHS, limit: int = 20
) -> DataFrame:
    """Compute all listing graph rankings in a single pass over the edges.

    'in_degree' counts edges per cuisine list and 'edge_rating' averages ratings per city and list. For each
    subgraph, '<name>_count' counts edges per city and '<name>_rating' averages ratings per city and list.
    """
    src = F.col("src")
    dst = F.col("dst")
    null_key = F.lit(None).cast("string")

    def build_group_key(section: str, src_key: Column, dst_key: Column) -> Column:
        return F.struct(
            F.lit(section).alias("section"), src_key.alias("src"), dst_key.alias("dst")
        )

    group_keys = [
        build_group_key("in_degree", null_key, dst),
        build_group_key("edge_rating", src, dst),
    ]
    for name, cuisine in subgraphs.items():
        group_keys.append(
            F.when(
                dst.contains(cuisine), build_group_key(f"{name}_count", src, null_key)
            )
        )
        group_keys.append(
            F.when(dst.contains(cuisine), build_group_key(f"{name}_rating", src, dst))
        )

    is_rating = F.col("section").endswith("_rating")
    group_stats = (
        edges.select(F.inline(F.array(*group_keys)), "rating")
        .dropna(subset="section")
        .groupBy("section", "src", "dst")
        .agg(
            F.when(~is_rating, F.count("*")).alias("edge_count"),
            F.when(is_rating, F.avg("rating")).alias("avg_rating"),
        )
    )
    measure = F.coalesce("edge_count", round_for_ranking("avg_rating"))
    return top_per_group(
        group_stats, ["section"], [measure.desc(), "src", "dst"], limit
    ).select("section", "rank_no", "src", "dst", "edge_count", "avg_rating")


def compare_subgraphs_by_city(
    edges: DataFrame, subgraphs: Mapping[str, str] = SUBGRAPHS
) -> DataFrame:
    """Compare the edge count and mean rating of two subgraphs for each city that appears in either."""
    predicates = {
        name: F.col("dst").contains(cuisine) for name, cuisine in subgraphs.items()
    }
    in_first, in_second = predicates.values()
    return (
        edges.groupBy(F.col("src").alias("city"))
        .agg(
            F.count("*").alias("edge_count"),
            *(
                F.count_if(predicate).alias(f"{name}_count")
                for name, predicate in predicates.items()
            ),
            F.count_if(in_first & in_second).alias("both_count"),
            *(
                F.avg(F.when(predicate, F.col("rating"))).alias(f"{name}_rating")
                for name, predicate in predicates.items()
            ),
        )
        .filter(F.greatest(*(f"{name}_count" for name in predicates)) > 0)
    )
