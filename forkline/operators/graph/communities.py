"""Community detection: find groups of cities and cuisines that are more densely connected than expected by chance."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.plans.lookup import lookup_join
from forkline.plans.stored import MaterializedTable, materialize_with_stats

_OTHER_SIDE = {"city": "cuisine", "cuisine": "city"}


def detect_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Split the cuisine graph into high-modularity communities. Every row includes the overall modularity.

    Each cuisine starts in its own community. Cities and cuisines then alternately move to their
    best neighbouring community until the modularity gain falls below `tolerance`.
    Vertices on the same side share no edges, so they can be updated in parallel (Barber 2007).
    Labels propagate only along edges, so no community spans two connected components.
    """
    graph = materialize_with_stats(edges, weight=F.sum("weight"))
    total_weight = float(graph.figures["weight"] or 1)
    degrees = {
        side: materialize_with_stats(
            graph.rows.groupBy(side).agg(F.sum("weight").alias("degree"))
        )
        for side in _OTHER_SIDE
    }
    cuisines = replace(
        degrees["cuisine"],
        rows=degrees["cuisine"].rows.withColumn("community", F.xxhash64("cuisine")),
    )
    while True:
        cities = _assign_best_communities(
            graph.rows, "city", degrees["city"], cuisines, total_weight
        )
        cuisines = _assign_best_communities(
            graph.rows, "cuisine", degrees["cuisine"], cities, total_weight
        )
        if (
            cuisines.figures["surplus"] - cities.figures["surplus"]
        ) / total_weight < tolerance:
            break

    vertices = _as_vertices(cities.rows, "city").unionByName(
        _as_vertices(cuisines.rows, "cuisine")
    )
    degree_shares = vertices.groupBy("community").agg(
        (F.sum("degree") / (2 * total_weight)).alias("share")
    )
    expected_fraction = degree_shares.agg(
        F.sum(F.col("share") * F.col("share"))
    ).scalar()
    modularity = cuisines.figures["inside"] / total_weight - expected_fraction
    return vertices.select("id", "type", "community", modularity.alias("modularity"))


def _assign_best_communities(
    edges: DataFrame,
    side: str,
    degrees: MaterializedTable,
    neighbours: MaterializedTable,
    total_weight: float,
) -> MaterializedTable:
    """Assign each vertex on one side to the community where its edge weight most exceeds the expected weight."""
    other_side = _OTHER_SIDE[side]
    volumes = neighbours.rows.groupBy("community").agg(F.sum("degree").alias("volume"))
    labels = lookup_join(
        neighbours.rows.select(other_side, "community"),
        neighbours.summary(volumes),
        ["community"],
    )
    community_weights = (
        lookup_join(edges, neighbours.bounding(labels), [other_side])
        .groupBy(side, "community", "volume")
        .agg(F.sum("weight").alias("inside"))
    )
    excess_weight = F.col("inside") - F.col("degree") / total_weight * F.col("volume")
    best_community = F.max(
        F.struct(excess_weight.alias("surplus"), "community", "inside")
    )
    assignments = (
        lookup_join(community_weights, degrees, [side])
        .groupBy(side, "degree")
        .agg(best_community.alias("best"))
    )
    totals = {name: F.zeroifnull(F.sum(name)) for name in ("surplus", "inside")}
    return materialize_with_stats(
        assignments.select(side, "degree", "best.*"), **totals
    )


def _as_vertices(df: DataFrame, side: str) -> DataFrame:
    return df.select(
        F.col(side).alias("id"), F.lit(side).alias("type"), "community", "degree"
    )
