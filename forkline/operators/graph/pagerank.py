"""PageRank centrality of cities and cuisines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.plans.lookup import lookup_join, prepare_lookup_join
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats

_SIDES = ["city", "cuisine"]
_ITERATIONS_PER_CHECKPOINT = 5
_SCORE_ROW_BYTES = 16


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank on the undirected cuisine graph. Scores start uniform and always sum to 1.

    Vertices get numeric IDs up front, so the iterations join and shuffle integers instead of strings.
    """
    edges = materialize(edges)
    endpoints = edges.unpivot("weight", _SIDES, "type", "id")
    degrees = endpoints.groupBy("id", "type").agg(
        F.sum("weight").alias("weighted_degree")
    )
    vertices = materialize_with_stats(
        degrees.withColumn("vertex", F.monotonically_increasing_id())
    )
    join_scores = prepare_lookup_join(
        _build_directed_edges(edges, vertices),
        ["vertex"],
        vertices.count * _SCORE_ROW_BYTES,
    )

    uniform_score = 1 / max(vertices.count, 1)
    target = F.col("target").alias("vertex")
    updated_score = (
        (1 - damping) * uniform_score + damping * F.sum(F.col("score") * F.col("share"))
    ).alias("score")
    scores = vertices.rows.select("vertex", F.lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        # Edges are bidirectional, so every vertex has an incoming edge and none is dropped by the aggregation.
        scores = join_scores(scores).groupBy(target).agg(updated_score)
    return vertices.rows.join(scores, "vertex").drop("vertex")


def _build_directed_edges(edges: DataFrame, vertices: MaterializedTable) -> DataFrame:
    """Emit each edge in both directions, with `share` as the transition probability from `vertex` to `target`."""
    for side in _SIDES:
        endpoints = vertices.rows.filter(F.col("type") == side)
        endpoints = endpoints.selectExpr(
            f"id AS {side}",
            f"vertex AS {side}_vertex",
            f"weighted_degree AS {side}_degree",
        )
        edges = lookup_join(edges, vertices.summary(endpoints), [side])
    return materialize(
        edges.selectExpr(
            """stack(2, city_vertex, cuisine_vertex, weight / city_degree,
                        cuisine_vertex, city_vertex, weight / cuisine_degree) AS (vertex, target, share)"""
        )
    )
