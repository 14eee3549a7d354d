"""Connected components of the listing graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.plans.lookup import lookup_join
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex with its component, labelled by its minimum city name, and the component's size.

    Each cuisine list is first merged into its minimum adjacent city, leaving a much smaller graph
    of cities. That graph is then contracted until each component is a single vertex.
    """
    distinct_edges = materialize(edges.select("src", "dst").distinct())
    min_cities = materialize_with_stats(
        distinct_edges.groupBy("dst").agg(F.min("src").alias("root"))
    )
    city_edges = lookup_join(distinct_edges, min_cities, ["dst"]).select(
        F.col("src").alias("a"), F.col("root").alias("b")
    )
    city_roots = _contract_graph(
        distinct_edges.select(F.col("src").alias("id")).distinct(), city_edges
    )

    cuisine_roots = _replace_with_roots(
        min_cities.rows.withColumnRenamed("dst", "id"), "root", city_roots
    )
    vertices = city_roots.rows.withColumn("type", F.lit("city")).unionByName(
        cuisine_roots.withColumn("type", F.lit("cuisine"))
    )
    labels = city_roots.rows.groupBy("root").agg(F.min("id").alias("component"))
    components = labels.join(
        vertices.groupBy("root").agg(F.count("*").alias("component_size")), "root"
    )
    return lookup_join(vertices, components, ["root"]).select(
        "id", "type", "component", "component_size"
    )


def _contract_graph(vertices: DataFrame, edges: DataFrame) -> MaterializedTable:
    """Map each vertex `id` to a `root` that uniquely identifies its connected component.

    In each iteration, every vertex merges into the first of itself and its neighbours in a new
    pseudo-random order. This removes a constant fraction of the vertices on average, so even a long
    path needs only O(log n) iterations (randomised contraction, Bögeholz et al. 2020).
    """
    roots = vertices.withColumn("root", F.col("id"))
    for iteration in count():
        remaining_edges = materialize_with_stats(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if not remaining_edges.count:
            break
        neighbours = remaining_edges.rows.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (id, other)"
        )
        representative = F.min_by(
            "other", F.struct(F.xxhash64(F.lit(iteration), "other"), "other")
        )
        root_mapping = materialize_with_stats(
            neighbours.groupBy("id").agg(representative.alias("root"))
        )
        edges = _replace_with_roots(
            _replace_with_roots(remaining_edges.rows, "a", root_mapping),
            "b",
            root_mapping,
        )
        roots = _replace_with_roots(roots, "root", root_mapping)
    return materialize_with_stats(roots)


def _replace_with_roots(
    df: DataFrame, column: str, root_mapping: MaterializedTable
) -> DataFrame:
    """Replace the vertex IDs in `column` with their roots, leaving unmapped IDs unchanged."""
    root_lookup = root_mapping.rows.select(
        F.col("id").alias(column), F.col("root").alias("_root")
    )
    joined = lookup_join(df, root_mapping.bounding(root_lookup), [column], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
