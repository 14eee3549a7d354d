"""Connected components of an edge list with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.plans.lookup import lookup_join
from forkline.plans.stored import MaterializedTable, materialize_with_stats
from forkline.settings import WINDOW_ROWS


def find_connected_components(
    edges_df: DataFrame, iteration: int = 0
) -> MaterializedTable:
    """Label each `node` in the edge list (`a`, `b`) with a `root` that identifies its connected component.

    The graph is contracted iteratively. Each node merges into the neighbor that sorts first in a new
    random order, so even a path graph shrinks by a constant fraction per iteration. Once the remaining
    edge count is small enough, a single task computes the remaining components.
    """
    remaining_edges = materialize_with_stats(edges_df.filter("a != b"))
    if remaining_edges.count <= WINDOW_ROWS.of(edges_df.sparkSession):
        return materialize_with_stats(
            remaining_edges.rows.coalesce(1).mapInArrow(_finish, "node long, root long")
        )
    neighbors_df = remaining_edges.rows.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
    )
    roots = materialize_with_stats(
        neighbors_df.groupBy("node").agg(
            F.min_by("other", F.xxhash64(F.lit(iteration), "other")).alias("root")
        )
    )
    contracted_df = map_nodes_to_roots(
        map_nodes_to_roots(remaining_edges.rows, "a", roots), "b", roots
    ).distinct()
    return materialize_with_stats(
        map_nodes_to_roots(
            roots.rows, "root", find_connected_components(contracted_df, iteration + 1)
        )
    )


def map_nodes_to_roots(
    df: DataFrame, node_col: str, roots: MaterializedTable
) -> DataFrame:
    """Replace each node in `node_col` with its root. An isolated node is its own root."""
    if not roots.count:
        return df
    lookup_df = roots.rows.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    joined_df = lookup_join(df, roots.bounding(lookup_df), [node_col], "left")
    return joined_df.withColumn(node_col, F.coalesce("_root", node_col)).drop("_root")


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
