"""Exact top-k search by inner product, through a pivot-distance index (after iDistance, Jagadish et al. 2005).

Every vector is keyed by its nearest pivot and its distance from it. Sorted by that key, the vectors
of a pivot form rings around it. The triangle inequality limits how near a query can come to anything
in a ring, and so how high a score the ring can hold. Each query opens rings from the most promising
on, and stops at the first whose limit is below its k-th best score.

Rings are stored in segments of bounded size, and the same limit decides which segments a query is
sent to at all. How much is skipped depends on how clustered the vectors are; the result never does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import top_per_group
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats
from forkline.sources.storage import scratch_folder

_FEWEST_PIVOTS, _MOST_PIVOTS = 32, 512
_SAMPLE_PER_PIVOT = 64
_REFINEMENTS = 8
# Limits are raised by this share of their terms, so that rounding can never hide a result.
_BOUND_TOLERANCE = 1e-7

Figure = TypeVar("Figure", Column, np.ndarray)


@dataclass(frozen=True)
class PivotIndex:
    """`segments` has a row per segment with its packed vectors, and `directory` only the figures that bound it."""

    pivots: np.ndarray
    segments: DataFrame
    directory: MaterializedTable


def _deduplicate_finite_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """One `vector` per `id`: the least of those that are wholly finite."""
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    finite = rows.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )
    return finite.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.min("vector").alias("vector")
    )


def _to_padded_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """The vectors as rows, padded with zeros to the longest of them or to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(pivots).sum(axis=1) - 2 * points @ pivots.T, axis=1)


def _choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """A few rounds of k-means. Any pivots give the same results; central ones only give them sooner."""
    pivots = sample[:count] if len(sample) else np.zeros((1, sample.shape[1]))
    for _ in range(_REFINEMENTS if len(sample) else 0):
        owners = _find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[owners == pivot].mean(axis=0) for pivot in np.unique(owners)]
        )
    return pivots


def build_index(
    vectors: DataFrame,
    pivot_count: int | None = None,
    segment_size: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PivotIndex:
    """Index all vectors. Only the pivots come from a sample, of 64 rows per pivot.

    By default there is a pivot per segment's worth of vectors, but no fewer than 32 and no more than 512.
    Rows with a null id, and vectors that are null or hold a null or non-finite component, take no
    part. Of rows that share an id, the least vector counts. Shorter vectors are padded with zeros.
    Segments are cut by range, so a crowded pivot or a flood of equal vectors fills many of them.
    """
    items = materialize_with_stats(
        _deduplicate_finite_vectors(vectors, id_column, vector_column),
        width=F.max(F.size("vector")),
    )
    width = items.figures["width"] or 1
    pivot_count = pivot_count or min(
        max(_FEWEST_PIVOTS, items.count // segment_size), _MOST_PIVOTS
    )
    sample = (
        items.rows.orderBy(F.xxhash64("id"))
        .limit(_SAMPLE_PER_PIVOT * pivot_count)
        .toArrow()
    )
    pivots = _choose_pivots(_to_padded_matrix(sample["vector"], width), pivot_count)

    @F.arrow_udf("pivot long, distance double")
    def key_of(batch: pa.Array) -> pa.Array:
        points = _to_padded_matrix(batch, width)
        owners = _find_nearest_pivots(points, pivots)
        distances = np.linalg.norm(points - pivots[owners], axis=1)
        return pa.StructArray.from_arrays([owners, distances], ["pivot", "distance"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_segments(batches, segment_size):
            points = _to_padded_matrix(run["vector"], width)
            ids = run["id"].to_numpy()
            distances = run["distance"].to_numpy()
            bounds = {
                "inner": distances[0],
                "outer": distances[-1],
                "top_square": np.square(points).sum(axis=1).max(),
            }
            content = {
                "ids": ids.tobytes(),
                "distances": distances.tobytes(),
                "points": points.tobytes(),
            }
            pivot = run["pivot"][0].as_py()
            name = {
                "segment": ids[0],
                "pivot": pivot,
                "pivot_square": np.square(pivots[pivot]).sum(),
            }
            yield pa.RecordBatch.from_pylist([name | bounds | content])

    key = ["pivot", "distance", "id"]
    keyed = items.rows.withColumn("key", key_of("vector")).select(
        "key.*", "id", "vector"
    )
    schema = (
        "segment long, pivot long, pivot_square double, inner double, outer double, top_square double,"
        " ids binary, distances binary, points binary"
    )
    packed = (
        keyed.repartitionByRange(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(pack, schema)
    )
    # A segment is megabytes in one row, and Parquet would gather a hundred rows before it looks at their size.
    path = f"{scratch_folder(vectors.sparkSession)}/segments"
    packed.write.option("parquet.page.size.row.check.min", 1).option(
        "parquet.page.size.row.check.max", 1
    ).parquet(path)
    segments = vectors.sparkSession.read.schema(schema).parquet(path)
    return PivotIndex(
        pivots,
        segments,
        materialize_with_stats(segments.drop("ids", "distances", "points")),
    )


def _iter_segments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Cut rows that are sorted by pivot into runs of one pivot and at most `size` rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*waiting, batch])
        pivots, start = rows["pivot"].to_numpy(), 0
        while (
            stop := min(
                start + size, np.searchsorted(pivots, pivots[start], side="right")
            )
        ) < len(rows):
            yield rows[start:stop]
            start = stop
        waiting = rows[start:].to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def _distance_upper_bound(
    query_square: Figure, top_square: Figure, gap: Figure
) -> Figure:
    """The highest inner product with a vector that lies at least `gap` away: 2 q·x = |q|² + |x|² - |q - x|²."""
    return (query_square + top_square) * (0.5 + _BOUND_TOLERANCE) - gap * gap * (
        0.5 - _BOUND_TOLERANCE
    )


def _ball_upper_bound(
    query_square: Figure, pivot_square: Figure, reach: Figure, outer: Figure
) -> Figure:
    """The highest inner product within `outer` of a pivot, q·p + |q| outer. It suits queries of any length."""
    return _distance_upper_bound(
        query_square, pivot_square, reach
    ) + query_square**0.5 * outer * (1 + _BOUND_TOLERANCE)


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    block_size: int = 1024,
    ring_size: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    blocks_per_task: int = 64,
) -> DataFrame:
    """Each query's `k` highest inner products, as `query_id`, `rank` from 1, `vec_id` and `score`.

    Ties go to the smaller id, and a query never finds the vector that has its own id. Queries are
    cleaned as indexed rows are, and one with fewer than `k` candidates gets them all. Scores are
    doubles, exact for whole numbers up to 2^53. A task holds one segment and about `block_size`
    queries at a time, so neither side needs to fit into memory. A segment that more than
    `blocks_per_task` blocks of queries want is copied to several tasks, and one that none wants stays put.
    """
    pivots = index.pivots

    @F.arrow_udf("square double, favourite long, reaches array<double>")
    def locate(batch: pa.Array) -> pa.Array:
        points = _to_padded_matrix(batch, pivots.shape[1])
        reaches = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in pivots]
        )
        figures = (
            np.square(points).sum(axis=1),
            np.argmax(points @ pivots.T, axis=1),
            list(reaches),
        )
        return pa.StructArray.from_arrays(figures, ["square", "favourite", "reaches"])

    # Components beyond the width of the index meet only zeros.
    asked = _deduplicate_finite_vectors(queries, id_column, vector_column).withColumn(
        "vector", F.slice("vector", 1, pivots.shape[1])
    )
    asked = materialize_with_stats(
        asked.withColumn("at", locate("vector")).select(
            F.col("id").alias("query_id"), "vector", "at.*"
        )
    )
    gap = F.greatest(
        F.col("reach") - F.col("outer"), F.col("inner") - F.col("reach"), F.lit(0.0)
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _search_segment(
                    segment, pivots[segment["pivot"].as_py()], k, ring_size
                )

    def visit(routes: DataFrame) -> DataFrame:
        met = _join_routed_queries(index, routes, block_size, blocks_per_task)
        return met.mapInArrow(scan, "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        return top_per_group(found, ["query_id"], [F.desc("score"), "vec_id"], k)

    # First each query searches one segment of the pivot that scores highest, which sets a floor under its results.
    favoured = {
        "reach": F.get("reaches", F.col("favourite").cast("int")),
        "pivot": F.col("favourite"),
    }
    home = F.min_by("segment", F.struct(gap, F.xxhash64("query_id", "segment"))).alias(
        "home"
    )
    homes = (
        lookup_join(asked.rows.withColumns(favoured), index.directory, ["pivot"])
        .groupBy("query_id")
        .agg(home)
    )
    housed = materialize(asked.rows.join(homes, "query_id", "left"))
    at_home = materialize(
        visit(housed.withColumns({"segment": F.col("home"), "floor": F.lit(-math.inf)}))
    )
    floors = (
        best(at_home)
        .filter(F.col("rank_no") == k)
        .select("query_id", F.col("score").alias("floor"))
    )

    floored = housed.join(floors, "query_id", "left").fillna({"floor": -math.inf})
    outward = floored.select("*", F.posexplode("reaches").alias("pivot", "reach")).drop(
        "reaches"
    )
    routes = lookup_join(
        outward.withColumn("pivot", F.col("pivot").cast("long")),
        index.directory,
        ["pivot"],
    )
    in_ball = _ball_upper_bound(
        *map(F.col, ("square", "pivot_square", "reach", "outer"))
    )
    promising = F.least(
        _distance_upper_bound(F.col("square"), F.col("top_square"), gap), in_ball
    ) >= F.col("floor")
    abroad = visit(
        routes.filter(promising & ~F.col("segment").eqNullSafe(F.col("home")))
    )
    return best(at_home.unionByName(abroad)).select(
        "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
    )


def _join_routed_queries(
    index: PivotIndex, routes: DataFrame, block_size: int, blocks_per_task: int
) -> DataFrame:
    """A row per segment and block of the queries routed to it. Counting them first fills blocks and bounds tasks."""
    needed = routes.groupBy("segment").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    loads = materialize_with_stats(
        needed.withColumn("lanes", F.ceil(F.col("blocks") / blocks_per_task))
    )
    blocks = (
        lookup_join(
            routes.select("segment", "query_id", "vector", "floor"), loads, ["segment"]
        )
        .withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks"))
        .withColumn("lane", F.col("block") % F.col("lanes"))
        .repartition("segment", "lane")
        .groupBy("segment", "lane", "block")
        .agg(F.collect_list(F.struct("query_id", "vector", "floor")).alias("visitors"))
    )
    copies = lookup_join(index.segments, loads, ["segment"]).withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    )
    return blocks.join(copies.hint("merge"), ["segment", "lane"])


def _search_segment(
    segment: pa.StructScalar, pivot: np.ndarray, k: int, ring_size: int
) -> pa.RecordBatch:
    """The best `k` vectors of a segment for each of its visitors, as far as they reach the visitor's floor."""
    ids = np.frombuffer(segment["ids"].as_buffer(), np.int64)
    distances = np.frombuffer(segment["distances"].as_buffer())
    points = np.frombuffer(segment["points"].as_buffer()).reshape(len(ids), -1)
    query_ids, vectors, floors = segment["visitors"].values.flatten()
    query_ids = query_ids.to_numpy()
    queries = _to_padded_matrix(vectors, len(pivot))
    floors = floors.to_numpy()

    starts = np.arange(0, len(ids), ring_size)
    reach = np.linalg.norm(queries - pivot, axis=1, keepdims=True)
    squares = np.square(queries).sum(axis=1, keepdims=True)
    outers = np.maximum.reduceat(distances, starts)
    gaps = np.maximum(reach - outers, distances[starts] - reach).clip(min=0)
    top_squares = np.maximum.reduceat(np.square(points).sum(axis=1), starts)
    ceilings = np.minimum(
        _distance_upper_bound(squares, top_squares, gaps),
        _ball_upper_bound(squares, pivot @ pivot, reach, outers),
    )

    # A hit is the complex number score - i * (rank of its id), as numpy orders those by score and then by id.
    by_id = np.argsort(ids)
    tiebreak = -1j * np.argsort(by_id)
    hits = np.full((len(queries), k), -np.inf, np.complex128)
    for next_ring in np.argsort(-ceilings, axis=1).T:
        going = ceilings[np.arange(len(queries)), next_ring] >= np.maximum(
            floors, hits[:, 0].real
        )
        if not going.any():
            break
        for start in starts[np.unique(next_ring[going])]:
            who = np.flatnonzero(going & (starts[next_ring] == start))
            ring = slice(start, start + ring_size)
            scores = np.where(
                query_ids[who, None] == ids[ring],
                -np.inf,
                queries[who] @ points[ring].T,
            )
            gaining = scores.max(axis=1) >= np.maximum(floors[who], hits[who, 0].real)
            rivals = np.hstack([hits[who[gaining]], scores[gaining] + tiebreak[ring]])
            hits[who[gaining]] = np.partition(rivals, -k, axis=1)[:, -k:]

    who, place = np.nonzero((hits.real >= floors[:, None]) & (hits.real > -np.inf))
    found = hits[who, place]
    vec_ids = ids[by_id[(-found.imag).astype(np.int64)]]
    return pa.record_batch(
        {"query_id": query_ids[who], "vec_id": vec_ids, "score": found.real}
    )
