"""Allocation of exact per-kind block quotas to equal-sized shards, equivalent to a uniform random shuffle.

The shards are the leaves of a binary tree. Each node holds a quota per kind and gives its left child a
multivariate hypergeometric sample of them: the counts that sampling its blocks uniformly without
replacement would produce. Only counts propagate through the tree, never blocks. Every random number is
a hash of the node, so any subtree can be recomputed independently and deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.evaluation import evaluate_once
from forkline.plans.stored import materialize

_LEVELS_PER_JOB = 7
# Outcomes more than `_REACH * (stddev + 1)` from the mean are too unlikely to sample at double precision.
_REACH = 10


def allocate_shard_quotas(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Return each shard's zero-based block range per kind, as `shard`, `kind`, `first` and `count`.

    `quotas` gives the number of blocks of each kind. A kind's ranges are disjoint and cover its quota exactly,
    and shard totals differ by at most one block.
    """
    total_blocks = sum(quotas)
    nodes = spark.range(1, numPartitions=1).select(
        F.lit(0).cast("long").alias("low"),
        F.lit(num_shards).cast("long").alias("high"),
        F.array_repeat(F.lit(0).cast("long"), len(quotas)).alias("first"),
        F.from_json(F.lit(str(list(quotas))), "array<long>").alias("count"),
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, total_blocks, num_shards, seed)
        if level % _LEVELS_PER_JOB == 0:
            nodes = materialize(nodes).repartition(
                min(1 << level, spark.sparkContext.defaultParallelism)
            )
    block_ranges = nodes.select(
        F.col("low").cast("int").alias("shard"),
        F.posexplode(F.arrays_zip("first", "count")),
    )
    return block_ranges.select("shard", F.col("pos").alias("kind"), "col.*").filter(
        "count > 0"
    )


def _split_nodes(
    nodes: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Split each node's shard range `[low, high)` into two child nodes. Leaves are unchanged."""
    parents = nodes.withColumn("middle", F.expr("(low + high) DIV 2"))
    left_capacity = F.expr(
        f"middle * {total_blocks}L DIV {num_shards} - low * {total_blocks}L DIV {num_shards}"
    )
    left_counts = multivariate_hypergeometric(
        F.col("count"), left_capacity, F.xxhash64(F.lit(seed), "low", "high")
    )
    left = "named_struct('low', low, 'high', middle, 'first', first, 'count', drawn)"
    right = (
        "named_struct('low', middle, 'high', high, 'first', zip_with(first, drawn, (a, b) -> a + b),"
        " 'count', zip_with(count, drawn, (a, b) -> a - b))"
    )
    children = F.expr(
        f"inline(filter(array({left}, {right}), half -> half.low < half.high))"
    )
    return parents.withColumn("drawn", evaluate_once(left_counts)).select(children)


def _build_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-kind counts for `draws` items drawn without replacement, conditioning each kind on the earlier ones."""

    def sample_next_kind(state: Column, count: Column) -> Column:
        def update_state(sampled_count: Column) -> Column:
            drawn = F.array_append(state["drawn"], sampled_count)
            return _build_struct(
                items=state["items"] - count,
                draws=state["draws"] - sampled_count,
                drawn=drawn,
            )

        sampled_count = hypergeometric(
            state["items"],
            count,
            state["draws"],
            F.xxhash64(seed, F.size(state["drawn"])),
        )
        return F.transform(F.array(sampled_count), update_state)[0]

    population = F.aggregate(
        counts, F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    initial_state = _build_struct(
        items=population, draws=draws.cast("long"), drawn=F.array().cast("array<long>")
    )
    return F.aggregate(counts, initial_state, sample_next_kind)["drawn"]


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among `draws` items drawn without replacement.

    Uses weighted reservoir sampling over the outcomes in order. Each weight is derived from the previous one by the
    ratio of their probabilities, and each outcome replaces the sample with probability weight / cumulative weight.
    """
    p = successes / F.greatest(population, F.lit(1))
    mean = draws * p
    max_deviation = _REACH * (F.sqrt(draws * p * (1 - p)) + 1)
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        cumulative_weight = state["seen"] + state["weight"]
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / float(1 << 53)
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        sample = F.when(
            uniform * cumulative_weight < state["weight"], outcome
        ).otherwise(state["pick"])
        return _build_struct(
            weight=state["weight"] * ratio, seen=cumulative_weight, pick=sample
        )

    initial_state = _build_struct(weight=F.lit(1.0), seen=F.lit(0.0), pick=lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["pick"]
