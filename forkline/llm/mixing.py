"""Mix sources to target weights using only built-in Spark functions.

Each source's documents are hashed into blocks. Its target size is converted to an exact quota of
blocks, sampled from a new permutation in each epoch. A splitting tree allocates these quotas to the
output shards. Each shard takes a contiguous range of every permutation and randomizes its row order.
All planning runs on narrow tables, so the full documents are shuffled only once, to their shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.llm.batches import unique_column_name
from forkline.llm.splitting_tree import allocate_shard_quotas
from forkline.plans.lookup import lookup_join
from forkline.plans.running import with_row_number, running_total
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats

# Maximum number of source quotas per tree node. The remaining, smaller sources share the last quota and a single
# permutation, which assigns them to shards with the same probabilities.
_TREE_KINDS = 1024


@dataclass(frozen=True)
class MixRules:
    """Mixing configuration: the output is `volume` times the corpus size, with at most `max_epochs` epochs per source.

    `shard_size` uses the same unit as document sizes. Shards shrink or grow to keep the shard count within bounds.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    shard_size: int = 8_000_000
    min_shards: int = 8
    max_shards: int = 65_536
    blocks_per_shard: int = 128
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A planned mix: `entries` has one row per input row, and `draws` has one for each time a row is sampled.

    Both store the original row in the `document` struct.
    """

    entries: DataFrame
    draws: DataFrame
    shards: int
    seed: int

    def documents(self) -> DataFrame:
        """Return the sampled rows with their `shard` and `epoch`. Each shard is one partition, in random order."""
        sharded_df = self.draws.repartitionById(self.shards, F.col("shard"))
        return _unpack_rows(
            sharded_df.sortWithinPartitions(
                F.xxhash64(F.lit(self.seed), "ticket", "epoch")
            ),
            "shard",
            "epoch",
        )

    def account(self) -> DataFrame:
        """Return every input row with its `size`, `source_size`, `target`, total sampled size (`taken`) and `shards`."""
        doc_shards_df = self.draws.groupBy("source", "ticket").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        rows = self.entries.join(
            doc_shards_df, ["source", "ticket"], "left"
        ).withColumn("shards", F.nvl("shards", F.array()))
        report_df = rows.withColumn("taken", F.col("size") * F.size("shards"))
        return _unpack_rows(
            report_df, "size", "source_size", "target", "taken", "shards"
        )


def _unpack_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    struct_name = unique_column_name(rows.select("document.*"), "_added")
    unpacked_df = rows.select("document.*", F.struct(*extra_columns).alias(struct_name))
    return unpacked_df.withColumns(
        {name: F.col(struct_name)[name] for name in extra_columns}
    ).drop(struct_name)


def _source_key() -> Column:
    """Return a non-null string key for `source` that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights from `weight_cycle` to sources round-robin, in code-point order with null last."""
    sources = with_row_number(
        documents.select("source").distinct().withColumn("key", _source_key()),
        [],
        ["key"],
    )
    weight_index = ((F.col("rank_no") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), weight_index).alias(
            "weight"
        ),
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, size: Column, rules: MixRules = MixRules()
) -> Mix:
    """Plan a mix of `documents` (`doc_id`, `source`) from `weights` (`source`, `weight`) and a per-row `size`.

    The total volume is split between sources by weight. Each target is capped at `max_epochs` times
    the source's size, and the excess is redistributed to the other sources by weight. Documents are
    never split, and each source ends up within half a document of its target. The result is
    deterministic for a given seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Rows with a null or zero size are never sampled. Rows
    with a duplicate or null id are treated as separate documents. An empty corpus yields an empty mix.
    """
    rows = _pack_with_random_key(documents, size, rules.seed)
    sizes_df = materialize(rows.drop("document"))
    source_targets = _compute_source_targets(sizes_df, weights, rules)
    volume = source_targets.figures["volume"] or 1.0
    shards = min(
        max(rules.min_shards, math.ceil(volume / rules.shard_size)), rules.max_shards
    )
    block_count = F.greatest(
        F.ceil(F.col("source_size") * (shards * rules.blocks_per_shard / volume)),
        F.lit(1),
    )

    def assign_blocks(keyed_df: DataFrame) -> DataFrame:
        return lookup_join(keyed_df, source_targets, ["source"]).withColumn(
            "block", F.pmod("ticket", block_count)
        )

    quota_blocks_df = _select_quota_blocks(
        assign_blocks(sizes_df).filter("size > 0 AND target > 0"), rules.seed
    )
    entries = assign_blocks(rows)
    draws = lookup_join(
        entries,
        _assign_blocks_to_shards(quota_blocks_df, shards, rules.seed),
        ["source", "block"],
    )
    return Mix(
        entries, draws.filter("ticket <= last_ticket AND size > 0"), shards, rules.seed
    )


def _pack_with_random_key(documents: DataFrame, size: Column, seed: int) -> DataFrame:
    """Pack each row into a struct and add a unique random key, `ticket`, that sets its block and order within it."""
    rows = documents.select(
        F.struct("*").alias("document"),
        _source_key().alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("ticket"),
    )
    duplicate_keys = materialize_with_stats(
        rows.groupBy("ticket").count().filter("count > 1").select("ticket")
    )
    if not duplicate_keys.count:
        return rows
    # Salt duplicate ids with a row number, so that even a heavily duplicated id spreads across all blocks.
    sort_columns = {
        "content": F.xxhash64(F.col("document").cast("string")),
        "arrival": F.monotonically_increasing_id(),
    }
    duplicates_df = with_row_number(
        lookup_join(rows, duplicate_keys, ["ticket"], "left_semi").withColumns(
            sort_columns
        ),
        ["ticket"],
        list(sort_columns),
    )
    salted_df = duplicates_df.withColumn(
        "ticket", F.xxhash64("ticket", "rank_no")
    ).select(*rows.columns)
    return lookup_join(rows, duplicate_keys, ["ticket"], "left_anti").unionByName(
        salted_df
    )


def _compute_source_targets(
    sizes_df: DataFrame, weights: DataFrame, rules: MixRules
) -> MaterializedTable:
    """Compute each source's `source_size`, `target` and `kind` (its quota index in the splitting tree)."""
    valid_weights_df = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < math.inf)
    )
    keyed_weights_df = valid_weights_df.select(
        _source_key().alias("source"), F.col("weight").cast("double")
    )
    totals_df = (
        sizes_df.unionByName(keyed_weights_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.zeroifnull(F.sum("weight")).alias("weight"),
        )
    )
    sources = materialize_with_stats(
        totals_df.filter("source_size IS NOT NULL"),
        corpus=F.zeroifnull(F.sum("source_size")),
    )
    size_per_weight = _compute_size_per_weight(
        sources.rows.filter("weight > 0"),
        rules.volume * sources.figures["corpus"],
        rules.max_epochs,
    )
    targets_df = sources.rows.withColumn(
        "target",
        F.least(
            F.col("source_size") * rules.max_epochs, F.col("weight") * size_per_weight
        ),
    )

    largest_sources = (
        targets_df.orderBy(F.desc("target"), "source")
        .select(F.xxhash64("source"))
        .take(_TREE_KINDS - 1)
    )
    source_hashes = F.from_json(
        F.lit(str([source_hash for source_hash, in largest_sources])), "array<long>"
    )
    quota_index = F.pmod(
        F.array_position(source_hashes, F.xxhash64("source")) - 1, F.lit(_TREE_KINDS)
    ).cast("int")
    return materialize_with_stats(
        targets_df.drop("weight").withColumn("kind", quota_index),
        volume=F.sum("target"),
    )


def _compute_size_per_weight(
    sources: DataFrame, volume: float, max_epochs: float
) -> float:
    """Compute the size allocated per unit of weight to every source that is below its cap.

    Uses water-filling: sources reach their caps in order of size-to-weight ratio. Assuming that only the
    sources before a given one are capped yields a candidate value for the rest. The result is the maximum.
    """
    sort_columns = ["fullness", "source"]
    ratios_df = sources.withColumn("fullness", F.col("source_size") / F.col("weight"))
    cumulative_df = (
        running_total(ratios_df, [], sort_columns, F.col("source_size"))
        .withColumnRenamed("before", "full")
        .drop("overall")
    )
    remaining_weight = F.greatest(F.col("overall") - F.col("before"), F.col("weight"))
    size_per_weight = F.max((volume - F.col("full") * max_epochs) / remaining_weight)
    return (
        running_total(cumulative_df, [], sort_columns, F.col("weight"))
        .agg(size_per_weight)
        .first()[0]
        or 0.0
    )


def _select_quota_blocks(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Select blocks in permuted order to meet each source's target. `last_ticket` is a block's last sampled key.

    Blocks are sampled in full, except each source's last, which is truncated at the document closest to the target.
    """
    blocks_df = sizes_df.groupBy(
        "source", "block", "kind", "source_size", "target"
    ).agg(F.sum("size").alias("block_size"), F.max("ticket").alias("last_ticket"))
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    epoch_blocks_df = blocks_df.withColumn("epoch", F.explode(epochs))
    permuted_df = epoch_blocks_df.withColumn(
        "place", F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )
    cumulative_df = running_total(
        permuted_df, ["source"], ["epoch", "place"], F.col("block_size")
    )
    columns = ["source", "block", "kind", "epoch", "place"]
    remaining_size = (F.col("target") - F.col("before")).alias("room")
    selected_blocks = materialize_with_stats(
        cumulative_df.filter("before < target").select(
            *columns, "last_ticket", "block_size", remaining_size
        )
    )

    partial_blocks = selected_blocks.summary(
        selected_blocks.rows.filter("block_size > room").select(*columns, "room")
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source", "block").orderBy("ticket")
    )
    truncated_df = (
        lookup_join(
            sizes_df.select("source", "block", "ticket", "size"),
            partial_blocks,
            ["source", "block"],
        )
        .withColumn("fits", cumulative_size - F.col("size") / 2 <= F.col("room"))
        .filter("fits")
        .groupBy(*columns)
        .agg(F.max("ticket").alias("last_ticket"))
    )
    return (
        selected_blocks.rows.filter("block_size <= room")
        .select(*columns, "last_ticket")
        .unionByName(truncated_df)
    )


def _assign_blocks_to_shards(
    quota_blocks_df: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Assign each selected block to the `shard` whose range of the permutation contains it."""
    ranked_df = with_row_number(quota_blocks_df, ["kind"], ["epoch", "place"])
    block_counts = dict(ranked_df.groupBy("kind").count().collect())
    quotas = [
        block_counts.get(quota_index, 0)
        for quota_index in range(max(block_counts, default=0) + 1)
    ]
    shard_ranges_df = allocate_shard_quotas(
        quota_blocks_df.sparkSession, quotas, shards, seed
    )
    assignments_df = shard_ranges_df.select(
        "shard",
        "kind",
        F.expr("explode(sequence(first + 1, first + count)) AS rank_no"),
    )
    return ranked_df.join(assignments_df.hint("merge"), ["kind", "rank_no"]).drop(
        "kind", "rank_no", "place"
    )
