"""Join a large fact table to a lookup table with few rows per key, such as a per-city summary.

The lookup table grows with the data, so it is broadcast only if its measured size is small enough.
Otherwise both sides are shuffled and hot keys are salted. Detecting hot keys takes an extra pass
over the fact table's join keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats
from forkline.settings import BROADCAST_BYTES, shuffle_partitions

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# The fraction of rows sampled to detect hot keys. It affects only partitioning, not the join result.
_SAMPLE_FRACTION = 0.02
_SPLITS_PER_PARTITION = 4


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | MaterializedTable,
    join_keys: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Equi-join the fact table to the lookup table, handling skew in the fact table's join keys."""
    if isinstance(lookup, DataFrame):
        lookup = materialize_with_stats(lookup)
    return prepare_lookup_join(facts, join_keys, lookup.bytes, how)(lookup.rows)


def prepare_lookup_join(
    facts: DataFrame,
    join_keys: Sequence[str],
    lookup_bytes: int,
    how: JoinType = "inner",
) -> Callable[[DataFrame], DataFrame]:
    """Plan the join once and return a reusable function that joins the facts to lookup tables of the given size."""
    join_keys = list(join_keys)
    if lookup_bytes <= BROADCAST_BYTES.of(facts.sparkSession):
        return lambda lookup: facts.join(F.broadcast(lookup), join_keys, how)

    # Identify hot keys by their hash, which has a small fixed size and is also defined for null keys.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in join_keys)
    )
    hot_keys = F.broadcast(_find_hot_keys(facts, key_hash))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = (
            df.withColumn("_key", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna({"_salts": 1})
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    # Derive the salt from the row's content so that partitioning is deterministic across task retries.
    salted_facts = add_salt(facts, F.pmod(_content_hash(facts), "_salts"))
    all_salts = F.expr("explode(sequence(0, _salts - 1))")
    return lambda lookup: salted_facts.join(
        add_salt(lookup, all_salts).hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def _content_hash(df: DataFrame) -> Column:
    """Hash each row, casting it to a string first if it contains a map or variant, which Spark cannot hash."""
    is_hashable = not re.search(r"[:<,](map<|variant[,>])", df.schema.simpleString())
    return F.xxhash64(F.struct("*") if is_hashable else F.struct("*").cast("string"))


def _find_hot_keys(facts: DataFrame, key_hash: Column) -> DataFrame:
    """Return the keys whose sampled rows exceed one split, with the number of salts each needs.

    There are always fewer hot keys than splits, so the result is safe to broadcast.
    """
    num_splits = _SPLITS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    sampled_keys = facts.select(key_hash.alias("_key")).sample(_SAMPLE_FRACTION, seed=0)
    key_counts = materialize_with_stats(
        sampled_keys.groupBy("_key").count(), seen=F.sum("count")
    )
    salt_count_sql = (
        f"ceil(count * {num_splits} / {key_counts.figures['seen'] or 1}) AS _salts"
    )
    return materialize(
        key_counts.rows.selectExpr("_key", salt_count_sql).filter("_salts > 1")
    )
