"""Shard assignment using a permutation-based lookup table (Maglev hashing, Eisenbud et al. 2016).

Each shard gets almost exactly its share of the keys, and adding or removing a shard remaps little more than
that share. Assignment depends only on the row's key, so it is stable across retries and repartitioning.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.batches import unique_column_name

# Size limit for the broadcast lookup table. Its size is configured and never depends on the data.
MAX_SLOTS = 1_000_003


@dataclass(frozen=True)
class ShardTable:
    """Maglev lookup table. `turns` maps each shard id to its weight (slots assigned per round). `slots` must be prime.

    With at least 100 slots per shard, the shares stay within 1% of each other.
    """

    turns: Mapping[int, int]
    slots: int = 65_537

    def __post_init__(self) -> None:
        if not 2 <= self.slots <= MAX_SLOTS or any(
            self.slots % n == 0 for n in range(2, math.isqrt(self.slots) + 1)
        ):
            raise ValueError(
                f"The number of slots must be a prime of at most {MAX_SLOTS}."
            )
        if (
            not self.turns
            or min(self.turns.values()) < 1
            or sum(self.turns.values()) > self.slots
        ):
            raise ValueError(
                "Every shard needs at least one turn, and one round must fit into the table."
            )

    @classmethod
    def even(cls, num_shards: int, slots: int = 65_537) -> ShardTable:
        """Create a table of equally weighted shards numbered from 0."""
        return cls(dict.fromkeys(range(num_shards), 1), slots)

    def preferences(self, shard: int) -> Iterator[int]:
        """Return all slots in the shard's preference order. The table size is prime, so any stride visits every slot."""
        digest = hashlib.sha256(str(shard).encode()).digest()
        offset = int.from_bytes(digest[:8])
        stride = int.from_bytes(digest[8:16]) % (self.slots - 1) + 1
        return ((offset + step * stride) % self.slots for step in range(self.slots))

    def owners(self) -> list[int]:
        """Return the shard for each slot, assigning shards their next preferred free slot by weighted round-robin."""
        permutations = {shard: self.preferences(shard) for shard in self.turns}
        schedule = [
            shard for shard in sorted(self.turns) for _ in range(self.turns[shard])
        ]
        shard_by_slot: dict[int, int] = {}
        for shard in islice(cycle(schedule), self.slots):
            shard_by_slot[
                next(slot for slot in permutations[shard] if slot not in shard_by_slot)
            ] = shard
        return [shard_by_slot[slot] for slot in range(self.slots)]

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of `slot` and `shard`, exploded from one literal so no task needs a Python worker."""
        shard_ids = F.split(F.lit(",".join(map(str, self.owners()))), ",").cast(
            "array<int>"
        )
        return spark.range(1, numPartitions=1).select(
            F.posexplode(shard_ids).alias("slot", "shard")
        )


def assign_shards(df: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle.

    Rows with the same key go to the same shard, as do all rows with a null key. Other columns do not
    affect the assignment. Duplicate rows are preserved, and empty input produces empty output.
    """
    slot_col = unique_column_name(df, "_slot")
    hashed_df = df.withColumn(
        slot_col, F.pmod(F.xxhash64(key), F.lit(table.slots)).cast("int")
    ).drop("slot", "shard")
    return hashed_df.join(
        F.broadcast(table.rows(df.sparkSession)),
        F.col(slot_col) == F.col("slot"),
        "left",
    ).drop(slot_col)


def write_shards(
    df: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new path and return the written table.

    The only shuffle is a rebalance, so a shard that is large or skewed by a hot key is written by multiple tasks.
    """
    sharded_df = assign_shards(df, table, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
