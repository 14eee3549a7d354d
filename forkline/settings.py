"""Settings read from the Spark session config, mainly size thresholds for partitioning work."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class IntSetting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table; larger tables use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.forkline.broadcastBytes", 32 * 1024 * 1024)

# Maximum table row count for sorting each group in a single task; larger tables are split into ranges.
WINDOW_ROWS = IntSetting("spark.forkline.windowRows", 250_000)

# Target number of listings and searches from one city per recommender task.
TILE_LISTINGS = IntSetting("spark.forkline.tileListings", 100_000)
TILE_SEARCHES = IntSetting("spark.forkline.tileSearches", 50_000)

# Target number of cuisine graph edges per block when computing city similarity. Each task holds two blocks.
BLOCK_EDGES = IntSetting("spark.forkline.blockEdges", 250_000)

# Number of micro-batches a keyed table or bucket accumulates before it is eligible for compaction.
SNAPSHOT_INTERVAL = IntSetting("spark.forkline.snapshotInterval", 16)

# Target number of listings per bucket when a stream first buckets them by ID.
BUCKET_ROWS = IntSetting("spark.forkline.bucketRows", 50_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def unless_set(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the entries in `conf` that are not already set on the session."""
    missing_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
