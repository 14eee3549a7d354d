"""A read-only lookup table with string keys, probed in place as memory-mapped sorted arrays of 64-bit digests.

Spark builds the arrays as size-bounded partitions on shared storage and distributes one copy to each
executor, including replacements for lost executors. All tasks on a machine share that copy through the
page cache, so the table uses no heap memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from forkline.plans.stored import MaterializedTable, materialize_with_stats
from forkline.sources import storage

PART_BYTES = 64 << 20
MAX_BYTES = 16 << 30

Digest = Callable[[pa.Array], np.ndarray]


def xxhash_digests(keys: pa.Array) -> np.ndarray:
    encoded = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)


@dataclass(frozen=True)
class DigestArray:
    """A handle to the table's partition files. Each entry is stored in partition `digest % part_count`."""

    files: tuple[str, ...]
    part_count: int
    schema: pa.Schema
    digest: Digest

    def find(self, keys: pa.Array) -> tuple[np.ndarray, pa.Table]:
        """Look up `keys` from within a task, returning the positions of the matched keys and their entries."""
        dict_encoded = keys.dictionary_encode()
        digests = self.digest(dict_encoded.dictionary)
        matched_indices = [np.empty(0, np.int64)]
        entries = []
        for file in self.files:
            part = pa.ipc.open_stream(
                pa.memory_map(SparkFiles.get(file))
            ).read_next_batch()
            part_digests = part["digest"].to_numpy()
            probe_indices = np.flatnonzero(
                digests % self.part_count == part_digests[0] % self.part_count
            )
            pos, end = (
                np.searchsorted(part_digests, digests[probe_indices], side)
                for side in ("left", "right")
            )
            # Keys with colliding digests are adjacent, so scan the range and compare the full key.
            while (is_active := pos < end).any():
                probe_indices, pos, end = (
                    probe_indices[is_active],
                    pos[is_active],
                    end[is_active],
                )
                is_match = np.asarray(
                    pc.equal(
                        part["key"].take(pos),
                        dict_encoded.dictionary.take(probe_indices),
                    )
                )
                matched_indices.append(probe_indices[is_match])
                entries.append(
                    part.select(self.schema.names).take(pos[is_match]).cast(self.schema)
                )
                pos = pos + 1
        hits = np.concatenate(matched_indices)
        entry_indices = np.full(len(digests), -1)
        entry_indices[hits] = np.arange(len(hits))
        entry_indices = entry_indices[dict_encoded.indices.to_numpy()]
        positions = np.flatnonzero(entry_indices >= 0)
        return positions, pa.Table.from_batches(entries, self.schema).take(
            entry_indices[positions]
        )


def _serialize_part(entries: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, entries.schema) as writer:
        writer.write_table(entries.sort_by("digest").combine_chunks())
    return pa.table({"part": [sink.getvalue().to_pybytes()]})


def build_digest_array(
    entries: DataFrame | MaterializedTable,
    part_bytes: int = PART_BYTES,
    max_bytes: int = MAX_BYTES,
    digest: Digest = xxhash_digests,
) -> DigestArray:
    """Index rows by their `key` column, which must be unique and non-null.

    The table is copied to every executor's disk, so a ValueError is raised if its measured size exceeds `max_bytes`.
    """
    table = (
        entries
        if isinstance(entries, MaterializedTable)
        else materialize_with_stats(entries)
    )
    spark = table.rows.sparkSession
    if table.bytes > max_bytes:
        raise ValueError(
            f"The list takes {table.bytes} bytes on every executor, and {max_bytes} are allowed."
        )
    part_count = max(1, math.ceil(table.bytes / part_bytes))

    @F.arrow_udf("long")
    def compute_digests(keys: pa.Array) -> pa.Array:
        return pa.array(digest(keys))

    hashed_df = table.rows.withColumn("digest", compute_digests("key")).withColumn(
        "part", F.pmod("digest", F.lit(part_count))
    )
    parts_df = hashed_df.groupBy("part").applyInArrow(_serialize_part, "part binary")
    # The text sink writes a value's bytes unchanged, and commits them safely on any file system.
    parts_dir = f"{storage.scratch_folder(spark)}/parts"
    parts_df.select(F.col("part").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(parts_dir, compression="none")

    paths = [
        path
        for path in storage.find(spark, parts_dir, "part-*")
        if storage.file_size(spark, path)
    ]
    for path in paths:
        spark.sparkContext.addFile(path)
    file_names = tuple(path.rpartition("/")[2] for path in paths)
    return DigestArray(
        file_names, part_count, to_arrow_schema(table.rows.schema), digest
    )
