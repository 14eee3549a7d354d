"""Map-side deduplication of streaming rows before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch of each task.

    Streaming `dropDuplicates` has no partial aggregation, so a burst of duplicates would all go to one task.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deduplicated = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from deduplicated.to_batches()
