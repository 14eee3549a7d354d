"""Helpers for running numpy and Arrow code over a column in size-bounded sub-batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that intermediate arrays roughly fit in the CPU cache, regardless of Spark's batch size.
SUB_BATCH_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + max_size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_sub_batches(
    texts: pa.Array, max_bytes: int = SUB_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive sub-batches of about `max_bytes` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    for batch_slice in iter_bounded_slices(
        pc.binary_length(texts).to_numpy(), max_bytes
    ):
        yield texts[batch_slice]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, since each batch is copied several times off-heap."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * SUB_BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across tasks and would retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def make_text_udf(
    batch_fn: Callable[[pa.Array], Sequence], schema_ddl: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that maps text to a struct. `batch_fn` takes a sub-batch and returns one array per field."""
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for sub_batch in iter_sub_batches(texts):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(batch_fn(sub_batch), arrow_fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=arrow_fields))
        release_memory()
        return pa.concat_arrays(chunks)

    # Spark would evaluate a deterministic UDF twice: once for a filter on its result and again for the projection.
    text_udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    return lambda text: text_udf(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped value. A plain broadcast would need this package installed on executors."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model so each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a top-level column."""
    temp_column = unique_column_name(df, "_fields")
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
