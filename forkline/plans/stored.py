"""Materialize intermediate results as tables on shared storage.

A materialized result is computed only once, truncates the lineage of iterative jobs, survives
executor loss, and has a measured size that is safe to use for planning decisions.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from forkline.settings import BROADCAST_BYTES
from forkline.sources.storage import scratch_folder

_SLOT_BYTES = 8


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame with its row count, estimated in-memory size in bytes, and any requested metrics."""

    rows: DataFrame
    count: int
    bytes: int
    figures: dict[str, Any] = field(default_factory=dict)

    def bounding(self, rows: DataFrame) -> MaterializedTable:
        """Reuse this table's size as an upper bound for rows known to be no larger, such as a renamed projection."""
        return replace(self, rows=rows, figures={})

    def summary(self, rows: DataFrame) -> MaterializedTable:
        """Attach size statistics to an aggregate or subset, measuring it only if this table is too large to broadcast."""
        return (
            self.bounding(rows)
            if self.bytes <= BROADCAST_BYTES.of(rows.sparkSession)
            else materialize_with_stats(rows)
        )


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{2 * _SLOT_BYTES}L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_estimate_sql(f"{expr}.`{subfield.name}`", subfield.dataType)
            for subfield in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _size_estimate_sql("element", data_type.elementType)
        return f"{2 * _SLOT_BYTES}L + coalesce(aggregate({expr}, 0L, (n, element) -> n + {element_size_sql}), 0)"
    return f"{_SLOT_BYTES}L"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and return that table."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_stats(rows: DataFrame, **figures: Column) -> MaterializedTable:
    """Materialize the rows, collecting size statistics and the given aggregates in the same pass."""
    row_size_sql = " + ".join(
        _size_estimate_sql(f"`{column.name}`", column.dataType)
        for column in rows.schema
    )
    figures = {
        "count": F.count("*"),
        "bytes": F.expr(f"coalesce(sum({row_size_sql}), 0)"),
        **figures,
    }
    observation = Observation()
    table = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in figures.items()))
    )
    metrics = observation.get
    return MaterializedTable(table, metrics.pop("count"), metrics.pop("bytes"), metrics)
