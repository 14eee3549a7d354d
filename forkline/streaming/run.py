"""Streaming job runner: output and checkpoint locations, triggers and sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forkline.settings import unless_set
from forkline.sources import storage
from forkline.sources.batch_tables import AppendTable, KeyedTable

# State that is never evicted can outgrow the heap, so use RocksDB unless the session overrides it.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming job with the given output location, checkpoint location and trigger.

    Without an `interval`, the job processes the available data and stops; the next run resumes from
    the checkpoint. With one, such as '30 seconds', it runs until stopped. Checkpoints are stored under
    `checkpoint`, which defaults to `<output>/checkpoints`.
    """

    spark: SparkSession
    output: str
    checkpoint: str | None = None
    interval: str | None = None

    def append_table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/{name}")

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/{name}", keys)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `handler(batch, batch_id)` for each micro-batch. A batch may be replayed after a failure.

        If no data has arrived yet, the handler receives an empty first batch so that the job's tables exist.
        """

        def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with storage.scratch_scope(self.spark):
                handler(batch, batch_id)

        self._run(
            {name: df.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup)}
        )
        if not storage.find(self.spark, self._progress_folder(name), "offsets/*"):
            handle_with_cleanup(self.spark.createDataFrame([], df.schema), 0)

    def keep_updated(
        self, name: str, totals: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation's updated rows on each batch, and return the table."""
        table = self.keyed_table(name, keys)
        self.for_each_batch(name, totals, table.upsert, mode="update")
        return table.read()

    def append(self, **streams: DataFrame) -> DataFrame:
        """Append each stream to the Parquet table named by its keyword, and return the first table."""
        self._run(
            {
                name: df.writeStream.format("parquet").option(
                    "path", f"{self.output}/{name}"
                )
                for name, df in streams.items()
            }
        )
        name, df = next(iter(streams.items()))
        return self.spark.read.schema(df.schema).parquet(f"{self.output}/{name}")

    def print(self, name: str, df: DataFrame) -> None:
        self._run({name: df.writeStream.format("console").option("truncate", False)})

    def _progress_folder(self, name: str) -> str:
        root = self.checkpoint or f"{self.output}/checkpoints"
        return f"{root}/{name}"

    def _run(self, writers: dict[str, DataStreamWriter]) -> None:
        """Run the queries concurrently until all terminate. If one fails, the others are stopped."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        queries: list[StreamingQuery] = []
        with unless_set(self.spark, _ROCKSDB_STATE_CONF), storage.bulk_file_listing(
            self.spark
        ):
            try:
                for name, writer in writers.items():
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=self._progress_folder(name)
                        )
                    )
                running = queries
                while running:
                    running = [
                        query for query in running if not query.awaitTermination(1)
                    ]
            finally:
                for query in queries:
                    query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context, so repeated actions do not re-read its source or reload its state."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
