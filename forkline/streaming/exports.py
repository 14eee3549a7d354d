"""Streaming jobs that process restaurant exports as they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.insights import rank_cuisines
from forkline.operators.listings import rejection_reason, restaurant_columns
from forkline.sources.exports import (
    parse_deliveries,
    parse_file_records,
    stream_export_folder,
)
from forkline.streaming.run import StreamRun, cached

_RECORD_ID_COLUMNS = ("file_id", "record_no")


def ingest(
    folder: str, run: StreamRun, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest the CSV files in a folder, writing clean records to `restaurants` and the rest to `rejected`.

    Columns are resolved by header name. Rejected records keep their raw text, source file and rejection reason.
    Files missing required columns are listed in `foreign_files` with those columns. Each file is loaded only once.
    """
    accepted, rejected, invalid_files = map(
        run.append_table, ("restaurants", "rejected", "foreign_files")
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        records, headers = parse_file_records(batch)
        with cached(records.withColumn("reason", rejection_reason())) as validated:
            accepted.write(
                validated.filter("reason IS NULL").select(
                    *_RECORD_ID_COLUMNS, *restaurant_columns()
                ),
                batch_id,
            )
            rejected.write(
                validated.dropna(subset="reason").select(
                    *_RECORD_ID_COLUMNS, "file", "reason", "record"
                ),
                batch_id,
            )
        invalid_files.write(headers.filter(F.size("lacking") > 0), batch_id)

    run.for_each_batch(
        "ingest", stream_export_folder(run.spark, folder, files_per_batch), load_batch
    )
    return accepted.read()


def rank_each_delivery(files: DataFrame, run: StreamRun) -> DataFrame:
    """Rank cuisines within each delivered file, and append the results to `export_rankings`."""
    rankings = run.append_table("export_rankings")

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        rankings.write(
            rank_cuisines(parse_deliveries(batch).filter("complete"), per=["file_id"]),
            batch_id,
        )

    run.for_each_batch("export_rankings", files, rank_batch)
    return rankings.read()
