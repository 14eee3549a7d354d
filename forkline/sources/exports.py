"""Readers for restaurant exports: Latin-1 CSV with a header, as files or as bytes in a delivery table.

All readers use the same CSV dialect. Quoted cells may contain commas, doubled quotes and line breaks.
Backslashes are literal, lines end in LF or CRLF, and empty lines are skipped. Only the first record
of a file is treated as its header, and it alone determines the column mapping.

Each data record becomes a row with its `record_no`, the nine export columns as strings, and:
- `lacking`: the required columns missing from its file's header;
- `complete`: whether its cell count matches the header's;
- `has_gap`: whether any cell has a missing value, including cells that are not loaded.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from forkline.functions.evaluation import evaluate_once
from forkline.functions.text import MISSING_MARKERS
from forkline.plans.lookup import lookup_join
from forkline.plans.stored import materialize, materialize_with_stats
from forkline.schemas import EXPORT_COLUMNS, HEADER_TO_COLUMN
from forkline.sources import storage
from forkline.sources.tables import read_table

log = logging.getLogger(__name__)

ENCODING = "ISO-8859-1"
FILES_PER_BATCH = 10_000

# Defaults for the optional export columns. Coordinates (0, 0) mean the location is unknown.
PLACEHOLDER_VALUES = {"address": "unknown", "longitude": "0", "latitude": "0"}

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_CELL_PARTS_PATTERN = rf',(?:"({_QUOTED_TEXT_PATTERN})"?+)?+([^,]*+)'
_BYTE_ORDER_MARK = "\ufeff".encode().decode(ENCODING)
_RECORDS_PER_CHUNK = 1000
_FILE_ID_PATTERN = r"/(-?[0-9]+)\.[^/]+$"
_LANDING_FOLDERS = 32
# A copied file may keep an old modification time, which would make the file source skip it.
_MAX_FILE_AGE = "36500d"


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw listings from a Parquet table, a CSV export or a folder of CSV exports."""
    if path.lower().endswith((".csv", ".csv.gz")) or storage.find(
        spark, path, "*.{csv,CSV,csv.gz}"
    ):
        return read_export(spark, path)
    return read_table(spark, "listings", path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as raw listings, with ids that increase monotonically within each file.

    Records with too few or too many cells are dropped, and their count is logged. Raises
    ValueError if a file is missing a required column.
    """
    records, headers = parse_file_records(_read_record_texts(spark.read, path))
    if invalid_header := headers.filter(F.size("lacking") > 0).first():
        raise ValueError(
            f"{invalid_header.file} lacks the headings {invalid_header.lacking}"
        )
    listings = records.select(
        F.col("position").alias("restaurant_id"), *EXPORT_COLUMNS, "complete"
    )
    listings = materialize_with_stats(
        listings, misshapen=F.count_if(~F.col("complete"))
    )
    if malformed_count := listings.figures["misshapen"]:
        log.warning(
            "Rejected %d of the %d records in %s for their number of cells.",
            malformed_count,
            listings.count,
            path,
        )
    return listings.rows.filter("complete").drop("complete")


def stream_export_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw records from CSV files arriving under a folder. Parse each batch with `parse_file_records`."""
    options = {
        "maxFileAge": _MAX_FILE_AGE,
        "maxFilesPerTrigger": files_per_batch or FILES_PER_BATCH,
    }
    with storage.bulk_file_listing(spark):
        return _read_record_texts(spark.readStream.options(**options), folder)


def _read_record_texts(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read each raw `record` with its `file`. Spark's parser splits records without loading a whole file.

    With a single-column schema, it returns wider records verbatim as corrupt records. With an explicit line
    separator, it preserves line breaks in quoted cells and leaves a trailing CR on CRLF-terminated records.
    """
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "escape": '"',
        "columnNameOfCorruptRecord": "wider",
    }
    parsed = reader.csv(
        path,
        "only_cell string, wider string",
        encoding=ENCODING,
        recursiveFileLookup=True,
        **options,
    )
    quoted_cell = F.concat(
        F.lit('"'),
        F.replace(F.nvl("only_cell", F.lit("")), F.lit('"'), F.lit('""')),
        F.lit('"'),
    )
    return (
        # A generator blocks filter pushdown and column pruning, since the parser only counts cells it reads.
        parsed.select(
            F.col("_metadata.file_path").alias("file"),
            F.inline(F.array(F.struct("only_cell", "wider"))),
        )
        .filter(F.col("wider").isNotNull() | ~F.col("only_cell").eqNullSafe("\r"))
        .select(
            "file",
            F.coalesce(F.regexp_replace("wider", r"\r\z", ""), quoted_cell).alias(
                "record"
            ),
        )
    )


def parse_file_records(raw_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed records, and each `file` with its missing columns (`lacking`). Input must be in file order.

    A record's `file_id` is extracted from a file name such as `17.csv`, and is otherwise null.
    """
    indexed = materialize(
        raw_records.withColumn("position", F.monotonically_increasing_id())
    )
    first_records = (
        indexed.groupBy("file")
        .agg(F.min("position"), F.min_by("record", "position"))
        .toDF("file", "start", "text")
    )
    headers = materialize_with_stats(
        _with_header_layout(first_records, F.col("text")).drop("text")
    )
    records = lookup_join(indexed, headers, ["file"]).withColumn(
        "record_no", F.col("position") - F.col("start")
    )
    records = records.drop("start").withColumn(
        "file_id", F.regexp_extract("file", _FILE_ID_PATTERN, 1).try_cast("bigint")
    )
    return _map_cells_to_columns(records.filter("record_no > 0")), headers.rows.select(
        "file", "lacking"
    )


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse a table or stream of deliveries into records, each with its `file_id`.

    File sizes are heavily skewed, and splitting records is much cheaper than parsing them. Records are
    repartitioned in chunks between the two steps, so no single task has to parse a whole large file.
    """
    raw_records = files.select(
        "file_id", evaluate_once(split_records("csv_bytes")).alias("texts")
    )
    return _map_cells_to_columns(
        _with_header_layout(raw_records, F.get("texts", 0))
        .select("*", F.posexplode("texts").alias("record_no", "record"))
        .drop("texts")
        .filter("record_no > 0")
        .repartition("file_id", F.floor(F.col("record_no") / _RECORDS_PER_CHUNK))
    )


def split_records(content_col: str) -> Column:
    """Decode a file's bytes and split them into an array of raw records."""
    return F.regexp_extract_all(
        F.decode(content_col, ENCODING), F.lit(_RECORD_PATTERN), 0
    )


def split_cells(record: Column) -> Column:
    """Split a raw record into an array of unquoted cells."""
    quoted, unquoted = (
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(_CELL_PARTS_PATTERN), group
        )
        for group in (1, 2)
    )
    return F.zip_with(
        quoted,
        unquoted,
        lambda escaped, suffix: F.concat(
            F.replace(escaped, F.lit('""'), F.lit('"')), suffix
        ),
    )


def _with_header_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add the header's `width`, 1-based column positions (`places`, 0 if absent) and missing required columns (`lacking`)."""
    required = [
        name
        for name, column in HEADER_TO_COLUMN.items()
        if column not in PLACEHOLDER_VALUES
    ]
    header_names = evaluate_once(
        split_cells(F.regexp_replace(header, f"^{_BYTE_ORDER_MARK}", ""))
    )
    layout = {
        "width": F.size("headings"),
        "places": F.array(
            *(
                F.array_position("headings", name).cast("int")
                for name in HEADER_TO_COLUMN
            )
        ),
        "lacking": F.array_except(F.lit(required), "headings"),
    }
    return (
        files.withColumn("headings", header_names).withColumns(layout).drop("headings")
    )


def _map_cells_to_columns(records: DataFrame) -> DataFrame:
    def extract_cell(index: int, name: str) -> Column:
        position = F.col("places")[index]
        return F.when(position == 0, PLACEHOLDER_VALUES.get(name)).otherwise(
            F.nullif(F.get("cells", position - 1), F.lit(""))
        )

    quality_flags = {
        "complete": F.size("cells") == F.col("width"),
        "has_gap": F.exists("cells", lambda cell: cell.isin(*MISSING_MARKERS)),
    }
    return (
        records.withColumn("cells", evaluate_once(split_cells(F.col("record"))))
        .withColumns(
            {
                name: extract_cell(index, name)
                for index, name in enumerate(EXPORT_COLUMNS)
            }
            | quality_flags
        )
        .drop("cells", "width", "places")
    )


def unpack_deliveries(files: DataFrame, folder: str) -> int:
    """Write each non-empty delivery to `<id>.csv`, sharded across subfolders of a new folder, and return the file count."""
    folder_uri = storage.qualify_path(files.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["csv_bytes"], strict=True
            ):
                file_system.create_dir(
                    subfolder := f"{root}/{file_id % _LANDING_FOLDERS}"
                )
                with file_system.open_output_stream(
                    f"{subfolder}/{file_id}.csv"
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["file_id"])

    return (
        files.filter(F.length("csv_bytes") > 0)
        .mapInArrow(write_files, "file_id long")
        .count()
    )
