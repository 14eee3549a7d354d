"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forkline.schemas import HEADER_TO_COLUMN, TABLE_SCHEMAS

START_TIME = datetime(2026, 3, 2, tzinfo=UTC)

DEFAULT_LISTING = {
    "restaurant_name": "Plain Place",
    "city": "Alby",
    "address": "1 Main Street",
    "longitude": "10",
    "latitude": "50",
    "cuisines": "Soup",
    "average_cost_for_two": "500",
    "aggregate_rating": "4",
    "votes": "10",
}
DEFAULT_RESTAURANT = {
    "name": "Plain Place",
    "city": "Alby",
    "cuisines": "Soup",
    "rating": 4.0,
    "cost": 500.0,
    "votes": 10.0,
    "latitude": 50.0,
    "longitude": 10.0,
}
_DECIMAL_TEXT = re.compile(r"-?[0-9]+\.[0-9]+(E-?[0-9]+)?")


def timestamp_at(seconds: float = 0) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


@contextmanager
def configured(spark: SparkSession, conf: dict) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(
        _arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_parquet_file(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write input table rows to one Parquet file atomically, so a running stream never sees a partial file."""
    path.parent.mkdir(exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_arrow_table(table_name, rows), temp_path)
    temp_path.rename(path)


def export_bytes(
    records: Iterable[Sequence[str | None]], line_end: str = "\n"
) -> bytes:
    """Serialize records as a Latin-1 CSV export with the standard header."""

    def quote_cell(cell: str | None) -> str:
        return (
            '"' + cell.replace('"', '""') + '"'
            if re.search(r'[",\r\n]', cell or "")
            else cell or ""
        )

    return "".join(
        ",".join(map(quote_cell, record)) + line_end
        for record in (HEADER_TO_COLUMN, *records)
    ).encode("latin-1")


def make_record(**overrides: str | None) -> list[str | None]:
    """Return the default listing's field values with overrides applied."""
    return list({**DEFAULT_LISTING, **overrides}.values())


def make_text_df(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame with a single `text` column."""
    return spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))


def listings(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build raw listings from the defaults and per-row overrides, with IDs starting at 1."""
    return make_table(
        spark,
        "listings",
        (
            {"restaurant_id": n, **DEFAULT_LISTING, **row}
            for n, row in enumerate(overrides, 1)
        ),
    )


def make_restaurant_rows(overrides: Iterable[dict]) -> list[dict]:
    rows = ({**DEFAULT_RESTAURANT, **row} for row in overrides)
    return [
        {
            "restaurant_id": n,
            **{
                name: type(DEFAULT_RESTAURANT[name])(value)
                for name, value in row.items()
            },
        }
        for n, row in enumerate(rows, 1)
    ]


def make_restaurants(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build cleaned restaurants from the defaults and per-row overrides, with IDs starting at 1."""
    return spark.createDataFrame(pa.Table.from_pylist(make_restaurant_rows(overrides)))


def make_event(kind: str | None, seconds: float = 0, **fields) -> bytes:
    return json.dumps(
        {"event": kind, "timestamp": timestamp_at(seconds).timestamp(), **fields}
    ).encode()


def make_message_rows(
    values: Iterable[bytes | None], first_offset: int = 0, arrival_seconds: float = 0
) -> list[dict]:
    return [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "arrived_at": timestamp_at(arrival_seconds),
            "msg_value": value,
        }
        for offset, value in enumerate(values, first_offset)
    ]


def messages(spark: SparkSession, values: Iterable[bytes | None]) -> DataFrame:
    return make_table(spark, "topic_messages", make_message_rows(values))


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(map(_to_naive_utc, row))
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the plan and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        records_written = (
            node.longMetric("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _normalize_row(row: Sequence) -> tuple:
    """Normalize timestamps and decimal strings. JSON numbers stored as text may format the same double differently."""
    return tuple(
        (
            f"{float(value)!r}"
            if isinstance(value, str) and _DECIMAL_TEXT.fullmatch(value)
            else _to_naive_utc(value)
        )
        for value in row
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine digits."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
