"""Tests for CSV exports, batch tables, brokers and scratch directories."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.schemas import EXPORT_COLUMNS, HEADER_TO_COLUMN, TABLE_SCHEMAS
from forkline.settings import SNAPSHOT_INTERVAL
from forkline.sources import brokers, exports, storage
from forkline.sources.batch_tables import AppendTable, KeyedTable, StaleBatchError
from forkline.sources.bucket_logs import BucketLog
from forkline.streaming.run import StreamRun
from tests.support import (
    assert_same_rows,
    timestamp_at,
    configured,
    export_bytes,
    make_record,
    collect_rows,
    make_table,
)

EDGE_CASE_RECORDS = [
    make_record(restaurant_name="Café Böhm ÿ", city=" Alby "),
    make_record(restaurant_name='The "Oven", Ltd', address="Line one\nline two"),
    make_record(
        restaurant_name="Back\\slash",
        address="Ends with, a backslash\\",
        cuisines="Soup, Pie",
    ),
    make_record(restaurant_name="#1 Diner", address="Old\r\n\r\nstyle", votes="1,000"),
    make_record(restaurant_name='""', address="x" * 20_000),
    make_record(restaurant_name="Next\x85line", address="\ttabbed "),
    make_record(city=None, votes=None),
]


def read_from_bytes_and_files(spark, base_dir, deliveries: dict) -> list:
    """Parse the deliveries from in-memory bytes and from streamed files, and return both DataFrames."""
    files_df = make_table(
        spark,
        "listing_files",
        (
            {"file_id": file_id, "csv_bytes": content}
            for file_id, content in deliveries.items()
        ),
    )
    exports.unpack_deliveries(files_df, f"{base_dir}/landing")
    run = StreamRun(spark, f"{base_dir}/output")
    records_table = run.append_table("records")
    file_stream = exports.stream_export_folder(spark, f"{base_dir}/landing")
    run.for_each_batch(
        "records",
        file_stream,
        lambda batch_df, batch_id: records_table.write(
            exports.parse_file_records(batch_df)[0], batch_id
        ),
    )
    return [exports.parse_deliveries(files_df), records_table.read()]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_round_trip_through_bytes_and_files(spark, tmp_path, line_end):
    content = export_bytes(
        [[], *EDGE_CASE_RECORDS, [], [" "], [*make_record(), "extra"], make_record()],
        line_end,
    )
    deliveries = [
        None,
        b"",
        export_bytes([]),
        content,
        line_end.encode() + content.rstrip(),
    ]
    for records_df in read_from_bytes_and_files(
        spark, tmp_path, dict(enumerate(deliveries))
    ):
        expected = [
            (file_id, *record)
            for file_id in (3, 4)
            for record in (*EDGE_CASE_RECORDS, make_record())
        ]
        assert_same_rows(
            collect_rows(records_df.filter("complete"), "file_id", *EXPORT_COLUMNS),
            expected,
        )
        assert_same_rows(
            collect_rows(records_df.filter("NOT complete"), "file_id"),
            [(3,), (3,), (4,), (4,)],
        )


def test_unescaped_quotes_and_carriage_returns_are_parsed_literally(spark, tmp_path):
    record = make_record(restaurant_name='The 12" Pie', address="Up\rstairs")
    for records_df in read_from_bytes_and_files(
        spark, tmp_path, {-4: export_bytes([]) + 2 * (",".join(record) + "\n").encode()}
    ):
        assert (
            collect_rows(records_df, "file_id", *EXPORT_COLUMNS) == [(-4, *record)] * 2
        )


def test_all_readers_agree_on_repeated_headers_and_wrong_field_counts(
    spark, tmp_path, caplog
):
    complete_records = [
        make_record(),
        list(HEADER_TO_COLUMN),
        make_record(city="Brill"),
    ]
    content = (
        export_bytes(
            [
                *complete_records[:2],
                ["B", *make_record()],
                make_record()[:4],
                ["", ""],
                complete_records[2],
            ]
        )
        + b'""\n'
    )
    for records_df in read_from_bytes_and_files(spark, tmp_path, {1: content}):
        completeness_flags = sorted(collect_rows(records_df, "record_no", "complete"))
        assert completeness_flags == list(
            enumerate([True, True, False, False, False, True, False], 1)
        )
        assert_same_rows(
            collect_rows(records_df.filter("complete"), *EXPORT_COLUMNS),
            complete_records,
        )
    assert_same_rows(
        collect_rows(
            exports.read_export(spark, f"{tmp_path}/landing"), *EXPORT_COLUMNS
        ),
        complete_records,
    )
    assert "Rejected 4 of the 7 records" in caplog.text


def test_export_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "\n".join(
            ",".join(fields)
            for fields in (
                ["Extra", *reversed(HEADER_TO_COLUMN)],
                ["é", *reversed(make_record(city="Cörn"))],
            )
        ),
        encoding="latin-1",
    )
    for source in (path, tmp_path):
        assert collect_rows(
            exports.read_listings(spark, str(source)), *EXPORT_COLUMNS
        ) == [tuple(make_record(city="Cörn"))]


def test_export_with_missing_headers_is_rejected(spark, tmp_path):
    (tmp_path / "other.csv").write_text("City,Votes\nAlby,3\n")
    with pytest.raises(ValueError, match="Restaurant Name"):
        exports.read_listings(spark, str(tmp_path / "other.csv"))


def test_append_table_reads_each_committed_batch_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(0, 2), 0)
    table.write(spark.range(2, 4), 1)
    table.write(spark.range(2, 4), 1)
    (tmp_path / "batch_id=2").mkdir()
    (tmp_path / "batch_id=2" / "part-0.parquet").write_text("half written")
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,), (3,)]
    assert sorted(collect_rows(table.read(before=1))) == [(0,), (1,)]


def test_keyed_table_keeps_the_latest_row_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    with configured(spark, {SNAPSHOT_INTERVAL.key: 3}):
        for batch_id, keys in enumerate(
            [["a", None], ["a", "b"], [None, "a"], [], ["b"]]
        ):
            table.upsert(
                spark.createDataFrame(
                    [(key, batch_id) for key in keys], "key string, value int"
                ),
                batch_id,
            )
            expected |= dict.fromkeys(keys, batch_id)
            assert_same_rows(collect_rows(table.read()), expected.items())
    assert_same_rows(
        collect_rows(table.read(before=2)), [("a", 1), ("b", 1), (None, 0)]
    )


def test_large_keyed_table_skips_snapshots_for_small_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with configured(spark, {SNAPSHOT_INTERVAL.key: 2}):
        for batch_id, row_count in enumerate([100_000, 1, 1, 1, 50_000]):
            table.upsert(spark.range(row_count), batch_id)
    assert sorted(path.name for path in tmp_path.glob("snapshots/batch_id=*")) == [
        "batch_id=0",
        "batch_id=4",
    ]


def test_bucket_log_compacts_only_hot_buckets_and_writes_idempotently(spark, tmp_path):
    log = BucketLog(
        spark, str(tmp_path), spark.range(0).schema, F.col("id") % 2, DataFrame.distinct
    )
    with configured(spark, {SNAPSHOT_INTERVAL.key: 2}):
        log.add(spark.range(2), 0)
        for batch_id in (1, 2, 2, 3, 3):
            log.add(spark.range(2 * batch_id, 2 * batch_id + 1), batch_id)
    assert sorted(collect_rows(log.read([0, 1], before=4), "id")) == [
        (0,),
        (1,),
        (2,),
        (4,),
        (6,),
    ]
    assert sorted(collect_rows(log.read([0], before=2), "id")) == [(0,), (2,)]
    assert [
        len(list(tmp_path.glob(f"bucket={bucket}/since=*"))) for bucket in (0, 1)
    ] == [2, 1]


def test_batch_tables_reject_stale_batch_ids(spark, tmp_path):
    for write in (
        AppendTable(spark, f"{tmp_path}/added").write,
        KeyedTable(spark, f"{tmp_path}/keyed", ["id"]).upsert,
    ):
        write(spark.range(1), 0)
        write(spark.range(1), 1)
        with pytest.raises(StaleBatchError):
            write(spark.range(1), 0)


def test_folder_broker_isolates_topics_and_assigns_increasing_offsets(spark, tmp_path):
    broker = brokers.open_broker(str(tmp_path))
    for value in ("één", "two"):
        broker.send(
            spark.createDataFrame(
                [("a", "k", value), ("b", "k", "other")],
                "topic msg_key msg_value".split(),
            )
        )
    assert collect_rows(
        broker.read(spark, "a").orderBy("msg_offset"), "msg_key", "msg_value"
    ) == [
        (b"k", "één".encode()),
        (b"k", b"two"),
    ]


def test_kafka_records_map_to_messages_and_back(spark):
    broker = brokers.open_broker("kafka://one:9092,two:9092")
    assert broker.source_options("events", 500) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    records_df = spark.createDataFrame(
        [(b"k", b"v", 2, 7, timestamp_at())],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    messages_df = brokers.from_kafka_records(records_df)
    assert messages_df.schema == TABLE_SCHEMAS["topic_messages"]
    assert collect_rows(
        brokers.to_kafka_records(messages_df.selectExpr("*", "'events' AS topic"))
    ) == [("events", b"k", b"v")]


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    unscoped_dir = storage.scratch_folder(spark)
    with storage.scratch_scope(spark):
        scoped_dir = storage.scratch_folder(spark)
    remaining_names = {
        path.rsplit("/", 1)[1]
        for path in storage.find(spark, storage.shared_root(spark), "*")
    }
    assert unscoped_dir.rsplit("/", 1)[1] in remaining_names
    assert scoped_dir.rsplit("/", 1)[1] not in remaining_names


def test_shared_root_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(sparkContext=context, conf={}))
