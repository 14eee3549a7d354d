"""Tests for shard assignment using a permutation-based lookup table."""

from __future__ import annotations

from collections import Counter

import pytest

from forkline.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_extra_columns
from tests.support import configured, get_physical_plan, collect_rows


def test_slots_are_allocated_in_proportion_to_weights():
    assert set(Counter(ShardTable.even(64).owners()).values()) == {1024, 1025}
    assert Counter(ShardTable({3: 1, 9: 3}, slots=101).owners()) == {3: 26, 9: 75}


def test_removing_shard_reassigns_few_other_slots():
    owner_pairs = zip(ShardTable.even(50).owners(), ShardTable.even(49).owners())
    assert (
        sum(before not in (after, 49) for before, after in owner_pairs) < 0.01 * 65_537
    )


@pytest.mark.parametrize(
    ("turns", "slots"), [({0: 1}, 100), ({}, 101), ({0: 0}, 101), ({0: 200}, 101)]
)
def test_invalid_shard_tables_are_rejected(turns, slots):
    with pytest.raises(ValueError):
        ShardTable(turns, slots)


def test_shard_assignment_depends_only_on_key(spark):
    table = ShardTable.even(4, slots=101)
    input_rows = [
        (key, text) for key in (None, *range(40)) for text in EDGE_CASE_TEXTS[:3]
    ] + [(1, EDGE_CASE_TEXTS[-1])] * 2
    sharded_df = assign_shards(
        with_extra_columns(
            make_df(spark, "doc_id long, text string", input_rows), "shard", "_slot"
        ),
        table,
    )
    rows = collect_rows(sharded_df, "doc_id", "slot", "shard", "_slot")
    owners = table.owners()
    assert len(rows) == len(input_rows) and len(set(rows)) == 41
    assert all(
        (shard, extra) == (owners[slot], "extra") for _, slot, shard, extra in rows
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        sharded_df
    ) and ") Exchange" not in get_physical_plan(sharded_df)


def test_skewed_shard_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS doc_id", "md5(string(id)) AS text"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        written_df = write_shards(
            skewed_df, ShardTable.even(16), str(tmp_path / "shards")
        )
    assert (
        written_df.select(*skewed_df.columns).exceptAll(skewed_df).isEmpty()
        and written_df.count() == 60_000
    )
    assert (
        len(
            list(
                tmp_path.glob(
                    f"shards/shard={written_df.filter('doc_id = 0').first().shard}/*.parquet"
                )
            )
        )
        > 3
    )
    assert write_shards(
        skewed_df.limit(0), ShardTable.even(2), str(tmp_path / "none")
    ).isEmpty()
