"""Tests for source mixing and the splitting tree that allocates blocks to shards."""

from __future__ import annotations

import random
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from forkline.llm import mixing
from forkline.llm.mixing import MixRules, assign_cyclic_weights, mix_sources
from forkline.llm.splitting_tree import (
    allocate_shard_quotas,
    multivariate_hypergeometric,
)
from forkline.llm.words import word_count
from tests.llm.corpus import make_df, with_extra_columns
from tests.support import get_physical_plan, collect_rows

CORPUS_SCHEMA = "doc_id long, source string, words long"


def corpus():
    """Generate skewed rows (half from one source) with null IDs, sizes and sources, and many duplicates."""
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "", "é", "😀", None]
    rows = [(n, rng.choice(sources), rng.randrange(60)) for n in range(1500)]
    return (
        rows
        + [(7, "a", 10)] * 700
        + [(None, "B", 5), (None, "B", 6), (2000, "void", None), (2001, "void", 0)]
    )


def compute_expected_targets(rows):
    sizes = Counter()
    for _, source, num_words in rows:
        sizes[source] += num_words or 0
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in sizes.keys() - capped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return {name: scale * weights[name] for name in sizes} | capped
        capped |= newly_capped


def run_mix_sources(df, rules=MixRules()):
    return mix_sources(df, assign_cyclic_weights(df, (3, 1, 2)), F.col("words"), rules)


def test_sources_meet_targets_within_half_a_document(spark, either_size, monkeypatch):
    monkeypatch.setattr(mixing, "_TREE_KINDS", 4)
    allocations = (
        run_mix_sources(make_df(spark, CORPUS_SCHEMA, corpus())).account().collect()
    )
    expected_targets = compute_expected_targets(corpus())
    assert Counter(row[:3] for row in allocations) == Counter(corpus())
    assert {row.source: row.target for row in allocations} == pytest.approx(
        expected_targets
    )
    for source, target in expected_targets.items():
        source_rows = [row for row in allocations if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 30
        repeat_counts = {row.taken / row.size for row in source_rows if row.size}
        assert repeat_counts <= {0, 1} or repeat_counts <= {1, 2}


def test_shards_are_balanced_mixed_shuffled_and_deterministic(spark):
    df = make_df(spark, CORPUS_SCHEMA, corpus())
    mix = run_mix_sources(df, MixRules(min_shards=5))
    sampled_rows = collect_rows(
        mix.documents(), "shard", "doc_id", "source", "words", "epoch"
    )
    repartitioned_mix = run_mix_sources(df.repartition(3), MixRules(min_shards=5))
    assert (
        collect_rows(
            repartitioned_mix.documents(), "shard", "doc_id", "source", "words", "epoch"
        )
        == sampled_rows
    )
    assert (
        sum(num_words for *_, num_words, _ in sampled_rows)
        == mix.account().agg(F.sum("taken")).first()[0]
    )
    doc_epoch_counts = Counter(
        (doc_id, epoch)
        for _, doc_id, *_, epoch in sampled_rows
        if doc_id not in (7, None)
    )
    assert set(doc_epoch_counts.values()) == {1}
    for shard in range(5):
        shard_rows = [row for row in sampled_rows if row[0] == shard]
        assert len(shard_rows) == pytest.approx(len(sampled_rows) / 5, rel=0.25)
        assert (
            sum(
                first[2] != second[2]
                for first, second in zip(shard_rows, shard_rows[1:])
            )
            > len(shard_rows) / 2
        )
    assert "Python" not in get_physical_plan(mix.documents())


def test_handles_edge_case_texts_and_weights_and_column_name_collisions(spark):
    docs = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "word " * 300_000),
        (4, "b", "x y"),
        (5, "c", "z"),
    ]
    extra_columns = ["document", "ticket", "block", "count", "_added"]
    docs = with_extra_columns(
        make_df(spark, "doc_id long, source string, text string", docs * 2),
        "size",
        "shard",
        *extra_columns,
    )
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("a", 1), ("a", 1), ("b", None), ("absent", 5)],
    )
    mix = mix_sources(docs, weights_df, word_count("text"), MixRules(volume=5))
    assert dict(collect_rows(mix.account(), "doc_id", "taken")) == {
        1: 0,
        2: 0,
        3: 600_000,
        4: 0,
        5: 0,
    }
    assert (
        collect_rows(mix.documents(), "doc_id", *extra_columns)
        == [(3, *["extra"] * 5)] * 4
    )


def test_empty_corpus_returns_empty_mix(spark):
    mix = run_mix_sources(make_df(spark, CORPUS_SCHEMA, []))
    assert mix.account().isEmpty() and mix.documents().isEmpty()


@pytest.mark.parametrize("shards", [1, 5, 300])
def test_splitting_tree_allocates_each_block_once_and_balances_shards(spark, shards):
    quotas = [5000, 0, 37, 1, 900]
    block_ranges = collect_rows(
        allocate_shard_quotas(spark, quotas, shards, seed=3),
        "shard",
        "kind",
        "first",
        "count",
    )
    blocks = [
        (kind, block, shard)
        for shard, kind, start, count in block_ranges
        for block in range(start, start + count)
    ]
    assert sorted(block[:2] for block in blocks) == [
        (kind, n) for kind in range(5) for n in range(quotas[kind])
    ]
    shard_sizes = Counter(shard for *_, shard in blocks)
    assert (
        len(shard_sizes) == shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    sample_col = multivariate_hypergeometric(
        F.lit([5, 3, 2]).cast("array<long>"), F.lit(4), F.xxhash64("id")
    )
    for (a, b, c), count in collect_rows(
        spark.range(40_000).groupBy(sample_col.alias("drawn")).count()
    ):
        assert a + b + c == 4
        assert count / 40_000 == pytest.approx(
            comb(5, a) * comb(3, b) * comb(2, c) / comb(10, 4), abs=0.008
        )
