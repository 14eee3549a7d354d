"""Tests for near-duplicate detection, checked against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from forkline import settings
from forkline.llm import near_duplicates
from forkline.llm.components import find_connected_components
from forkline.llm.minhash import ShingleSets, Similarity
from forkline.llm.near_duplicates import (
    BLOCK_BYTES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    prose,
    with_extra_columns,
    extract_words,
)
from tests.support import configured, get_physical_plan, collect_rows


def shingles(text):
    words = [word.encode().lower() for word in extract_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(texts, threshold_percent):
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and groups[a] != groups[b]
            and 100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def families():
    """Generate unrelated texts, a chain of revisions, and template variants with similarities near the threshold."""
    rng = random.Random(1)
    revisions = [prose(rng, 150)]
    template = prose(rng, 130)
    for _ in range(25):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    variants = [
        apply_random_edits(rng, template, rng.choice([1, 2, 2, 2, 3]))
        for _ in range(250)
    ]
    texts = [
        *revisions,
        *variants,
        *(prose(rng, 40) for _ in range(40)),
        *[revisions[3].upper()] * 100,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["a b", "A\n b", "a b a", "É b", "é b"]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("percent", "limits"),
    [
        (85, {}),
        (80, {}),
        (
            85,
            {
                BLOCK_BYTES.key: 9000,
                settings.BROADCAST_BYTES.key: 0,
                settings.WINDOW_ROWS.key: 20,
            },
        ),
    ],
)
def test_groups_match_brute_force(spark, percent, limits):
    with configured(spark, limits):
        groups_df = near_duplicate_groups(
            documents(spark, families()), Similarity(percent)
        )
    assert sorted(collect_rows(groups_df)) == brute_force(families(), percent)


def test_resolves_many_variants_of_one_template_without_tiling(spark, monkeypatch):
    rng = random.Random(3)
    oversized_counts = []
    original_links_in_tiles = near_duplicates._links_in_tiles
    template = prose(rng, 120)
    texts = [
        template + "".join(f" own{n}.{k}" for k in range(rng.randrange(9, 50)))
        for n in range(900)
    ]

    def spy_links_in_tiles(spokes, buckets, *args):
        oversized_counts.append(buckets.figures["crowded"])
        return original_links_in_tiles(spokes, buckets, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    with configured(spark, {BLOCK_BYTES.key: 20_000}):
        groups_df = near_duplicate_groups(documents(spark, texts), Similarity(85))
    assert sorted(collect_rows(groups_df)) == brute_force(
        texts, 85
    ) and oversized_counts == [0]


def test_texts_are_shuffled_once_per_use_and_never_broadcast(spark, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        near_duplicate_groups(documents(spark, ["a b", "A b", "c"]))
    exchanges = re.findall(r"\) (\w*Exchange)\nInput .*: (.*)", "".join(plans))
    # One shuffle each for exact deduplication, the join with hub documents, and tiling.
    assert [
        kind for kind, columns in exchanges if re.search(r"\b(text|other)#", columns)
    ] == ["Exchange"] * 3


@pytest.mark.parametrize(("text_bytes", "most_nodes"), [(100, 50), (1 << 20, 10)])
def test_joins_skewed_hub_to_nodes_in_bounded_blocks(spark, text_bytes, most_nodes):
    pairs = [(node, 0) for node in range(1, 401)] + [(2, 1), (3, 1)]
    pairs_df = make_df(
        spark, "node long, hub long, bytes int", [(*pair, text_bytes) for pair in pairs]
    )
    texts_df = make_df(
        spark, "node long, text string", [(node, f"text {node}") for node in range(500)]
    )
    with configured(spark, {settings.SHUFFLE_PARTITIONS: 16}):
        joined_rows = near_duplicates._attach_pair_values(
            near_duplicates._assign_pair_blocks(pairs_df), texts_df, "text"
        ).collect()
    assert sorted((row.text, row.other) for row in joined_rows) == sorted(
        (f"text {a}", f"text {b}") for a, b in pairs
    )
    assert (
        max(Counter((row.hub, row.block) for row in joined_rows).values()) <= most_nodes
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    texts += [make_text("c", 200_000), make_text("c", 170_000), make_text("c", 144_000)]
    groups_df = near_duplicate_groups(documents(spark, texts), Similarity(85)).orderBy(
        "doc_id"
    )
    assert [group for group, in collect_rows(groups_df, "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    input_rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "A b"),
        (None, "a b"),
        (5, "other"),
        (None, "c"),
        (None, "c"),
    ]
    input_rows += [(6, ""), (7, None)]
    extra_columns = ["digest", "identity", "leads", "document", "kept", "node"]
    df = with_extra_columns(
        make_df(spark, "doc_id long, text string", input_rows), *extra_columns
    )
    expected = (
        [(5, 5, True)] * 4
        + [(None, 5, False), (6, 6, True), (7, 7, True)]
        + [(None, None, True)] * 2
    )
    actual = collect_rows(near_duplicate_groups(df), "doc_id", "component_id", "kept")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_rows(deduplicated_df.orderBy("doc_id"), "doc_id", "leads") == [
        (n, "extra") for n in (None, 5, 5, 6, 7)
    ]


def test_groups_near_duplicates_with_null_and_duplicate_ids_across_blocks(spark):
    text = prose(random.Random(4), 100)
    input_rows = [
        (doc_id, f"{text} end{i}") for i, doc_id in enumerate([None, None, 3, 3, 4, 5])
    ] * 2 + [(1, None), (2, " ")]
    with configured(spark, {BLOCK_BYTES.key: 1000}):
        groups_df = near_duplicate_groups(
            make_df(spark, "doc_id long, text string", input_rows)
        )
    expected = [(doc_id, 3, doc_id == 3) for doc_id, _ in input_rows[:-2]] + [
        (1, 1, True),
        (2, 2, True),
    ]
    assert Counter(
        collect_rows(groups_df, "doc_id", "component_id", "kept")
    ) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_bayesian_pruning_keeps_true_matches_and_drops_dissimilar_pairs():
    def count_retained_pairs(overlap):
        unique_per_text = (200 - overlap) // 2
        spans = (range(overlap + unique_per_text + 4), range(unique_per_text, 204))
        texts = [
            " ".join(f"{pair}-{n}" for n in span)
            for pair in range(1000)
            for span in spans
        ]
        signatures = ShingleSets(pa.array(texts), Similarity(80)).signatures()
        assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
            overlap / 200, abs=0.01
        )
        return len(
            Similarity(80).survivors(
                signatures, np.arange(0, 2000, 2), np.arange(1, 2000, 2)
            )
        )

    assert count_retained_pairs(160) == 1000 and count_retained_pairs(110) <= 1


def test_connected_components_contracts_long_chains_iteratively(spark):
    nodes = random.Random(2).sample(range(10**6), 600)
    edges_df = make_df(
        spark,
        "a long, b long",
        [(nodes[n], nodes[n + 1]) for n in range(599) if n != 199],
    )
    with configured(spark, {settings.WINDOW_ROWS.key: 10}):
        roots = dict(
            collect_rows(find_connected_components(edges_df).rows, "node", "root")
        )
    assert [roots[node] for node in nodes] == [roots[nodes[0]]] * 200 + [
        roots[nodes[-1]]
    ] * 400
    assert len(set(roots.values())) == 2
