"""Tests for the corpus pipeline, using synthetic documents with injected data quality issues."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from forkline.llm.tables import TABLES
from forkline.plans.stored import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_labelled_rows,
    prose,
    with_extra_columns,
)
from tests.support import collect_rows

ORIGINALS = make_labelled_rows(300, seed=1)
CLEAN_IDS = sorted(doc_id for doc_id, _, is_clean in ORIGINALS if is_clean)


def as_documents(spark, rows):
    document_rows = (
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text, *_ in rows
    )
    return make_df(spark, TABLES["documents"], document_rows)


def collect_doc_ids(df):
    return sorted(doc_id for doc_id, in collect_rows(df, "doc_id"))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    duplicates = [
        (1000 + doc_id, text + " more" * (doc_id % 2))
        for doc_id, text, _ in ORIGINALS[:60]
    ]
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 2000))
    as_documents(
        spark, [*ORIGINALS, *ORIGINALS[:9], *duplicates, *edge_cases]
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(
        spark,
        TABLES["labels"],
        [(doc_id, is_clean, 0) for doc_id, _, is_clean in ORIGINALS],
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_filters_keep_each_clean_document_exactly_once(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    assert collect_doc_ids(docs_df) == CLEAN_IDS


def test_classifier_alone_rejects_low_quality_documents(spark, data_dir):
    assert (
        collect_doc_ids(
            corpus_pipeline.quality_classifier(
                spark, as_documents(spark, ORIGINALS), data_dir
            )
        )
        == CLEAN_IDS
    )


def test_pipeline_outputs_tokenized_mix_of_clean_documents(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    repeat_counts = Counter(collect_doc_ids(result_df))
    word_counts = {
        doc_id: len(text.split()) for doc_id, text, is_clean in ORIGINALS if is_clean
    }
    assert (
        max(repeat_counts.values()) == 2 and result_df.filter("n_tokens = 0").isEmpty()
    )
    assert sum(
        word_counts[doc_id] * count for doc_id, count in repeat_counts.items()
    ) == pytest.approx(1.5 * sum(word_counts.values()), rel=0.01)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, data_dir, name, stage
):
    rng = random.Random(2)
    rows = [
        (None, prose(rng, 50)),
        (1, prose(rng, 200_000)),
        *[(2, prose(rng, 50))] * 2,
        (3, None),
        (4, ""),
    ]
    docs_df = with_extra_columns(
        as_documents(spark, rows),
        "kept",
        "score",
        "strength",
        "row",
        "shard",
        "size",
        "document",
    )
    result_df = stage(spark, docs_df, data_dir)
    doc_id_counts = Counter(doc_id for doc_id, in collect_rows(result_df, "doc_id"))
    assert (
        doc_id_counts
        == {
            "quality_rules": {None: 1, 1: 1, 2: 2},
            "quality_classifier": {None: 1, 1: 1, 2: 2, 3: 1, 4: 1},
            "near_deduplication": {None: 1, 1: 1, 2: 1, 3: 1, 4: 1},
            "source_mixing": {None: 2, 1: 1, 2: 4},
            "tokenization": {None: 1, 1: 1, 2: 2, 3: 1, 4: 1},
        }[name]
    )
    assert name == "tokenization" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), data_dir).isEmpty()
