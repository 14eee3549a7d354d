"""Tests for the built-in corpus queries on the sample tables."""

from __future__ import annotations

import hashlib
import html
import os
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkline.llm import queries
from forkline.llm.labels import is_held_out
from forkline.llm.tables import TABLES, read
from tests.llm.corpus import make_df
from tests.support import assert_same_rows, collect_rows, run_duckdb_query


@pytest.fixture
def samples(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "duplicate_groups", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, samples, name):
    columns, expected = run_duckdb_query(queries.sql(name), samples)
    assert_same_rows(
        collect_rows(getattr(queries, name)(spark, samples), *columns), expected
    )


def test_both_quality_filters_are_accurate_on_held_out_labels(spark, samples):
    held_out_df = read(spark, samples, "labels").filter(is_held_out())
    rule_verdicts_df = queries.quality_rule_verdicts(spark, samples).filter(
        "NOT base_failed"
    )
    for verdicts_df in (
        rule_verdicts_df.withColumnRenamed("kept", "predicted"),
        queries.quality_scores(spark, samples),
    ):
        is_correct = (F.col("predicted").cast("int") == F.col("quality")).cast("int")
        assert (
            verdicts_df.join(held_out_df, "doc_id").agg(F.avg(is_correct)).first()[0]
            >= 0.98
        )


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    read(spark, samples, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read(spark, samples, "labels").withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        *(
            collect_rows(queries.quality_scores(spark, data_dir))
            for data_dir in (samples, str(tmp_path))
        )
    )


def test_page_texts_extracts_article_text(spark, samples):
    pages_df = queries.page_texts(spark, samples).join(
        read(spark, samples, "pages"), "page_id"
    )
    for page_html, text in collect_rows(pages_df, "html", "text"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert text == "\n".join(filter(None, lines))


def test_token_digests_match_tokenizers_library(spark, samples):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )
    encoded_df = queries.token_round_trips(spark, samples).join(
        read(spark, samples, "documents"), "doc_id"
    )
    for text, *actual in collect_rows(
        encoded_df, "text", "n_tokens", "ids_sha256", "decoded_sha256"
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert actual == [
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs),
        ]


def test_source_mix_and_shards_cover_every_document(spark, samples):
    mix_stats = (
        queries.source_mix(spark, samples)
        .agg(F.count_distinct("doc_id"), F.sum("taken") / F.sum("size"))
        .first()
    )
    assert tuple(mix_stats) == (1000, pytest.approx(1.5, rel=0.01))
    shard_stats = (
        queries.document_shards(spark, samples)
        .agg(F.count_distinct("doc_id"), F.count_distinct("shard"))
        .first()
    )
    assert tuple(shard_stats) == (1000, queries.SHARDS)


@pytest.mark.parametrize(
    "name",
    ["quality_rule_verdicts", "quality_scores", "source_mix", "duplicate_groups"],
)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    for table in ("documents", "labels"):
        make_df(spark, TABLES[table], []).write.parquet(f"{tmp_path}/{table}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).isEmpty()
