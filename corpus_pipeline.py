"""From raw documents to a tokenised training mix.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes `(spark, docs, data_dir)`, where `docs` is the output of the previous stage. All but
the last preserve the `documents` schema. Both quality models are trained on the labelled rows of the
raw corpus, because the first stage leaves too few low-quality examples to train on.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from forkline.llm import queries
from forkline.llm.minhash import Similarity
from forkline.llm.mixing import assign_cyclic_weights, mix_sources
from forkline.llm.near_duplicates import drop_near_duplicates
from forkline.llm.quality_ranker import apply_quantile_cutoff, rank_documents
from forkline.llm.quality_rules import apply_quality_rules
from forkline.llm.words import word_count
from forkline.plans.stored import materialize
from forkline.session import get_session


def _pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as a struct, so columns added by an operator cannot overwrite it."""
    return docs.selectExpr(*columns, "struct(*) AS row")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or gibberish, including those with null or empty text."""
    evaluated_df = apply_quality_rules(
        _pack_rows(docs), queries.train_ngram_model(spark, data_dir), text="row.text"
    )
    return evaluated_df.filter("kept").select("row.*")


def quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the lowest-ranked documents, using the expected number of low-quality documents as the cutoff.

    Ties at the cutoff are all dropped if most fall below it, and all kept otherwise. Null text is ranked as empty.
    """
    ranker = queries.train_ranker(spark, data_dir)
    return (
        apply_quantile_cutoff(
            rank_documents(_pack_rows(docs), ranker, text="row.text"), ranker
        )
        .filter("kept")
        .select("row.*")
    )


def near_deduplication(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per group of near or exact duplicates. Documents with no words are always kept."""
    return drop_near_duplicates(docs, Similarity(percent=80))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to twice to meet the weight of every source, including the null source.

    Documents with no words are dropped.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return (
        mix_sources(
            _pack_rows(docs, "doc_id", "source"), weights, word_count("row.text")
        )
        .documents()
        .select("row.*")
    )


def tokenization(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return token ids for each row, with digests of the ids and the decoded text. Null text yields no ids."""
    return queries.with_round_trip(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_deduplication", near_deduplication),
    ("source_mixing", source_mixing),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents` in `data_dir`, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenised mix")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
