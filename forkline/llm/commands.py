"""Run one corpus operator with its production settings, and write its output as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forkline.llm import queries
from forkline.llm.bpe import encode_texts
from forkline.llm.chat import format_conversations
from forkline.llm.mixing import assign_cyclic_weights, mix_sources
from forkline.llm.near_duplicates import drop_near_duplicates
from forkline.llm.sharding import ShardTable, write_shards
from forkline.llm.tables import read
from forkline.llm.words import word_count
from forkline.session import get_session


def filter_urls(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the URL filter result for each page."""
    queries.url_verdicts(spark, data_dir).write.parquet(output)


def extract_text(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each page's main text."""
    queries.page_texts(spark, data_dir).write.parquet(output)


def apply_rules(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each document's counts and whether it passes the quality rules."""
    queries.quality_rule_verdicts(spark, data_dir).write.parquet(output)


def score_quality(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each document's quality score."""
    queries.quality_scores(spark, data_dir).write.parquet(output)


def deduplicate(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write one document from each group of near-duplicates."""
    drop_near_duplicates(read(spark, data_dir, "documents")).write.parquet(output)


def mix(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the training mix as one shuffled file per shard."""
    documents_df = read(spark, data_dir, "documents")
    weights = assign_cyclic_weights(documents_df, queries.SOURCE_WEIGHTS)
    mix_sources(documents_df, weights, word_count("text")).documents().write.parquet(
        output
    )


def shard(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the documents to one directory per shard."""
    write_shards(
        read(spark, data_dir, "documents"), ShardTable.even(queries.SHARDS), output
    )


def format_chats(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each conversation as training text with its loss spans and attachments."""
    # Read all columns, since the typed `parts` column is optional and may have any subset of its fields.
    format_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    ).write.parquet(output)


def tokenize(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each document with its token ids in place of its text."""
    encode_texts(
        read(spark, data_dir, "documents"), queries.vocabulary()
    ).write.parquet(output)


def find_nearest(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the five nearest neighbors of every fiftieth embedding."""
    queries.nearest_embeddings(spark, data_dir).write.parquet(output)


COMMANDS = {
    "filter-urls": filter_urls,
    "extract-text": extract_text,
    "apply-rules": apply_rules,
    "score-quality": score_quality,
    "deduplicate": deduplicate,
    "mix": mix,
    "shard": shard,
    "format-chats": format_chats,
    "tokenize": tokenize,
    "find-nearest": find_nearest,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m forkline.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds each table as <table>.parquet"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    COMMANDS[args.command](
        get_session(f"forkline {args.command}"), args.data_dir, args.output
    )
