"""Corpus operators configured with production settings, each exposed as a function of `(spark, data_dir)`."""

from __future__ import annotations

import os
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm import bpe, mixing, pivot_search, quality_ranker
from forkline.llm.html_text import extract_main_text
from forkline.llm.labels import is_held_out
from forkline.llm.minhash import Similarity
from forkline.llm.near_duplicates import near_duplicate_groups
from forkline.llm.ngram_model import NgramModel, fit_ngram_model
from forkline.llm.quality_rules import apply_quality_rules
from forkline.llm.sharding import ShardTable, write_shards
from forkline.llm.tables import read
from forkline.llm.url_filter import ALLOW, BLOCK, filter_urls
from forkline.llm.words import word_count
from forkline.plans.stored import materialize
from forkline.sources.storage import scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 64
PASS_MARK = 0.7
VOCABULARY_FILE = "word_bpe_49k.json"

# Crawl policy as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Tracking, adult, gambling and spam subdomains, blocked under every crawled domain.
BLOCKED_SITES = (
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
)
CRAWLED_DOMAINS = ("example.com", "example.net", "example.org")


def sql(name: str) -> str:
    """Load the reference DuckDB SQL that defines a query's expected result. It is not written to scale."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def train_ngram_model(spark: SparkSession, data_dir: str) -> NgramModel:
    return fit_ngram_model(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~is_held_out()),
    )


def train_ranker(spark: SparkSession, data_dir: str) -> quality_ranker.Ranker:
    preferences = quality_ranker.preferences_from_labels(
        read(spark, data_dir, "labels").filter(~is_held_out())
    )
    return quality_ranker.fit_ranker(read(spark, data_dir, "documents"), preferences)


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Return the production vocabulary. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(documents, train_ngram_model(spark, data_dir)).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    documents = read(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = mixing.mix_sources(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        F.col("size"),
    )
    return mix.account().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(read(spark, data_dir, "pages")).drop("html")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards and read them back with their slot and shard."""
    return write_shards(
        read(spark, data_dir, "documents"),
        ShardTable.even(SHARDS),
        f"{scratch_folder(spark)}/shards",
    )


def with_round_trip(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, adding SHA-256 digests of both results for comparison across runs."""
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    decoded_df = bpe.encode_texts(
        documents.select("doc_id", "text"), vocabulary(tokenizer_dir), round_trip=True
    )
    digests = {
        "ids_sha256": F.sha2(serialized_ids, 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return decoded_df.withColumns(digests).drop("decoded")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return with_round_trip(read(spark, data_dir, "documents")).drop("token_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to integers and return the top five other vectors by inner product for every 50th one."""
    scaled = F.transform("embedding", lambda component: component * 256)
    # Unlike `floor`, this preserves infinities and NaN so the search can exclude them.
    quantized = F.transform(
        scaled, lambda x: F.rint(x) - (F.rint(x) > x).cast("double")
    )
    vectors = read(spark, data_dir, "embeddings").withColumn("embedding", quantized)
    neighbours = pivot_search.search(
        pivot_search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether its label was held out of training."""
    ranker = train_ranker(spark, data_dir)
    ranked_df = quality_ranker.rank_documents(
        read(spark, data_dir, "documents"), ranker
    ).select("doc_id", "strength")
    scored_df = quality_ranker.apply_quantile_cutoff(
        ranked_df, ranker, pass_mark=PASS_MARK
    )
    predicted = (F.col("score") >= PASS_MARK).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "strength",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity and flag the one to keep in each group."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), Similarity(percent=85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page's URL, with the rule or blocklist entry that determined it."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["host", "path", "verdict"])
    )
    blocked_hosts = [
        f"{site}.{domain}" for site in BLOCKED_SITES for domain in CRAWLED_DOMAINS
    ]
    verdicts = filter_urls(
        read(spark, data_dir, "pages"),
        rules,
        spark.createDataFrame(pa.table({"host": blocked_hosts})),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed_as")
