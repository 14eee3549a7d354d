"""Candidate pruning for oversized LSH buckets whose texts are similar but not near-duplicates.

Pages that share a long template collide in many bands, and comparing all pairs would be quadratic.
However, a private shingle (one that occurs in only one candidate) lowers the Jaccard similarity of every
pair involving that page. Counting private shingles is linear and safely eliminates most candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.llm.batches import counts_to_offsets, make_text_udf, with_struct_fields
from forkline.llm.minhash import ShingleSets, Similarity
from forkline.plans.lookup import lookup_join
from forkline.plans.stored import materialize


def prune_bucket_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the (`bucket`, `node`) rows whose node could still meet the similarity threshold within its bucket.

    Sets `hub` to the bucket's node with the fewest private shingles, which is the most likely to match the others.
    """
    private_counts_df = _count_private_shingles(
        texts_df.join(candidates_df.select("node").distinct(), "node"), similarity
    )
    with_counts_df = materialize(
        candidates_df.drop("hub").join(private_counts_df, "node")
    )
    hubs_df = with_counts_df.groupBy("bucket").agg(
        F.min(F.struct("private", "node")).alias("centre")
    )
    max_intersection = F.col("size") - F.col("private")
    min_union = F.col("size") + F.col("centre.private")
    pruned_df = lookup_join(with_counts_df, hubs_df, ["bucket"]).filter(
        100 * max_intersection >= similarity.percent * min_union
    )
    return pruned_df.withColumn("hub", F.col("centre.node")).drop(
        "size", "private", "centre"
    )


def _count_private_shingles(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each node's shingle set `size` and its number of `private` shingles.

    Hash collisions can only lower the private count, which is safe for pruning.
    """

    def hash_shingles(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = ShingleSets(texts, similarity)
        return [
            pa.ListArray.from_arrays(
                counts_to_offsets(shingle_sets.sizes).astype(np.int32),
                shingle_sets.hashes().view(np.int64),
            )
        ]

    shingles_df = with_struct_fields(
        texts_df, make_text_udf(hash_shingles, "shingles array<long>")("text")
    )
    # Append a null sentinel shingle per node to carry its set size through the same shuffle.
    exploded_df = shingles_df.select(
        "node",
        F.size("shingles").alias("size"),
        F.explode(F.array_append("shingles", F.lit(None))),
    )
    doc_freq_df = exploded_df.groupBy(
        "col", F.when(F.col("col").isNull(), F.col("node"))
    ).agg(
        F.min("node").alias("node"),
        F.min("size").alias("size"),
        F.count("*").alias("holders"),
    )
    agg_exprs = F.min("size").cast("long").alias("size"), F.count("col").alias(
        "private"
    )
    return doc_freq_df.filter("holders = 1").groupBy("node").agg(*agg_exprs)
