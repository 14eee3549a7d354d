"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Identical texts are deduplicated into one node. Nodes whose signatures match in a band share a bucket,
and any two nodes in a bucket are a candidate pair. A pair is pruned as soon as a batch of hashes makes
a match too unlikely, and the remaining pairs are linked only if their full shingle sets confirm it.

Only the connected components are needed, so pairs that are already connected can be skipped, and no
bucket is ever expanded into all of its pairs:

1. Compare each node with the hub of each of its buckets. This is linear and connects nearly all of
   a duplicate cluster, regardless of its size.
2. In oversized buckets that still span several groups, prune the nodes that provably have no link in
   the bucket and compare the rest with its most central node. This is also linear.
3. In any bucket that still spans several groups, compare the nodes outside its largest group with all
   other nodes. This runs in tiles of bounded size, which emit only links that merge groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.llm.batches import SUB_BATCH_BYTES, iter_bounded_slices, make_text_udf
from forkline.llm.components import find_connected_components, map_nodes_to_roots
from forkline.llm.crowds import prune_bucket_candidates
from forkline.llm.minhash import ShingleSets, Similarity
from forkline.plans.lookup import lookup_join
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats
from forkline.settings import IntSetting, shuffle_partitions

# Approximate bytes of text per block of an oversized bucket. A tile consists of two blocks.
BLOCK_BYTES = IntSetting("spark.forkline.llm.blockBytes", 2 << 20)
# Approximate number of nodes per hub replica. Replication is cheap and spreads a large cluster across many tasks.
_NODES_PER_HUB_COPY = 32


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row of `doc_id` and `text`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it equals
    the row's id. Texts are compared in full. A null text, or one without words, has no shingles and
    matches nothing. Each row is a separate document, even if its id is duplicated or null;
    `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(documents, similarity).withColumn(
        "component_id", F.col("leader.doc_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return grouped.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row with the smallest id per group, plus all rows without words. All columns are preserved."""
    grouped = _assign_duplicate_groups(documents, similarity).filter("n_shingles > 0")
    is_leader = F.struct("doc_id", "digest").eqNullSafe(
        F.struct("leader.doc_id", "leader.digest")
    )
    identity_counts = grouped.groupBy(
        _identity(F.col("digest")), is_leader.alias("leads")
    ).count()
    duplicates = materialize_with_stats(
        identity_counts.filter("NOT leads OR count > 1").drop("count"),
        repeated_leaders=F.count_if("leads"),
    )

    packed = documents.select(_identity(_digest()), F.struct("*").alias("document"))
    flagged = lookup_join(packed, duplicates, ["identity"], "left")
    deduplicated = flagged.filter("leads IS NULL")
    if duplicates.figures["repeated_leaders"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("leads").dropDuplicates(["identity"])
        )
    return deduplicated.select("document.*")


def _digest() -> Column:
    return F.unhex(
        F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32)
    ).alias("digest")


def _identity(digest: Column) -> Column:
    return F.concat(
        digest, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    ).alias("identity")


def _assign_duplicate_groups(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's `doc_id`, `digest` and `n_shingles`, with the id and digest of its group's `leader`."""

    def compute_sketches(texts: pa.Array) -> tuple:
        shingle_sets = ShingleSets(texts, similarity)
        return shingle_sets.sizes, list(map(bytes, shingle_sets.signatures()))

    sketch = make_text_udf(compute_sketches, "n_shingles long, signature binary")(
        "text"
    ).alias("sketch")
    size_bytes = (F.octet_length("text") + similarity.hashes).alias("bytes")
    rows = documents.select("doc_id", _digest(), size_bytes, sketch)
    rows = materialize(rows.select("doc_id", "digest", "bytes", "sketch.*"))
    rows_by_digest = rows.filter("n_shingles > 0").groupBy(
        "digest", "bytes", "signature"
    )
    distinct_texts = rows_by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    memberships = _find_candidate_buckets(nodes, similarity)
    candidates = materialize_with_stats(
        lookup_join(nodes, memberships.select("node").distinct(), ["node"], "left_semi")
    )
    texts = _fetch_candidate_texts(candidates, documents)
    hub_roots = find_connected_components(
        _verify_hub_links(memberships, candidates, texts, similarity)
    )
    spokes = map_nodes_to_roots(
        memberships.filter("node != hub").withColumn("group", F.col("node")),
        "group",
        hub_roots,
    )
    buckets = _find_multi_group_buckets(spokes)
    root_mappings = [hub_roots]
    if buckets.figures["crowded"]:
        oversized = buckets.summary(buckets.rows.filter("blocks > 1").select("bucket"))
        pruned = materialize(
            prune_bucket_candidates(
                lookup_join(spokes, oversized, ["bucket"], "left_semi"),
                texts.rows,
                similarity,
            )
        )
        links = materialize(_verify_hub_links(pruned, candidates, texts, similarity))
        root_mappings.append(
            find_connected_components(
                map_nodes_to_roots(
                    map_nodes_to_roots(links, "a", hub_roots), "b", hub_roots
                )
            )
        )
        spokes = lookup_join(spokes, oversized, ["bucket"], "left_anti").unionByName(
            pruned
        )
        spokes = materialize(map_nodes_to_roots(spokes, "group", root_mappings[-1]))
        buckets = _find_multi_group_buckets(spokes)
    root_mappings.append(
        find_connected_components(_links_in_tiles(spokes, buckets, texts, similarity))
    )

    # Most rows are singletons and therefore their own leader. Only the remaining rows need a lookup.
    leader_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    members = (
        candidates.rows.unionByName(nodes.filter("copies > 1"))
        .select("doc_id", "digest", "node")
        .distinct()
    )
    for roots in root_mappings:
        members = map_nodes_to_roots(members, "node", roots)
    members = materialize(members)
    leaders = lookup_join(
        members,
        members.groupBy("node").agg(F.min(leader_key).alias("leader")),
        ["node"],
    )
    with_leaders = lookup_join(
        rows, leaders.select("digest", "leader"), ["digest"], "left"
    )
    return with_leaders.select(
        "doc_id",
        "digest",
        "n_shingles",
        F.coalesce("leader", leader_key).alias("leader"),
    )


def _find_candidate_buckets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per node in each multi-node bucket, with the bucket's smallest node as its `hub`."""
    band_width = similarity.band_width
    bands = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    bucket = F.xxhash64(
        "band",
        F.substring("signature", F.col("band") * band_width + 1, F.lit(band_width)),
    )
    memberships = bands.select(bucket.alias("bucket"), "band", "node", "bytes")
    buckets = memberships.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    return materialize(
        lookup_join(memberships, buckets.filter("size > 1").drop("size"), ["bucket"])
    )


def _fetch_candidate_texts(
    candidates: MaterializedTable, documents: DataFrame
) -> MaterializedTable:
    """Return the `text` and `signature` of each candidate node, deduplicated by digest."""
    digests = candidates.summary(candidates.rows.select("digest"))
    texts = lookup_join(
        documents.select(_digest(), "text"), digests, ["digest"], "left_semi"
    ).dropDuplicates(["digest"])
    return materialize_with_stats(
        texts.join(candidates.rows, "digest").select("node", "signature", "text")
    )


def _verify_hub_links(
    memberships: DataFrame,
    candidates: MaterializedTable,
    texts: MaterializedTable,
    similarity: Similarity,
) -> DataFrame:
    """Compare each node with its hubs: filter by signature, then verify the remaining pairs on their texts."""

    @F.arrow_udf("boolean")
    def passes_signature_filter(
        node_signatures: pa.Array, hub_signatures: pa.Array
    ) -> pa.Array:
        indices = np.arange(len(node_signatures))
        signatures = similarity.unpack(
            pa.concat_arrays([node_signatures, hub_signatures])
        )
        return pa.array(
            np.isin(
                indices,
                similarity.survivors(
                    signatures, indices, indices + len(node_signatures)
                ),
            )
        )

    @F.arrow_udf("boolean")
    def is_linked(node_texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        linked = np.zeros(len(node_texts), bool)
        for sub_batch in iter_bounded_slices(
            pc.add(
                pc.binary_length(node_texts), pc.binary_length(hub_texts)
            ).to_numpy(),
            SUB_BATCH_BYTES,
        ):
            indices = np.arange(sub_batch.stop - sub_batch.start)
            shingle_sets = ShingleSets(
                pa.concat_arrays([node_texts[sub_batch], hub_texts[sub_batch]]),
                similarity,
            )
            linked[sub_batch] = shingle_sets.linked(indices, indices + len(indices))
        return pa.array(linked)

    def filter_pairs(
        pairs: DataFrame,
        table: MaterializedTable,
        column: str,
        predicate: Callable[[str, str], Column],
    ) -> DataFrame:
        return (
            _attach_pair_values(pairs, table.rows, column)
            .filter(predicate(column, "other"))
            .select(*pairs.columns)
        )

    pairs = materialize(
        memberships.filter("node != hub").select("node", "hub", "bytes").distinct()
    )
    filtered_pairs = materialize(
        filter_pairs(
            _assign_pair_blocks(pairs), candidates, "signature", passes_signature_filter
        )
    )
    return (
        filter_pairs(filtered_pairs, texts, "text", is_linked)
        .select("node", "hub")
        .toDF("a", "b")
    )


def _assign_pair_blocks(pairs: DataFrame) -> DataFrame:
    """Salt each (`node`, `hub`) pair with a `block`, so hubs paired with many or long texts are split across tasks."""
    min_blocks = F.least(
        F.count("*") / _NODES_PER_HUB_COPY,
        F.lit(shuffle_partitions(pairs.sparkSession)),
    )
    num_blocks = F.ceil(
        F.greatest(F.sum("bytes") / BLOCK_BYTES.of(pairs.sparkSession), min_blocks)
    )
    skewed_hubs = (
        pairs.groupBy("hub").agg(num_blocks.alias("blocks")).filter("blocks > 1")
    )
    with_block_counts = lookup_join(pairs, skewed_hubs, ["hub"], "left")
    return with_block_counts.selectExpr(
        "node", "hub", "pmod(xxhash64(node), coalesce(blocks, 1)) AS block"
    )


def _attach_pair_values(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Add the node's value of `column` to each pair, and the hub's value as `other`.

    The hub is replicated into each of its blocks, so a single shuffle co-locates a block's values
    and moves the hub's value only once per block.
    """
    block_members = pairs.withColumn(
        "node", F.explode(F.array("node", "hub"))
    ).distinct()
    is_hub = F.col("node") == F.col("hub")
    hub_value = F.first(F.when(is_hub, F.col(column)), ignorenulls=True).over(
        Window.partitionBy("hub", "block")
    )
    return (
        lookup_join(values.select("node", column), block_members, ["node"])
        .withColumn("other", hub_value)
        .filter(~is_hub)
    )


def _find_multi_group_buckets(spokes: DataFrame) -> MaterializedTable:
    """Return multi-group buckets with their `largest` group and block counts for all nodes and for those outside it."""
    block_bytes = BLOCK_BYTES.of(spokes.sparkSession)
    group_sizes = spokes.groupBy("bucket", "group").agg(F.sum("bytes").alias("bytes"))
    buckets = group_sizes.groupBy("bucket").agg(
        F.max_by("group", "bytes").alias("largest"),
        F.ceil(F.sum("bytes") / block_bytes).alias("blocks"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("first_blocks"),
    )
    return materialize_with_stats(
        buckets.filter("first_blocks > 0"), crowded=F.count_if(F.col("blocks") > 1)
    )


def _links_in_tiles(
    spokes: DataFrame,
    buckets: MaterializedTable,
    texts: MaterializedTable,
    similarity: Similarity,
) -> DataFrame:
    """Find links between groups that still share a bucket.

    Each bucket is split into blocks, with the nodes outside its largest group in the first few.
    Each of those blocks is paired with every block in the bucket, giving one tile per pair.
    """
    tiled = (
        lookup_join(spokes, buckets, ["bucket"])
        .withColumn("outsider", F.col("group") != F.col("largest"))
        .withColumn(
            "block", F.expr("pmod(xxhash64(node), if(outsider, first_blocks, blocks))")
        )
        .join(texts.rows, "node")
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, if(block < first_blocks, blocks, first_blocks) - 1))"
            ),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    tiles = tiled.groupBy("bucket", "low", "high")
    return tiles.applyInArrow(
        lambda tile: _find_links_in_tile(tile, similarity), "a long, b long"
    )


def _find_links_in_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    signatures = similarity.unpack(tile["signature"])
    groups, blocks, other_blocks, bands = (
        tile[name].to_numpy().copy() for name in ("group", "block", "other", "band")
    )
    unvisited = np.ones(len(tile), bool)
    shingle_sets = None
    links = []
    for row in np.flatnonzero(tile["outsider"].to_numpy()):
        unvisited[row] = False
        candidates = np.flatnonzero(
            unvisited & (groups != groups[row]) & (blocks == other_blocks[row])
        )
        # Skip pairs that also match in an earlier band; they are compared in that band's bucket.
        earlier_bands = slice(bands[row] * similarity.band_width)
        hash_matches = (
            signatures[candidates, earlier_bands] == signatures[row, earlier_bands]
        )
        candidates = candidates[
            ~hash_matches.reshape(len(candidates), bands[row], similarity.band_width)
            .all(axis=2)
            .any(axis=1)
        ]
        candidates = candidates[
            similarity.survivors(signatures, np.full_like(candidates, row), candidates)
        ]
        if len(candidates):
            shingle_sets = shingle_sets or ShingleSets(
                tile["text"].combine_chunks(), similarity
            )
            linked_groups = np.unique(
                groups[
                    candidates[
                        shingle_sets.linked(np.full_like(candidates, row), candidates)
                    ]
                ]
            )
            links += [(groups[row], group) for group in linked_groups]
            groups[np.isin(groups, linked_groups)] = groups[row]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), names=["a", "b"])
