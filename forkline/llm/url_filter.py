"""URL filtering with allowlists and blocklists of any size.

The lists are compiled into a sorted digest array that each executor memory-maps, which avoids shuffling
the pages. If their measured size exceeds the executor disk limit, they are joined to the pages instead.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.llm.batches import unique_column_name, with_struct_fields
from forkline.llm.digest_array import MAX_BYTES, DigestArray, build_digest_array
from forkline.plans.lookup import lookup_join
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats
from forkline.settings import IntSetting

ALLOW, BLOCK = "allow", "block"

# Maximum disk space the lists may use on each executor.
MAPPED_BYTES = IntSetting("spark.forkline.llm.mappedBytes", MAX_BYTES)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = pa.schema(
    {
        "url": pa.int64(),
        "is_rule": pa.bool_(),
        "length": pa.int32(),
        "key": pa.string(),
        "verdict": pa.string(),
    }
)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` or blocklist entry (`listed_as`), and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path
    follows it, up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest matching rule takes precedence, with ties broken by the longer
    host. If a rule appears with both verdicts, `block` applies. If no rule matches, the URL is blocked when
    its host is a blocklist `host` or a subdomain of one, and allowed otherwise.

    A null rule path is treated as empty. Rules with a missing host or an unknown verdict are ignored.
    Returns one row per input page, including duplicates. Either list may be empty.
    """
    entries = materialize_with_stats(
        _build_index_entries(rules, blocklist),
        labels=F.max(_label_count(F.substring_index("key", "/", 1))),
    )
    host, path = (
        F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
    # No indexed host has more labels than this, so longer host suffixes need no lookup.
    host_suffix = F.substring_index("host", ".", -(entries.figures["labels"] or 1))

    max_bytes = MAPPED_BYTES.of(pages.sparkSession)
    if entries.bytes > max_bytes:
        return _resolve_verdicts_with_joins(parsed_df, host_suffix, entries)
    index = build_digest_array(entries, max_bytes=max_bytes)

    @F.arrow_udf("rule string, listed_as string, verdict string")
    def classify_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return _resolve_verdicts(
            _find_matching_entries(
                index, hosts.cast(pa.string()), paths.cast(pa.string())
            ),
            len(hosts),
        )

    return with_struct_fields(
        parsed_df, classify_urls.asNondeterministic()(host_suffix, "path")
    )


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _build_index_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build one index entry per rule and listed host. Host-only entries also store that host's path lengths."""
    entries = rules.selectExpr(
        "host", "coalesce(path, '') AS path", "verdict", "true AS is_rule"
    )
    if blocklist is not None:
        entries = entries.union(
            blocklist.select("host", F.lit(""), F.lit(BLOCK), F.lit(False))
        )
    is_matchable = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(r"\A(/|\z)")
    entries = entries.filter(
        is_matchable & F.col("verdict").isin(ALLOW, BLOCK)
    ).withColumn("host", _ascii_lower(F.col("host")))
    outcomes = entries.select(
        F.concat("host", "path").alias("key"),
        F.struct("is_rule", "verdict").alias("outcome"),
    )
    lengths = entries.select(
        F.col("host").alias("key"), F.length("path").alias("length")
    )
    return (
        outcomes.unionByName(lengths, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("outcome").alias("outcome"),
            F.collect_set("length").alias("path_lengths"),
        )
        .select("key", "outcome.*", "path_lengths")
    )


def _find_matching_entries(
    index: DigestArray, hosts: pa.Array, paths: pa.Array
) -> pa.Table:
    """Return all index entries matching each URL, longest host first."""
    url_indices = np.arange(len(hosts))
    matches = [_MATCH_SCHEMA.empty_table()]
    while len(url_indices):
        host_hits, host_entries = index.find(hosts)
        path_lengths = host_entries["path_lengths"].combine_chunks()
        candidate_indices = host_hits[pc.list_parent_indices(path_lengths).to_numpy()]
        lengths = path_lengths.flatten().to_numpy()
        for length in np.unique(lengths):
            probe_indices = candidate_indices[lengths == length]
            prefixes = pc.utf8_slice_codeunits(
                paths.take(url_indices[probe_indices]), 0, length
            )
            hits, entries = index.find(
                pc.binary_join_element_wise(hosts.take(probe_indices), prefixes, "")
            )
            columns = (
                url_indices[probe_indices[hits]],
                entries["is_rule"],
                pc.utf8_length(entries["key"]),
                entries["key"],
                entries["verdict"],
            )
            matches.append(pa.table(list(columns), schema=_MATCH_SCHEMA))
        has_parent = np.asarray(pc.match_substring(hosts, "."))
        url_indices = url_indices[has_parent]
        hosts = pc.replace_substring_regex(hosts.filter(has_parent), r"^[^.]*\.", "")
    return pa.concat_tables(matches)


def _resolve_verdicts(matches: pa.Table, url_count: int) -> pa.StructArray:
    ranked = matches.sort_by([("is_rule", "descending"), ("length", "descending")])
    best_matches = ranked.take(
        pc.index_in(np.arange(url_count), ranked["url"].combine_chunks())
    )
    columns = {
        "rule": pc.if_else(best_matches["is_rule"], best_matches["key"], None),
        "listed_as": pc.if_else(best_matches["is_rule"], None, best_matches["key"]),
        "verdict": best_matches["verdict"].fill_null(ALLOW),
    }
    return pa.StructArray.from_arrays(
        [column.combine_chunks() for column in columns.values()], names=list(columns)
    )


def _resolve_verdicts_with_joins(
    pages: DataFrame, host_suffix: Column, entries: MaterializedTable
) -> DataFrame:
    """Run the host and path lookups as joins on distinct (host suffix, path) pairs. Skewed hosts are salted."""
    packed_df = pages.select(
        host_suffix.alias("tail"), "path", F.struct("*").alias("page")
    )
    distinct_urls = materialize(packed_df.select("tail", "path").distinct())
    hosts = distinct_urls.withColumn(
        "labels", F.explode(F.sequence(F.lit(1), _label_count(F.col("tail"))))
    )
    hosts = hosts.withColumn("key", F.expr("substring_index(tail, '.', -labels)"))
    matched_hosts = lookup_join(
        hosts, entries.bounding(entries.rows.select("key", "path_lengths")), ["key"]
    )
    probes = matched_hosts.withColumn("length", F.explode("path_lengths"))
    probes = materialize(
        probes.selectExpr("tail", "path", "labels", "key || left(path, length) AS key")
    )
    matches = lookup_join(
        probes, entries.bounding(entries.rows.drop("path_lengths").dropna()), ["key"]
    )

    precedence = F.struct("is_rule", F.length("key"), "labels", "key", "verdict")
    best_matches = matches.groupBy("tail", "path").agg(F.max(precedence).alias("fit"))
    match_col = unique_column_name(pages, "_fit")
    joined_df = lookup_join(packed_df, best_matches, ["tail", "path"], "left").select(
        "page.*", F.col("fit").alias(match_col)
    )
    best_match = F.col(match_col)
    verdicts = {
        "rule": F.when(best_match["is_rule"], best_match["key"]),
        "listed_as": F.when(~best_match["is_rule"], best_match["key"]),
        "verdict": F.coalesce(best_match["verdict"], F.lit(ALLOW)),
    }
    return joined_df.withColumns(verdicts).drop(match_col)
