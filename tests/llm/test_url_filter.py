"""URL filtering and the digest array behind it. All addresses are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from forkline.llm.digest_array import build_digest_array, xxhash_digests
from forkline.llm.url_filter import MAPPED_BYTES, filter_urls
from tests.llm.corpus import make_df, with_extra_columns
from tests.support import assert_same_rows, configured, get_physical_plan, collect_rows

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_longest_rule_match_agrees_with_brute_force(spark):
    rng = random.Random(1)

    def random_address(max_length):
        host = ".".join(rng.choices(["a", "ba", "c"], k=rng.randint(1, max_length)))
        return host, rng.choice(
            ["", "/"]
            + ["/" + "".join(rng.choices("xé/", k=rng.randint(1, max_length)))] * 6
        )

    rules = {random_address(3): rng.choice(["allow", "block"]) for _ in range(40)}
    addresses = [random_address(5) for _ in range(900)]

    def compute_expected_row(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "allow"),
        )

    pages_df = make_pages_df(
        spark, (f"http://{host}{path}?to=x://y/z" for host, path in addresses)
    )
    result_df = filter_urls(
        pages_df,
        make_df(
            spark, RULES_SCHEMA, [(*rule, verdict) for rule, verdict in rules.items()]
        ),
    )
    assert collect_rows(result_df, "host", "path", "rule", "verdict") == [
        compute_expected_row(*address) for address in addresses
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_cases_blocklist_and_conflicting_columns(spark):
    rules = [
        ("Bad.test", "/ok", "allow"),
        ("tie.test", None, "allow"),
        ("tie.test", "", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("test", "/", None),
        ("", "", "block"),
        ("fine.tes", "t", "block"),
    ]
    cases = [
        (None, "", "", None, None, "allow"),
        ("bad.test/x", "", "", None, None, "allow"),
        ("x://WWW.BAD.test#/ok", "www.bad.test", "", None, "bad.test", "block"),
        ("x://bad.test/okay", "bad.test", "/okay", "bad.test/ok", None, "allow"),
        ("x://notbad.test/É\n", "notbad.test", "/É\n", None, None, "allow"),
        ("x://É.fine.test", "É.fine.test", "", None, None, "allow"),
        (
            f"x://{'a.' * 90_000}tie.test/",
            f"{'a.' * 90_000}tie.test",
            "/",
            "tie.test",
            None,
            "block",
        ),
    ] * 2
    pages_df = with_extra_columns(
        make_pages_df(spark, [case[0] for case in cases]), "host", "verdict", "_fields"
    )
    result_df = filter_urls(
        pages_df,
        make_df(spark, RULES_SCHEMA, rules),
        make_df(spark, "host string", [("bad.test",), (None,)] * 2),
    )
    assert (
        collect_rows(result_df, "url", "host", "path", "rule", "listed_as", "verdict")
        == cases
    )


def test_join_fallback_for_large_lists_matches_mapped_lookup(spark, either_size):
    rng = random.Random(2)

    def random_address(max_length):
        host = ".".join(rng.choices(["a", "Ba", "c", ""], k=rng.randint(1, max_length)))
        return host, rng.choice(
            [""] + ["/" + "".join(rng.choices("xé/", k=rng.randint(0, max_length)))] * 7
        )

    rules_df = make_df(
        spark,
        RULES_SCHEMA,
        [(*random_address(3), rng.choice(["allow", "block", None])) for _ in range(60)],
    )
    blocklist_df = make_df(spark, "host string", [("a.a",), ("c",), ("ba",), (None,)])
    urls = (
        ["x://" + "".join(random_address(5)) for _ in range(600)]
        + ["x://a.c/x"] * 400
        + [None, "", "x://", "x://d/"]
    )
    pages_df = with_extra_columns(
        make_pages_df(spark, urls), "tail", "page", "fit", "_fit", "_salt", "rule"
    )
    mapped_df = filter_urls(pages_df, rules_df, blocklist_df)
    with configured(spark, {MAPPED_BYTES.key: 0}):
        joined_df = filter_urls(pages_df, rules_df, blocklist_df)
        assert filter_urls(make_pages_df(spark, []), rules_df).isEmpty()
    assert (
        joined_df.dtypes == mapped_df.dtypes
        and "ArrowEvalPython" not in get_physical_plan(joined_df)
    )
    assert_same_rows(collect_rows(joined_df), collect_rows(mapped_df))
    assert all(map(any, zip(*collect_rows(mapped_df, "rule", "listed_as"))))


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    assert collect_rows(
        filter_urls(make_pages_df(spark, ["x://a/"]), make_df(spark, RULES_SCHEMA, [])),
        "verdict",
    ) == [("allow",)]
    assert filter_urls(
        make_pages_df(spark, []), make_df(spark, RULES_SCHEMA, [("a", "/", "block")])
    ).isEmpty()


def test_multipart_digest_array_resolves_hash_collisions_by_key(spark):
    entries_df = spark.range(0, 400, 2).selectExpr("string(id) AS key", "id AS value")
    index = build_digest_array(
        entries_df, part_bytes=1000, digest=lambda keys: xxhash_digests(keys) >> 60
    )
    positions, matches = index.find(pa.array([str(n % 400) for n in range(800)]))
    assert len(index.files) > 3
    assert (
        list(positions) == list(range(0, 800, 2))
        and matches["value"].to_pylist() == list(range(0, 400, 2)) * 2
    )
    with pytest.raises(ValueError):
        build_digest_array(entries_df, max_bytes=100)
