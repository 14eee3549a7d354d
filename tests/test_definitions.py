"""Tests that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from forkline.queries import definitions
from forkline.queries.registry import QUERIES
from tests.support import assert_same_rows, collect_rows, run_duckdb_query

STATEMENTS = definitions.build_statements()
MAIN_JOBS = [
    "ingest_listing_csv",
    "prepare_restaurant_features",
    "restaurant_insights_report",
    "graph_analysis_report",
    "cuisine_insights_report",
    "home_overview",
    "analytics_overview",
    "recommend_restaurants",
    "answer_questions",
    "route_events",
    "stream_decode_events",
]

pytestmark = pytest.mark.slow


def assert_matches_definition(spark, name: str, data_dir: str) -> None:
    columns, expected = run_duckdb_query(STATEMENTS[name], data_dir)
    result_df = QUERIES[name](spark, data_dir)
    assert expected
    assert sorted(result_df.columns) == sorted(columns)
    assert_same_rows(collect_rows(result_df, *columns), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_definition_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_definition(spark, name, str(awkward_dir))


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_job_matches_definition_on_sample_tables(spark, data_root, name):
    assert_matches_definition(spark, name, f"{data_root}/sf0.01")
