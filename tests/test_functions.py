"""Tests for the text, number and time column functions."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from forkline.functions import numbers, text, times
from tests.support import configured, collect_rows, make_text_df


def assert_parses_to(spark, expr, expected: dict) -> None:
    assert (
        dict(collect_rows(make_text_df(spark, list(expected)).select("text", expr)))
        == expected
    )


def test_number_parses_only_finite_decimals(spark):
    valid = {
        "4": 4.0,
        " 4.5\t\r\n": 4.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1e3": -1000.0,
        "1E-2": 0.01,
        "007": 7.0,
    }
    invalid = [None, "", " ", ".", "1,200", "4.5/5", "1 2", "1e"]
    invalid += ["NaN", "Infinity", "1e999", "1d", "0x1p3", "\x0b1", "٣"]
    assert_parses_to(spark, numbers.number("text"), valid | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("cleaning", "expected"),
    [
        ("strip_comma", {"1,200": 1200.0, "-1": -1.0, "¤450": None, ",": None}),
        (
            "strip_all",
            {
                "1,200": 1200.0,
                "-1": 1.0,
                "¤450": 450.0,
                "4.5/5": 4.55,
                "1e3": 13.0,
                "1.2.3": None,
            },
        ),
    ],
)
def test_cleaning_strips_characters_before_parsing(spark, cleaning, expected):
    assert_parses_to(spark, numbers.number("text", cleaning), expected)


def test_to_exact_bigint_rejects_fractions_and_unsafe_integers(spark):
    expected = {
        "3": 3,
        "-3.0": -3,
        "3.5": None,
        "9007199254740991": 2**53 - 1,
        "9007199254740992": None,
        "1e30": None,
    }
    assert_parses_to(spark, numbers.to_exact_bigint("double(text)"), expected)


def test_is_missing_matches_null_markers_exactly(spark):
    expected = {
        None: True,
        "": True,
        "NA": True,
        "#N/A N/A": True,
        "na": False,
        " NA": False,
        " ": False,
        "0": False,
    }
    assert_parses_to(spark, text.is_missing("text"), expected)


def test_folded_normalizes_only_case_and_whitespace(spark):
    expected = {
        " New\t\r\nYORK \n": "new york",
        "\tÉCOLE": "école",
        "a b": "a b",
        " \n": "",
        "ΟΔΟΣ": "οδος",
    }
    assert_parses_to(spark, text.folded("text"), expected)


def test_cuisine_lists_split_on_comma_and_space(spark):
    assert_parses_to(
        spark,
        text.split_cuisines("text"),
        {"A, B, A, ": ["A", "B", "A", ""], "A,B": ["A,B"], None: None},
    )
    assert_parses_to(
        spark,
        text.distinct_cuisines("text"),
        {"A, B, A, ": ["A", "B"], "A,  B": ["A", " B"], ", ": []},
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_event_times_are_utc_in_any_session_time_zone(spark, zone):
    valid = {
        "2026-03-02 23:59:59": datetime(2026, 3, 2, 23, 59, 59),
        "1772409600.999": datetime(2026, 3, 2),
        "1.7724096E9": datetime(2026, 3, 2),
        "0": datetime(1970, 1, 1),
    }
    invalid = [
        None,
        "-1",
        "1772409600000",
        "2026-02-30 10:00:00",
        "2026-03-02T10:00:00",
        "2026-03-02 24:00:00",
        "soon",
    ]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert_parses_to(
            spark, times.event_time("text"), valid | dict.fromkeys(invalid)
        )
        expected_days = {
            "2026-03-02 23:59:59Z": date(2026, 3, 2),
            "1969-12-31 12:00:00Z": date(1969, 12, 31),
        }
        assert_parses_to(spark, times.utc_day("timestamp(text)"), expected_days)
