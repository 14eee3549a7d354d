"""Parse numbers from dirty text and compare computed values deterministically."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from forkline.functions.text import BLANK

# A cast alone is too permissive: it also accepts 'NaN', 'Infinity', '1d' and hexadecimal.
NUMBER_PATTERN = (
    rf"\A{BLANK}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{BLANK}*+\z"
)
_INTEGER_PATTERN = rf"\A{BLANK}*+[+-]?[0-9]{{1,18}}{BLANK}*+\z"

CleaningRule = Literal["coerce", "strip_comma", "strip_all"]

# SQL that each cleaning rule applies to the text before it is parsed as a number.
_CLEANING_SQL_TEMPLATES: dict[CleaningRule, str] = {
    "coerce": "{}",
    "strip_comma": "replace({}, ',', '')",
    "strip_all": "regexp_replace({}, '[^0-9.]', '')",
}

RANKING_DECIMALS = 9


def _is_finite(value: str) -> str:
    # Spark orders NaN above infinity, so this also excludes NaN.
    return f"abs({value}) < double('inf')"


def _is_number(text: str) -> str:
    return f"{text} RLIKE r'{NUMBER_PATTERN}' AND " + _is_finite(
        f"try_cast({text} AS DOUBLE)"
    )


def if_finite(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN {_is_finite(value)} THEN {value} END")


def is_number(*texts: str) -> Column:
    """Check that every input is a finite decimal number, ignoring surrounding whitespace. Null input yields null."""
    return F.expr(" AND ".join(map(_is_number, texts)))


def is_integer(text: str) -> Column:
    """Check that the text is an integer of up to 18 digits (safe for BIGINT), ignoring surrounding whitespace."""
    return F.expr(f"{text} RLIKE r'{_INTEGER_PATTERN}'")


def clean_numeric_text(text: str, cleaning: CleaningRule) -> Column:
    """Strip characters from the text according to the cleaning rule.

    'coerce' leaves the text unchanged. 'strip_comma' removes commas, so '1,200' parses as a number.
    'strip_all' keeps only digits and decimal points, which handles '¤450' but turns '-1' into 1.
    """
    return F.expr(_CLEANING_SQL_TEMPLATES[cleaning].format(text))


def number(text: str, cleaning: CleaningRule = "coerce") -> Column:
    """Clean the text as in `clean_numeric_text` and parse it as a double, returning null if it is invalid."""
    text = _CLEANING_SQL_TEMPLATES[cleaning].format(text)
    return F.expr(f"CASE WHEN {_is_number(text)} THEN try_cast({text} AS DOUBLE) END")


def to_exact_bigint(value: str) -> Column:
    """Cast a double to BIGINT, returning null if it has a fractional part or is too large to be exact."""
    return F.expr(
        f"CASE WHEN abs({value}) < {2**53} AND rint({value}) = {value} THEN try_cast({value} AS BIGINT) END"
    )


def round_for_ranking(value: Column | str) -> Column:
    """Round a mean or score so that floating-point summation order cannot break ties."""
    return F.round(value, RANKING_DECIMALS)
