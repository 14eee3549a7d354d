"""Missing-value detection, text normalization and cuisine list parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheets and export tools write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

BLANK = r"[ \t\r\n]"
CUISINE_SEPARATOR = ", "


def is_missing(*columns: str) -> Column:
    """Check whether any of the columns is null, empty or a missing-value marker. Never returns null."""
    return F.expr(
        " OR ".join(
            f"{column} IS NULL OR {column} IN ({_MARKERS_SQL})" for column in columns
        )
    )


def null_if_missing(column: str) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return F.expr(f"CASE WHEN {column} NOT IN ({_MARKERS_SQL}) THEN {column} END")


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null, preserving markers such as NA."""
    return F.expr(f"CASE WHEN {column} != '' THEN {column} END")


def folded(text: str) -> Column:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    # The pattern skips single spaces, so most values need no replacement.
    return F.expr(
        rf"lower(trim(regexp_replace({text}, r'{BLANK}{{2,}}|[\t\r\n]', ' ')))"
    )


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary value, for use as a fixed-size shuffle key."""
    return F.unhex(F.sha2(value, 256))


def split_cuisines(cuisines: str) -> Column:
    """Split a cuisine list into an array, preserving order, whitespace, duplicates and empty entries."""
    return F.expr(f"split({cuisines}, '{CUISINE_SEPARATOR}')")


def distinct_cuisines(cuisines: str) -> Column:
    """Return the distinct, non-empty entries of a cuisine list."""
    return F.array_remove(F.array_distinct(split_cuisines(cuisines)), "")
