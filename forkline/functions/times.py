"""Event timestamp and date expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forkline.functions.numbers import NUMBER_PATTERN

_SECONDS_PER_DAY = 86_400
_YEAR_10000_EPOCH_SECONDS = 253_402_300_800
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def event_time(text: str) -> Column:
    """Parse a timestamp in either format that producers use: epoch seconds or 'yyyy-MM-dd HH:mm:ss'.

    Fractional epoch seconds are truncated. Any other input, including epoch milliseconds, returns null.
    """
    seconds = f"try_cast({text} AS DOUBLE)"
    return F.expr(f"""CASE
            WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} || 'Z' AS TIMESTAMP_LTZ)
            WHEN {text} RLIKE r'{NUMBER_PATTERN}' AND {seconds} >= 0 AND {seconds} < {_YEAR_10000_EPOCH_SECONDS}
            THEN timestamp_seconds(floor({seconds}))
        END""")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"
    )
