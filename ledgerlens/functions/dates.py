"""Timestamp parsing and elapsed-time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time as written by the exports: "YYYY-MM-DD HH:MM:SS", optionally
# with a "T" separator and fractional seconds.  Nothing else is accepted.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """Parse ISO text to ``TIMESTAMP_NTZ``; other forms and impossible dates give null.

    The shape is checked first because Spark's cast also accepts partial
    dates and surrounding white space; ``try_cast`` then rejects impossible
    calendar values (``2024-02-30``, month 13) without raising under ANSI mode.
    Values that already are timestamps are passed through.
    """
    c = _col(c)
    return F.when(
        c.cast("string").rlike(ISO_TIMESTAMP_PATTERN), c.cast("string").try_cast("timestamp_ntz")
    )


def parse_formatted_timestamp(c: Column | str, pattern: str) -> Column:
    """Parse text in a given datetime pattern to ``TIMESTAMP_NTZ``; other text gives null.

    The text is read as UTC and turned into elapsed time since 1970, so the
    session's time zone and its clock changes play no part.
    """
    instant = F.try_to_timestamp(F.concat(_col(c), F.lit(" +00:00")), F.lit(f"{pattern} XXX"))
    seconds = (F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour days from ``start`` to ``end`` (null if either is null)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def lifetime_months(first: Column | str, last: Column | str) -> Column:
    """Elapsed whole days divided by 30, rounded to two decimals."""
    return F.round(elapsed_days(first, last).cast("double") / F.lit(30.0), 2)
