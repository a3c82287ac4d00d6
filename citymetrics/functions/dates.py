"""Reading days from landed date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, alone or followed by 'T' and a time of day with optional zone.
_DAY_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)


def parse_reading_day(text: Column, run_date: Column) -> Column:
    """Calendar day of a reading.

    NULL text means the landing run's date.  Otherwise the text must be a valid
    calendar date ``yyyy-MM-dd``, optionally followed by ``T`` and a time; the
    day is that date.  Anything else (``n/a``, ``2026-02-30``, ``31/12/2025``,
    empty text) gives NULL, which callers treat as unreadable.
    """
    return (
        F.when(text.isNull(), run_date.cast("date"))
        .when(text.rlike(_DAY_PATTERN), F.substring(text, 1, 10).try_cast("date"))
        .otherwise(F.lit(None).cast("date"))
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
