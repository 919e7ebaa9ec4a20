"""Parsing and writing the text forms of times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nimbus import spec

# A time as written in history files and API answers: 'YYYY-MM-DDTHH:MM',
# optionally followed by ':SS'.
ISO_MINUTE_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2})?"


def to_text(ts: Column) -> Column:
    """A zone-less timestamp as 'YYYY-MM-DD HH:MM:SS'."""
    return F.date_format(ts, spec.TS_TEXT_FORMAT)


def parse_iso(text: Column) -> Column:
    """'YYYY-MM-DDTHH:MM[:SS]' as a zone-less timestamp; NULL when not a real time."""
    return text.try_cast("timestamp_ntz")


def hours_after(ts: Column, hours: int | Column) -> Column:
    """``ts`` plus a whole number of hours, keeping its type."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours) if isinstance(hours, int) else hours)


def date_text(d: Column) -> Column:
    """A date as 'YYYY-MM-DD'."""
    return F.date_format(d, "yyyy-MM-dd")
