"""Cyclic calendar encodings of a timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def hour_sin(ts: Column) -> Column:
    """sin(2 pi h / 24) with h the hour of ``ts``; minutes and seconds ignored."""
    return F.sin(F.hour(ts) * F.lit(2 * math.pi / 24))


def hour_cos(ts: Column) -> Column:
    """cos(2 pi h / 24) with h the hour of ``ts``."""
    return F.cos(F.hour(ts) * F.lit(2 * math.pi / 24))


def year_sin(ts: Column) -> Column:
    """sin(2 pi d / 365.25) with d the 1-based day of the year of ``ts``."""
    return F.sin(F.dayofyear(ts) * F.lit(2 * math.pi / DAYS_PER_YEAR))


def year_cos(ts: Column) -> Column:
    """cos(2 pi d / 365.25) with d the 1-based day of the year of ``ts``."""
    return F.cos(F.dayofyear(ts) * F.lit(2 * math.pi / DAYS_PER_YEAR))


def cycles(ts: Column) -> dict[str, Column]:
    """The four calendar features of ``ts`` by column name."""
    return {
        "hour_sin": hour_sin(ts),
        "hour_cos": hour_cos(ts),
        "year_sin": year_sin(ts),
        "year_cos": year_cos(ts),
    }
