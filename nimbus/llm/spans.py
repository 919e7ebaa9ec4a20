"""Pattern matches with their positions, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,rank:int,kind:string>>"


def spans(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """All leftmost non-overlapping matches whose ``group`` has at least ``least`` characters.

    Positions are code points, the end exclusive.  The text between the matches
    and the matches themselves give them as running sums.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.zip_with(F.arrays_zip(found.alias("whole"), tested.alias("tested")), F.slice(between, F.lit(1), F.size(found)), lambda m, b: F.struct(
        F.length(b).alias("skip"), F.length(m["whole"]).alias("length"), (F.length(m["tested"]) >= least).alias("holds")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["skip"]
        end = start + part["length"]
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(part["holds"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(parts, none, add, lambda done: done["spans"])


def joined(found: Column) -> Column:
    """Spans as ``kind:start:end``, in order of start and rank, joined by commas."""
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
