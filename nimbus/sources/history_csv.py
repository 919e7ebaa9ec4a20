"""Hourly history CSV files, stored as one row per raw line.

Each file starts with a coordinate preamble, then a header naming the time
and ``temperature_2m`` columns, then data lines ``time,value``.  Files may
end lines with carriage returns, repeat lines, or append re-downloaded blocks
out of order; a data line is recognised by its leading time wherever it sits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.timefmt import ISO_MINUTE_PATTERN, parse_iso, to_text

# A data line: a time, a comma, then the value text.
DATA_LINE = rf"^{ISO_MINUTE_PATTERN},"


# White space removed from line ends: space, tab, line feed, vertical tab, form feed, carriage return.
TRAILING_SPACE = " \t\n\u000b\f\r"


def _clean(line):
    """The line without trailing white space, carriage returns included."""
    return F.rtrim(line, F.lit(TRAILING_SPACE))


def finite_double(text):
    """``text`` as a double, NULL when it is not a finite decimal number.

    The cast alone would also take hexadecimal numbers and type suffixes.
    """
    v = F.trim(text).try_cast("double")
    return F.when(~text.rlike("[dDfFxX]") & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def csv_history_scan(lines: DataFrame) -> DataFrame:
    """Typed hourly readings: one row per data line, repeated lines kept.

    A data line is one that starts with a time and a comma; the value text is
    all that follows.  The test reads the raw line once and nothing else is
    computed for other lines: Catalyst repeats an expression wherever a filter
    and a column share it, so the two share only the time.  Returns
    ``station_id, file_name, line_no, ts, value``.
    """
    line = F.col("line")
    time_text = F.substring_index(line, ",", 1)
    value_text = _clean(line.substr(F.length(time_text) + 2, F.length(line)))
    return (
        lines.where(line.rlike(DATA_LINE))
        .select("station_id", "file_name", "line_no", parse_iso(time_text).alias("ts"), finite_double(value_text).alias("value"))
        .where(F.col("ts").isNotNull())
    )


def timestamp_text(readings: DataFrame) -> DataFrame:
    """Each data line's time written in the store's text form."""
    return readings.select("file_name", "line_no", to_text(F.col("ts")).alias("ts_text"))


def header_report(lines: DataFrame) -> DataFrame:
    """Files whose header lacks a ``time`` column followed by a ``temperature_2m`` column.

    A header is a line whose first field is ``time``; its second field must
    start with ``temperature_2m`` (the unit suffix may be mis-encoded).
    Returns ``station_id, file_name, header`` with the file's first header
    line, NULL when the file has none.
    """
    clean = _clean(F.col("line"))
    fields = F.split(clean, ",")
    is_header = F.trim(fields[0]) == F.lit("time")
    good = is_header & F.trim(F.get(fields, 1)).startswith("temperature_2m")
    return (
        lines.groupBy("station_id", "file_name")
        .agg(
            F.max(good.cast("int")).alias("_good"),
            F.min_by(clean, F.when(is_header, F.col("line_no"))).alias("header"),
        )
        .where(F.col("_good") == 0)
        .select("station_id", "file_name", "header")
    )


# Oracle SQL (DuckDB).
CSV_HISTORY_SCAN_SQL = """
WITH c AS (
  SELECT station_id, file_name, line_no, regexp_replace(line, '\\s+$', '') AS l FROM history_lines
), s AS (
  SELECT station_id, file_name, line_no,
         split_part(l, ',', 1) AS t,
         CASE WHEN strpos(l, ',') > 0 THEN substr(l, strpos(l, ',') + 1) END AS rest
  FROM c
)
SELECT station_id, file_name, line_no,
  TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) AS ts,
  CASE WHEN isfinite(TRY_CAST(trim(rest) AS DOUBLE)) THEN TRY_CAST(trim(rest) AS DOUBLE) END AS value
FROM s
WHERE rest IS NOT NULL AND regexp_matches(t, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2})?$')
  AND TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) IS NOT NULL
"""

TIMESTAMP_TEXT_SQL = f"""
SELECT file_name, line_no, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text FROM ({CSV_HISTORY_SCAN_SQL})
"""
