"""Per-station series: deduplication, ordering, merging history with the store.

A series is a long table ``station_id, ts, value``.  Row order only exists
inside a window ordered by time.  Windows that look back a few rows run
per (station, time block), each block carrying the rows just before it, and
whole-station quantities (ends, starts, offsets) are partial aggregates, so
neither a dense station nor its duplicate copies land on a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.functions.timefmt import hours_after


def distinct_rows(obs: DataFrame) -> DataFrame:
    """One row per (station_id, ts); stored copies are identical, so any copy will do.

    The deduplication is a hash aggregate on (station_id, ts): copies
    combine on every map task before the shuffle, and the shuffle key
    spreads even the station holding most rows over all partitions.
    """
    return obs.select(spec.KEY, spec.TS, spec.VALUE).dropDuplicates([spec.KEY, spec.TS])


def station_window() -> Window:
    return Window.partitionBy(spec.KEY).orderBy(spec.TS)


def block_window() -> Window:
    """Time order inside one station's block; see :func:`over_blocks`."""
    return Window.partitionBy(spec.KEY, "_block").orderBy(spec.TS)


def _block_of(ts: Column, unit: str) -> Column:
    return F.date_trunc(unit, ts)


def _first_rows(blocked: DataFrame, rows: int) -> DataFrame:
    """The first ``rows`` rows of every block, and with them the ``rows`` rows before it.

    ``_lookback`` is true for the rows copied from earlier blocks.  They are
    found without touching whole series: the blocks' tails, one short array per
    block, are chained over the previous ``rows`` blocks; since every block holds
    at least one row, those blocks hold the ``rows`` rows that precede it.
    """
    columns = [c for c in blocked.columns if c != "_block"]
    row = F.struct(spec.TS, *[c for c in columns if c != spec.TS])
    size = F.count(F.lit(1)).over(Window.partitionBy(spec.KEY, "_block"))
    ends = (
        blocked.withColumns({"_r": F.row_number().over(block_window()), "_n": size})
        .where((F.col("_r") <= rows) | (F.col("_r") > F.col("_n") - rows))
        .groupBy(spec.KEY, "_block")
        .agg(
            F.collect_list(F.when(F.col("_r") <= rows, row)).alias("_head"),
            F.collect_list(F.when(F.col("_r") > F.col("_n") - rows, row)).alias("_tail"),
        )
    )
    earlier = Window.partitionBy(spec.KEY).orderBy("_block").rowsBetween(-rows, -1)
    before = F.sort_array(F.flatten(F.collect_list("_tail").over(earlier)))
    carried = F.slice("_before", F.greatest(F.size("_before") - rows + 1, F.lit(1)), rows)
    marked = lambda part, lookback: F.transform(part, lambda r: F.struct(r.alias("_row"), F.lit(lookback).alias("_lookback")))
    return (
        ends.select("_block", "_head", before.alias("_before"))
        .select("_block", F.inline(F.concat(marked(carried, True), marked(F.col("_head"), False))))
        .select(*[F.col("_row")[c].alias(c) for c in columns], "_block", "_lookback")
    )


def over_blocks(series: DataFrame, columns: dict[str, Column], rows: int = spec.LOOKBACK_ROWS, unit: str = spec.BLOCK_UNIT) -> DataFrame:
    """``series`` with window ``columns`` (over :func:`block_window`) evaluated block by block.

    The columns may look back at most ``rows`` rows, so they have the same values
    as over whole stations, while a station's series spreads over as many tasks
    as it has blocks.  Rows further into their block than that need the block
    alone; its first rows are evaluated together with the rows before them.
    The rows are shuffled to their blocks once, before anything sorts them, so
    no task sorts while it still holds the aggregation that made the rows.
    """
    blocked = series.withColumn("_block", _block_of(F.col(spec.TS), unit)).repartition(spec.KEY, "_block")
    named = [c.alias(n) for n, c in columns.items()]
    later = blocked.select(*series.columns, F.row_number().over(block_window()).alias("_r"), *named).where(F.col("_r") > rows).drop("_r")
    first = _first_rows(blocked, rows).select(*series.columns, "_lookback", *named).where(~F.col("_lookback")).drop("_lookback")
    return later.unionByName(first)


def observation_scan(obs: DataFrame) -> DataFrame:
    """The store as a typed series table, one row per station and time."""
    return distinct_rows(obs)


def drop_incomplete(obs: DataFrame) -> DataFrame:
    """Distinct rows whose value is present and finite."""
    v = F.col(spec.VALUE)
    return distinct_rows(obs).where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))


def chronological_order(obs: DataFrame, unit: str = spec.BLOCK_UNIT) -> DataFrame:
    """Number each station's distinct rows 1, 2, ... in time order.

    Rows are numbered inside (station, block) and shifted by the number of
    the station's rows in earlier blocks, a running sum over one count row
    per block, so no task holds a whole station.
    """
    rows = distinct_rows(obs).withColumn("_block", _block_of(F.col(spec.TS), unit))
    counts = rows.groupBy(spec.KEY, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(spec.KEY).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(spec.KEY, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        rows.withColumn("_r", F.row_number().over(block_window()))
        .join(offsets, [spec.KEY, "_block"])
        .select(spec.KEY, spec.TS, spec.VALUE, (F.col("_r") + F.col("_offset")).cast("int").alias("seq"))
    )


def history_end(history_buckets: DataFrame) -> DataFrame:
    """Each station's last history bucket holding a value.

    Resampled buckets always hold one.  Reading the value also keeps this
    branch's plan equal to that of the bucket rows themselves, so both share
    one scan and shuffle of the history instead of parsing it twice.
    """
    last = F.max(F.when(F.col(spec.VALUE).isNotNull(), F.col(spec.TS)))
    return history_buckets.groupBy(spec.KEY).agg(last.alias("_history_end"))


def extend_history(history_buckets: DataFrame, obs: DataFrame) -> DataFrame:
    """The training series: history buckets, then the store rows newer than the last bucket.

    ``history_buckets`` holds one row per (station_id, ts), as resampling gives.

    Returns ``station_id, ts, value, source`` with source 'history' or
    'store'.  Store copies are deduplicated by a map-side combined
    aggregate, and each station's history end is a partial aggregate
    joined back by station (one row per station, broadcast by adaptive
    execution when its measured size allows).
    """
    # Buckets belong to a station; the same filter the station join infers
    # keeps this branch's scan identical to the history end's, so it is shared.
    buckets = history_buckets.where(F.col(spec.KEY).isNotNull())
    hist = buckets.select(spec.KEY, spec.TS, spec.VALUE, F.lit("history").alias("source"))
    store = distinct_rows(obs).withColumn("source", F.lit("store"))
    end = F.col("_history_end")
    newer = (
        store.join(history_end(buckets), spec.KEY, "left")
        .where(end.isNull() | (F.col(spec.TS) > end))
        .drop("_history_end")
    )
    return hist.unionByName(newer)


def rows_after_history(obs: DataFrame, history_buckets: DataFrame) -> DataFrame:
    """Store rows strictly later than the station's last history bucket.

    A station without history keeps all its rows; holes before the end of
    history are not filled.
    """
    return extend_history(history_buckets, obs).where(F.col("source") == "store").select(spec.KEY, spec.TS, spec.VALUE)


def recent_history(obs: DataFrame, n: int = spec.RECENT_ROWS) -> DataFrame:
    """Each station's ``n`` newest distinct rows, rank 1 the newest.

    Stored copies share a dense rank, so the rank filter applies to the raw
    rows, as a group limit before the only shuffle, and copies go afterwards.
    """
    w = Window.partitionBy(spec.KEY).orderBy(F.col(spec.TS).desc())
    return (
        obs.select(spec.KEY, spec.TS, spec.VALUE)
        .withColumn("rank", F.dense_rank().over(w))
        .where(F.col("rank") <= n)
        .dropDuplicates([spec.KEY, spec.TS])
        .select(spec.KEY, "rank", spec.TS, spec.VALUE)
    )


def time_offsets(obs: DataFrame, horizon: int = spec.HORIZON, step_hours: int = spec.STEP_HOURS) -> DataFrame:
    """Last stored time and the first and last targets of the next forecast."""
    return (
        obs.groupBy(spec.KEY)
        .agg(F.max(spec.TS).alias("last_ts"))
        .select(
            spec.KEY,
            "last_ts",
            hours_after(F.col("last_ts"), step_hours).alias("first_target"),
            hours_after(F.col("last_ts"), step_hours * horizon).alias("last_target"),
        )
    )


def chronological_split(
    rows: DataFrame,
    train_cutoff: dt.datetime = spec.TRAIN_CUTOFF,
    test_cutoff: dt.datetime = spec.TEST_CUTOFF,
) -> DataFrame:
    """Label rows 'train' (ts <= train cutoff) or 'test' (ts >= test cutoff).

    Each station's earliest test row is dropped; rows between the cutoffs
    are in neither part.  Adds a ``split`` column and keeps every other one.
    The parts are built apart, so the training rows are read without a join,
    and a job that takes one part does not compute the other.
    """
    ts = F.col(spec.TS)
    late = rows.where(ts >= F.lit(test_cutoff))
    test_start = late.groupBy(spec.KEY).agg(F.min(spec.TS).alias("_test_start"))
    test = late.where(ts > F.lit(train_cutoff)).join(test_start, spec.KEY).where(ts > F.col("_test_start"))
    label = lambda part, split: part.select(*rows.columns, F.lit(split).alias("split"))
    return label(rows.where(ts <= F.lit(train_cutoff)), "train").unionByName(label(test, "test"))


def series_coverage(*labelled: DataFrame) -> DataFrame:
    """Row count and first and last time per station and ``part``, a column of every input."""
    union = None
    for rows in labelled:
        part = rows.select(spec.KEY, spec.TS, "part")
        union = part if union is None else union.unionByName(part)
    return union.groupBy(spec.KEY, "part").agg(
        F.count(F.lit(1)).alias("n"), F.min(spec.TS).alias("first_ts"), F.max(spec.TS).alias("last_ts")
    )


# Oracle SQL (DuckDB) over the stored tables, one constant per query.
DISTINCT_OBS_SQL = "SELECT DISTINCT station_id, ts, value FROM observations"

OBSERVATION_SCAN_SQL = DISTINCT_OBS_SQL

DROP_INCOMPLETE_SQL = """
SELECT DISTINCT station_id, ts, value FROM observations
WHERE value IS NOT NULL AND isfinite(value)
"""

CHRONOLOGICAL_ORDER_SQL = f"""
SELECT station_id, ts, value,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY ts) AS INTEGER) AS seq
FROM ({DISTINCT_OBS_SQL})
"""

RECENT_HISTORY_SQL = f"""
SELECT station_id, CAST(rank AS INTEGER) AS rank, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) AS rank
  FROM ({DISTINCT_OBS_SQL})
) WHERE rank <= 15
"""

TIME_OFFSETS_SQL = """
SELECT station_id, max(ts) AS last_ts,
       max(ts) + INTERVAL 3 HOUR AS first_target,
       max(ts) + INTERVAL 72 HOUR AS last_target
FROM observations GROUP BY station_id
"""
