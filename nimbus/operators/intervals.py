"""Error bands for forecasts, from how far past forecasts missed."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus import spec

BAND = (0.05, 0.95)
BINS = 4096


def misses(preds: DataFrame, truth: DataFrame) -> DataFrame:
    """step and miss, truth minus prediction, of every forecast whose target was observed; ``truth`` has each time once."""
    seen = truth.where(F.col(spec.VALUE).isNotNull()).select(spec.KEY, F.col(spec.TS).alias("target_ts"), spec.VALUE)
    return preds.where(F.col("prediction").isNotNull()).join(seen, [spec.KEY, "target_ts"]).select("step", (F.col(spec.VALUE) - F.col("prediction")).alias("miss"))


def exact_quantiles(values: DataFrame, key: str, value: str, shares: tuple[float, ...]) -> dict[tuple, float]:
    """For each ``key`` and share q, the smallest value that at least the share q of the values reach.

    There are few keys, so none of them may be sorted in one task.  Each round
    counts the values in bins between two bounds and keeps the bin that holds
    the rank, until only one value is left in it.  The driver sees bounds only.
    """
    spark = values.sparkSession
    kind = values.schema[key].dataType.simpleString()
    whole = values.groupBy(key).agg(F.count("*").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).collect()
    # A rank counts from 1; the small slack keeps q * n from passing a whole number by rounding.
    left = {(r[key], q): (max(1, ceil(q * r["n"] - 1e-9)), r["lo"], r["hi"]) for r in whole for q in shares}
    found: dict[tuple, float] = {}
    while True:
        found |= {k: lo for k, (_, lo, hi) in left.items() if lo == hi}
        left = {k: v for k, v in left.items() if k not in found}
        if not left:
            return found
        bounds = spark.createDataFrame([(*k, lo, hi) for k, (_, lo, hi) in left.items()], f"{key} {kind}, _q double, _lo double, _hi double")
        near = values.join(F.broadcast(bounds), key).where(F.col(value).between(F.col("_lo"), F.col("_hi")))
        place = F.least(F.floor((F.col(value) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * BINS), F.lit(BINS - 1))
        counts = near.groupBy(key, "_q", place.alias("bin")).agg(F.count("*").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
        bins: dict[tuple, list] = {}
        for r in sorted(counts.collect(), key=lambda r: r["bin"]):
            bins.setdefault((r[key], r["_q"]), []).append(r)
        for k, rows in bins.items():
            rank = left[k][0]
            for r in rows:
                if rank <= r["n"]:
                    left[k] = (rank, r["lo"], r["hi"])
                    break
                rank -= r["n"]


def forecast_intervals(preds: DataFrame, seen: DataFrame) -> DataFrame:
    """Each station's last-written forecast with the band that most past misses at its step would fall in.

    ``seen`` holds the misses, as stored by the caller, since they are counted
    several times.  low and high are null where the prediction is null or its
    step has no misses.
    """
    bounds = exact_quantiles(seen, "step", "miss", BAND)
    steps = sorted({step for step, _ in bounds})
    table = preds.sparkSession.createDataFrame([(s, *[bounds[s, q] for q in BAND]) for s in steps], "step int, _low double, _high double")
    last = preds.groupBy(spec.KEY).agg(F.max("batch_id").alias("batch_id"))
    newest = preds.join(last, [spec.KEY, "batch_id"]).join(F.broadcast(table), "step", "left")
    return newest.select(
        "prediction_id", spec.KEY, "step", "target_ts", "prediction",
        (F.col("prediction") + F.col("_low")).alias("low"), (F.col("prediction") + F.col("_high")).alias("high"))


# Oracle SQL (DuckDB); ``ingested`` is the statement for the rows that the ingest adds.
FORECAST_INTERVALS_SQL_TEMPLATE = """
WITH added AS ({ingested}),
truth AS (SELECT DISTINCT station_id, ts, value FROM observations UNION ALL SELECT station_id, ts, value FROM added),
misses AS (
  SELECT p.step, t.value - p.prediction AS miss FROM predictions p JOIN truth t ON t.station_id = p.station_id AND t.ts = p.target_ts
  WHERE p.prediction IS NOT NULL AND t.value IS NOT NULL
), ranked AS (SELECT step, miss, cume_dist() OVER (PARTITION BY step ORDER BY miss) AS share FROM misses),
bands AS (SELECT step, min(miss) FILTER (share >= 0.05) AS lo, min(miss) FILTER (share >= 0.95) AS hi FROM ranked GROUP BY step)
SELECT prediction_id, station_id, step, target_ts, prediction, prediction + lo AS low, prediction + hi AS high
FROM predictions p LEFT JOIN bands USING (step)
WHERE batch_id = (SELECT max(batch_id) FROM predictions q WHERE q.station_id = p.station_id)
"""
