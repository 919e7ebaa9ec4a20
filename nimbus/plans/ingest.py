"""Daily ingest: landed API responses to 3-hour observations, first write wins.

Archive and recent responses are validated, unpacked and averaged into
3-hour buckets per response.  Responses apply in order of request time, then
archive before forecast, then response id; the first to supply a station and
bucket keeps it, and a key already in the store is never replaced.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.operators.resample import resample_mean
from nimbus.sources.responses import ingest_errors, parsed, payload_to_rows
from nimbus.sources.store import AppendOnlyTable, new_rows

RESPONSE_KEYS = ("response_id", "station_id", "source", "requested_at")


def offered_buckets(responses: DataFrame) -> DataFrame:
    """Each usable response's non-empty 3-hour buckets and their means."""
    rows = payload_to_rows(responses)
    return resample_mean(rows, keys=RESPONSE_KEYS)


def _apply_order() -> F.Column:
    source_rank = F.when(F.col("source") == "archive", F.lit(0)).otherwise(F.lit(1))
    return F.struct(F.col("requested_at"), source_rank, F.col("response_id"))


def winning_buckets(responses: DataFrame, order: str = "applied") -> DataFrame:
    """One row per (station_id, ts) offered by any usable response, from the first to offer it.

    ``order`` 'applied' ranks responses by request time, then archive before
    forecast, then id; 'arrival' ranks by response id alone.  ``min_by`` is a
    partial aggregate, so overlapping responses are pre-reduced map-side.
    """
    buckets = offered_buckets(responses)
    rank = _apply_order() if order == "applied" else F.col("response_id")
    return (
        buckets.groupBy(spec.KEY, spec.TS)
        .agg(F.min_by(F.struct(spec.VALUE, "source", "response_id", "requested_at"), rank).alias("_w"))
        .select(spec.KEY, spec.TS, "_w.*")
    )


def merge_sources(responses: DataFrame, order: str = "applied") -> DataFrame:
    """The merged series: each station's buckets with their value and the response that supplied it."""
    return winning_buckets(responses, order).drop("requested_at")


def ingest_counts(responses: DataFrame) -> DataFrame:
    """Buckets offered per source and in total (source NULL), ignored ones included.

    A source whose usable responses hold only nulls offers 0.
    """
    offers = offered_buckets(responses).select("source", F.lit(1).alias("n"))
    usable = parsed(responses).where(F.col("reason").isNull()).select("source", F.lit(0).alias("n"))
    return offers.union(usable).rollup("source").agg(F.sum("n").alias("buckets"))


def added_rows(responses: DataFrame, store: DataFrame, order: str = "applied") -> DataFrame:
    """Rows the ingest adds: winners of the merge whose key the store lacks."""
    merged = merge_sources(responses, order)
    return new_rows(merged, store).select(spec.KEY, spec.TS, spec.VALUE, "response_id")


@dataclass
class IngestResult:
    added: DataFrame
    errors: DataFrame
    counts: DataFrame
    added_path: str | None


def ingest_run(spark: SparkSession, responses: DataFrame, store: AppendOnlyTable, run_path: str, label: str = "ingest") -> IngestResult:
    """Load landed responses into the store; returns what it added, quarantined and counted.

    The added rows (with the response that supplied each) are written once
    under ``run_path``; the store then gains them as a new folder, copied
    from that written result rather than recomputed.  Reading the result
    back keeps it equal to what this run added even though the store now
    holds it.  Unusable responses are written beside it with their reason.
    """
    run_path = f"{run_path}/{label}-{uuid.uuid4().hex[:12]}"
    added = added_rows(responses, store.read(spark))
    added.write.mode("errorifexists").parquet(f"{run_path}/added")
    ingest_errors(responses).write.mode("errorifexists").parquet(f"{run_path}/errors")
    result = spark.read.parquet(f"{run_path}/added")
    path = store.append(result.select(spec.KEY, spec.TS, spec.VALUE), label)
    return IngestResult(
        added=result,
        errors=spark.read.parquet(f"{run_path}/errors"),
        counts=ingest_counts(responses),
        added_path=path,
    )


# Oracle SQL (DuckDB).
def _buckets_sql() -> str:
    from nimbus.sources.responses import PAYLOAD_ROWS_CTE

    return f"""{PAYLOAD_ROWS_CTE}, buckets AS (
  SELECT response_id, station_id, source, requested_at, time_bucket(INTERVAL 3 HOUR, ts) AS ts,
         avg(value) AS value, count(value) AS n
  FROM payload_rows GROUP BY 1, 2, 3, 4, 5 HAVING count(value) > 0
), merged AS (
  SELECT station_id, ts,
    arg_min(value, (requested_at, CASE WHEN source = 'archive' THEN 0 ELSE 1 END, response_id)) AS value,
    arg_min(source, (requested_at, CASE WHEN source = 'archive' THEN 0 ELSE 1 END, response_id)) AS source,
    arg_min(response_id, (requested_at, CASE WHEN source = 'archive' THEN 0 ELSE 1 END, response_id)) AS response_id
  FROM buckets GROUP BY 1, 2
), merged_arrival AS (
  SELECT station_id, ts, arg_min(value, response_id) AS value, min(response_id) AS response_id
  FROM buckets GROUP BY 1, 2
)"""


BUCKETS_CTE = _buckets_sql()
MERGE_SOURCES_SQL = f"WITH {BUCKETS_CTE} SELECT station_id, ts, value, source, response_id FROM merged"
INGEST_COUNTS_SQL = f"WITH {BUCKETS_CTE} SELECT source, count(*) AS buckets FROM buckets GROUP BY ROLLUP (source)"
INGEST_RUN_SQL = f"""WITH {BUCKETS_CTE}
SELECT m.station_id, m.ts, m.value, m.response_id FROM merged m
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.station_id = m.station_id AND o.ts = m.ts)"""
INGEST_STREAM_SQL = f"""WITH {BUCKETS_CTE}
SELECT m.station_id, m.ts, m.value, m.response_id FROM merged_arrival m
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.station_id = m.station_id AND o.ts = m.ts)"""
