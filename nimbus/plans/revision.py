"""Replace values that came from the forecast service by the archive's validated ones.

The observation store only ever gains rows.  Corrections are kept in folders of
their own, and ``corrected`` puts the newest correction of a time in the place of
its stored value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.plans.ingest import BUCKETS_CTE, offered_buckets, winning_buckets
from nimbus.sources.store import new_rows
from nimbus.workspace import committed_folders, join

CORRECTIONS = f"{spec.KEY} string, {spec.TS} timestamp_ntz, {spec.VALUE} double, requested_at timestamp_ntz, response_id bigint"


def revisions(responses: DataFrame, base: DataFrame) -> DataFrame:
    """Rows that the ingest took from a forecast and the archive has since measured.

    ``base`` is the store before the ingest; its rows are never revised.  Of
    several archive answers the one asked last wins.
    """
    provisional = new_rows(winning_buckets(responses), base).where("source = 'forecast'").select(spec.KEY, spec.TS, F.col(spec.VALUE).alias("old_value"))
    archive = offered_buckets(responses.where("source = 'archive'"))
    newest = F.max_by(F.struct(spec.VALUE, "requested_at", "response_id"), F.struct("requested_at", "response_id"))
    archive = archive.groupBy(spec.KEY, spec.TS).agg(newest.alias("_w")).select(spec.KEY, spec.TS, "_w.*")
    return provisional.join(archive, [spec.KEY, spec.TS])


def read_corrections(spark: SparkSession, corrections_dir: str) -> DataFrame:
    folders = committed_folders(spark, corrections_dir)
    reader = spark.read.schema(CORRECTIONS)
    return reader.parquet(*folders) if folders else spark.createDataFrame([], CORRECTIONS)


def corrected(store: DataFrame, corrections: DataFrame) -> DataFrame:
    """The store with every corrected value in its place; no row is added or lost."""
    newest = F.max_by(F.struct(F.col(spec.VALUE)), F.struct("requested_at", "response_id"))
    latest = corrections.groupBy(spec.KEY, spec.TS).agg(newest.alias("_new"))
    value = F.when(F.col("_new").isNull(), F.col(spec.VALUE)).otherwise(F.col("_new.value"))
    return store.join(latest, [spec.KEY, spec.TS], "left").select(spec.KEY, spec.TS, value.alias(spec.VALUE))


def archive_revision(spark: SparkSession, responses: DataFrame, base: DataFrame, corrections_dir: str, run_path: str) -> DataFrame:
    """Write the corrections that the store lacks; returns all revised rows with their old and new value.

    A correction is known by its time and response, so a second run writes none.
    """
    revisions(responses, base).write.mode("errorifexists").parquet(f"{run_path}/revised")
    revised = spark.read.parquet(f"{run_path}/revised")
    known = read_corrections(spark, corrections_dir).select(spec.KEY, spec.TS, "response_id")
    missing = revised.drop("old_value").join(known, [spec.KEY, spec.TS, "response_id"], "left_anti")
    missing.select(spec.KEY, spec.TS, spec.VALUE, "requested_at", "response_id").write.mode("errorifexists").parquet(
        join(corrections_dir, f"archive-{uuid.uuid4().hex[:12]}")
    )
    return revised.select(spec.KEY, spec.TS, "old_value", F.col(spec.VALUE).alias("new_value"), "response_id")


# Oracle SQL (DuckDB).
ARCHIVE_REVISION_SQL = f"""WITH {BUCKETS_CTE}, archive AS (
  SELECT station_id, ts, arg_max(value, (requested_at, response_id)) AS new_value, arg_max(response_id, (requested_at, response_id)) AS response_id
  FROM buckets WHERE source = 'archive' GROUP BY 1, 2
)
SELECT station_id, ts, m.value AS old_value, new_value, a.response_id FROM merged m JOIN archive a USING (station_id, ts)
WHERE m.source = 'forecast' AND NOT EXISTS (SELECT 1 FROM observations o WHERE o.station_id = m.station_id AND o.ts = m.ts)"""
