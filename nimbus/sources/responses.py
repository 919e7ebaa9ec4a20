"""Weather API responses: request plans, fetching, validation and unpacking.

A response body carries parallel arrays ``hourly.time`` and
``hourly.temperature_2m``.  Responses are landed as rows (status and raw
body) before anything parses them, so a failed or malformed call is kept
with its reason and never stops the others.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.functions.timefmt import date_text, parse_iso

ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
HOURLY_VARIABLE = "temperature_2m"

# Default request windows: the archive from 40 to 5 days before the run day,
# the recent feed the past 7 days plus the current day.
ARCHIVE_START_DAYS = 40
ARCHIVE_END_DAYS = 5
RECENT_PAST_DAYS = 7
RECENT_FORECAST_DAYS = 1

PAYLOAD = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("_corrupt", T.StringType()),
])

LANDED = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("past_days", T.IntegerType()),
    T.StructField("forecast_days", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def archive_request_plan(stations: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """One archive request per station: coordinates and the run day minus 40 to minus 5 days."""
    day = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    return stations.select(
        "station_id",
        "latitude",
        "longitude",
        date_text(F.date_sub(day, ARCHIVE_START_DAYS)).alias("start_date"),
        date_text(F.date_sub(day, ARCHIVE_END_DAYS)).alias("end_date"),
        F.lit(HOURLY_VARIABLE).alias("hourly"),
    )


def recent_request_plan(stations: DataFrame) -> DataFrame:
    """One recent-data request per station: the past 7 days and the current day."""
    return stations.select(
        "station_id",
        "latitude",
        "longitude",
        F.lit(RECENT_PAST_DAYS).alias("past_days"),
        F.lit(RECENT_FORECAST_DAYS).alias("forecast_days"),
        F.lit(HOURLY_VARIABLE).alias("hourly"),
    )


Transport = Callable[[str, dict], tuple[int | None, str | None]]


def http_transport(timeout_s: float = 30.0) -> Transport:
    """A transport doing real HTTP GETs; answers (status, body), (None, None) on timeout."""

    def get(url: str, params: dict) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError):
            return None, None

    return get


def fetch(plan: DataFrame, source: str, transport_factory: Callable[[], Transport]) -> DataFrame:
    """Call the API once per plan row on the executors and land every answer.

    ``transport_factory`` builds the transport inside each task, so tests
    and offline runs inject one that serves landed bodies.  Returns rows of
    ``LANDED``; the status and body are kept whatever they are.
    """
    url = ARCHIVE_URL if source == "archive" else FORECAST_URL
    cols = ["station_id", "latitude", "longitude", "start_date", "end_date", "past_days", "forecast_days", "hourly"]
    types = {"start_date": "string", "end_date": "string", "past_days": "int", "forecast_days": "int", "hourly": "string"}
    plan = plan.select(*[F.col(c) if c in plan.columns else F.lit(None).cast(types[c]).alias(c) for c in cols])

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = transport_factory()
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                params = {k: rec[k] for k in cols[1:] if rec[k] is not None and not (isinstance(rec[k], float) and pd.isna(rec[k]))}
                requested_at = dt.datetime.utcnow().replace(microsecond=0)
                status, body = get(url, params)
                out.append({
                    "station_id": rec["station_id"], "source": source, "requested_at": requested_at,
                    "latitude": rec["latitude"], "longitude": rec["longitude"],
                    "start_date": rec["start_date"], "end_date": rec["end_date"],
                    "past_days": rec["past_days"], "forecast_days": rec["forecast_days"],
                    "http_status": status, "body": body,
                })
            yield pd.DataFrame(out, columns=LANDED.fieldNames())

    return plan.mapInPandas(call, LANDED)


def parsed(responses: DataFrame) -> DataFrame:
    """Responses with the parsed payload and the reason they cannot be loaded, if any.

    Reasons, first match wins: 'timeout' (no status), 'http_error' (status
    not 200), 'malformed' (invalid JSON, or a missing time or temperature
    array), 'length_mismatch' (arrays of different length).  NULL values
    inside the temperature array are fine.
    """
    p = F.from_json("body", PAYLOAD, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    df = responses.withColumn("_p", p)
    times, temps = F.col("_p.hourly.time"), F.col("_p.hourly.temperature_2m")
    # Parsers stop after the first value. Text behind it would end the list early or the object early, but not both.
    alone = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull() & F.try_parse_json(F.concat(F.lit('{"b":'), "body", F.lit("}"))).isNotNull()
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("_p").isNull() | F.col("_p._corrupt").isNotNull() | times.isNull() | temps.isNull() | ~F.coalesce(alone, F.lit(False)), F.lit("malformed"))
        .when(F.size(times) != F.size(temps), F.lit("length_mismatch"))
    )
    return df.withColumn("reason", reason)


def ingest_errors(responses: DataFrame) -> DataFrame:
    """Every response that cannot be loaded, with its reason."""
    return parsed(responses).where(F.col("reason").isNotNull()).select("response_id", "station_id", "source", "http_status", "reason")


def payload_to_rows(responses: DataFrame) -> DataFrame:
    """One row per array position of each usable response, times and values paired by position."""
    ok = parsed(responses).where(F.col("reason").isNull())
    zipped = F.arrays_zip(F.col("_p.hourly.time").alias("t"), F.col("_p.hourly.temperature_2m").alias("v"))
    return (
        ok.select("response_id", "station_id", "source", "requested_at", F.posexplode(zipped).alias("position", "_e"))
        .select(
            "response_id",
            "station_id",
            "source",
            "requested_at",
            F.col("position").cast("int").alias("position"),
            parse_iso(F.col("_e.t")).alias("ts"),
            F.col("_e.v").alias("value"),
        )
    )


def landed_body(times: list[str], values: list[float | None]) -> str:
    """A response body in the API's shape, for landing answers produced elsewhere."""
    return json.dumps({"hourly_units": {"time": "iso8601", "temperature_2m": "°C"}, "hourly": {"time": times, "temperature_2m": values}})


# Oracle SQL (DuckDB).
_REASON_SQL = """
CASE WHEN http_status IS NULL THEN 'timeout'
     WHEN http_status <> 200 THEN 'http_error'
     WHEN NOT coalesce(json_valid(body), false)
       OR json_type(body, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
       OR json_type(body, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
     WHEN json_array_length(body, '$.hourly.time') <> json_array_length(body, '$.hourly.temperature_2m') THEN 'length_mismatch'
END"""

INGEST_ERRORS_SQL = f"""
SELECT response_id, station_id, source, http_status, reason FROM (
  SELECT *, {_REASON_SQL} AS reason FROM api_responses
) WHERE reason IS NOT NULL
"""

PAYLOAD_ROWS_CTE = f"""
usable AS (
  SELECT response_id, station_id, source, requested_at,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS v
  FROM api_responses WHERE ({_REASON_SQL}) IS NULL
), payload_rows AS (
  SELECT response_id, station_id, source, requested_at, CAST(i - 1 AS INTEGER) AS position,
         TRY_CAST(replace(t[i], 'T', ' ') AS TIMESTAMP) AS ts, v[i] AS value
  FROM usable, range(1, len(t) + 1) r(i)
)"""

PAYLOAD_TO_ROWS_SQL = f"WITH {PAYLOAD_ROWS_CTE} SELECT response_id, station_id, source, position, ts, value FROM payload_rows"

ARCHIVE_REQUEST_PLAN_SQL_TEMPLATE = """
SELECT station_id, latitude, longitude,
  strftime(DATE '{as_of}' - INTERVAL 40 DAY, '%Y-%m-%d') AS start_date,
  strftime(DATE '{as_of}' - INTERVAL 5 DAY, '%Y-%m-%d') AS end_date,
  'temperature_2m' AS hourly
FROM stations
"""

RECENT_REQUEST_PLAN_SQL = """
SELECT station_id, latitude, longitude, CAST(7 AS INTEGER) AS past_days, CAST(1 AS INTEGER) AS forecast_days,
  'temperature_2m' AS hourly FROM stations
"""
