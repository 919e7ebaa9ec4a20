"""Explicit schemas of the stored tables and their readers.

Every reader passes a schema, so no job pays for schema inference and every
column keeps its declared type even when a folder is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("commissioned_at", T.TimestampNTZType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("notes", T.StringType()),
])

HISTORY_LINES = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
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

OBSERVATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])

PREDICTIONS = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("target_ts", T.TimestampNTZType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("model_id", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("latency_s", T.DoubleType()),
    T.StructField("model_id", T.StringType()),
])

ACCURACY_LOG = T.StructType([
    T.StructField("eval_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("evaluated_at", T.TimestampNTZType()),
    T.StructField("period_start", T.TimestampNTZType()),
    T.StructField("period_end", T.TimestampNTZType()),
    T.StructField("n", T.LongType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("model_id", T.StringType()),
])

SCHEMAS = {
    "stations": STATIONS,
    "history_lines": HISTORY_LINES,
    "api_responses": API_RESPONSES,
    "observations": OBSERVATIONS,
    "predictions": PREDICTIONS,
    "requests": REQUESTS,
    "accuracy_log": ACCURACY_LOG,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet folder or file)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_paths(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Read several folders of one table as a single DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)

