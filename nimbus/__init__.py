"""nimbus: forecasting and monitoring many weather-station series on Spark.

The library turns raw hourly temperature history and API responses into a
3-hour observation store, builds leakage-free calendar, lag and rolling
features, trains one boosted-tree model pooled over all stations, forecasts
every station recursively, and compares the latest forecasts with what was
observed.  Request telemetry of the forecast API is aggregated in batch and as
Structured Streaming jobs.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["spec"]
