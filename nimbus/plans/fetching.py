"""Download job of one run day: request, land every answer once, ingest.

Requests are dealt into small groups, and each group keeps a log of its
answers in the run's ledger.  An answer is logged as soon as it is there, so a
task that is repeated after a failure asks only for what its log lacks.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

import pandas as pd
from pyarrow import fs as files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus import spec
from nimbus.plans.ingest import ingest_run
from nimbus.sources.responses import ARCHIVE_URL, FORECAST_URL, archive_request_plan, http_transport, parsed, recent_request_plan
from nimbus.sources.store import AppendOnlyTable
from nimbus.workspace import committed_folders, join

PARAMETERS = ("latitude", "longitude", "start_date", "end_date", "past_days", "forecast_days", "hourly")
GROUP = 200
ANSWER = "station_id string, source string, http_status int, body string"

#: Answers a request, given as a dict, with a status and a body; both are None after a timeout.
Service = Callable[[dict], tuple[int | None, str | None]]


def run_requests(stations: DataFrame, run_day: dt.date) -> DataFrame:
    """The requests of a run day: one for each station and source."""
    archive = archive_request_plan(stations, run_day).withColumn("source", F.lit("archive"))
    recent = recent_request_plan(stations).withColumn("source", F.lit("forecast"))
    return archive.unionByName(recent, allowMissingColumns=True)


def weather_service() -> Service:
    """The public weather service, over HTTP."""
    get = http_transport()
    return lambda request: get(ARCHIVE_URL if request["source"] == "archive" else FORECAST_URL, {k: request[k] for k in PARAMETERS})


class Log:
    """The answers of one group of requests, one JSON line each, in a file for each attempt."""

    def __init__(self, folder: str):
        self.fs, self.folder = files.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (files.LocalFileSystem(), folder)
        self.fs.create_dir(self.folder, recursive=True)
        self.attempts = sorted(f.path for f in self.fs.get_file_info(files.FileSelector(self.folder)))
        self.out = None

    def answers(self) -> dict[str, tuple[int | None, str | None]]:
        found = {}
        for path in self.attempts:
            with self.fs.open_input_stream(path) as f:
                for line in f.read().split(b"\n")[:-1]:  # what follows the last line end was cut off
                    source, status, body, station = json.loads(line)
                    found[f"{source} {station}"] = (status, body)
        return found

    def add(self, source: str, station: str, status: int | None, body: str | None) -> None:
        if self.out is None:
            self.out = self.fs.open_output_stream(join(self.folder, f"{len(self.attempts):04d}.jsonl"))
        self.out.write(json.dumps([source, status, body, station]).encode() + b"\n")
        self.out.flush()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def answered(requests: DataFrame, ledger: str, connect: Callable[[], Service]) -> DataFrame:
    """The answer to every row of ``requests`` (station_id, source, parameters), asked for once.

    ``connect`` builds the service inside a task; the service sees all columns
    of a request.  Run with the same ``ledger`` again, it asks only for what is
    missing there.  Two attempts at one task at the same time, as in
    speculative execution, would both ask.
    """
    groups = max(1, -(-requests.count() // GROUP))

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        log = Log(join(ledger, f"{rows['_group'].iloc[0]:06d}"))
        known, service, out = log.answers(), None, []
        try:
            for request in rows.astype(object).where(rows.notna(), None).to_dict("records"):
                source, station = request["source"], request["station_id"]
                if (answer := known.get(f"{source} {station}")) is None:
                    service = service or connect()
                    answer = service(request)
                    log.add(source, station, *answer)
                out.append((station, source, *answer))
        finally:
            log.close()
        return pd.DataFrame(out, columns=["station_id", "source", "http_status", "body"]).astype({"http_status": "Int32"})

    dealt = requests.withColumn("_group", F.pmod(F.xxhash64("station_id", "source"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(ask, ANSWER)


def _landed(requests: DataFrame, answers: DataFrame, requested_at: dt.datetime, first_id: int) -> DataFrame:
    """Answers as rows of the response table, with new rising ids."""
    asked = requests.select("station_id", "source", *[p for p in PARAMETERS if p != "hourly"])
    rows = answers.join(asked, ["station_id", "source"]).repartitionByRange("station_id", "source").sortWithinPartitions("station_id", "source")
    return rows.withColumn("response_id", F.monotonically_increasing_id() + first_id).withColumn("requested_at", F.lit(requested_at).cast("timestamp_ntz"))


def fetch_run(
    spark: SparkSession, requests: DataFrame, connect: Callable[[], Service], requested_at: dt.datetime,
    responses: AppendOnlyTable, store: AppendOnlyTable, run_path: str,
) -> DataFrame:
    """Ask for every request, land the answers in ``responses`` and ingest them into ``store``.

    Returns a row for each request: station_id, source, response_id,
    http_status, reason (why the answer is unusable, if so) and added (store
    rows it supplied).  A run that stopped goes on from what it had when it is
    started with the same ``run_path``.
    """
    label = "fetch-" + run_path.rstrip("/").rpartition("/")[2]
    done = [p for p in committed_folders(spark, responses.appends_dir) if p.rpartition("/")[2].startswith(label)]
    if not done:
        last = responses.read(spark).agg(F.max("response_id")).first()[0] or 0
        answers = answered(requests, join(run_path, "ledger"), connect)
        done = [responses.append(_landed(requests, answers, requested_at, last + 1), label)]
    landed = spark.read.parquet(*done)
    added = ingest_run(spark, landed, store, run_path).added.groupBy("response_id").agg(F.count("*").alias("added"))
    reasons = parsed(landed).select(spec.KEY, "source", "response_id", "http_status", "reason")
    return reasons.join(added, "response_id", "left").select(spec.KEY, "source", "response_id", "http_status", "reason", F.coalesce("added", F.lit(0)).cast("bigint").alias("added"))
