"""The download job: one call for each request, also after a failed task, and landed answers that add nothing twice."""

import datetime as dt
import glob
import os

import pytest

from nimbus.plans import fetching
from nimbus.plans.ingest import added_rows
from nimbus.sources.responses import landed_body, parsed
from nimbus.sources.store import AppendOnlyTable
from nimbus.sources.tables import STATIONS

DAY = dt.date(2025, 3, 9)


def service_factory(calls, fail_once):
    """A made-up service that notes every call in a file and stops the task once."""

    def connect():
        def answer(request):
            if request["station_id"] == "S07" and not os.path.exists(fail_once):
                open(fail_once, "w").close()
                raise OSError("connection lost")
            with open(os.path.join(calls, f"{request['source']}-{request['station_id']}"), "a") as f:
                f.write("called\n")
            if request["station_id"] == "S03":
                return None, None
            if request["station_id"] == "S04":
                return 503, '{"error": true}'
            value = 4.0 if request["source"] == "archive" else 9.0
            return 200, landed_body(["2025-03-01T00:00", "2025-03-01T01:00", "2025-03-02T00:00"], [value, None, value])

        return answer

    return connect


def test_each_request_is_answered_once(spark, scratch):
    stations = spark.createDataFrame([(f"S{i:02d}", "n", 1.0, 2.0, None, "GMT", None, True, None) for i in range(12)], STATIONS)
    calls, run = os.path.join(scratch, "calls"), os.path.join(scratch, "run-1")
    os.makedirs(calls)
    responses = AppendOnlyTable("api_responses", [], os.path.join(scratch, "responses"))
    store = AppendOnlyTable("observations", [], os.path.join(scratch, "store"))
    job = lambda: fetching.fetch_run(
        spark, fetching.run_requests(stations, DAY), service_factory(calls, os.path.join(scratch, "failed")), dt.datetime(2025, 3, 9, 6), responses, store, run).collect()
    with pytest.raises(Exception, match="connection lost"):
        job()
    found = {(r.station_id, r.source): r for r in job()}
    assert len(found) == 24 and all(open(f).read() == "called\n" for f in glob.glob(f"{calls}/*")) and len(glob.glob(f"{calls}/*")) == 24
    assert [found["S03", "archive"].reason, found["S04", "forecast"].reason, found["S05", "archive"].reason] == ["timeout", "http_error", None]
    assert found["S05", "archive"].added == 2 and found["S05", "forecast"].added == 0 == found["S03", "archive"].added
    landed = responses.read(spark)
    assert landed.count() == 24 == len({r.response_id for r in found.values()}) and {r.value for r in store.read(spark).collect()} == {4.0}
    assert added_rows(landed, store.read(spark)).count() == 0
    assert sum(r.added for r in job()) == 0 and responses.read(spark).count() == 24


def test_bodies_must_be_one_json_value(spark):
    good = landed_body(["2025-03-01T00:00"], [1.5])
    bodies = [good, good + " ", good.replace('"', "'"), good.replace("1.5", "NaN"), good + "] more", good + "} more", good + ", " + good, good + " x", good[:-1]]
    rows = spark.createDataFrame(list(enumerate(bodies)), "response_id int, body string").selectExpr("*", "200 AS http_status")
    assert [r.reason for r in parsed(rows).orderBy("response_id").collect()] == [None, None] + ["malformed"] * 7
