import datetime as dt
import os
import tempfile

import pytest

from nimbus.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="nimbus-tests", extra={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nimbus-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="nimbus-test-run-")


def grid(start: dt.datetime, values, station: str = "S1", step_hours: int = 3):
    """Rows of a series starting at ``start`` every ``step_hours`` hours."""
    return [(station, start + dt.timedelta(hours=step_hours * i), None if v is None else float(v)) for i, v in enumerate(values)]


OBS_SCHEMA = "station_id string, ts timestamp_ntz, value double"
PRED_SCHEMA = (
    "prediction_id bigint, batch_id bigint, station_id string, step int, issued_at timestamp_ntz, "
    "target_ts timestamp_ntz, prediction double, model_id string"
)


def land_files(df, part_col: str, parts: int, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` flat Parquet files, one per value of ``part_col``, oldest first.

    Modification times rise with the part number, so a file stream reading
    one file per trigger sees them in that order.
    """
    import glob
    import time

    os.makedirs(folder, exist_ok=True)
    files = []
    base = time.time() - 1000
    for k in range(parts):
        tmp = tempfile.mkdtemp(prefix="nimbus-land-")
        df.where(df[part_col] == k).drop(part_col).coalesce(1).write.mode("overwrite").parquet(tmp)
        src = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
        dst = os.path.join(folder, f"part-{k:02d}.parquet")
        os.link(src, dst)
        os.utime(dst, (base + k * 10, base + k * 10))
        files.append(dst)
    return files


def expose(files: list[str], folder: str) -> str:
    """Make ``files`` visible in ``folder`` (by hard link), keeping their times."""
    os.makedirs(folder, exist_ok=True)
    for f in files:
        dst = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(dst):
            os.link(f, dst)
    return folder
