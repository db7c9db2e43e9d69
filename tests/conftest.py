from __future__ import annotations

import datetime as dt
import io
import os
import sys
import tempfile
import zipfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("archivescan-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="archivescan-tests-"))
    yield session
    from archivescan.session import release_intermediates

    release_intermediates(session)
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data):
    return f"{test_data}/sf0.01"


@pytest.fixture(scope="session")
def odd(test_data):
    return f"{test_data}/odd"


MTIME = dt.datetime(2026, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def make_zip(members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    """ZIP bytes from (name, bytes) pairs, in order; repeated names are kept."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members:
            info = zipfile.ZipInfo(name, date_time=(2026, 1, 1, 0, 0, 0))
            info.compress_type = compression
            archive.writestr(info, data)
    return buffer.getvalue()


def listing(spark, files):
    """A listing DataFrame from (path, bytes) or (path, bytes, modification time) tuples."""
    rows = []
    for entry in files:
        path, data = entry[0], entry[1]
        mtime = entry[2] if len(entry) > 2 else MTIME
        rows.append((path, mtime, len(data), bytearray(data)))
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp, length bigint, content binary")
