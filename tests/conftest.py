import datetime as dt
import os
import time

import pytest
from pyspark.sql import SparkSession

from tidelog.sources.envelope import RAW_SCHEMA

os.environ["TZ"] = "UTC"
time.tzset()

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidelog-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # The tests' own checkpoint root, as none is configured here.
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def _bytes(v):
    if v is None or isinstance(v, bytes):
        return v
    return v.encode("utf-8")


def records(spark, rows, topic="t"):
    """Binary envelope rows from (offset, seconds, key, value[, partition[, topic]]) tuples."""
    out = []
    for r in rows:
        off, secs, key, value = r[:4]
        part = r[4] if len(r) > 4 else 0
        top = r[5] if len(r) > 5 else topic
        out.append((_bytes(key), _bytes(value), top, part, off, EPOCH + dt.timedelta(seconds=secs), 0, None))
    return spark.createDataFrame(out, RAW_SCHEMA)


def seconds(ts: dt.datetime) -> float:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH).total_seconds()
