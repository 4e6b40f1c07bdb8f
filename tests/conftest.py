"""Shared fixtures: a local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from reelpulse.schemas import MESSAGE


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reelpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


BASE_TS = dt.datetime(2026, 3, 2, 8, 0, 0)


def messages(spark, values, partition=0, start_offset=0):
    """A message table: one message per value, offsets rising, broker time rising."""
    rows = [
        (partition, start_offset + i, BASE_TS + dt.timedelta(seconds=start_offset + i), v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE)


def film_records(spark, lines):
    """A film catalogue: a header record followed by ``lines`` (str or bytes)."""
    recs = [b"id,year,title"] + [x if isinstance(x, bytes) else x.encode("utf-8") for x in lines]
    return spark.createDataFrame([(i, bytearray(r)) for i, r in enumerate(recs)], "pos bigint, record binary")
