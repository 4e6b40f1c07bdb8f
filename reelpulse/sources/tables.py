"""Readers for a data set folder holding the raw tables as Parquet.

A data set folder holds ``<name>.parquet`` for each raw table.  Readers select
only the columns a job needs so that Parquet column pruning and predicate
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.session import split_shuffles
from reelpulse.sources import documents

RATING_MESSAGES = "rating_messages"
ARCHIVE_LINES = "archive_lines"
FILM_RECORDS = "film_records"
DETECTOR_SETTINGS = "detector_settings"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = table_path(root, name)
    split_shuffles(spark, documents.size(spark, path))
    return spark.read.parquet(path)


def rating_messages(spark: SparkSession, root: str) -> DataFrame:
    """The rating topic as consumed: partition, offset, broker_ts, value."""
    return read_table(spark, root, RATING_MESSAGES).select(
        "partition", "offset", "broker_ts", "value"
    )


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """The CSV rating archive, one row per physical line."""
    return read_table(spark, root, ARCHIVE_LINES).select("file_name", "line_no", "line")


def film_records(spark: SparkSession, root: str) -> DataFrame:
    """The film catalogue file, one row per raw CSV record."""
    return read_table(spark, root, FILM_RECORDS).select("pos", "record")


def detector_settings(spark: SparkSession, root: str) -> DataFrame:
    """Stored anomaly-detector parameter sets."""
    return read_table(spark, root, DETECTOR_SETTINGS).select(
        "setting_id", "days", "min_count", "min_mean"
    )
