"""Session settings and shared work folders.

Jobs keep their results independent of the session time zone wherever the
expressions allow it, but Spark renders TIMESTAMP values in the session time
zone, so :func:`configure` pins it to UTC.  Folders for checkpoints and
intermediate tables come from ``spark.checkpoint.dir``, the shared folder a
cluster names for that purpose, or else lie in the session's warehouse folder,
which executors share too; the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Ratings take some twenty times as much memory, sorted, as in a compressed shuffle.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
#: Bytes of a Parquet table for each partition that a shuffle starts with; adaptive execution puts small ones together.
PARTITION_BYTES = 4 * 2**20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC session, AQE with skew joins)."""
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def split_shuffles(spark: SparkSession, table_bytes: int) -> None:
    """Let shuffles start with enough partitions for a table of this size, so that a task's share doesn't grow with the table."""
    needed = table_bytes // PARTITION_BYTES
    if needed > max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(FIRST_PARTITIONS, "1"))):
        spark.conf.set(FIRST_PARTITIONS, str(needed))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one in the warehouse folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        sc.setCheckpointDir(root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a plan reads the same input in several branches: each branch
    then reads the columns that it needs from compressed Parquet files instead
    of repeating the scan and parse, and lineage is cut so a lost executor does
    not replay them.
    """
    return written(df, "rows")


def written(df, name: str):
    """``df`` as a Parquet table in a fresh shared folder: compact, and cut from its lineage."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
