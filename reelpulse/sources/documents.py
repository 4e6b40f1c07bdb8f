"""The statistics document store.

The store is insert-only: every written row becomes a new JSON document with
a generated ``_id``; nothing is updated or deleted.  By default the store is
a folder of JSON-lines files on any Hadoop-compatible file system; with
``fmt="mongodb"`` rows go through the MongoDB Spark connector when it is on
the classpath.

A rebuildable store (:func:`replace_snapshot`) keeps each complete result in
its own snapshot folder and switches readers to it by adding a small pointer
file with the next number.  Readers follow the highest number, so they see
either the old or the new result, never a mix, and a run that fails at any
point leaves the previous snapshot in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.schemas import STATS_COLUMNS, STATS_DOCUMENT

CURRENT = "_CURRENT"
#: Snapshots that this process has made; only these are ever removed.
_made: set[tuple[str, str]] = set()


def with_ids(rows: DataFrame) -> DataFrame:
    """Rows plus a generated, unique ``_id`` per document."""
    return rows.select(F.expr("uuid()").alias("_id"), *rows.columns)


def insert_documents(rows: DataFrame, store: str, fmt: str = "json", options: dict | None = None) -> None:
    """Append every row as a new document."""
    docs = with_ids(rows)
    writer = docs.write.mode("append")
    if fmt == "json":
        writer.json(store, compression="gzip")
    else:
        writer.format(fmt).options(**(options or {})).save()


def scan_documents(
    spark: SparkSession, store: str, fmt: str = "json", options: dict | None = None, schema=STATS_DOCUMENT
) -> DataFrame:
    """Every stored document, unfiltered, typed by ``schema``; absent members read as null."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.json(store)
    return reader.format(fmt).options(**(options or {})).load()


def exists(spark: SparkSession, location: str) -> bool:
    """Whether a store or folder topic has been written at ``location``."""
    fs, path, _ = _fs(spark, location)
    return fs.exists(path)


def delete(spark: SparkSession, location: str) -> None:
    """Remove a folder; only for folders that the caller made itself."""
    fs, path, _ = _fs(spark, location)
    fs.delete(path, True)


def size(spark: SparkSession, location: str) -> int:
    """Bytes of all files at ``location``."""
    fs, path, _ = _fs(spark, location)
    return fs.getContentSummary(path).getLength()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _pointers(spark: SparkSession, store: str) -> list[tuple[int, object]]:
    """Number and path of every pointer file, in rising order."""
    fs, path, _ = _fs(spark, store)
    if not fs.exists(path):
        return []
    files = [f.getPath() for f in fs.listStatus(path)]
    return sorted(((int(f.getName()[len(CURRENT) + 1 :]), f) for f in files if f.getName().startswith(f"{CURRENT}-")), key=lambda x: x[0])


def current_snapshot(spark: SparkSession, store: str) -> str | None:
    """Name of the folder that readers of ``store`` get; None before the first."""
    pointers = _pointers(spark, store)
    return _pointer_text(spark, store, pointers[-1][1]) if pointers else None


def _pointer_text(spark: SparkSession, store: str, pointer) -> str | None:
    fs, _, jvm = _fs(spark, store)
    stream = fs.open(pointer)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return line.strip() if line else None


def publish_snapshot(spark: SparkSession, store: str, snapshot: str) -> None:
    """Make the folder ``snapshot`` of ``store`` the current one."""
    fs, _, jvm = _fs(spark, store)
    Path = jvm.org.apache.hadoop.fs.Path
    staged = Path(f"{store}/.staged-{uuid.uuid4().hex}")
    out = fs.create(staged, True)
    try:
        out.write(bytearray(snapshot.encode("utf-8")))
    finally:
        out.close()
    number = max((n for n, _ in _pointers(spark, store)), default=0) + 1
    if not fs.rename(staged, Path(f"{store}/{CURRENT}-{number:09d}")):
        raise RuntimeError(f"could not publish snapshot {snapshot} in {store}")


def replace_snapshot(rows: DataFrame, store: str, keep: int = 2, columns: list[str] = STATS_COLUMNS) -> str:
    """Write ``rows`` as a complete new snapshot and make it the current one.

    Of the snapshots that this process has made in ``store``, the newest ``keep`` stay,
    the current one included; readers may still have the one before it open.
    Others' snapshots are never removed.
    """
    if keep < 1:
        raise ValueError(f"the current snapshot is always kept, got keep={keep!r}")
    spark = rows.sparkSession
    snapshot = f"snapshot-{uuid.uuid4().hex}"
    with_ids(rows.select(*columns)).write.mode("errorifexists").json(f"{store}/{snapshot}")
    publish_snapshot(spark, store, snapshot)
    _made.add((store, snapshot))
    fs, _, _ = _fs(spark, store)
    for _, pointer in _pointers(spark, store)[:-keep]:
        old = _pointer_text(spark, store, pointer)
        if (store, old) in _made:
            fs.delete(pointer, False)
            delete(spark, f"{store}/{old}")
            _made.remove((store, old))
    return snapshot


def snapshot_history(spark: SparkSession, store: str) -> DataFrame:
    """``snapshot, documents, is_current`` of every snapshot that ``store`` still keeps.

    ``snapshot`` is its place in the order of creation, from 1; removing others doesn't change it.
    """
    kept = spark.createDataFrame([], "snapshot bigint, documents bigint, is_current boolean")
    pointers = _pointers(spark, store)
    for number, pointer in pointers:
        rows = spark.read.schema("_id string").json(f"{store}/{_pointer_text(spark, store, pointer)}")
        labels = [F.lit(number).cast("bigint"), F.count("*"), F.lit(number == pointers[-1][0])]
        kept = kept.union(rows.agg(*labels[1:2]).select(labels[0], "*", labels[2]))
    return kept


def read_snapshot(spark: SparkSession, store: str, schema=STATS_DOCUMENT) -> DataFrame:
    """The current snapshot of a rebuildable store (empty before the first run)."""
    snapshot = current_snapshot(spark, store)
    if snapshot is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(f"{store}/{snapshot}")
