"""Result stores: document sink and scans, log compaction, rebuilds, repairs and
incremental upserts of the statistics table."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions import codecs, timeutil
from reelpulse.operators import ratings, stats, watermark
from reelpulse.operators.enrich import attach_titles
from reelpulse.plans import anomalies as anomaly_jobs
from reelpulse.plans import inputs
from reelpulse.plans import statistics as stats_jobs
from reelpulse.schemas import ANOMALY, STATS_COLUMNS, STATS_DOCUMENT
from reelpulse.session import work_path
from reelpulse.sources import documents, tables, topic
from reelpulse.streaming import jobs as streams


def stats_document_sink(spark: SparkSession, root: str, store: str | None = None, mode: str = "C") -> DataFrame:
    """Insert the statistics rows (mode ``C`` or ``A``) as new documents; the store read back."""
    store = store or work_path(spark, "stats-documents")
    return stats_jobs.run_film_stats(spark, root, mode, store=store)


def stats_document_scan(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every stored statistics document, unfiltered, typed; the store is filled first when new."""
    store = store or work_path(spark, "stats-documents")
    if not documents.exists(spark, store):
        stats_jobs.run_film_stats(spark, root, "C", store=store)
    return documents.scan_documents(spark, store)


def compact_stats_log(log: DataFrame) -> DataFrame:
    """Latest state per (id, month) of a running-statistics log: the document with the largest count."""
    latest = F.max_by(F.struct(*STATS_COLUMNS), F.col("count_rate"))
    return log.groupBy("id", "month").agg(latest.alias("d")).select(*[F.col(f"d.{c}").alias(c) for c in STATS_COLUMNS])


def stats_log_compaction(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Collapse the stored running-statistics log (mode ``A`` documents) to one row per film window.

    A new store is filled first; an existing one is only read.
    """
    store = store or work_path(spark, "stats-log")
    if not documents.exists(spark, store):
        stats_jobs.run_film_stats(spark, root, "A", store=store)
    return compact_stats_log(documents.scan_documents(spark, store))


def anomaly_topic_sink(spark: SparkSession, root: str, topic_location: str | None = None) -> DataFrame:
    """Publish the anomalies (default parameters) as keyless JSON messages; the topic read back."""
    topic_location = topic_location or work_path(spark, "anomaly-topic")
    return anomaly_jobs.run_anomalies(spark, root, topic_location=topic_location)


def decode_anomalies(published: DataFrame) -> DataFrame:
    """Typed anomaly rows from anomaly-topic messages; bad members read as null."""
    return codecs.decode_columns(published, "value", ANOMALY)


def anomaly_feed_scan(spark: SparkSession, root: str, topic_location: str | None = None) -> DataFrame:
    """Read the anomaly topic from its first message and decode every message; a new topic is filled first."""
    topic_location = topic_location or work_path(spark, "anomaly-topic")
    if not documents.exists(spark, topic_location):
        anomaly_jobs.run_anomalies(spark, root, topic_location=topic_location)
    return decode_anomalies(topic.read_published(spark, topic_location))


def film_stats_rebuild(spark: SparkSession, root: str, store: str | None = None, keep: int = 2) -> DataFrame:
    """Replace the statistics store's content with a fresh computation.

    The new result is written as a complete snapshot first and then made
    current, so a failed run leaves the previous result in force and readers
    never see a mix.  Of this process's results the newest ``keep`` stay.
    Returns the store read back.
    """
    store = store or work_path(spark, "stats-rebuild")
    documents.replace_snapshot(stats_jobs.film_stats_final(spark, root), store, keep)
    return documents.read_snapshot(spark, store).select(*STATS_COLUMNS)


# -- repair of streamed statistics ------------------------------------------------

REPAIRED = T.StructType([*STATS_DOCUMENT, T.StructField("added", T.LongType())])


def repaired_statistics(spark: SparkSession, stored: DataFrame, corrections: str) -> DataFrame:
    """``stored`` statistics with the rows that ``corrections`` replaces, and how many ratings each has ``added``."""
    better = documents.read_snapshot(spark, corrections, REPAIRED).drop("_id")
    kept = stored.select(*STATS_COLUMNS).join(better, ["id", "month"], "left_anti")
    rows = kept.withColumn("added", F.lit(0).cast("bigint")).unionByName(better)
    return rows.select(*STATS_COLUMNS, "added")


def repair_late_ratings(typed: DataFrame, films: DataFrame, stored: DataFrame, corrections: str) -> int:
    """Correct streamed statistics for ratings that came after their window had closed.

    ``stored`` holds the stream's documents.  Every closed window is computed
    anew from ``typed`` and compared with what the store shows; only rows that
    differ are written, in one step, to the snapshot store ``corrections``.  A run
    that fails before that changes nothing, nor does one that finds no difference.
    Returns the number of rows corrected.
    """
    spark = typed.sparkSession
    exact = watermark.closed_windows(stats.film_stats_with_window(typed, films), typed)
    key, measures = ["id", "month"], ["title", "count_rate", "sum_rate", "unique_users"]
    shown = repaired_statistics(spark, stored, corrections)
    streamed = stored.select(*key, F.col("count_rate").alias("streamed"))
    same = F.struct(*[F.col(f"e.{c}") for c in measures]).eqNullSafe(F.struct(*[F.col(f"s.{c}") for c in measures]))
    differing = exact.alias("e").join(shown.alias("s"), key, "left").where(~same).select(*key, *[f"e.{c}" for c in measures])
    added = (F.col("count_rate") - F.coalesce("streamed", F.lit(0))).alias("added")
    changed = differing.join(streamed, key, "left").select(*STATS_COLUMNS, added).persist()
    try:
        corrected = changed.count()
        if corrected:
            earlier = documents.read_snapshot(spark, corrections, REPAIRED).drop("_id").join(changed, key, "left_anti")
            documents.replace_snapshot(earlier.unionByName(changed), corrections, columns=[*STATS_COLUMNS, "added"])
        return corrected
    finally:
        changed.unpersist()


def film_stats_late_repair(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The streamed statistics of the topic after their repair: one exact row for each closed film window."""
    work = work or work_path(spark, "late-repair")
    typed, films = inputs.typed(spark, root), inputs.films(spark, root)
    streamed = streams.final_stats_over(spark, tables.table_path(root, tables.RATING_MESSAGES), films, work)
    repair_late_ratings(typed, films, streamed, f"{work}/corrections")
    return repaired_statistics(spark, streamed, f"{work}/corrections")


# -- incremental upserts --------------------------------------------------------

#: Per window: each film's statistics, and what each of its users gave.
STATS_PART, USERS_PART = "stats", "users"
WINDOW_STATS = "film_id bigint, wstart bigint, count_rate bigint, sum_rate double, unique_users bigint"
WINDOW_USERS = "film_id bigint, wstart bigint, user_id bigint, n bigint, s double"
MANIFEST = "wstart bigint, version string"
OFFSETS = "partition int, last_offset bigint"


@dataclass
class IncrementalState:
    """What the last completed run recorded: the version that holds each window, and each partition's last offset."""

    windows: dict[int, str]
    offsets: dict[int, int]

    @classmethod
    def read(cls, spark: SparkSession, state: str) -> IncrementalState:
        """One row for each 31-day window and topic partition, so both fit into the driver."""
        version = documents.current_snapshot(spark, state)
        if version is None:
            return cls({}, {})
        windows = spark.read.schema(MANIFEST).parquet(f"{state}/{version}/manifest").collect()
        offsets = spark.read.schema(OFFSETS).parquet(f"{state}/{version}/offsets").collect()
        return cls({r["wstart"]: r["version"] for r in windows}, {r["partition"]: r["last_offset"] for r in offsets})

    def rows(self, spark: SparkSession, state: str, part: str, schema: str, only: list[int] | None = None) -> DataFrame:
        """The table ``part`` of all windows, or of ``only`` those given."""
        held = {w: v for w, v in self.windows.items() if only is None or w in only}
        if not held:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{state}/{v}/{part}/window={w}" for w, v in held.items()])

    def unread(self, messages: DataFrame) -> DataFrame:
        """``messages`` after the recorded offsets; the condition reaches the scan."""
        later = ~F.col("partition").isin(*self.offsets) if self.offsets else F.lit(True)
        for partition, last in self.offsets.items():
            later |= (F.col("partition") == partition) & (F.col("offset") > last)
        return messages.where(later)


def incremental_update(spark: SparkSession, messages: DataFrame, state: str) -> None:
    """Fold messages not yet processed into the statistics kept under ``state``.

    A run reads only messages after the last recorded offset of their partition, and
    rewrites only the 31-day windows that these touch; a manifest says which version
    holds each window.  It becomes current last, so that a failed run leaves
    statistics and offsets as they were.
    """
    known = IncrementalState.read(spark, state)
    unread = known.unread(messages)
    last = {r["partition"]: r["last"] for r in unread.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
    if not last:
        return
    version = f"version-{uuid.uuid4().hex}"
    new = stats.with_stats_window(ratings.typed_ratings(unread)).select("film_id", "wstart", "user_id", "rate").persist()
    try:
        touched = [r["wstart"] for r in new.select("wstart").distinct().collect()]
        given = new.select("film_id", "wstart", "user_id", F.lit(1).alias("n"), F.col("rate").cast("double").alias("s"))
        users = known.rows(spark, state, USERS_PART, WINDOW_USERS, touched).unionByName(given)
        users = users.groupBy("film_id", "wstart", "user_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        _write_windows(users, f"{state}/{version}/{USERS_PART}")
    finally:
        new.unpersist()
    windows = known.windows | dict.fromkeys(touched, version)
    users = IncrementalState(dict.fromkeys(touched, version), {}).rows(spark, state, USERS_PART, WINDOW_USERS)
    sums = [F.sum("n").alias("count_rate"), F.sum("s").alias("sum_rate"), F.count("*").alias("unique_users")]
    _write_windows(users.groupBy("film_id", "wstart").agg(*sums), f"{state}/{version}/{STATS_PART}")
    spark.createDataFrame([*windows.items()], MANIFEST).coalesce(1).write.parquet(f"{state}/{version}/manifest")
    spark.createDataFrame([*(known.offsets | last).items()], OFFSETS).coalesce(1).write.parquet(f"{state}/{version}/offsets")
    documents.publish_snapshot(spark, state, version)


def _write_windows(rows: DataFrame, location: str) -> None:
    rows.withColumn("window", F.col("wstart")).write.partitionBy("window").parquet(location)


def incremental_table(spark: SparkSession, state: str, films: DataFrame) -> DataFrame:
    """The statistics table as the last completed run left it, with titles."""
    rows = IncrementalState.read(spark, state).rows(spark, state, STATS_PART, WINDOW_STATS)
    return attach_titles(rows, films).select(
        F.col("film_id").alias("id"),
        "title",
        timeutil.month_label(F.col("wstart")).alias("month"),
        "count_rate",
        "sum_rate",
        "unique_users",
    )


def film_stats_incremental(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """One scheduled run of the incremental statistics job; the table after the run."""
    state = state or work_path(spark, "stats-incremental")
    incremental_update(spark, inputs.messages(spark, root), state)
    return incremental_table(spark, state, inputs.films(spark, root))
