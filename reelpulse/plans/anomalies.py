"""Anomaly detection jobs: titles rated both often and highly in sliding windows.

The production entry point is :func:`run_anomalies`; it rejects ``D < 1``
before reading anything and can publish every anomaly as one keyless JSON
message to the anomaly topic.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import codecs, timeutil
from reelpulse.operators import anomalies, enrich
from reelpulse.operators.anomalies import DEFAULT_DAYS, DEFAULT_MIN_COUNT, DEFAULT_MIN_MEAN
from reelpulse.plans import inputs
from reelpulse.plans.reference_sql import TYPED

# Reference SQL (DuckDB): the 30 one-day-apart windows holding each rating.
SLIDING_WINDOWS_SQL = (
    "WITH " + TYPED + """
SELECT partition, "offset",
       CAST(CAST(event_time AS DATE) - CAST(s.i AS INTEGER) AS TIMESTAMP) AS window_start,
       CAST(CAST(event_time AS DATE) - CAST(s.i AS INTEGER) + 30 AS TIMESTAMP) AS window_end
FROM typed, range(30) AS s(i)"""
)
from reelpulse.schemas import ANOMALY_COLUMNS
from reelpulse.session import configure, materialize
from reelpulse.sources import tables, topic

log = logging.getLogger(__name__)


def rating_anomalies(
    spark: SparkSession,
    root: str,
    days: int = DEFAULT_DAYS,
    min_count: int = DEFAULT_MIN_COUNT,
    min_mean: float = DEFAULT_MIN_MEAN,
    tz: str = "UTC",
) -> DataFrame:
    """Anomaly rows: ``window_start, window_end, title, count, avg_rate``."""
    anomalies.check_days(days)
    typed = inputs.typed(spark, root, tz=tz)
    partials = anomalies.daily_title_partials(typed, inputs.films(spark, root))
    means = anomalies.qualifying_windows(partials, days, min_count, min_mean)
    return anomalies.anomalies(means, min_count, min_mean, tz=tz)


def anomaly_episodes(
    spark: SparkSession,
    root: str,
    days: int = DEFAULT_DAYS,
    min_count: int = DEFAULT_MIN_COUNT,
    min_mean: float = DEFAULT_MIN_MEAN,
) -> DataFrame:
    """One alert per title and run of overlapping anomaly windows, with the ratings and users behind it."""
    anomalies.check_days(days)
    typed = materialize(inputs.typed(spark, root))
    return anomalies.anomaly_episodes(typed, inputs.films(spark, root), days, min_count, min_mean)


def run_anomalies(
    spark: SparkSession,
    root: str,
    days: int = DEFAULT_DAYS,
    min_count: int = DEFAULT_MIN_COUNT,
    min_mean: float = DEFAULT_MIN_MEAN,
    topic_location: str | None = None,
    topic_format: str = "parquet",
    topic_options: dict | None = None,
) -> DataFrame:
    """The anomaly job: detect, then publish each anomaly as one JSON message."""
    rows = rating_anomalies(spark, root, days, min_count, min_mean)
    if topic_location is None and topic_format != topic.KAFKA:
        return rows
    topic.publish(rows.select(codecs.json_object(*ANOMALY_COLUMNS).alias("value")), topic_location, topic_format, topic_options)
    return topic.read_published(spark, topic_location, topic_format, topic_options)


def rating_anomalies_local_tz(
    spark: SparkSession,
    root: str,
    days: int = DEFAULT_DAYS,
    min_count: int = DEFAULT_MIN_COUNT,
    min_mean: float = DEFAULT_MIN_MEAN,
    tz: str = "Europe/Warsaw",
) -> DataFrame:
    """Anomalies as a host in ``tz`` computes them: local-midnight events, UTC windows, local bounds."""
    return rating_anomalies(spark, root, days, min_count, min_mean, tz=tz)


def window_title_mean(spark: SparkSession, root: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Count and mean per title and D-day window, before any threshold."""
    anomalies.check_days(days)
    return anomalies.window_title_mean(inputs.typed(spark, root), inputs.films(spark, root), days)


def anomaly_threshold(
    spark: SparkSession,
    root: str,
    days: int = DEFAULT_DAYS,
    min_count: int = DEFAULT_MIN_COUNT,
    min_mean: float = DEFAULT_MIN_MEAN,
) -> DataFrame:
    """Every title window with a ``flagged`` mark for the inclusive thresholds."""
    return anomalies.anomaly_threshold(window_title_mean(spark, root, days), min_count, min_mean)


def iso_window_bounds(spark: SparkSession, root: str, days: int = DEFAULT_DAYS, tz: str = "UTC") -> DataFrame:
    """Distinct anomaly windows with their bounds as local ISO text in ``tz``."""
    return anomalies.iso_window_bounds(window_title_mean(spark, root, days), tz)


def sliding_windows(spark: SparkSession, root: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """The D windows holding each valid rating."""
    anomalies.check_days(days)
    return anomalies.sliding_windows(inputs.typed(spark, root), days)


def seed_partial_means(spark: SparkSession, root: str) -> DataFrame:
    """Each titled rating as a partial mean of weight one."""
    enriched = enrich.enrich_titles(inputs.typed(spark, root), inputs.films(spark, root))
    return anomalies.seed_partial_means(enriched)


def merge_weighted_means(spark: SparkSession, root: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Daily (count, mean) partials per title merged into D-day window means."""
    anomalies.check_days(days)
    partials = anomalies.daily_partial_means(inputs.typed(spark, root), inputs.films(spark, root))
    return anomalies.merge_weighted_means(partials, days)


def anomalies_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each anomaly (default parameters) as one JSON message."""
    rows = rating_anomalies(spark, root)
    return rows.select("window_start", "title", codecs.json_object(*ANOMALY_COLUMNS).alias("json"))


def rating_anomalies_by_setting(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly detection for every stored parameter set, each row labelled with its setting.

    One plan serves all settings.  Those with ``days < 1`` are reported and
    skipped; :func:`rejected_settings` lists them.
    """
    configure(spark)
    if rejected := rejected_settings(spark, root).count():
        log.warning("%d detector settings rejected: days below 1", rejected)
    accepted = tables.detector_settings(spark, root).filter("days >= 1")
    partials = anomalies.daily_title_partials(inputs.typed(spark, root), inputs.films(spark, root))
    return anomalies.qualifying_windows_by_setting(partials, accepted).select(
        "setting_id",
        timeutil.iso_local(F.col("window_start"), "UTC").alias("window_start"),
        timeutil.iso_local(F.col("window_end"), "UTC").alias("window_end"),
        "title",
        "count",
        "avg_rate",
    )


def rejected_settings(spark: SparkSession, root: str) -> DataFrame:
    """Detector settings no run accepts (``days < 1``)."""
    configure(spark)
    s = tables.detector_settings(spark, root)
    return s.filter(F.col("days").isNull() | (F.col("days") < 1))
