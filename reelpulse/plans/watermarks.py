"""Watermark analysis of the rating topic: what a stream would see and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import watermark
from reelpulse.plans import inputs
from reelpulse.plans.reference_sql import TYPED

# Reference SQL (DuckDB) of the watermark jobs, with the 1-day delay.
EVENT_WATERMARK_SQL = (
    "WITH " + TYPED + """, wm AS (
  SELECT partition, "offset", event_time,
         max(event_time) OVER (ORDER BY broker_ts, partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 DAY AS watermark
  FROM typed
)
SELECT partition, "offset", event_time, watermark, coalesce(event_time < watermark, false) AS behind FROM wm"""
)
LATE_DATA_POLICY_SQL = (
    "WITH " + TYPED + """, wm AS (
  SELECT film_id, w,
         max(event_time) OVER (ORDER BY broker_ts, partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 DAY AS watermark
  FROM typed
)
SELECT film_id AS id, strftime(w, '%Y-%m') AS month, count(*) AS ratings,
       count(*) FILTER (WHERE watermark IS NULL OR watermark < CAST(w + 31 AS TIMESTAMP)) AS on_time,
       count(*) FILTER (WHERE NOT (watermark IS NULL OR watermark < CAST(w + 31 AS TIMESTAMP))) AS late
FROM wm GROUP BY film_id, w"""
)
EMIT_ON_CLOSE_SQL = (
    "WITH " + TYPED + """, running AS (
  SELECT *, max(event_time) OVER (ORDER BY broker_ts, partition, "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest
  FROM typed
), windows AS (
  SELECT DISTINCT film_id, w FROM typed
), ends AS (
  SELECT DISTINCT w FROM windows
), closing AS (
  SELECT w, partition AS close_partition, "offset" AS close_offset, broker_ts AS close_ts FROM (
    SELECT e.w, r.partition, r."offset", r.broker_ts,
           row_number() OVER (PARTITION BY e.w ORDER BY r.broker_ts, r.partition, r."offset") AS k
    FROM ends e JOIN running r ON r.latest - INTERVAL 1 DAY >= CAST(e.w + 31 AS TIMESTAMP)
  ) WHERE k = 1
)
SELECT film_id AS id, strftime(w, '%Y-%m') AS month, close_partition, close_offset, close_ts
FROM windows JOIN closing USING (w)"""
)


def event_watermark(
    spark: SparkSession,
    root: str,
    delay_seconds: int = watermark.STATS_DELAY_SECONDS,
) -> DataFrame:
    """Per rating, the watermark in force on arrival and whether the rating is behind it."""
    return watermark.event_watermark(inputs.typed(spark, root), delay_seconds)


def late_data_policy(spark: SparkSession, root: str) -> DataFrame:
    """Per film and window, ratings arriving while it is open versus after it may have closed."""
    return watermark.late_data_policy(inputs.typed(spark, root))


def emit_on_close(spark: SparkSession, root: str) -> DataFrame:
    """The message that makes each film window's final row due."""
    return watermark.emit_on_close(inputs.typed(spark, root))
