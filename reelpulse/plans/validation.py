"""Validation jobs over the rating topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import ratings
from reelpulse.plans import inputs
from reelpulse.plans.reference_sql import CHECKED_MESSAGES, TYPED

# Reference SQL (DuckDB) of the validation jobs.
TYPED_RATINGS_SQL = (
    "WITH " + TYPED + """
SELECT partition, "offset", broker_ts, date, film_id, user_id, rate, event_time FROM typed"""
)
SPLIT_RATING_LINES_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", string_split(value, ',') AS fields
FROM rating_messages"""
FILTER_VALID_RATINGS_SQL = (
    "WITH " + CHECKED_MESSAGES + """
SELECT partition, "offset", value FROM checked WHERE reason IS NULL OR reason = 'bad_date'"""
)
ASSIGN_EVENT_TIME_SQL = (
    "WITH " + CHECKED_MESSAGES + """
SELECT partition, "offset", f[1] AS date,
       CASE WHEN reason IS NULL THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS TIMESTAMP) END AS event_time
FROM checked WHERE reason IS NULL OR reason = 'bad_date'"""
)
REJECTED_RATING_LINES_SQL = (
    "WITH " + CHECKED_MESSAGES + """
SELECT partition, "offset", value, reason FROM checked WHERE reason IS NOT NULL"""
)
RATING_LINE_QUALITY_SQL = (
    "WITH " + CHECKED_MESSAGES + """, outcome AS (
  SELECT partition, "offset", coalesce(reason, 'valid') AS outcome FROM checked
)
SELECT r.partition, o.outcome, count(DISTINCT r."offset") AS messages, count(*) AS deliveries
FROM rating_messages r JOIN outcome o ON r.partition = o.partition AND r."offset" = o."offset"
GROUP BY r.partition, o.outcome"""
)
REDELIVERED_MESSAGES_SQL = """
SELECT partition, "offset", any_value(value) AS value, count(*) AS deliveries
FROM rating_messages GROUP BY partition, "offset" HAVING count(*) > 1"""
REPEATED_RATINGS_SQL = (
    "WITH " + TYPED + """
SELECT CAST(event_time AS DATE) AS rating_date, film_id, user_id, rate, count(*) AS messages
FROM typed GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""
)


def split_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct message split at every comma, exactly as written."""
    return ratings.split_rating_lines(inputs.messages(spark, root))


def filter_valid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Messages with four fields whose last three are 64-bit digit strings."""
    return ratings.filter_valid_ratings(inputs.messages(spark, root))


def typed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings, typed, one per distinct message."""
    return inputs.typed(spark, root)


def assign_event_time(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Event time (local midnight in ``tz``) of every message passing the digit checks."""
    return ratings.assign_event_time(inputs.messages(spark, root), tz=tz)


def rejected_rating_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Invalid messages with the first rule each breaks; optionally written to ``quarantine``."""
    rejected = ratings.rejected_rating_lines(inputs.messages(spark, root))
    if quarantine:
        rejected.write.mode("overwrite").parquet(quarantine)
        return spark.read.parquet(quarantine)
    return rejected


def rating_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and distinct messages per topic partition and outcome."""
    return ratings.rating_line_quality(inputs.messages(spark, root))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once, with their delivery counts."""
    return ratings.redelivered_messages(inputs.messages(spark, root))


def repeated_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings sent in more than one message."""
    return ratings.repeated_ratings(inputs.typed(spark, root))
