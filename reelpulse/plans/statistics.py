"""Per-film statistics jobs over fixed 31-day windows.

The production entry point is :func:`run_film_stats`: mode ``C`` gives one
final row per film and window, mode ``A`` the running log with one row per
rating; any other mode is rejected.  Rows can be appended, one JSON document
each, to the statistics store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import codecs, timeutil
from reelpulse.operators import enrich, ratings, running, stats, watermark
from reelpulse.plans import inputs
from reelpulse.plans.reference_sql import TYPED

# Reference SQL (DuckDB) of the window jobs that need no catalogue titles.
TUMBLING_WINDOWS_SQL = (
    "WITH " + TYPED + """
SELECT partition, "offset", CAST(w AS TIMESTAMP) AS window_start, CAST(w + 31 AS TIMESTAMP) AS window_end
FROM typed"""
)
WINDOW_DISTINCT_USERS_SQL = (
    "WITH " + TYPED + """
SELECT film_id AS id, strftime(w, '%Y-%m') AS month, count(DISTINCT user_id) AS unique_users
FROM typed GROUP BY film_id, w"""
)
WINDOW_MONTH_LABEL_SQL = (
    "WITH " + TYPED + """, counts AS (
  SELECT w, count(*) AS n FROM typed GROUP BY w
), bounds AS (
  SELECT min(w) AS lo, max(w) AS hi FROM counts
), calendar AS (
  SELECT CAST(lo + CAST(31 * s.i AS INTEGER) AS DATE) AS w
  FROM bounds, generate_series(0, CAST((hi - lo) / 31 AS BIGINT)) AS s(i)
)
SELECT CAST(c.w AS TIMESTAMP) AS window_start, CAST(c.w + 31 AS TIMESTAMP) AS window_end,
       strftime(c.w, '%Y-%m') AS month, coalesce(n.n, 0) AS ratings
FROM calendar c LEFT JOIN counts n ON c.w = n.w"""
)
from reelpulse.schemas import STATS, STATS_COLUMNS
from reelpulse.sources import documents

FINAL = "C"
RUNNING = "A"
MODES = (FINAL, RUNNING)


class ImpossibleDateError(ValueError):
    """A message passed the digit checks but its date does not exist."""


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be 'A' (running) or 'C' (final), got {mode!r}")
    return mode


def film_stats_final(spark: SparkSession, root: str) -> DataFrame:
    """Final statistics per film and 31-day window."""
    return stats.film_stats_final(inputs.typed(spark, root), inputs.films(spark, root))


def running_stats(typed: DataFrame, films: DataFrame, chunks: int | None = None) -> DataFrame:
    """The running statistics log over typed ratings in topic arrival order."""
    w = stats.with_stats_window(typed)
    out = running.running_totals(
        w,
        group_cols=["film_id", "wstart"],
        order_cols=["broker_ts", "partition", "offset"],
        chunks=chunks,
    )
    return enrich.attach_titles(out, films).select(
        "partition",
        "offset",
        F.col("film_id").alias("id"),
        "title",
        timeutil.month_label(F.col("wstart")).alias("month"),
        "count_rate",
        "sum_rate",
        "unique_users",
    )


def film_stats_running(spark: SparkSession, root: str) -> DataFrame:
    """Running statistics: one cumulative row per valid rating, in arrival order."""
    return running_stats(inputs.typed(spark, root), inputs.films(spark, root))


def run_film_stats(spark: SparkSession, root: str, mode: str, store: str | None = None) -> DataFrame:
    """The statistics job: mode ``C`` (final) or ``A`` (running).

    With ``store``, every row is appended as a new document to the
    insert-only statistics store, and the stored documents are returned.
    """
    check_mode(mode)
    films = inputs.films(spark, root)
    typed = inputs.typed(spark, root)
    if mode == FINAL:
        rows = stats.film_stats_final(typed, films)
    else:
        rows = running_stats(typed, films).select(*STATS_COLUMNS)
    if store is None:
        return rows
    documents.insert_documents(rows.select(*STATS_COLUMNS), store)
    return documents.scan_documents(spark, store)


def tumbling_windows(spark: SparkSession, root: str) -> DataFrame:
    """The fixed 31-day window of every valid rating."""
    return stats.tumbling_windows(inputs.typed(spark, root))


def window_month_label(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of 31-day windows over the rated period with their labels."""
    return stats.window_month_label(inputs.typed(spark, root))


def window_count_sum(spark: SparkSession, root: str) -> DataFrame:
    """Rating count and sum per film, title and window."""
    return stats.window_count_sum(inputs.typed(spark, root), inputs.films(spark, root))


def window_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per film and window."""
    return stats.window_distinct_users(inputs.typed(spark, root))


def film_stats_approx_users(spark: SparkSession, root: str) -> DataFrame:
    """Final statistics with an approximate distinct-user count."""
    return stats.film_stats_approx_users(inputs.typed(spark, root), inputs.films(spark, root))


def film_stats_local_tz(spark: SparkSession, root: str, tz: str = "Europe/Warsaw") -> DataFrame:
    """Final statistics with event times at local midnight in ``tz``; windows stay UTC-aligned."""
    return stats.film_stats_final(inputs.typed(spark, root, tz=tz), inputs.films(spark, root))


def film_stats_strict_dates(spark: SparkSession, root: str) -> DataFrame:
    """Final statistics that refuse to run when any digit-valid message has an impossible date."""
    msgs = inputs.messages(spark, root)
    parsed = ratings.parse_messages(msgs)
    bad = (
        parsed.filter(F.col("m.reason") == "bad_date")
        .select("partition", "offset", F.col("m.date").alias("date"))
        .limit(1)
        .collect()
    )
    if bad:
        b = bad[0]
        raise ImpossibleDateError(
            f"impossible rating date {b['date']!r} at partition {b['partition']}, offset {b['offset']}"
        )
    return film_stats_final(spark, root)


def stats_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each final statistics row as one JSON document."""
    final = film_stats_final(spark, root)
    return final.select("id", "month", codecs.json_object(*STATS_COLUMNS).alias("json"))


def decode_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics JSON documents decoded back into typed rows."""
    docs = stats_to_json(spark, root)
    return codecs.decode_columns(docs, "json", STATS)


def pending_windows(spark: SparkSession, root: str) -> DataFrame:
    """Film windows the streaming final statistics never emit."""
    typed = inputs.typed(spark, root)
    final = stats.film_stats_with_window(typed, inputs.films(spark, root))
    return watermark.pending_windows(final, typed)


def film_charts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The films with the most raters in each window, and how each has moved."""
    return stats.film_charts(inputs.typed(spark, root), inputs.films(spark, root), k)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the users who started in each window that still rate in every later one."""
    return stats.user_retention(inputs.typed(spark, root))
