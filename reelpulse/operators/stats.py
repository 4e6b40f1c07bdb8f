"""Per-film statistics over fixed 31-day windows.

Windows are counted from 1970-01-01 UTC in steps of 31 days and labelled by
the year and month of their first day, so a label is not a calendar month.
Aggregation runs on (film_id, window) first, with map-side partial
aggregates absorbing hot films, and titles are attached to the aggregated
rows afterwards: a film id has one title, so grouping by (film_id, title,
window) and by (film_id, window) give the same groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelpulse.functions import timeutil
from reelpulse.functions.timeutil import STATS_WINDOW_DAYS
from reelpulse.operators.enrich import attach_titles, sized_for_broadcast
from reelpulse.schemas import STATS_COLUMNS


#: Registers of a distinct-user sketch, as a power of two.
SKETCH_LOG_REGISTERS = 14


def with_stats_window(df: DataFrame, days: int = STATS_WINDOW_DAYS) -> DataFrame:
    """Add ``wstart``: first UTC day (days since epoch) of the rating's window."""
    day = timeutil.utc_day(F.col("event_time"))
    return df.withColumn("wstart", timeutil.tumbling_start_day(day, days))


def tumbling_windows(typed: DataFrame, days: int = STATS_WINDOW_DAYS) -> DataFrame:
    """``partition, offset, window_start, window_end`` for every valid rating."""
    w = with_stats_window(typed, days)
    return w.select(
        "partition",
        "offset",
        timeutil.day_instant(F.col("wstart")).alias("window_start"),
        timeutil.day_instant(F.col("wstart") + days).alias("window_end"),
    )


def window_month_label(typed: DataFrame, days: int = STATS_WINDOW_DAYS) -> DataFrame:
    """Calendar of windows from the first to the last rated one, with rating counts.

    Windows without ratings appear with 0.  The calendar is generated from
    the (small) set of rated windows, never from individual ratings.
    """
    counts = with_stats_window(typed, days).groupBy("wstart").agg(F.count("*").alias("ratings"))
    bounds = counts.agg(F.min("wstart").alias("lo"), F.max("wstart").alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(days).cast("bigint"))).alias("wstart")
    )
    return (
        calendar.join(counts, "wstart", "left")
        .select(
            timeutil.day_instant(F.col("wstart")).alias("window_start"),
            timeutil.day_instant(F.col("wstart") + days).alias("window_end"),
            timeutil.month_label(F.col("wstart")).alias("month"),
            F.coalesce(F.col("ratings"), F.lit(0)).alias("ratings"),
        )
    )


def window_aggregates(typed: DataFrame, distinct_users: str | None = "exact") -> DataFrame:
    """``film_id, wstart, count_rate, sum_rate[, unique_users]`` per film and window.

    ``distinct_users``: ``"exact"`` (count_distinct), ``"approx"``
    (a mergeable sketch) or ``None``.
    """
    w = with_stats_window(typed).select("film_id", "wstart", "user_id", "rate")
    aggs = [
        F.count("*").alias("count_rate"),
        F.sum(F.col("rate").cast("decimal(19,0)")).cast("double").alias("sum_rate"),
    ]
    if distinct_users == "exact":
        aggs.append(F.count_distinct("user_id").alias("unique_users"))
    elif distinct_users == "approx":
        sketch = F.hll_sketch_agg("user_id", SKETCH_LOG_REGISTERS)
        aggs.append(F.hll_sketch_estimate(sketch).alias("unique_users_approx"))
    return w.groupBy("film_id", "wstart").agg(*aggs)


def _stats_rows(agg: DataFrame, films: DataFrame, measure_cols: list[str]) -> DataFrame:
    titled = attach_titles(agg, films)
    return titled.select(
        F.col("film_id").alias("id"),
        "title",
        timeutil.month_label(F.col("wstart")).alias("month"),
        *measure_cols,
    )


def film_stats_final(typed: DataFrame, films: DataFrame) -> DataFrame:
    """Final statistics: ``id, title, month, count_rate, sum_rate, unique_users``."""
    return _stats_rows(window_aggregates(typed), films, STATS_COLUMNS[3:])


def film_stats_with_window(typed: DataFrame, films: DataFrame) -> DataFrame:
    """Final statistics plus ``wstart`` (window's first day), for downstream filters."""
    agg = window_aggregates(typed)
    return attach_titles(agg, films).select(
        F.col("film_id").alias("id"),
        "title",
        timeutil.month_label(F.col("wstart")).alias("month"),
        "count_rate",
        "sum_rate",
        "unique_users",
        "wstart",
    )


def window_count_sum(typed: DataFrame, films: DataFrame) -> DataFrame:
    """``id, title, month, count_rate, sum_rate``; repeated ratings count each time."""
    return _stats_rows(window_aggregates(typed, None), films, ["count_rate", "sum_rate"])


def window_distinct_users(typed: DataFrame) -> DataFrame:
    """``id, month, unique_users``: exact distinct users per film and window."""
    w = with_stats_window(typed).select("film_id", "wstart", "user_id")
    return (
        w.groupBy("film_id", "wstart")
        .agg(F.count_distinct("user_id").alias("unique_users"))
        .select(
            F.col("film_id").alias("id"),
            timeutil.month_label(F.col("wstart")).alias("month"),
            "unique_users",
        )
    )


def film_stats_approx_users(typed: DataFrame, films: DataFrame) -> DataFrame:
    """Final statistics with an approximate distinct-user count.

    A sketch of 2^14 registers has a relative standard error of 0.8 %.  While
    a film has few users it lists them, in a few bytes, so that small counts are as good as
    exact.  The estimate is capped by the rating count, which it can never exceed.
    """
    agg = window_aggregates(typed, "approx").withColumn(
        "unique_users_approx", F.least(F.col("unique_users_approx"), F.col("count_rate"))
    )
    return _stats_rows(agg, films, ["count_rate", "sum_rate", "unique_users_approx"])


def film_charts(typed: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """``month, rank, id, title, unique_users, previous_rank, charted``: the ``k`` films with the most raters of each window.

    Only catalogue films are ranked; ties go to more ratings, then to the smaller id.
    ``previous_rank`` is the film's place in the window before, also below ``k``, and
    ``charted`` in how many windows so far it was among the first ``k``.  No window ranks
    more rows than the catalogue has films.
    """
    titles = films.select(F.col("id").alias("film_id"), "title")
    rated = window_aggregates(typed).join(sized_for_broadcast(titles), "film_id")
    by_raters = Window.partitionBy("wstart").orderBy(F.desc("unique_users"), F.desc("count_rate"), "film_id")
    of_film = Window.partitionBy("film_id").orderBy("wstart")
    follows = F.lag("wstart").over(of_film) + STATS_WINDOW_DAYS == F.col("wstart")
    ranked = rated.withColumn("rank", F.row_number().over(by_raters)).select(
        timeutil.month_label(F.col("wstart")).alias("month"),
        "rank",
        F.col("film_id").alias("id"),
        "title",
        "unique_users",
        F.when(follows, F.lag("rank").over(of_film)).alias("previous_rank"),
        F.count_if(F.col("rank") <= k).over(of_film).alias("charted"),
    )
    return ranked.where(F.col("rank") <= k)


def user_retention(typed: DataFrame) -> DataFrame:
    """``cohort, age, cohort_users, active_users, retention``: who still rates how many windows after their first.

    A cohort is all users whose earliest rating lies in one window; every later window up
    to the last rated one has a row, also where nobody came back.
    """
    active = with_stats_window(typed).select("user_id", "wstart").distinct()
    cohort = F.min("wstart").over(Window.partitionBy("user_id")).alias("cohort")
    # One row for each pair of windows at most: small whatever the number of users.
    counts = active.select("wstart", cohort).groupBy("cohort", "wstart").agg(F.count("*").alias("active_users"))
    started = counts.where("cohort = wstart").select("cohort", F.col("active_users").alias("cohort_users"))
    latest = counts.agg(F.max("wstart")).scalar()
    ages = started.withColumn("wstart", F.explode(F.sequence(F.col("cohort"), latest, F.lit(STATS_WINDOW_DAYS).cast("long"))))
    came = F.coalesce("active_users", F.lit(0))
    return ages.join(counts, ["cohort", "wstart"], "left").select(
        timeutil.month_label(F.col("cohort")).alias("cohort"),
        ((F.col("wstart") - F.col("cohort")) / STATS_WINDOW_DAYS).cast("int").alias("age"),
        "cohort_users",
        came.alias("active_users"),
        (came / F.col("cohort_users")).alias("retention"),
    )
