"""Sliding-window title means and anomaly thresholds.

Ratings are pooled by title (films sharing a title are one series, and all
unmatched films share ``Unknown``) and placed in D-day windows ``[s, s+D)``
for every UTC midnight ``s``.

Batch plan (panes): ratings are first reduced to one partial (count, rate
sum) per film and UTC day, titled, and merged per title and day.  Window
totals then come from a running sum over each title's daily series, so the
work grows with the number of (title, day) pairs, not with ratings times D.
A title's series holds at most one row per calendar day, which bounds every
window partition even for the hottest title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelpulse.functions import timeutil
from reelpulse.operators.enrich import attach_titles

DEFAULT_DAYS = 30
DEFAULT_MIN_COUNT = 20
DEFAULT_MIN_MEAN = 4.3


def check_days(days: int) -> int:
    """Reject window lengths below one day before any input is read."""
    if not isinstance(days, int) or days < 1:
        raise ValueError(f"window length D must be a whole number of days >= 1, got {days!r}")
    return days


def seed_partial_means(enriched: DataFrame) -> DataFrame:
    """``partition, offset, event_time, title, count, avg_rate``: one partial of weight 1 per rating."""
    return enriched.select(
        "partition",
        "offset",
        "event_time",
        "title",
        F.lit(1).cast("bigint").alias("count"),
        F.col("rate").cast("double").alias("avg_rate"),
    )


def sliding_windows(typed: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """``partition, offset, window_start, window_end``: the D windows holding each rating."""
    check_days(days)
    day = timeutil.utc_day(F.col("event_time"))
    starts = F.explode(F.sequence(day - (days - 1), day)).alias("s")
    return typed.select("partition", "offset", starts).select(
        "partition",
        "offset",
        timeutil.day_instant(F.col("s")).alias("window_start"),
        timeutil.day_instant(F.col("s") + days).alias("window_end"),
    )


def daily_title_partials(typed: DataFrame, films: DataFrame) -> DataFrame:
    """``title, day, n, s``: rating count and rate sum per title and UTC day.

    Reduced per (film_id, day) before the titles are attached, so the join
    sees one row per film and day.
    """
    by_film = (
        typed.select("film_id", timeutil.utc_day(F.col("event_time")).alias("day"), "rate")
        .groupBy("film_id", "day")
        .agg(F.count("*").alias("n"), F.sum(F.col("rate").cast("decimal(19,0)")).cast("double").alias("s"))
    )
    return (
        attach_titles(by_film, films)
        .groupBy("title", "day")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )


def daily_partial_means(typed: DataFrame, films: DataFrame) -> DataFrame:
    """``title, day, count, avg_rate``: the daily partial means of each title."""
    p = daily_title_partials(typed, films)
    return p.select("title", "day", F.col("n").alias("count"), (F.col("s") / F.col("n")).alias("avg_rate"))


def window_segments(partials: DataFrame, key: str = "title") -> DataFrame:
    """``key, days, start, last_start, n, s``: runs of window starts with equal totals.

    ``partials`` has one row per key, day and window length ``days``, with
    count ``n`` and a whole-number sum ``s``.  As the start of a D-day window
    moves on, a day with ratings enters at ``day - D + 1`` and leaves at
    ``day + 1``.  A running sum of these changes gives every window's totals, so the
    work doesn't depend on D.  The sums are exact decimals, as this subtracts.
    Segments without ratings are dropped.
    """
    rate_sum = F.col("s").cast("decimal(38,0)")
    entering = F.struct((F.col("day") - F.col("days") + 1).alias("start"), F.col("n").alias("n"), rate_sum.alias("s"))
    leaving = F.struct((F.col("day") + 1).alias("start"), (-F.col("n")).alias("n"), (-rate_sum).alias("s"))
    changes = (
        partials.select(key, "days", F.inline(F.array(entering, leaving)))
        .groupBy(key, "days", "start").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    series = Window.partitionBy(key, "days").orderBy("start")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        key,
        "days",
        "start",
        (F.lead("start").over(series) - 1).alias("last_start"),
        F.sum("n").over(so_far).alias("n"),
        F.sum("s").over(so_far).cast("double").alias("s"),
    ).filter(F.col("n") > 0)


def expand_segments(segments: DataFrame) -> DataFrame:
    """The segments' rows once per window start."""
    every = F.explode(F.sequence("start", "last_start")).alias("start")
    return segments.select(every, *[c for c in segments.columns if c not in ("start", "last_start")])


def sliding_totals(partials: DataFrame, days: int, key: str = "title") -> DataFrame:
    """``key, start, n, s``: totals of every D-day window holding a partial.

    ``partials`` has one row per (key, day) with count ``n`` and sum ``s``.
    """
    check_days(days)
    return expand_segments(window_segments(partials.withColumn("days", F.lit(days)), key))


def merge_weighted_means(partial_means: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Merge (count, mean) daily partials into D-day window means.

    Counts add; the mean is the count-weighted sum of partial means divided by
    the total count, computed once per window.
    """
    p = partial_means.select(
        "title",
        "day",
        F.col("count").alias("n"),
        F.round(F.col("count") * F.col("avg_rate")).alias("s"),  # rates are whole numbers
    )
    return _window_rows(sliding_totals(p, days), days)


def _window_rows(totals: DataFrame, days: int | Column, *labels: str) -> DataFrame:
    return totals.select(
        *labels,
        timeutil.day_instant(F.col("start")).alias("window_start"),
        timeutil.day_instant(F.col("start") + days).alias("window_end"),
        "title",
        F.col("n").alias("count"),
        (F.col("s") / F.col("n")).alias("avg_rate"),
    )


def qualifying_windows(
    partials: DataFrame,
    days: int,
    min_count: int = DEFAULT_MIN_COUNT,
    min_mean: float = DEFAULT_MIN_MEAN,
) -> DataFrame:
    """``window_start, window_end, title, count, avg_rate`` of the windows meeting both thresholds.

    Thresholds are applied to whole segments of equal totals before they are
    expanded, so only qualifying windows are ever materialised.
    """
    return segment_windows(window_segments(partials.withColumn("days", F.lit(check_days(days)))), days, min_count, min_mean)


def segment_windows(segments: DataFrame, days: int, min_count: int, min_mean: float) -> DataFrame:
    """The windows of ``segments`` that meet both thresholds, as :func:`qualifying_windows` returns them."""
    kept = segments.filter(flagged(F.col("n"), F.col("s") / F.col("n"), min_count, min_mean))
    return _window_rows(expand_segments(kept), days)


def qualifying_windows_by_setting(partials: DataFrame, settings: DataFrame) -> DataFrame:
    """``setting_id`` and the columns of :func:`qualifying_windows` for every one of ``settings``.

    One pass computes the windows of all different lengths; the settings are
    then joined on their length and thresholds.  ``settings`` must have
    ``days`` of 1 or more.
    """
    lengths = settings.agg(F.collect_set("days").alias("lengths")).scalar()
    seg = window_segments(partials.withColumn("lengths", lengths).withColumn("days", F.explode("lengths")))
    reached = (F.col("n") >= F.col("min_count")) & (F.col("s") / F.col("n") >= F.col("min_mean"))
    kept = expand_segments(seg.join(settings, "days").filter(reached))
    return _window_rows(kept, F.col("days"), "setting_id")


def window_title_mean(typed: DataFrame, films: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """``window_start, window_end, title, count, avg_rate`` for every window holding ratings."""
    check_days(days)
    return _window_rows(sliding_totals(daily_title_partials(typed, films), days), days)


def flagged(count: Column, avg_rate: Column, min_count: int, min_mean: float) -> Column:
    """Both thresholds inclusive."""
    return (count >= F.lit(min_count)) & (avg_rate >= F.lit(float(min_mean)))


def anomaly_threshold(
    means: DataFrame, min_count: int = DEFAULT_MIN_COUNT, min_mean: float = DEFAULT_MIN_MEAN
) -> DataFrame:
    """``window_start, title, count, avg_rate, flagged`` for every title window."""
    return means.select(
        "window_start",
        "title",
        "count",
        "avg_rate",
        flagged(F.col("count"), F.col("avg_rate"), min_count, min_mean).alias("flagged"),
    )


def iso_window_bounds(means: DataFrame, tz: str = "UTC") -> DataFrame:
    """``start_ts, end_ts, window_start, window_end`` per distinct window, as local text in ``tz``."""
    w = means.select(F.col("window_start").alias("start_ts"), F.col("window_end").alias("end_ts")).distinct()
    return w.select(
        "start_ts",
        "end_ts",
        timeutil.iso_local(F.col("start_ts"), tz).alias("window_start"),
        timeutil.iso_local(F.col("end_ts"), tz).alias("window_end"),
    )


def anomalies(
    means: DataFrame,
    min_count: int = DEFAULT_MIN_COUNT,
    min_mean: float = DEFAULT_MIN_MEAN,
    tz: str = "UTC",
) -> DataFrame:
    """Qualifying title windows with ISO bounds: the anomaly report rows."""
    return means.filter(flagged(F.col("count"), F.col("avg_rate"), min_count, min_mean)).select(
        timeutil.iso_local(F.col("window_start"), tz).alias("window_start"),
        timeutil.iso_local(F.col("window_end"), tz).alias("window_end"),
        "title",
        "count",
        "avg_rate",
    )


def anomaly_episodes(
    typed: DataFrame,
    films: DataFrame,
    days: int = DEFAULT_DAYS,
    min_count: int = DEFAULT_MIN_COUNT,
    min_mean: float = DEFAULT_MIN_MEAN,
) -> DataFrame:
    """``title, episode_start, episode_end, windows, ratings, avg_rate, unique_users`` per anomaly episode.

    Qualifying windows of a title that overlap or touch form one episode.  Its
    ratings are joined by title and day, so that a much rated title is spread
    over its days.
    """
    seg = window_segments(daily_title_partials(typed, films).withColumn("days", F.lit(check_days(days))))
    seg = seg.filter(flagged(F.col("n"), F.col("s") / F.col("n"), min_count, min_mean))
    series = Window.partitionBy("title").orderBy("start")
    apart = F.col("start") > F.lag("last_start").over(series) + days
    episodes = (
        seg.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("episode", F.sum("apart").over(series))
        .groupBy("title", "episode")
        .agg(
            F.min("start").alias("first_day"),
            (F.max("last_start") + days).alias("end_day"),
            F.sum(F.col("last_start") - F.col("start") + 1).alias("windows"),
        )
    )
    by_day = episodes.withColumn("day", F.explode(F.sequence(F.col("first_day"), F.col("end_day") - 1)))
    rated = attach_titles(typed.select("film_id", "user_id", "rate", timeutil.utc_day(F.col("event_time")).alias("day")), films)
    totals = by_day.join(rated, ["title", "day"]).groupBy("title", "first_day", "end_day", "windows").agg(
        F.count("*").alias("ratings"),
        F.sum(F.col("rate").cast("decimal(38,0)")).cast("double").alias("s"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    return totals.select(
        "title",
        timeutil.iso_local(timeutil.day_instant(F.col("first_day"))).alias("episode_start"),
        timeutil.iso_local(timeutil.day_instant(F.col("end_day"))).alias("episode_end"),
        "windows",
        "ratings",
        (F.col("s") / F.col("ratings")).alias("avg_rate"),
        "unique_users",
    )
