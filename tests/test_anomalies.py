"""Sliding-window title means and the anomaly report."""

from pyspark.sql import functions as F

from reelpulse.operators import anomalies, movies, ratings
from reelpulse.plans import anomalies as anomaly_jobs
from reelpulse.plans import inputs
from tests.test_statistics import FILMS, RATINGS
from tests.conftest import film_records, messages

GOLDEN = [
    ("2000-01-16T00:00:00", "2000-01-18T00:00:00", "Alpha", 4, 4.0),
    ("2000-01-17T00:00:00", "2000-01-19T00:00:00", "Unknown", 2, 4.5),
    ("2000-01-18T00:00:00", "2000-01-20T00:00:00", "Unknown", 2, 4.5),
]


def _golden(spark, tz="UTC"):
    typed = ratings.typed_ratings(messages(spark, RATINGS), tz=tz)
    return typed, movies.dedupe_movies(film_records(spark, FILMS))


def test_golden_anomalies_with_inclusive_thresholds(spark):
    typed, films = _golden(spark)
    means = anomalies.window_title_mean(typed, films, 2)
    got = sorted(tuple(r) for r in anomalies.anomalies(means, 2, 4.0).collect())
    assert got == GOLDEN


def test_local_time_zone_bounds(spark):
    typed, films = _golden(spark, "Europe/Warsaw")
    means = anomalies.window_title_mean(typed, films, 2)
    got = sorted(tuple(r) for r in anomalies.anomalies(means, 2, 4.0, tz="Europe/Warsaw").collect())
    assert got[0] == ("2000-01-15T01:00:00", "2000-01-17T01:00:00", "Alpha", 4, 4.0)


def test_days_below_one_are_rejected():
    import pytest

    with pytest.raises(ValueError):
        anomalies.check_days(0)


def _explode_means(typed, films, days):
    """Every rating copied into each of its D windows, then grouped: the direct definition."""
    from reelpulse.operators.enrich import attach_titles

    day = F.floor(F.unix_seconds("event_time") / 86400)
    exploded = attach_titles(typed, films).select(
        "title", "rate", F.explode(F.sequence(day - (days - 1), day)).alias("s")
    )
    return exploded.groupBy("title", "s").agg(F.count("*").alias("n"), F.sum("rate").alias("t"))


def test_range_frame_equals_direct_expansion(spark, small):
    typed = inputs.typed(spark, small)
    films = inputs.films(spark, small)
    for days in (1, 3, 30):
        frame = anomalies.window_title_mean(typed, films, days).select(
            "title",
            (F.unix_seconds("window_start") / 86400).cast("long").alias("s"),
            F.col("count").alias("n"),
            "avg_rate",
        )
        direct = _explode_means(typed, films, days).select("title", "s", "n", (F.col("t") / F.col("n")).alias("avg_rate"))
        assert sorted(frame.collect()) == sorted(direct.collect())
        total = frame.agg(F.sum("n")).first()[0]
        assert total == days * typed.count()


def test_merged_partial_means_equal_direct_means(spark, small):
    typed = inputs.typed(spark, small)
    films = inputs.films(spark, small)
    merged = {(r["window_start"], r["title"]): r for r in anomalies.merge_weighted_means(
        anomalies.daily_partial_means(typed, films), 7).collect()}
    direct = {(r["window_start"], r["title"]): r for r in anomalies.window_title_mean(typed, films, 7).collect()}
    assert merged.keys() == direct.keys()
    for k, r in merged.items():
        assert r["count"] == direct[k]["count"]
        assert abs(r["avg_rate"] - direct[k]["avg_rate"]) < 1e-9


def test_raising_thresholds_never_adds_rows(spark, small):
    typed = inputs.typed(spark, small)
    means = anomalies.window_title_mean(typed, inputs.films(spark, small), 7).cache()
    low = {(r[0], r[2]) for r in anomalies.anomalies(means, 2, 3.0).collect()}
    high = {(r[0], r[2]) for r in anomalies.anomalies(means, 3, 3.5).collect()}
    assert high <= low


def test_every_setting_equals_a_run_of_its_own(spark, small):
    found = anomaly_jobs.rating_anomalies_by_setting(spark, small)
    settings = spark.read.parquet(f"{small}/detector_settings.parquet")
    assert found.join(settings, "setting_id").where("days < 1").isEmpty()
    for s in settings.where("days >= 1 and min_count > 0 and min_mean > 3").orderBy("min_count").limit(2).collect():
        alone = anomaly_jobs.rating_anomalies(spark, small, s["days"], s["min_count"], s["min_mean"])
        own = found.where(F.col("setting_id") == s["setting_id"]).drop("setting_id")
        assert sorted(map(tuple, own.collect())) == sorted(map(tuple, alone.collect()))
