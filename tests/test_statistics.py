"""Windowed film statistics: final rows, running log, windows and laws."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelpulse.operators import movies, ratings, stats
from reelpulse.plans import inputs
from reelpulse.plans import statistics as stats_jobs
from tests.conftest import film_records, messages

# Made-up films and ratings: two films share the title Alpha, films 8 and 9
# are missing from the catalogue, and a window boundary falls on 2000-01-18.
FILMS = ["1,1999,Alpha", "2,1999,Alpha", "3,1999,Beta"]
RATINGS = [
    "2000-01-16,1,10,5",
    "2000-01-17,1,10,3",
    "2000-01-17,1,11,4",
    "2000-01-17,2,12,4",
    "2000-01-18,1,10,2",
    "2000-01-18,8,13,5",
    "2000-01-18,9,14,4",
    "2000-01-18,3,15,5",
]
RUNNING = [
    (1, "Alpha", "1999-12", 1, 5.0, 1),
    (1, "Alpha", "1999-12", 2, 8.0, 1),
    (1, "Alpha", "1999-12", 3, 12.0, 2),
    (2, "Alpha", "1999-12", 1, 4.0, 1),
    (1, "Alpha", "2000-01", 1, 2.0, 1),
    (8, "Unknown", "2000-01", 1, 5.0, 1),
    (9, "Unknown", "2000-01", 1, 4.0, 1),
    (3, "Beta", "2000-01", 1, 5.0, 1),
]


def _golden(spark):
    return ratings.typed_ratings(messages(spark, RATINGS)), movies.dedupe_movies(film_records(spark, FILMS))


def test_final_statistics(spark):
    typed, films = _golden(spark)
    got = sorted(tuple(r) for r in stats.film_stats_final(typed, films).collect())
    assert got == sorted(RUNNING[2:])


def test_running_statistics_log(spark):
    typed, films = _golden(spark)
    rows = stats_jobs.running_stats(typed, films).orderBy("offset").collect()
    assert [tuple(r)[2:] for r in rows] == RUNNING
    assert [r["offset"] for r in rows] == list(range(8))


def test_running_statistics_with_tiny_chunks(spark):
    typed, films = _golden(spark)
    rows = stats_jobs.running_stats(typed, films, chunks=3).orderBy("offset").collect()
    assert [tuple(r)[2:] for r in rows] == RUNNING


def test_local_time_zone_moves_ratings_to_the_previous_window(spark):
    typed = ratings.typed_ratings(messages(spark, RATINGS), tz="Europe/Warsaw")
    films = movies.dedupe_movies(film_records(spark, FILMS))
    months = {r["month"] for r in stats.film_stats_final(typed, films).collect()}
    assert months == {"1999-12"}


def test_tumbling_window_bounds(spark):
    typed = ratings.typed_ratings(messages(spark, ["2000-01-05,1,10,5", "2000-01-18,1,10,5"]))
    rows = {r["offset"]: (r["window_start"], r["window_end"]) for r in stats.tumbling_windows(typed).collect()}
    assert rows[0] == (dt.datetime(1999, 12, 18), dt.datetime(2000, 1, 18))
    assert rows[1] == (dt.datetime(2000, 1, 18), dt.datetime(2000, 2, 18))


def test_month_calendar_has_empty_windows(spark):
    typed = ratings.typed_ratings(messages(spark, ["2000-01-05,1,10,5", "2000-04-05,1,10,5"]))
    rows = stats.window_month_label(typed).orderBy("window_start").collect()
    assert [(r["month"], r["ratings"]) for r in rows] == [("1999-12", 1), ("2000-01", 0), ("2000-02", 0), ("2000-03", 1)]


def test_laws_on_the_smallest_data_set(spark, small):
    typed = inputs.typed(spark, small)
    films = inputs.films(spark, small)
    final = stats.film_stats_final(typed, films)
    assert final.filter(F.col("unique_users") > F.col("count_rate")).count() == 0
    assert final.agg(F.sum("count_rate")).first()[0] == typed.count()
    assert final.select("id", "month").distinct().count() == final.count()
    without = stats.window_count_sum(typed, films)
    assert sorted(without.collect()) == sorted(final.drop("unique_users").collect())


def test_running_last_rows_equal_final(spark, small):
    typed = inputs.typed(spark, small)
    films = inputs.films(spark, small)
    run = stats_jobs.running_stats(typed, films)
    assert run.count() == typed.count()
    last = (
        run.withColumn("k", F.row_number().over(Window.partitionBy("id", "month").orderBy(F.desc("count_rate"))))
        .filter("k = 1")
        .drop("k", "partition", "offset")
    )
    assert sorted(last.collect()) == sorted(stats.film_stats_final(typed, films).collect())


def test_approximate_users_stay_within_bounds(spark, small):
    typed = inputs.typed(spark, small)
    films = inputs.films(spark, small)
    exact = {(r["id"], r["month"]): r for r in stats.film_stats_final(typed, films).collect()}
    approx = stats.film_stats_approx_users(typed, films).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["id"], r["month"])]
        assert r["count_rate"] == e["count_rate"] and r["sum_rate"] == e["sum_rate"]
        assert abs(r["unique_users_approx"] - e["unique_users"]) <= max(2, 0.05 * e["unique_users"])
        assert r["unique_users_approx"] <= r["count_rate"]


def test_mode_is_checked():
    import pytest

    with pytest.raises(ValueError):
        stats_jobs.check_mode("B")
