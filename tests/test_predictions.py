"""Expected rates, recommendations and anomaly episodes."""

from pyspark.sql import functions as F

from reelpulse.operators import anomalies, movies, ratings
from reelpulse.plans import anomalies as anomaly_jobs
from tests.conftest import film_records, messages
from tests.test_statistics import FILMS, RATINGS


def test_episodes_of_overlapping_windows(spark):
    typed = ratings.typed_ratings(messages(spark, RATINGS))
    films = movies.dedupe_movies(film_records(spark, FILMS))
    got = sorted(tuple(r) for r in anomalies.anomaly_episodes(typed, films, 2, 2, 4.0).collect())
    assert got == [
        ("Alpha", "2000-01-16T00:00:00", "2000-01-18T00:00:00", 1, 4, 4.0, 3),
        ("Unknown", "2000-01-17T00:00:00", "2000-01-20T00:00:00", 2, 2, 4.5, 2),
    ]


def test_episodes_cover_every_anomaly(spark, small):
    windows = anomaly_jobs.rating_anomalies(spark, small, 7, 3, 4.0)
    episodes = anomaly_jobs.anomaly_episodes(spark, small, 7, 3, 4.0)
    assert episodes.agg(F.sum("windows")).first()[0] == windows.count()
