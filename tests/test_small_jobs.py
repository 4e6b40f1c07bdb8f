"""Jobs that only reshape or store what others compute, each with a few expected rows."""

import json
import os

import pytest

from reelpulse import session
from reelpulse.operators import anomalies
from reelpulse.plans import anomalies as anomaly_jobs
from reelpulse.plans import catalogue, inputs, statistics, storage


def test_partial_means_are_the_enriched_ratings(spark, small):
    found = anomaly_jobs.seed_partial_means(spark, small)
    rated = catalogue.enrich_titles(spark, small).selectExpr("partition", "offset", "title", "double(rate) AS avg_rate", "1L AS count")
    assert sorted(found.select(rated.columns).collect()) == sorted(rated.collect())


def test_threshold_flags_the_anomalies(spark, small):
    limits = (anomalies.DEFAULT_MIN_COUNT, anomalies.DEFAULT_MIN_MEAN)
    rows = anomaly_jobs.anomaly_threshold(spark, small).collect()
    assert all(r["flagged"] == (r["count"] >= limits[0] and r["avg_rate"] >= limits[1]) for r in rows)
    assert sum(r["flagged"] for r in rows) == anomaly_jobs.rating_anomalies(spark, small).count()


def test_bounds_as_text(spark, small):
    for r in anomaly_jobs.iso_window_bounds(spark, small).limit(50).collect():
        assert r["window_start"] == r["start_ts"].isoformat() and r["window_end"] == r["end_ts"].isoformat()


def test_anomalies_as_messages(spark, small, scratch):
    expected = sorted(map(tuple, anomaly_jobs.rating_anomalies(spark, small).collect()))
    encoded = [json.loads(r[0]) for r in anomaly_jobs.anomalies_to_json(spark, small).select("json").collect()]
    assert sorted(tuple(d.values()) for d in encoded) == expected
    storage.anomaly_topic_sink(spark, small, f"{scratch}/topic")
    assert sorted(map(tuple, storage.anomaly_feed_scan(spark, small, f"{scratch}/topic").collect())) == expected


def test_an_impossible_date_stops_the_strict_job(spark, small):
    with pytest.raises(statistics.ImpossibleDateError, match="impossible rating date"):
        statistics.film_stats_strict_dates(spark, small)


def test_shuffles_of_a_long_table_start_with_more_partitions(spark, small, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_BYTES", 10_000)
    try:
        inputs.messages(spark, small)
        partitions = int(spark.conf.get(session.FIRST_PARTITIONS))
        assert partitions == os.path.getsize(f"{small}/rating_messages.parquet") // 10_000 > 8
        inputs.films(spark, small)
        assert int(spark.conf.get(session.FIRST_PARTITIONS)) >= partitions
    finally:
        spark.conf.unset(session.FIRST_PARTITIONS)
