"""Result stores: documents, compaction, rebuilds, incremental upserts, codecs."""

import json
import os

import pytest

from reelpulse.functions import codecs
from reelpulse.operators import movies, ratings, stats
from reelpulse.plans import statistics as stats_jobs
from reelpulse.plans import storage
from reelpulse.schemas import STATS, STATS_COLUMNS
from reelpulse.sources import documents
from tests.conftest import film_records, messages
from tests.test_statistics import FILMS, RATINGS


def _inputs(spark):
    return ratings.typed_ratings(messages(spark, RATINGS)), movies.dedupe_movies(film_records(spark, FILMS))


def test_documents_round_trip_and_insert_only(spark, scratch):
    typed, films = _inputs(spark)
    final = stats.film_stats_final(typed, films)
    documents.insert_documents(final, f"{scratch}/docs")
    docs = documents.scan_documents(spark, f"{scratch}/docs")
    assert sorted(docs.drop("_id").collect()) == sorted(final.collect())
    assert docs.select("_id").distinct().count() == docs.count()
    documents.insert_documents(final, f"{scratch}/docs")
    assert documents.scan_documents(spark, f"{scratch}/docs").count() == 2 * final.count()


def test_compacted_log_equals_final(spark, scratch):
    typed, films = _inputs(spark)
    documents.insert_documents(stats_jobs.running_stats(typed, films).select(*STATS_COLUMNS), f"{scratch}/log")
    compact = storage.compact_stats_log(documents.scan_documents(spark, f"{scratch}/log"))
    assert sorted(compact.collect()) == sorted(stats.film_stats_final(typed, films).collect())


def test_rebuild_replaces_instead_of_adding(spark, scratch):
    typed, films = _inputs(spark)
    final = stats.film_stats_final(typed, films)
    store = f"{scratch}/rebuilt"
    assert documents.read_snapshot(spark, store).count() == 0
    documents.replace_snapshot(final, store)
    documents.replace_snapshot(final, store)
    got = documents.read_snapshot(spark, store).select(*STATS_COLUMNS)
    assert sorted(got.collect()) == sorted(final.collect())


def test_incremental_runs_equal_one_full_run(spark, scratch):
    films = movies.dedupe_movies(film_records(spark, FILMS))
    first = messages(spark, RATINGS[:4])
    later = messages(spark, RATINGS[4:], start_offset=4)
    state = f"{scratch}/incremental"
    storage.incremental_update(spark, first, state)
    # The second run sees the old messages again (a redelivery) plus new ones.
    storage.incremental_update(spark, first.unionByName(later), state)
    storage.incremental_update(spark, first.unionByName(later), state)
    got = storage.incremental_table(spark, state, films)
    full = stats.film_stats_final(ratings.typed_ratings(messages(spark, RATINGS)), films)
    assert sorted(got.collect()) == sorted(full.collect())


def test_incremental_runs_read_and_write_only_what_is_new(spark, scratch):
    topic_dump, state = f"{scratch}/topic", f"{scratch}/state"
    messages(spark, ["2003-01-05,1,10,4", "2003-06-05,1,10,4", "not a rating"]).write.parquet(topic_dump)
    storage.incremental_update(spark, spark.read.parquet(topic_dump), state)
    before = storage.IncrementalState.read(spark, state)
    assert before.offsets == {0: 2}
    plan = before.unread(spark.read.parquet(topic_dump))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(offset,2)" in plan.split("PushedFilters")[1]
    messages(spark, ["2003-06-06,1,11,2"], start_offset=3).write.mode("append").parquet(topic_dump)
    storage.incremental_update(spark, spark.read.parquet(topic_dump), state)
    after = storage.IncrementalState.read(spark, state)
    assert sum(after.windows[w] != before.windows[w] for w in before.windows) == 1
    films = movies.dedupe_movies(film_records(spark, FILMS))
    assert sorted(r["count_rate"] for r in storage.incremental_table(spark, state, films).collect()) == [1, 2]
    storage.incremental_update(spark, spark.read.parquet(topic_dump), state)
    assert storage.IncrementalState.read(spark, state) == after


def test_old_snapshots_go_but_not_the_current_one(spark, scratch):
    typed, films = _inputs(spark)
    final, store = stats.film_stats_final(typed, films), f"{scratch}/snapshots"
    for _ in range(3):
        documents.replace_snapshot(final, store)
    kept = [tuple(r) for r in documents.snapshot_history(spark, store).orderBy("snapshot").collect()]
    assert kept == [(2, final.count(), False), (3, final.count(), True)]
    documents._made.clear()  # as in a new process, which may not remove others' snapshots
    documents.replace_snapshot(final, store, keep=1)
    assert [r["snapshot"] for r in documents.snapshot_history(spark, store).collect()] == [2, 3, 4]
    with pytest.raises(ValueError):
        documents.replace_snapshot(final, store, keep=0)


def test_json_documents_decode_back(spark):
    typed, films = _inputs(spark)
    final = stats.film_stats_final(typed, films)
    encoded = final.select(codecs.json_object(*STATS_COLUMNS).alias("json"))
    for r in encoded.collect():
        doc = json.loads(r["json"])
        assert list(doc) == STATS_COLUMNS
        assert isinstance(doc["sum_rate"], float)
    decoded = codecs.decode_columns(encoded, "json", STATS)
    assert sorted(decoded.collect()) == sorted(final.collect())


def test_decoding_tolerates_odd_documents(spark):
    # Made-up documents: reordered, missing and mistyped members, and junk.
    texts = [
        '{"month": "2000-01", "id": 3, "extra": 1, "title": "B", "count_rate": 2, "sum_rate": 7, "unique_users": 1}',
        '{"id": "x", "title": "C"}',
        "not json",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "json string")
    rows = codecs.decode_columns(df, "json", STATS).collect()
    assert tuple(rows[0]) == (3, "B", "2000-01", 2, 7.0, 1)
    assert rows[1]["id"] is None and rows[1]["title"] == "C"
    assert all(v is None for v in rows[2])
