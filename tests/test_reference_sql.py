"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from reelpulse.plans import anomalies, statistics, validation, watermarks

CASES = {
    "typed_ratings": (validation.typed_ratings, validation.TYPED_RATINGS_SQL),
    "split_rating_lines": (validation.split_rating_lines, validation.SPLIT_RATING_LINES_SQL),
    "filter_valid_ratings": (validation.filter_valid_ratings, validation.FILTER_VALID_RATINGS_SQL),
    "assign_event_time": (validation.assign_event_time, validation.ASSIGN_EVENT_TIME_SQL),
    "rejected_rating_lines": (validation.rejected_rating_lines, validation.REJECTED_RATING_LINES_SQL),
    "rating_line_quality": (validation.rating_line_quality, validation.RATING_LINE_QUALITY_SQL),
    "redelivered_messages": (validation.redelivered_messages, validation.REDELIVERED_MESSAGES_SQL),
    "repeated_ratings": (validation.repeated_ratings, validation.REPEATED_RATINGS_SQL),
    "tumbling_windows": (statistics.tumbling_windows, statistics.TUMBLING_WINDOWS_SQL),
    "window_distinct_users": (statistics.window_distinct_users, statistics.WINDOW_DISTINCT_USERS_SQL),
    "window_month_label": (statistics.window_month_label, statistics.WINDOW_MONTH_LABEL_SQL),
    "event_watermark": (watermarks.event_watermark, watermarks.EVENT_WATERMARK_SQL),
    "late_data_policy": (watermarks.late_data_policy, watermarks.LATE_DATA_POLICY_SQL),
    "emit_on_close": (watermarks.emit_on_close, watermarks.EMIT_ON_CLOSE_SQL),
    "sliding_windows": (anomalies.sliding_windows, anomalies.SLIDING_WINDOWS_SQL),
}


def _normalise(rows):
    out = []
    for r in rows:
        t = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            if getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            if isinstance(v, list):
                v = tuple(v)
            t.append(v)
        out.append(tuple(t))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(small):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{small}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, small, duck, name):
    job, sql = CASES[name]
    expected = _normalise(duck.execute(sql).fetchall())
    got = _normalise([tuple(r) for r in job(spark, small).collect()])
    assert got == expected
