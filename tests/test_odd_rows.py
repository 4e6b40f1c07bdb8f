"""Jobs over the odd data set: nulls, repeated rows and repeated keys."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelpulse.operators import stats
from reelpulse.plans import inputs
from reelpulse.plans import statistics as stats_jobs
from tests.test_reference_sql import CASES, _normalise


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd data set")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(odd):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{odd}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(n for n in CASES if n != "sliding_windows"))
def test_job_equals_reference_sql_on_odd_rows(spark, odd, odd_duck, name):
    job, sql = CASES[name]
    assert _normalise([tuple(r) for r in job(spark, odd).collect()]) == _normalise(odd_duck.execute(sql).fetchall())


def test_statistics_laws_on_odd_rows(spark, odd):
    typed = inputs.typed(spark, odd)
    films = inputs.films(spark, odd)
    final = stats.film_stats_final(typed, films).cache()
    assert final.filter(F.col("unique_users") > F.col("count_rate")).count() == 0
    assert final.agg(F.sum("count_rate")).first()[0] == typed.count()
    run = stats_jobs.running_stats(typed, films)
    last = (
        run.withColumn("k", F.row_number().over(Window.partitionBy("id", "month").orderBy(F.desc("count_rate"))))
        .filter("k = 1")
        .drop("k", "partition", "offset")
    )
    assert sorted(last.collect()) == sorted(final.collect())
