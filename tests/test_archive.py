"""The CSV rating archive: parsing, bad lines, replay and backfills."""

import os
import random

import pytest
from pyspark.sql import functions as F

from reelpulse.functions.csvrecords import csv_record_fields, record_fields

# Made-up archive lines: (file, line number, text).
LINES = [
    ("b.csv", 1, "date,film,user,rating"),
    ("b.csv", 2, "2003-01-02,1,7,4"),
    ("a.csv", 1, "Date;Film;User;Rate"),
    ("a.csv", 2, '"2003-01-02","1","8","5"'),
    ("a.csv", 3, '2003-01-03,"42,3",9,1'),
    ("a.csv", 4, "2003-01-03,1,9,3\r"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "2003-01-03;1;9;3"),
    ("a.csv", 7, "2003-01-03,1,9,3,"),
    ("a.csv", 8, "2003-01-03,1,9,3"),
    ("notes.txt", 2, "2003-01-03,1,9,3"),
    ("sub/c.csv", 2, "2003-01-03,1,9,3"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_fields_equal_those_of_the_csv_module(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices('"",,ab \r\n', k=rng.randrange(12))) for _ in range(4_000)]
    texts = [t for t in texts if '"' in t] + ["", ",", "a,b,", '"' + "x" * 100_000 + '""' * 10_000 + '",1']
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", record_fields(F.col("text")).alias("fields"))
    wrong = [(r.text, r.fields) for r in rows.collect() if r.fields != csv_record_fields(r.text)]
    assert not wrong, wrong[:5]
