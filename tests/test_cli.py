"""The command-line entry point: argument checks and a batch job run."""

import pytest

from reelpulse.__main__ import build_parser, run
from reelpulse.sources import documents


def test_unknown_mode_is_rejected(spark, small, scratch):
    args = build_parser().parse_args(["stats", "--root", small, "--mode", "B", "--store", f"{scratch}/s"])
    with pytest.raises(ValueError):
        run(args, spark)


def test_days_below_one_are_rejected_before_reading(spark, scratch):
    args = build_parser().parse_args(["anomalies", "--root", f"{scratch}/missing", "--days", "0"])
    with pytest.raises(ValueError):
        run(args, spark)


def test_final_statistics_job_appends_documents(spark, small, scratch):
    args = build_parser().parse_args(["stats", "--root", small, "--mode", "C", "--store", f"{scratch}/s"])
    run(args, spark)
    first = documents.scan_documents(spark, f"{scratch}/s").count()
    run(args, spark)
    assert documents.scan_documents(spark, f"{scratch}/s").count() == 2 * first > 0
