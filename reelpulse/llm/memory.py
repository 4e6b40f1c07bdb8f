"""Memory of Python workers: tables kept from one task to the next, and how much text comes at once."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

#: Entries that the table holds at most; a full one starts afresh.
MOST_ENTRIES = 400_000
#: Text that a worker gets at once; it needs several times that for the copies and results.
BATCH = "2m"


def remembered(name: str, version: object) -> dict:
    """The worker's table, emptied if it was last used under another ``name`` or ``version``.

    It hangs on the interpreter itself, as the functions of this package are
    unpickled anew for every task.  There is only one, so that a worker that
    serves several operators in turn doesn't keep the tables of all.
    """
    kept = vars(sys).get("_reelpulse_remembered")
    if kept is None or kept[0] != (name, version):
        kept = sys._reelpulse_remembered = ((name, version), {})
    return kept[1]


def take_small_batches(spark: SparkSession) -> None:
    """Let workers get texts in batches of BATCH instead of 64 MB, from now on in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)
