"""Streaming DataFrame pipelines: messages in, result rows out.

These functions only declare the streaming plans; :mod:`reelpulse.streaming.jobs`
attaches sources, sinks and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import codecs
from reelpulse.schemas import ANOMALY_COLUMNS

def with_closing_batch(messages: DataFrame) -> DataFrame:
    """``messages`` as they are, in a stream that runs one more batch, without messages, after it has read the last ones.

    Spark runs such a batch only for a query with a watermark and state of its
    own.  A count of each batch's messages is the state here; it adds no rows.
    """
    timed = messages.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", "0 seconds")
    counts = timed.groupBy("read_at").count().where("count < 0")
    return timed.drop("read_at").union(counts.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in messages.schema]))


def anomaly_messages(anomaly_rows: DataFrame) -> DataFrame:
    return anomaly_rows.select(codecs.json_object(*ANOMALY_COLUMNS).alias("value"))
