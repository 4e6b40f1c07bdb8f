"""Record layouts shared by batch and streaming jobs."""

from pyspark.sql import types as T

# A rating message as the topic delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# One physical line of the CSV rating archive.
ARCHIVE_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# One raw record of the film catalogue file.
FILM_RECORD = T.StructType(
    [T.StructField("pos", T.LongType()), T.StructField("record", T.BinaryType())]
)

# Anomaly-detector parameter sets.
DETECTOR_SETTING = T.StructType(
    [
        T.StructField("setting_id", T.LongType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("min_count", T.IntegerType()),
        T.StructField("min_mean", T.DoubleType()),
    ]
)

# Final or running statistics of one film and 31-day window.
STATS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("count_rate", T.LongType()),
        T.StructField("sum_rate", T.DoubleType()),
        T.StructField("unique_users", T.LongType()),
    ]
)

STATS_COLUMNS = [f.name for f in STATS.fields]

# An anomaly as published on the anomaly topic.
ANOMALY = T.StructType(
    [
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("avg_rate", T.DoubleType()),
    ]
)

ANOMALY_COLUMNS = [f.name for f in ANOMALY.fields]

# A stored statistics document: the statistics plus a generated identifier.
STATS_DOCUMENT = T.StructType([T.StructField("_id", T.StringType())] + STATS.fields)
