"""The film catalogue file: raw records to parsed field lists.

The catalogue is one CSV file (``id,year,title``) whose records are stored
one per row with their position.  It is a fixed-size dimension, so the whole
parse runs in one Arrow-batched Python pass per partition: UTF-8 decoding
that silently drops invalid bytes, then standard CSV parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.csvrecords import csv_fields_udf, utf8_ignoring_errors_udf


def decoded_records(records: DataFrame) -> DataFrame:
    """``pos, text``: every record decoded as UTF-8 with invalid bytes removed."""
    return records.select("pos", utf8_ignoring_errors_udf(F.col("record")).alias("text"))


def catalogue_fields(records: DataFrame) -> DataFrame:
    """``pos, text, fields`` for every record, the header included."""
    decoded = decoded_records(records)
    return decoded.select("pos", "text", csv_fields_udf(F.col("text")).alias("fields"))


def movies_csv_scan(records: DataFrame) -> DataFrame:
    """``pos, fields`` for every record after the first (the header)."""
    return catalogue_fields(records).filter(F.col("pos") != 0).select("pos", "fields")
