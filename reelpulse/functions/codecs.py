"""JSON encoders and decoders for published messages and stored documents.

Field names and order follow the published record layouts.  Spark writes
doubles with a fractional part (``17.0``) and leaves non-ASCII text
unescaped; consumers compare parsed values, not bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.schemas import ANOMALY, STATS

ENRICHED_JSON_FIELDS = ["date", "film_id", "user_id", "rate", "title"]


def json_object(*cols: str) -> Column:
    """A JSON object with the given columns as members, in order."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def stats_json(df: DataFrame) -> Column:
    return json_object(*[f.name for f in STATS.fields])


def anomaly_json(df: DataFrame) -> Column:
    return json_object(*[f.name for f in ANOMALY.fields])


def enriched_json() -> Column:
    return json_object(*ENRICHED_JSON_FIELDS)


def decode_object(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object into ``schema``.

    Members that are missing or of the wrong kind become null; text that is
    not a JSON object becomes a struct of nulls.
    """
    return F.from_json(text, schema, {"mode": "PERMISSIVE"})


def decode_columns(df: DataFrame, text_col: str, schema: T.StructType) -> DataFrame:
    parsed = decode_object(F.col(text_col), schema).alias("_doc")
    return df.select(parsed).select(*[F.col(f"_doc.{f.name}").alias(f.name) for f in schema.fields])
