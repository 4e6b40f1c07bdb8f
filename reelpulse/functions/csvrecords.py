"""CSV record parsing.

Records follow standard CSV rules: comma separator, optional double quotes,
a doubled quote inside quotes is one quote, quoted fields may hold commas and
newlines, nothing is trimmed.  :func:`record_fields` applies these rules with
built-in functions; :func:`csv_record_fields` is the same for one text in Python.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's code with the UDFs, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def csv_record_fields(text: str | None) -> list[str] | None:
    """Fields of the first CSV record in ``text``; ``[]`` for an empty record."""
    if text is None:
        return None
    for row in csv.reader(io.StringIO(text, newline="")):
        return row
    return []


def utf8_ignoring_errors(raw: bytes | None) -> str | None:
    """Decode UTF-8, silently dropping bytes that are not valid UTF-8."""
    if raw is None:
        return None
    return bytes(raw).decode("utf-8", errors="ignore")


@F.pandas_udf(T.ArrayType(T.StringType()))
def csv_fields_udf(texts: pd.Series) -> pd.Series:
    return texts.map(csv_record_fields)


@F.pandas_udf(T.StringType())
def utf8_ignoring_errors_udf(raws: pd.Series) -> pd.Series:
    return raws.map(utf8_ignoring_errors)


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return, which belongs to the line end."""
    return F.regexp_replace(line, "\r\\z", "")


def has_quote(text: Column) -> Column:
    return F.instr(text, '"') > 0


def unquoted_fields(text: Column) -> Column:
    """Fields of a record known to hold no quote: a plain comma split.

    An empty record has no fields at all.
    """
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ",", -1))


#: One field behind its comma: quoted, perhaps with text after the closing quote, or plain up to a comma or line end.
_FIELD = r'\G,("[^"]*+(?:""[^"]*+)*+(?:"[^,\r\n]*+)?+|[^,\r\n]*+)'
_QUOTED = r'\A"([^"]*+(?:""[^"]*+)*+)'


def _unquoted(field: Column) -> Column:
    inside = F.regexp_extract(field, _QUOTED, 1)
    after = F.substring(field, F.length(inside) + 3, F.length(field))
    return F.when(field.startswith('"'), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after)).otherwise(field)


def record_fields(text: Column) -> Column:
    """Fields of the first CSV record in ``text``; an empty record has none.

    Only records with a quote need the pattern; the others are split at commas.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    quoted = F.when(text.rlike(r"\A[\r\n]"), F.array().cast("array<string>")).otherwise(F.transform(found, _unquoted))
    return F.when(has_quote(text), quoted).otherwise(unquoted_fields(text))
