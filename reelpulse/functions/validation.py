"""Validation rules for rating messages.

A message ``date,film_id,user_id,rate`` is valid when it splits at every
comma into exactly four fields, fields 2-4 are plain ASCII digit strings that
fit a signed 64-bit integer, and field 1 is ``YYYY-M-D`` (one or two digits
for month and day) naming a real calendar date from year 1 on.  Nothing is
trimmed or unquoted and rates are not range-checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \A and \z: Java's $ would also match before a trailing line end.
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# A whole valid message: date shape and three digit fields, nothing else.
MESSAGE_SHAPE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2},[0-9]+,[0-9]+,[0-9]+\z"
# Any text as the date, and three digit fields.
DIGIT_FIELDS = r"\A[^,]*,[0-9]+,[0-9]+,[0-9]+\z"
ASCII_DIGITS = "0123456789"

# Rejection reasons, in the order the checks run.
NULL_VALUE = "null_value"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
VALID = "valid"


def split_fields(value: Column) -> Column:
    """Split at every comma, keeping empty and trailing fields."""
    return F.split(value, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The 1-based field ``index``; null when absent (no error on short arrays)."""
    return F.get(fields, index - 1)


def plain_integer(text: Column) -> Column:
    """A BIGINT when ``text`` is ASCII digits only and fits 64 bits, else null."""
    digits_only = (F.length(text) > 0) & (F.translate(text, ASCII_DIGITS, "") == "")
    return F.when(digits_only, text.try_cast("bigint"))


def calendar_date(text: Column, shape_checked: bool = False) -> Column:
    """A DATE when ``text`` is ``YYYY-M-D`` naming a real date from year 1 on, else null.

    A cast would take other forms too, but is several times as fast as parsing
    by a pattern; the shape is what keeps them out.
    """
    parsed = text.try_cast("date")
    ok = ~text.startswith("0000")
    if not shape_checked:
        ok = text.rlike(DATE_SHAPE) & ok
    return F.when(ok, parsed)


def valid_message(value: Column) -> Column:
    """True for a valid rating message (the fast single-regex form of the rules)."""
    return value.rlike(MESSAGE_SHAPE)


def passes_digit_checks(value: Column) -> Column:
    """True for four fields whose last three are 64-bit digit strings, whatever the date."""
    fields = split_fields(value)
    fits = [field(fields, i).try_cast("bigint").isNotNull() for i in (2, 3, 4)]
    return value.rlike(DIGIT_FIELDS) & fits[0] & fits[1] & fits[2]


def parsed_message(value: Column) -> Column:
    """Struct of the parsed message: fields, typed values and the first failed rule.

    Members: ``fields``, ``date`` (text), ``film_id``, ``user_id``, ``rate``,
    ``rating_date`` (DATE) and ``reason`` (null when the message is valid).
    """
    fields = split_fields(value)
    film_id = plain_integer(field(fields, 2))
    user_id = plain_integer(field(fields, 3))
    rate = plain_integer(field(fields, 4))
    date_text = field(fields, 1)
    rating_date = calendar_date(date_text)
    reason = (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(F.size(fields) != 4, F.lit(FIELD_COUNT))
        .when(film_id.isNull() | user_id.isNull() | rate.isNull(), F.lit(BAD_NUMBER))
        .when(rating_date.isNull(), F.lit(BAD_DATE))
    )
    return F.struct(
        fields.alias("fields"),
        date_text.alias("date"),
        film_id.alias("film_id"),
        user_id.alias("user_id"),
        rate.alias("rate"),
        rating_date.alias("rating_date"),
        reason.alias("reason"),
    )
