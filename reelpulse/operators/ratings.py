"""Rating messages: splitting, validation, typing and delivery diagnostics.

A message is identified by its topic (partition, offset); rows sharing both
are redeliveries of one message and identical in every column.  Validation
runs before deduplication: copies share their value, so they are valid or
invalid together, and the deduplicating shuffle then moves only the compact
typed columns instead of raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import timeutil, validation

MESSAGE_KEY = ["partition", "offset"]
TYPED_COLUMNS = [
    "partition",
    "offset",
    "broker_ts",
    "date",
    "film_id",
    "user_id",
    "rate",
    "event_time",
]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages plus a ``m`` struct of parsed fields and the first failed rule."""
    return messages.withColumn("m", validation.parsed_message(F.col("value")))


def split_rating_lines(messages: DataFrame) -> DataFrame:
    """``partition, offset, fields``: each distinct message split at every comma."""
    return (
        messages.select(*MESSAGE_KEY, validation.split_fields(F.col("value")).alias("fields"))
        .dropDuplicates(MESSAGE_KEY)
    )


def filter_valid_ratings(messages: DataFrame) -> DataFrame:
    """Distinct messages with four fields whose last three are 64-bit digit strings."""
    shape_ok = validation.passes_digit_checks(F.col("value"))
    return messages.filter(shape_ok).select(*MESSAGE_KEY, "value").dropDuplicates(MESSAGE_KEY)


def assign_event_time(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """``partition, offset, date, event_time`` for every message passing the digit checks.

    ``event_time`` is the instant of local midnight in ``tz``; null when the
    date text is not a real date.
    """
    date_text = validation.field(validation.split_fields(F.col("value")), 1)
    return (
        messages.filter(validation.passes_digit_checks(F.col("value")))
        .select(
            *MESSAGE_KEY,
            date_text.alias("date"),
            timeutil.local_midnight(validation.calendar_date(date_text), tz).alias("event_time"),
        )
        .dropDuplicates(MESSAGE_KEY)
    )


def typed_values(df: DataFrame, keep: list[str], tz: str = "UTC") -> DataFrame:
    """``keep`` columns plus date, film_id, user_id, rate and event_time of each valid ``value``.

    One anchored regex settles field count, digits and date shape; only
    64-bit overflow and calendar validity remain to check.  A message is split
    and its fields are cast once: Spark doesn't move the checks on what
    ``inline`` returns to before it, where they would repeat that work.
    """
    date_text = validation.field(F.col("_fields"), 1)
    parsed = F.struct(
        date_text.alias("date"),
        *[validation.field(F.col("_fields"), i).try_cast("bigint").alias(c) for i, c in ((2, "film_id"), (3, "user_id"), (4, "rate"))],
        validation.calendar_date(date_text, shape_checked=True).alias("rating_date"),
    )
    typed = (
        df.filter(validation.valid_message(F.col("value")))
        .select(*keep, validation.split_fields(F.col("value")).alias("_fields"))
        .select(*keep, F.inline(F.array(parsed)))
        .filter(
            F.col("film_id").isNotNull()
            & F.col("user_id").isNotNull()
            & F.col("rate").isNotNull()
            & F.col("rating_date").isNotNull()
        )
    )
    return typed.select(
        *keep, "date", "film_id", "user_id", "rate", timeutil.local_midnight(F.col("rating_date"), tz).alias("event_time")
    )


def typed_ratings(messages: DataFrame, tz: str = "UTC", deduplicate: bool = True) -> DataFrame:
    """Valid ratings, one per distinct message, typed.

    Columns: partition, offset, broker_ts, date (text as sent), film_id,
    user_id, rate, event_time (midnight of the date in ``tz``).
    """
    typed = typed_values(messages, ["partition", "offset", "broker_ts"], tz)
    return typed.dropDuplicates(MESSAGE_KEY) if deduplicate else typed


def rejected_rating_lines(messages: DataFrame) -> DataFrame:
    """``partition, offset, value, reason`` for every distinct invalid message."""
    return (
        parse_messages(messages)
        .filter(F.col("m.reason").isNotNull())
        .select(*MESSAGE_KEY, "value", F.col("m.reason").alias("reason"))
        .dropDuplicates(MESSAGE_KEY)
    )


def message_outcomes(messages: DataFrame) -> DataFrame:
    """Every delivered row with its outcome: ``valid`` or the rejection reason."""
    return parse_messages(messages).select(
        *MESSAGE_KEY, F.coalesce(F.col("m.reason"), F.lit(validation.VALID)).alias("outcome")
    )


def rating_line_quality(messages: DataFrame) -> DataFrame:
    """``partition, outcome, messages, deliveries`` per topic partition and outcome.

    One pass: deliveries are counted per message first (a partial aggregate
    that also deduplicates), then summed per outcome.
    """
    per_message = message_outcomes(messages).groupBy("partition", "offset", "outcome").agg(
        F.count("*").alias("deliveries")
    )
    return per_message.groupBy("partition", "outcome").agg(
        F.count("*").alias("messages"), F.sum("deliveries").alias("deliveries")
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """``partition, offset, value, deliveries`` for messages delivered more than once."""
    return (
        messages.groupBy(*MESSAGE_KEY)
        .agg(F.first("value").alias("value"), F.count("*").alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )


def repeated_ratings(typed: DataFrame) -> DataFrame:
    """``rating_date, film_id, user_id, rate, messages`` held by two or more messages."""
    rating_date = timeutil.day_date(timeutil.utc_day(F.col("event_time"))).alias("rating_date")
    return (
        typed.groupBy(rating_date, "film_id", "user_id", "rate")
        .agg(F.count("*").alias("messages"))
        .filter(F.col("messages") >= 2)
    )
