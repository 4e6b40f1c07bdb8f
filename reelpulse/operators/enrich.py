"""Title enrichment: a many-to-one left join from ratings to the film dimension.

The dimension is broadcast only after its row count has been checked
against ``max_broadcast_rows``; a larger dimension falls back to a shuffled
join, where adaptive execution splits hot film ids.  Aggregating jobs call
:func:`attach_titles` after their aggregation, so the join touches one row
per film and window instead of one per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import timeutil

UNKNOWN_TITLE = "Unknown"
# Largest film dimension that is broadcast to every task.  The catalogue has
# about 18 thousand films; a million (id, title) rows is still a few tens of MB.
MAX_BROADCAST_ROWS = 1_000_000


def sized_for_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows."""
    if dim.isStreaming:
        return dim
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim


def title_lookup(films: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``_film_id, _title`` from the film dimension, broadcast when small enough."""
    lookup = films.select(F.col("id").alias("_film_id"), F.col("title").alias("_title"))
    return sized_for_broadcast(lookup, max_rows)


def attach_titles(
    df: DataFrame,
    films: DataFrame,
    id_col: str = "film_id",
    out_col: str = "title",
    max_rows: int = MAX_BROADCAST_ROWS,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Add the dimension title of ``id_col``; ``Unknown`` when the id is missing.

    Row count is preserved: the dimension has one row per id.  An empty
    catalogue title stays empty.
    """
    lookup = lookup if lookup is not None else title_lookup(films, max_rows)
    joined = df.join(lookup, df[id_col] == lookup["_film_id"], "left")
    title = F.when(F.col("_film_id").isNull(), F.lit(UNKNOWN_TITLE)).otherwise(F.col("_title"))
    return joined.withColumn(out_col, title).drop("_film_id", "_title")


def enrich_titles(typed: DataFrame, films: DataFrame, **kw) -> DataFrame:
    """Typed ratings (without their broker time) plus ``title``; one output row per input row."""
    return attach_titles(typed, films, **kw).select(*[c for c in typed.columns if c != "broker_ts"], "title")


def unknown_film_ratings(typed: DataFrame, films: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``film_id, ratings, users, first_date, last_date`` for ids the catalogue lacks.

    The anti join runs first (broadcast when the dimension is small), so only
    the small share of unmatched ratings reaches the aggregation shuffle.
    """
    ids = sized_for_broadcast(films.select(F.col("id").alias("film_id")), max_rows)
    day = timeutil.utc_day(F.col("event_time"))
    return (
        typed.join(ids, "film_id", "left_anti")
        .groupBy("film_id")
        .agg(
            F.count("*").alias("ratings"),
            F.count_distinct("user_id").alias("users"),
            timeutil.day_date(F.min(day)).alias("first_date"),
            timeutil.day_date(F.max(day)).alias("last_date"),
        )
    )
