"""Shared inputs of the jobs: messages, typed ratings and the film dimension."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import movies, ratings
from reelpulse.session import configure
from reelpulse.sources import tables


def messages(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return tables.rating_messages(spark, root)


def typed(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return ratings.typed_ratings(messages(spark, root), tz=tz)


def films(spark: SparkSession, root: str) -> DataFrame:
    """The film dimension, loaded once per run and kept for every join that uses it."""
    configure(spark)
    dim = movies.dedupe_movies(tables.film_records(spark, root))
    return dim.persist(StorageLevel.MEMORY_AND_DISK)
