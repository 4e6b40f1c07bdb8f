"""Film catalogue jobs and title enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.functions import codecs
from reelpulse.operators import enrich, movies
from reelpulse.plans import inputs
from reelpulse.session import configure
from reelpulse.sources import catalogue, tables


def movies_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw field lists of every catalogue record after the header."""
    configure(spark)
    return catalogue.movies_csv_scan(tables.film_records(spark, root))


def clean_movies(spark: SparkSession, root: str) -> DataFrame:
    """Typed films (id, year, title) of every usable catalogue record."""
    configure(spark)
    return movies.clean_movies(tables.film_records(spark, root))


def dedupe_movies(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The film dimension, one film per id; written as a Parquet table to ``output`` if given."""
    dim = inputs.films(spark, root)
    if output:
        dim.write.mode("overwrite").parquet(output)
        return spark.read.parquet(output)
    return dim


def film_catalogue_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue records that do not reach the film dimension, with the reason."""
    configure(spark)
    return movies.film_catalogue_rejects(tables.film_records(spark, root))


def shared_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles borne by more than one film id."""
    return movies.shared_titles(inputs.films(spark, root))


def enrich_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every valid rating with its catalogue title (``Unknown`` for missing films)."""
    return enrich.enrich_titles(inputs.typed(spark, root), inputs.films(spark, root))


def unknown_film_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and users per film id missing from the catalogue."""
    return enrich.unknown_film_ratings(inputs.typed(spark, root), inputs.films(spark, root))


def enriched_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched rating as one JSON object."""
    enriched = enrich_titles(spark, root)
    return enriched.select("partition", "offset", codecs.enriched_json().alias("json"))
