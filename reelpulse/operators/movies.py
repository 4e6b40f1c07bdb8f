"""Film dimension: typed films, one per id, and catalogue diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelpulse.sources.catalogue import catalogue_fields

# Characters Python's str.strip() removes: the whitespace the catalogue loader
# strips from titles (ASCII and Unicode spaces, separators and line ends).
PY_WHITESPACE = (
    "\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680"
    "\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
)
_STRIP = f"\\A[{PY_WHITESPACE}]+|[{PY_WHITESPACE}]+\\z"
# A film id: optional surrounding whitespace, optional sign, ASCII digits.
_ID_SHAPE = f"\\A[{PY_WHITESPACE}]*[+-]?[0-9]+[{PY_WHITESPACE}]*\\z"

HEADER = "header"
TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
SUPERSEDED = "superseded"


def _film_id(first: F.Column) -> F.Column:
    digits = F.regexp_replace(first, _STRIP, "")
    return F.when(first.rlike(_ID_SHAPE), digits.try_cast("bigint"))


def _year(second: F.Column) -> F.Column:
    return F.when(second.rlike(r"\A[0-9]+\z"), second.try_cast("int"))


def _title(third: F.Column) -> F.Column:
    return F.regexp_replace(third, _STRIP, "")


def _classified(records: DataFrame) -> DataFrame:
    """Every record with its parsed id, year, title and reject reason (if any)."""
    parsed = catalogue_fields(records)
    n = F.size("fields")
    film_id = _film_id(F.get("fields", 0))
    reason = (
        F.when(F.col("pos") == 0, F.lit(HEADER))
        .when(n < 3, F.lit(TOO_FEW_FIELDS))
        .when(film_id.isNull(), F.lit(BAD_ID))
    )
    return parsed.select(
        "pos",
        "text",
        film_id.alias("id"),
        _year(F.get("fields", 1)).alias("year"),
        _title(F.get("fields", 2)).alias("title"),
        reason.alias("reason"),
    )


def clean_movies(records: DataFrame) -> DataFrame:
    """``pos, id, year, title`` for every usable catalogue record.

    Skips the header, records with under three fields and records whose first
    field is not an integer; fields after the third are ignored.
    """
    return _classified(records).filter(F.col("reason").isNull()).select("pos", "id", "year", "title")


def dedupe_movies(records: DataFrame) -> DataFrame:
    """The film dimension ``id, year, title``: the last usable record per id wins."""
    latest = F.max_by(F.struct("year", "title"), "pos")
    return (
        clean_movies(records)
        .groupBy("id")
        .agg(latest.alias("film"))
        .select("id", "film.year", "film.title")
    )


def film_catalogue_rejects(records: DataFrame) -> DataFrame:
    """``pos, text, reason`` for every record that is not its id's winner."""
    classified = _classified(records)
    last_pos = F.max("pos").over(Window.partitionBy("id"))
    usable = classified.filter(F.col("reason").isNull())
    superseded = (
        usable.select("pos", "text", "id", last_pos.alias("last_pos"))
        .filter(F.col("pos") < F.col("last_pos"))
        .select("pos", "text", F.lit(SUPERSEDED).alias("reason"))
    )
    rejected = classified.filter(F.col("reason").isNotNull()).select("pos", "text", "reason")
    return rejected.unionByName(superseded)


def shared_titles(films: DataFrame) -> DataFrame:
    """``title, films, ids``: titles borne by two or more film ids."""
    return (
        films.groupBy("title")
        .agg(F.count("*").alias("films"), F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.col("films") >= 2)
    )
