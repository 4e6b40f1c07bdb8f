"""Film catalogue parsing, the film dimension and title enrichment."""

from reelpulse.operators import enrich, movies, ratings
from reelpulse.sources import catalogue
from tests.conftest import film_records, messages

# Made-up catalogue records, in file order after the header.
RECORDS = [
    "1,1999,Old",
    '2,NULL,"B, the ""x"""',
    "3,2001,C, cut",
    "4,2002",
    "5,2003,",
    b"6,2004,Caf\xe9 X",
    "x,2005,Bad",
    "7, 2006,\tPad",
    "1,2000,New",
    '8,2007,"two\nlines"',
    " 77,1990,  Spaced  ",
    "-5,1990,Negative",
    "1_0,1990,Underscore",
    "3.0,1990,Decimal",
    "",
    "id,year,title",
    "9,1999,Alpha",
    "10,1999,Alpha",
]


def test_scan_decodes_and_parses(spark):
    rows = {r["pos"]: r["fields"] for r in catalogue.movies_csv_scan(film_records(spark, RECORDS)).collect()}
    assert 0 not in rows
    assert rows[2] == ["2", "NULL", 'B, the "x"']
    assert rows[3] == ["3", "2001", "C", " cut"]
    assert rows[6] == ["6", "2004", "Caf X"]
    assert rows[10] == ["8", "2007", "two\nlines"]
    assert rows[15] == []


def test_clean_and_dedupe(spark):
    recs = film_records(spark, RECORDS)
    dim = {r["id"]: (r["year"], r["title"]) for r in movies.dedupe_movies(recs).collect()}
    assert dim == {
        1: (2000, "New"),
        2: (None, 'B, the "x"'),
        3: (2001, "C"),
        5: (2003, ""),
        6: (2004, "Caf X"),
        7: (None, "Pad"),
        8: (2007, "two\nlines"),
        77: (1990, "Spaced"),
        -5: (1990, "Negative"),
        9: (1999, "Alpha"),
        10: (1999, "Alpha"),
    }


def test_rejects_explain_every_missing_record(spark):
    recs = film_records(spark, RECORDS)
    rejects = {r["pos"]: r["reason"] for r in movies.film_catalogue_rejects(recs).collect()}
    assert rejects == {
        0: "header",
        1: "superseded",
        4: "too_few_fields",
        7: "bad_id",
        13: "bad_id",
        14: "bad_id",
        15: "too_few_fields",
        16: "bad_id",
    }
    assert len(rejects) + movies.dedupe_movies(recs).count() == len(RECORDS) + 1


def test_shared_titles(spark):
    dim = movies.dedupe_movies(film_records(spark, RECORDS))
    rows = [(r["title"], r["films"], r["ids"]) for r in movies.shared_titles(dim).collect()]
    assert rows == [("Alpha", 2, [9, 10])]


def test_enrichment_keeps_rows_and_pools_unknown(spark):
    dim = movies.dedupe_movies(film_records(spark, RECORDS))
    msgs = messages(spark, ["2000-01-05,1,10,5", "2000-01-05,4,10,5", "2000-01-05,5,11,3", "2000-01-06,4,12,1"])
    typed = ratings.typed_ratings(msgs)
    enriched = {r["offset"]: r["title"] for r in enrich.enrich_titles(typed, dim).collect()}
    assert enriched == {0: "New", 1: "Unknown", 2: "", 3: "Unknown"}
    unknown = enrich.unknown_film_ratings(typed, dim).collect()
    assert [(r["film_id"], r["ratings"], r["users"]) for r in unknown] == [(4, 2, 2)]


def test_enrichment_without_broadcast_gives_the_same_rows(spark):
    dim = movies.dedupe_movies(film_records(spark, RECORDS))
    typed = ratings.typed_ratings(messages(spark, ["2000-01-05,1,10,5", "2000-01-05,4,10,5"]))
    small = sorted(enrich.enrich_titles(typed, dim).collect())
    shuffled = sorted(enrich.enrich_titles(typed, dim, max_rows=0).collect())
    assert small == shuffled
