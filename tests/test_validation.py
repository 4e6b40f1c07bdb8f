"""Rating message validation: field splitting, digit rules, dates and reasons."""

import datetime as dt


from reelpulse.operators import ratings
from tests.conftest import messages

# Made-up messages covering every validation rule.
CASES = [
    ("2000-01-05,1,10,5", "valid"),
    ("2000-1-5,001,10,5", "valid"),
    ("2000-01-05,1,10,0", "valid"),
    ("2000-01-05,1,10,99", "valid"),
    ("date,film_id,user_id,rate", "bad_number"),
    ("", "field_count"),
    ("2000-01-05,1,10", "field_count"),
    ("2000-01-05,1,10,5,", "field_count"),
    ("2000-01-05,1,,5", "bad_number"),
    ("2000-01-05,-1,10,5", "bad_number"),
    ("2000-01-05,1,10,4.5", "bad_number"),
    ("2000-01-05, 1,10,5", "bad_number"),
    ('2000-01-05,"1",10,5', "bad_number"),
    ("2000-01-05,1,10,5\r", "bad_number"),
    ("2000-01-05,1,10,５", "bad_number"),
    ("2000-01-05,1,10,٥", "bad_number"),
    ("2000-02-30,1,10,5", "bad_date"),
    ("2000,1,10,5", "bad_date"),
    ("2003-13-05,1,10,5", "bad_date"),
    ("05/07/2003,1,10,5", "bad_date"),
    ("2003-05-07T10:15:00,1,10,5", "bad_date"),
    ("0000-01-01,1,10,5", "bad_date"),
    ("2000-01-05,99999999999999999999,10,5", "bad_number"),
    ("2000-01-05,9223372036854775807,10,5", "valid"),
    ("2000-01-05,9223372036854775808,10,5", "bad_number"),
    ("2000-01-05\t1\t10\t5", "field_count"),
    (None, "null_value"),
]


def test_each_rule(spark):
    msgs = messages(spark, [v for v, _ in CASES])
    got = {r["offset"]: r["outcome"] for r in ratings.message_outcomes(msgs).collect()}
    assert [got[i] for i in range(len(CASES))] == [o for _, o in CASES]


def test_typed_ratings_values(spark):
    msgs = messages(spark, [v for v, _ in CASES])
    typed = {r["offset"]: r for r in ratings.typed_ratings(msgs).collect()}
    assert sorted(typed) == [i for i, (_, o) in enumerate(CASES) if o == "valid"]
    row = typed[1]
    assert (row["date"], row["film_id"], row["user_id"], row["rate"]) == ("2000-1-5", 1, 10, 5)
    assert row["event_time"] == dt.datetime(2000, 1, 5)


def test_typed_and_rejected_partition_the_messages(spark):
    values = [v for v, _ in CASES]
    msgs = messages(spark, values).unionByName(messages(spark, values[:5]))  # redeliveries
    typed = ratings.typed_ratings(msgs).count()
    rejected = ratings.rejected_rating_lines(msgs).count()
    assert typed + rejected == len(values)


def test_split_keeps_empty_fields_and_round_trips(spark):
    values = ["a,,b,", "", "x", '"q",1\r', None]
    msgs = messages(spark, values)
    rows = {r["offset"]: r["fields"] for r in ratings.split_rating_lines(msgs).collect()}
    assert rows[0] == ["a", "", "b", ""]
    assert rows[1] == [""]
    assert rows[3] == ['"q"', "1\r"]
    assert rows[4] is None
    for i, v in enumerate(values[:4]):
        assert ",".join(rows[i]) == v


def test_filter_valid_ignores_the_date(spark):
    msgs = messages(spark, ["2003-02-30,1,10,5", "x,1,10,5", "date,film_id,user_id,rate", "2003-01-05,1,10,4.5"])
    kept = sorted(r["offset"] for r in ratings.filter_valid_ratings(msgs).collect())
    assert kept == [0, 1]


def test_event_time_in_a_time_zone(spark):
    msgs = messages(spark, ["2000-01-05,1,10,5", "2003-5-7,1,10,5", "2000-02-30,1,10,5"])
    rows = {r["offset"]: r["event_time"] for r in ratings.assign_event_time(msgs, "Europe/Warsaw").collect()}
    assert rows[0] == dt.datetime(2000, 1, 4, 23, 0)
    assert rows[1] == dt.datetime(2003, 5, 6, 22, 0)
    assert rows[2] is None


def test_quality_counts_deliveries_and_messages(spark):
    values = ["2000-01-05,1,10,5", "bad", "2000-01-05,1,10,5"]
    msgs = messages(spark, values).unionByName(messages(spark, values[:2]))
    rows = {r["outcome"]: (r["messages"], r["deliveries"]) for r in ratings.rating_line_quality(msgs).collect()}
    assert rows == {"valid": (2, 3), "field_count": (1, 2)}


def test_redelivered_and_repeated(spark):
    values = ["2003-05-07,1,10,5", "2003-5-7,001,10,5", "2003-05-08,1,10,5"]
    msgs = messages(spark, values).unionByName(messages(spark, values[:1]))
    redelivered = [(r["offset"], r["deliveries"]) for r in ratings.redelivered_messages(msgs).collect()]
    assert redelivered == [(0, 2)]
    repeated = ratings.repeated_ratings(ratings.typed_ratings(msgs)).collect()
    assert [(r["rating_date"], r["film_id"], r["messages"]) for r in repeated] == [(dt.date(2003, 5, 7), 1, 2)]


def test_typed_ratings_match_a_direct_reading(spark, small):
    """Every distinct valid message of the smallest data set, checked row by row in Python."""
    import re

    from reelpulse.sources import tables

    raw = tables.rating_messages(spark, small).dropDuplicates(["partition", "offset"]).collect()

    def valid(v):
        if v is None:
            return False
        f = v.split(",")
        if len(f) != 4 or not all(re.fullmatch(r"[0-9]+", x) and int(x) < 2**63 for x in f[1:]):
            return False
        if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", f[0]):
            return False
        try:
            dt.date(*map(int, f[0].split("-")))
        except ValueError:
            return False
        return True

    expected = {(r["partition"], r["offset"]) for r in raw if valid(r["value"])}
    got = {(r["partition"], r["offset"]) for r in ratings.typed_ratings(tables.rating_messages(spark, small)).collect()}
    assert got == expected


def test_the_digit_checks_alone_decide_who_gets_an_event_time(spark):
    # Made-up lines, odd ones among them.
    lines = ["2001-2-3,1,2,5", "x\ny,1,2,5", ",1,2,5", "2001-02-30,1,2,5", "2001-02-03,1,2,5\n", "2001-02-03,1,2", "2001-02-03,1,2,5,", "2001-02-03,1,,5",
             "2001-02-03,1, 2,5", "2001-02-03,+1,2,5", "2001-02-03,9223372036854775808,2,5", "2001-02-03,1,2,\u0665", "0000-01-01,1,2,5", "2001-02-03T10:15:00,1,2,5", "2001,1,2,5", None]
    sent = messages(spark, lines)
    parsed = ratings.parse_messages(sent).where("m.reason is null or m.reason = 'bad_date'")
    expected = {(r.offset, r.date, r.rating_date) for r in parsed.select("offset", "m.date", "m.rating_date").collect()}
    found = {(r.offset, r.date, r.event_time and r.event_time.date()) for r in ratings.assign_event_time(sent).collect()}
    assert found == expected and {f[0] for f in found} == {0, 1, 2, 3, 12, 13, 14}
    assert {f[0] for f in found if f[2]} == {0}
    assert {r.offset for r in ratings.filter_valid_ratings(sent).collect()} == {0, 1, 2, 3, 12, 13, 14}


def test_typing_splits_and_casts_each_message_once(spark):
    typed = ratings.typed_ratings(messages(spark, ["2003-05-07,1,2,3", "2003-02-30,1,2,3", f"2003-05-07,1,2,{2**63}"]))
    assert [(r.film_id, r.user_id, r.rate) for r in typed.collect()] == [(1, 2, 3)]
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("as date)") == 1
