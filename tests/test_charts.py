"""Film charts and user retention against plain Python over the small data set."""

from collections import Counter, defaultdict

from reelpulse.plans import inputs, statistics
from reelpulse.operators import stats


def test_film_charts(spark, small):
    films = {r["id"]: r["title"] for r in inputs.films(spark, small).collect()}
    rows = stats.film_stats_with_window(inputs.typed(spark, small), inputs.films(spark, small)).collect()
    windows = defaultdict(list)
    for r in rows:
        if r["id"] in films:
            windows[r["wstart"]].append((-r["unique_users"], -r["count_rate"], r["id"], r["month"]))
    expected, charted, before = [], Counter(), {}
    for start in sorted(windows):
        places = {x[2]: i for i, x in enumerate(sorted(windows[start]), 1)}
        charted.update(i for i, place in places.items() if place <= 3)
        for users, _, i, month in sorted(windows[start])[:3]:
            expected.append((month, places[i], i, films[i], -users, before.get(start - 31, {}).get(i), charted[i]))
        before = {start: places}
    found = statistics.film_charts(spark, small, k=3).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and any(r["previous_rank"] for r in found)


def test_user_retention(spark, small):
    active = defaultdict(set)
    labels = {}
    for r in stats.with_stats_window(inputs.typed(spark, small)).select("user_id", "wstart", "event_time").collect():
        active[r["user_id"]].add(r["wstart"])
    for r in statistics.window_month_label(spark, small).collect():
        labels[int(r["window_start"].timestamp()) // 86400] = r["month"]
    last = max(map(max, active.values()))
    expected = []
    for start in sorted({min(w) for w in active.values()}):
        cohort = [w for w in active.values() if min(w) == start]
        for age, window in enumerate(range(start, last + 1, 31)):
            came = sum(window in w for w in cohort)
            expected.append((labels[start], age, len(cohort), came, came / len(cohort)))
    assert sorted(map(tuple, statistics.user_retention(spark, small).collect())) == sorted(expected)
