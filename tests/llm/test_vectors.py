"""Vector operators and link components against brute force."""

import numpy as np
import pytest

from reelpulse.llm.components import components, spanning_links
from reelpulse.llm.nearest import nearest_neighbours
from reelpulse.llm.vector_dedup import near_duplicate_vectors

ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] + [1.0] * 7, [1.0, 2.0]]


def vectors(spark, rows):
    data = [(i, None if v is None else [None if x is None else float(x) for x in v], 0, 0.5) for i, v in enumerate(rows)]
    return spark.createDataFrame(data, "vec_id long, embedding array<float>, copies int, score double")


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 8))
    near = [c + 0.15 * rng.standard_normal(8) for c in centres for _ in range(8)]
    rows = np.float32([*near, *rng.standard_normal((150, 8)), *[centres[0]] * 40])
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    return rows, unit @ unit.T


def test_near_duplicate_vectors(spark, clustered):
    rows, cosine = clustered
    found = near_duplicate_vectors(vectors(spark, [*rows, *ODD]), passes=16).orderBy("vec_id").collect()
    near = cosine >= 0.9
    assert [r.n_links for r in found] == [*(near.sum(1) - 1), *[0] * len(ODD)]
    label = np.arange(len(rows))
    while (new := np.array([label[x].min() for x in near])).tolist() != label.tolist():
        label = new
    assert [r.component_id for r in found] == [*label, *range(len(rows), len(rows) + len(ODD))]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_duplicate_vectors(vectors(spark, ODD)).where("kept").count() == len(ODD)


def test_a_cosine_of_exactly_the_threshold_links(spark):
    rows = [[10, 0, 0, 0], [9, 3, 3, 1], [1e30, 0, 0, 0], [0, 1e-30, 0, 0]]
    found = near_duplicate_vectors(vectors(spark, rows)).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(2, 0), (2, 0), (2, 0), (0, 3)]
    best = nearest_neighbours(vectors(spark, rows), "vec_id = 1", k=1).first()
    assert (best.vec_id, best.score) == (0, 0.9)


def test_isolated_pairs_at_the_threshold(spark):
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first, other = unit(rng.standard_normal((600, 64))), rng.standard_normal((600, 64))
    other = unit(other - (first * other).sum(1, keepdims=True) * first)
    cosine = rng.uniform(0.9001, 0.92, (600, 1))
    rows = np.float32([*first, *(cosine * first + np.sqrt(1 - cosine**2) * other), *unit(rng.standard_normal((18_800, 64)))])
    links = sum(int((part @ rows.T >= 0.9).sum()) for part in np.array_split(rows, 20)) - len(rows)
    # Few places in a window have the effect of many more rows.
    found = near_duplicate_vectors(vectors(spark, rows.tolist()), window=5).agg({"n_links": "sum"}).first()[0]
    assert links >= 1200 and 0.98 * links <= found <= links


def test_nearest_neighbours(spark, clustered):
    rows, cosine = clustered
    found = nearest_neighbours(vectors(spark, [*rows, *ODD]), "vec_id % 10 = 0").toPandas()
    hits = total = 0
    for query in range(0, len(rows), 10):
        mine = found[found.query_id == query].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5] and query not in mine.vec_id.tolist()
        assert np.allclose(mine.score, cosine[query, mine.vec_id], atol=1e-12)
        assert [*zip(-mine.score, mine.vec_id)] == sorted(zip(-mine.score, mine.vec_id))
        best = sorted((i for i in range(len(rows)) if i != query), key=lambda i: (-round(cosine[query, i], 12), i))[:5]
        hits, total = hits + len({*best} & {*mine.vec_id}), total + 5
    assert hits / total >= 0.9
    few = nearest_neighbours(vectors(spark, [*rows[:3], *ODD]), "vec_id = 0").collect()
    assert len(few) == 2
    assert nearest_neighbours(vectors(spark, ODD), "vec_id % 10 = 0").count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)]
    table = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (5, 4)], "a long, b long")
    found = {r.node: r.component_id for r in components(table).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert components(table.limit(0)).count() == 0


def test_spanning_links():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 500, (2, 400))
    nodes, roots = spanning_links(a, b)
    label = dict(zip(nodes.tolist(), roots.tolist()))
    assert len(label) == len(nodes) and all(label.get(x, x) == label.get(y, y) for x, y in zip(a.tolist(), b.tolist()))
