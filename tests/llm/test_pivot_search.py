"""The search for largest inner products against all products of small made-up tables."""

import numpy as np
import pandas as pd
import pytest

from reelpulse.llm import pivot_search
from reelpulse.llm.pivot_search import largest_products, quantised

SCHEMA = "vec_id long, embedding array<float>, score int, ring string"  # with names that the operator uses itself


def search(spark, vectors, condition, **options):
    rows = [(i, v, 1, "r") for i, v in vectors]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("vector", quantised("embedding", 256))
    return [tuple(r) for r in largest_products(table, condition, **options).orderBy("query_id", "rank").collect()]


def expected(vectors, every, k=5):
    usable = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in usable if i % every == 0):
        scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        out += [(q, rank, i, max(min(-s, 2**63 - 1), -(2**63))) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("ring, chunk", [(8, 5), (2048, 8192)])
def test_equals_all_products(spark, monkeypatch, ring, chunk):
    monkeypatch.setattr(pivot_search, "RING_ROWS", ring)
    monkeypatch.setattr(pivot_search, "CHUNK_ROWS", chunk)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 6))
    rows = [*(c + 0.1 * rng.standard_normal(6) for c in centres for _ in range(25)), *[centres[0]] * 60, *(0.01 * rng.standard_normal((40, 6)))]
    odd = [None, [], [], [0.0] * 6, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [-1.0, 0.5], [3.0]]
    vectors = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])]
    vectors.append(vectors[3])
    assert search(spark, vectors, "vec_id % 10 = 0") == expected(vectors, 10)


def test_few_and_huge_vectors(spark):
    huge = [(0, [3e30, 1.0]), (1, [2e30, 5.0]), (2, [-1e30, 1.0]), (3, [1e-3, 1.0])]
    assert search(spark, huge[3:], "vec_id = 3") == []
    found = search(spark, huge, "vec_id = 0")
    assert [r[2] for r in found] == [1, 3, 2] and found[0][3] == 2**63 - 1
    assert search(spark, [], "vec_id = 0") == []


def test_rings_are_ruled_out():
    rng = np.random.default_rng(1)
    rows = np.round(256 * np.concatenate([c + 0.02 * rng.standard_normal((200, 3)) for c in np.eye(3) * 4]))
    points = {3: np.column_stack([rows[::200], np.sqrt((rows * rows).sum(1).max() - (rows[::200] ** 2).sum(1))])}
    index = pivot_search.Pivots(points, float((rows * rows).sum(1).max()), 1, 1.0)
    far = index.distances(rows, query=False)
    near = pd.DataFrame({"pivot": far.argmin(1), "distance": far.min(1)}).groupby("pivot")["distance"].agg(["min", "max"]).reset_index()
    bound = pivot_search._bounds(index, near.rename(columns={"min": "low", "max": "high"}), rows)
    product = rows @ rows.T
    for ring in range(3):
        members = far.argmin(1) == near["pivot"][ring]
        assert (product[:, members].max(1) <= bound[:, ring]).all()
    assert (bound.min(1) < np.sort(product, 1)[:, -5]).all()
