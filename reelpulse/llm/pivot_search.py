"""Exact search for the largest inner products, over an index of distances to pivots.

A search for large inner products becomes one for near points: with M the
length of the longest vector, every candidate x gets one more component
``sqrt(M^2 - |x|^2)`` and every query q a zero, so that
``|q - x|^2 = |q|^2 + M^2 - 2 q.x``.  Each candidate belongs to its nearest pivot
and, by its distance from it, to a ring around that pivot.  By the triangle
inequality a query is at least as far from all of a ring as its own distance
from the pivot differs from the ring's, which bounds every inner product in it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.vectors import matrix, runs
from reelpulse.session import written

#: Candidates in a ring, about, so long as there are at most PIVOTS pivots with RINGS rings each.
RING_ROWS = 2048
PIVOTS, RINGS = 64, 32
#: Candidates of a ring that one group compares; larger rings are dealt to several groups.
CHUNK_ROWS = 8192
#: Vectors from which the pivots and the rings' width are chosen.
SAMPLE_ROWS = 4096


def quantised(embedding: str, scale: int) -> Column:
    """Whole-number components floor(scale * x); null for a vector that is null or holds null or non-finite components."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def whole_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond 64 bits become the nearest such number."""
    largest = max(float(np.abs(m.astype(float)).max(initial=0)) for m in (queries, rows))
    if largest * largest * queries.shape[1] < 2**53:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    exact = queries.astype(object) @ rows.T.astype(object)
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


@dataclass(frozen=True)
class Pivots:
    """Pivots for vectors of each size, with the last component that makes all candidates equally long."""

    points: dict[int, np.ndarray]
    longest: float  # squared length of the longest candidate
    rings: int  # around each pivot
    width: float  # of a ring

    def distances(self, rows: np.ndarray, query: bool) -> np.ndarray:
        """Distance of each row from each pivot; one column of zeros where no pivot has that size."""
        points = self.points.get(rows.shape[1])
        if points is None:
            return np.zeros((len(rows), 1))
        square = (rows * rows).sum(1)
        last = 0.0 * square if query else np.sqrt(np.maximum(self.longest - square, 0))
        extended = np.column_stack([rows, last])
        far = (extended**2).sum(1)[:, None] + (points**2).sum(1) - 2 * extended @ points.T
        return np.sqrt(np.maximum(far, 0))


def choose_pivots(vectors: DataFrame) -> Pivots:
    """Pivots for ``vectors`` (vec_id, vector, size), each far from those before, from a bounded sample.

    There are about as many pivots as rings around each.
    """
    places = vectors.count() / RING_ROWS
    n = min(PIVOTS, int(places**0.5) + 1)
    rings = min(RINGS, int(places / n) + 1)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = float(vectors.agg(F.max(square)).first()[0] or 0)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector", "size").toPandas()
    points, distance = {}, []
    for size, part in sample.groupby("size"):
        rows = matrix(part["vector"])
        rows = np.column_stack([rows, np.sqrt(np.maximum(longest - (rows * rows).sum(1), 0))])
        chosen, nearest = [0], ((rows - rows[0]) ** 2).sum(1)
        while len(chosen) < min(n, len(rows)) and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, ((rows - rows[chosen[-1]]) ** 2).sum(1))
        points[int(size)] = rows[chosen]
        distance.append(np.sqrt(nearest))
    return Pivots(points, longest, rings, float(max((d.max() for d in distance), default=0) / rings) or 1.0)


def _ringed(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """``vectors`` with the nearest pivot, the distance from it and the ring."""

    @F.pandas_udf("pivot int, distance double")
    def nearest(rows: pd.Series) -> pd.DataFrame:
        pivot, distance = np.zeros(len(rows), np.int32), np.zeros(len(rows))
        for at in rows.groupby(rows.map(len)).indices.values():
            far = pivots.distances(matrix(rows.iloc[at]), query=False)
            pivot[at], distance[at] = far.argmin(1), far.min(1)
        return pd.DataFrame({"pivot": pivot, "distance": distance})

    ring = F.least(F.floor(F.col("at.distance") / pivots.width), F.lit(pivots.rings - 1)).cast("int")
    return vectors.withColumn("at", nearest("vector")).select("*", "at.*", ring.alias("ring")).drop("at")


def _bounds(pivots: Pivots, rings: pd.DataFrame, rows: np.ndarray) -> np.ndarray:
    """The largest inner product that each row can have with any candidate of each ring."""
    far = pivots.distances(rows, query=True)[:, rings["pivot"]]
    gap = np.maximum(np.maximum(rings["low"].to_numpy() - far, far - rings["high"].to_numpy()), 0)
    if rows.shape[1] not in pivots.points:
        gap *= 0
    whole = (rows * rows).sum(1)[:, None] + pivots.longest
    return (whole - gap * gap) / 2 + 1e-9 * whole + 1  # with a margin for rounding


def _visits(queries: DataFrame, pivots: Pivots, rings: pd.DataFrame, rest: bool, k: int) -> DataFrame:
    """``queries`` once for each ring to search.

    At first these are the rings with the highest bounds that hold k
    candidates besides the query; then all others whose bound reaches the
    query's k-th score so far, ``least``.
    """

    @F.pandas_udf("array<int>")
    def chosen(vectors: pd.Series, least: pd.Series) -> pd.Series:
        out = pd.Series([[]] * len(vectors), dtype=object)
        for size, at in vectors.groupby(vectors.map(len)).indices.items():
            mine = np.flatnonzero(rings["size"] == size)
            if not len(mine):
                continue
            bound = _bounds(pivots, rings.iloc[mine], matrix(vectors.iloc[at]))
            order = np.argsort(-bound, axis=1, kind="stable")
            held = np.cumsum(rings["n"].to_numpy()[mine][order], axis=1)
            first = np.column_stack([np.zeros(len(at), int), held[:, :-1]]) <= k
            for i, row, early, high in zip(at, order, first, np.take_along_axis(bound, order, 1)):
                out.iat[i] = mine[row[~early & (high >= least.iat[i])] if rest else row[early]].tolist()
        return out

    return queries.withColumn("id", F.explode(chosen("vector", "least"))).drop("least")


def _compared(candidates: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): the k best of each visited chunk of a ring, ties to the smaller vec_id."""

    def best(key: tuple, rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, by, found = rows["vec_id"].to_numpy(), asking["vec_id"].to_numpy(), []
        vectors = np.stack(rows["vector"].to_numpy()) if len(rows) else None
        for start in range(0, len(by) if len(rows) else 0, 512):
            part = slice(start, start + 512)
            score = whole_products(np.stack(asking["vector"].iloc[part].to_numpy()), vectors)
            own = by[part, None] == ids
            kth = np.partition(np.where(own, -(2**63), score), -k, axis=1)[:, -k, None] if len(ids) > k else -(2**63)
            q, m = np.nonzero((score >= kth) & ~own)
            order = np.lexsort((ids[m], -score[q, m].astype(float), -score[q, m], q))
            q, m = q[order], m[order]
            for run in runs(q):
                found.append((by[part][q[run][:k]], ids[m[run][:k]], score[q[run][:k], m[run][:k]]))
        columns = map(np.concatenate, zip(*found)) if found else [[], [], []]
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))

    group = ["id", "chunk"]
    pairs = candidates.groupBy(group).cogroup(visits.groupBy(group))
    return pairs.applyInPandas(best, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner product with each query, exactly.

    ``vectors`` has (vec_id, vector, ...), with whole-number components;
    ``is_query`` is a condition on vec_id.  A query is no candidate for itself.
    Ties go to the smaller vec_id.  Null vectors take no part, and vectors of
    different sizes never meet.  A row whose vec_id and vector are repeated
    counts once.  Fewer than k candidates are all returned.

    Each query first searches the rings that promise most.  Its k-th score
    then rules out every ring whose bound is lower, and it visits the others.  Of equal
    vectors only the k + 1 smallest ids can be a result, so only they are kept
    as candidates, however many copies there are.
    """
    usable = vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector", F.size("vector").alias("size"))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    few = usable.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).drop("copy").distinct()
    candidates = written(few, "candidates")
    index = choose_pivots(candidates)
    ringed = written(_ringed(candidates, index), "rings")
    # One row for each pivot and ring: at most PIVOTS * RINGS for each size of vector.
    rings = ringed.groupBy("size", "pivot", "ring").agg(F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high")).toPandas()
    rings["id"], rings["chunks"] = np.arange(len(rings)), -(-rings["n"] // CHUNK_ROWS)
    table = F.broadcast(vectors.sparkSession.createDataFrame(rings[["size", "pivot", "ring", "id", "chunks"]], "size int, pivot int, ring int, id int, chunks int"))
    members = ringed.join(table, ["size", "pivot", "ring"]).select("id", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int").alias("chunk"), "vec_id", "vector")

    def search(asking: DataFrame, rest: bool) -> DataFrame:
        visits = _visits(asking, index, rings, rest, k).join(table.select("id", "chunks"), "id")
        chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
        return _compared(members, visits.select("id", chunk, "vec_id", "vector"), k)

    queries = usable.where(is_query).drop("size").distinct()
    first = written(_ranked(search(queries.withColumn("least", F.lit(-float("inf"))), False), k), "first_found")
    kth = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    asking = queries.join(kth, "vec_id", "left").fillna(-float("inf"), ["least"])
    found = search(asking, True).unionByName(first.drop("rank"))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
