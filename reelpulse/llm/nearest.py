"""Approximate nearest neighbours by multiprobe hashing on random projections."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.vectors import cosines, matrix, runs, scaled_rows, unit_rows, usable_vectors
from reelpulse.session import written

#: Rows of a bucket that are compared in one go; larger buckets are split.
CHUNK_ROWS = 4096
#: Compared rows dealt to one task, about.
TASK_ROWS = 60_000


@dataclass(frozen=True)
class ProjectionHash:
    """Per table ``functions`` hashes floor((a.x + b) / width), with normal a and uniform b."""

    tables: int = 2
    functions: int = 4
    width: float = 1.5
    probes: int = 160
    reach: int = 3
    seed: int = 11

    def _scaled(self, unit: np.ndarray, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, unit.shape[1]])
        a = rng.standard_normal((unit.shape[1], self.functions))
        return (unit @ a) / self.width + rng.uniform(size=self.functions)

    def _code(self, cells: np.ndarray) -> np.ndarray:
        code = np.zeros(cells.shape[:-1], np.int64)
        for i in range(self.functions):
            code = code * 1024 + (cells[..., i].astype(np.int64) + 512)
        return code

    def bucket(self, unit: np.ndarray, table: int) -> np.ndarray:
        """Bucket of each row."""
        return self._code(np.floor(self._scaled(unit, table)))

    def probed(self, unit: np.ndarray, table: int) -> np.ndarray:
        """Buckets to visit for each row, most likely to hold near neighbours first.

        A bucket is the own one with each hash moved by up to ``reach`` cells.
        The further the cell's interval lies from the projection, the less
        likely it holds a near neighbour's; over all hashes, the squared
        distances add up.
        """
        at = self._scaled(unit, table)
        cells, moves = np.floor(at), np.arange(-self.reach, self.reach + 1)
        low = cells[:, :, None] + moves - at[:, :, None]  # (rows, functions, moves): start of each interval
        cost = np.maximum(np.maximum(low, -(low + 1)), 0) ** 2
        every = np.stack(np.meshgrid(*[np.arange(len(moves))] * self.functions, indexing="ij"), -1).reshape(-1, self.functions)
        total = sum(cost[:, i, every[:, i]] for i in range(self.functions))
        best = np.argsort(total, axis=1, kind="stable")[:, : self.probes]
        return self._code(cells[:, None, :] + moves[every[best]])


def _keys(rows: DataFrame, hashing: ProjectionHash, probe: bool) -> DataFrame:
    """``rows`` with an array of (table, bucket): the own buckets, or those to probe."""

    @F.pandas_udf("array<struct<table:int,bucket:long>>")
    def keys(vectors: pd.Series) -> pd.Series:
        out = [[] for _ in vectors]
        for size, at in vectors.groupby(vectors.map(len)).indices.items():
            unit = unit_rows(matrix(vectors.iloc[at]))
            for t in range(hashing.tables):
                found = hashing.probed(unit, t) if probe else hashing.bucket(unit, t)[:, None]
                for i, buckets in zip(at, found.tolist()):
                    out[i].extend({"table": t, "bucket": b} for b in buckets)
        return pd.Series(out)

    return rows.withColumn("key", F.explode(keys("vector"))).select("vec_id", "vector", "size", "key.*")


def _nearest_in_buckets(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): for each query and chunk of a bucket it visits, the k nearest members.

    Both tables have (vec_id, vector, size, table, bucket).
    """
    key = ["size", "table", "bucket"]
    sizes = written(members.groupBy(key).agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks")), "buckets")
    tasks = members.count() // TASK_ROWS + members.sparkSession.sparkContext.defaultParallelism
    dealt = members.join(sizes, key).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")))
    visits = queries.join(sizes, key).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    rows = dealt.withColumn("query", F.lit(False)).unionByName(visits.withColumn("query", F.lit(True)))
    rows = rows.drop("chunks").withColumn("task", F.pmod(F.xxhash64(*key, "chunk"), F.lit(tasks)))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([*key, "chunk", "query"], kind="stable")
        ids, query, found = part["vec_id"].to_numpy(), part["query"].to_numpy(), []
        for run in runs(*(part[c].to_numpy() for c in [*key, "chunk"])):
            n = int((~query[run]).sum())
            if n in (0, run.stop - run.start):
                continue
            vectors = scaled_rows(matrix(part["vector"].iloc[run]))
            unit = unit_rows(vectors)
            near = unit[n:] @ unit[:n].T
            near[ids[run][n:, None] == ids[run][None, :n]] = -np.inf  # the query itself
            kth = np.partition(near, -k, axis=1)[:, -k, None] if n > k else -2.0
            q, m = np.nonzero(near >= kth - 1e-12)  # with a margin, as ties may differ in the last bit here
            found.append((ids[run][n:][q], ids[run][:n][m], cosines(vectors[n:][q], vectors[:n][m])))
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))) if found else {"query_id": [], "vec_id": [], "score": []})

    return rows.groupBy("task").applyInPandas(compare, "query_id long, vec_id long, score double")


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 5, hashing: ProjectionHash = ProjectionHash()) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors nearest by cosine to each query.

    ``vectors`` has (vec_id, embedding, ...) and ``is_query`` is a condition on
    vec_id.  Every table's buckets are visited in order of estimated success
    and what they hold is compared exactly, in double precision.  Queries that
    meet fewer than k vectors that way are compared with all, in chunks.  Ties
    go to the smaller vec_id.  Vectors that are null or zero, or hold null or
    non-finite components, take no part; vectors of another size never meet.
    Of equal vectors only the k + 1 smallest ids can be a result, so only they
    are kept as candidates, however many copies there are.
    """
    usable = usable_vectors(vectors)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = written(usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = written(usable.where(is_query), "queries")
    pairs = _nearest_in_buckets(_keys(rows, hashing, False), _keys(queries, hashing, True), k)
    found = written(_ranked(pairs, k), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    rest = written(queries.join(full, "vec_id", "left_anti"), "queries")
    if not rest.isEmpty():
        everywhere = {"table": F.lit(-1), "bucket": F.lit(0).cast("long")}
        more = _nearest_in_buckets(rows.withColumns(everywhere), rest.withColumns(everywhere), k)
        found = found.join(rest, found.query_id == rest.vec_id, "left_anti").unionByName(_ranked(more, k))
    return found.select("query_id", "rank", "vec_id", "score")
