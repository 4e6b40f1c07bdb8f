"""Near-duplicate embeddings, found by sorting on random hashes in several passes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.components import components, spanning_links
from reelpulse.llm.vectors import cosines, matrix, near_pairs, runs, scaled_rows, unit_rows, usable, usable_vectors
from reelpulse.session import written

HASH_BITS = 32
TILE_ROWS = 2048
TASK_ROWS = 60_000
LEAST_PASSES = 12


def passes_for(rows: int, least: float, window: int, recall: float) -> int:
    """Passes after which a share ``recall`` of isolated pairs with a cosine of ``least`` have met.

    Two rows of a pair meet if they agree in so many leading signs that only
    about ``window`` of all ``rows`` share them; each sign agrees with a
    probability of 1 - angle / pi.  The number grows with a small power of ``rows``.
    """
    agree = 1 - math.acos(min(least, 1.0)) / math.pi
    meet = agree ** math.log2(max(rows / window, 1))
    return max(LEAST_PASSES, math.ceil(math.log(1 - recall) / math.log1p(-meet)) if meet < 1 else 1)


def _signatures(rows: DataFrame, passes: int, seed: int) -> DataFrame:
    """``rows`` once for each pass, with the signs of random projections as a number: the order of that pass."""

    @F.pandas_udf("array<long>")
    def signs(vectors: pd.Series) -> pd.Series:
        out = [None] * len(vectors)
        for size, at in vectors.groupby(vectors.map(len)).indices.items():
            planes = np.random.default_rng([seed, size]).standard_normal((size, passes * HASH_BITS))
            bits = (unit_rows(matrix(vectors.iloc[at])) @ planes > 0).reshape(len(at), passes, HASH_BITS)
            for i, codes in zip(at, (bits @ (1 << np.arange(HASH_BITS - 1, -1, -1))).tolist()):
                out[i] = codes
        return pd.Series(out)

    return rows.select("vec_id", "vector", "size", F.posexplode(signs("vector")).alias("pass", "code"))


def _window_links(rows: pd.DataFrame, window: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Verified links between rows at most ``window`` places apart in one pass."""
    found = [(np.array([], np.int64),) * 2]
    ids = rows["vec_id"].to_numpy()
    for run in runs(rows["size"].to_numpy(), rows["pass"].to_numpy()):
        vectors, own = scaled_rows(matrix(rows["vector"].iloc[run])), ids[run]
        for d in range(1, min(window, len(own) - 1) + 1):
            near = cosines(vectors[:-d], vectors[d:]) >= least
            found.append((own[:-d][near], own[d:][near]))
    return spanning_links(*(np.concatenate(x) for x in zip(*found)))


def _link_sorted(ordered: DataFrame, window: int, least: float) -> DataFrame:
    """Links between neighbours in the order of ``ordered``, also across its partitions."""
    columns = ["vec_id", "vector", "size", "pass"]
    schema = "border int, last boolean, a long, b long, vec_id long, vector array<double>, size int, pass int"

    def slide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, kept, head = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if head < window:
                yield batch[columns].head(window - head).assign(border=here, last=False, a=None, b=None)
                head += len(batch)
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            a, b = _window_links(rows, window, least)
            yield pd.DataFrame({"border": None, "last": None, "a": a, "b": b, "vec_id": None, "vector": None, "size": None, "pass": None})
            kept = rows.tail(window)
        if kept is not None:
            yield kept[columns].assign(border=here + 1, last=True, a=None, b=None)

    slid = written(ordered.mapInPandas(lambda x: (p[[*"border last a b".split(), *columns]] for p in slide(x)), schema), "windows")

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("last", ascending=False, kind="stable")
        return pd.DataFrame(dict(zip("ab", _window_links(rows.sort_values(["size", "pass"], kind="stable"), 2 * window, least))))

    borders = slid.where("border is not null").groupBy("border").applyInPandas(across, "a long, b long")
    return slid.where("a is not null").select("a", "b").union(borders)


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """(vec_id, n_links) for ``members`` (vec_id, vector, copies, component_id), comparing all pairs of a component.

    A component is split into tiles, and each pair of tiles is compared by
    itself, so no task holds more than two tiles of it.
    """
    tiles = members.groupBy("component_id").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    mine = F.pmod(F.xxhash64("vec_id"), F.col("tiles"))
    placed = members.join(tiles, "component_id").withColumn("mine", mine)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    placed = placed.withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
    tasks = members.count() // TASK_ROWS + members.sparkSession.sparkContext.defaultParallelism
    placed = placed.withColumn("task", F.pmod(F.xxhash64("component_id", "low", "high"), F.lit(tasks)))

    def count(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["component_id", "low", "high", "mine"], kind="stable")
        total = np.zeros(len(part), np.int64)
        mine, copies = part["mine"].to_numpy(), part["copies"].to_numpy()
        for run in runs(*(part[c].to_numpy() for c in ("component_id", "low", "high"))):
            vectors, n = scaled_rows(matrix(part["vector"].iloc[run])), copies[run]
            cut = int((mine[run] == mine[run.start]).sum())
            if part["low"].iloc[run.start] == part["high"].iloc[run.start]:
                total[run] = near_pairs(vectors, vectors, least) @ n - 1
            elif cut < len(n):
                near = near_pairs(vectors[:cut], vectors[cut:], least)
                total[run] = np.r_[near @ n[cut:], n[:cut] @ near]
        return pd.DataFrame({"vec_id": part["vec_id"], "n_links": total})

    wanted = placed.select("vec_id", "vector", "copies", "component_id", "mine", "low", "high", "task")
    return wanted.groupBy("task").applyInPandas(count, "vec_id long, n_links long").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.9, passes: int | None = None, window: int = 40, seed: int = 5, recall: float = 0.99
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, ...).

    Vectors with a cosine of at least ``least`` are linked.  Each pass sorts
    them by random hashes and compares neighbours at most ``window`` places
    apart; the components of what all passes find are then compared pair by
    pair, in tiles, to count all their links.  Unless ``passes`` is given, it
    follows from the number of rows, so that ``recall`` holds for isolated pairs
    right at the threshold and is higher for closer ones.  Equal vectors are compared
    once and count as linked copies.  component_id is the smallest vec_id
    reachable, and kept marks its row.  Vectors that are null or zero, or hold
    null or non-finite components, link with nothing and are kept.
    """
    distinct = written(usable_vectors(vectors).groupBy("vector", "size").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    order = ["size", "pass", "code", "vec_id"]
    n = distinct.count()
    passes = passes or passes_for(n, least, window, recall)
    tasks = n * passes // TASK_ROWS + vectors.sparkSession.sparkContext.defaultParallelism
    ordered = _signatures(distinct, passes, seed).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    groups = components(_link_sorted(ordered, window, least)).withColumnRenamed("node", "vec_id")
    counted = _count_links(written(distinct.join(groups, "vec_id"), "members"), least)
    told = (
        distinct.join(groups, "vec_id", "left").join(counted, "vec_id", "left")
        .select("vector", F.coalesce("component_id", "vec_id").alias("component_id"), F.coalesce("n_links", F.col("copies") - 1).alias("n_links"))
    )
    rows = vectors.select("vec_id", F.when(usable("embedding"), F.col("embedding").cast("array<double>")).alias("vector"))
    return rows.join(told, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )

