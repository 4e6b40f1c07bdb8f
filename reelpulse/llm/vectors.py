"""Helpers for tables of embeddings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, all components present and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector, size) of the rows of ``table`` (vec_id, embedding, ...) that have a direction."""
    rows = table.where(usable("embedding")).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return rows.withColumn("size", F.size("vector"))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one size as rows, in double precision."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # else squares of very large or small numbers are lost
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def scaled_rows(rows: np.ndarray) -> np.ndarray:
    """``rows`` times powers of two, which keep all digits, so that squares of very large or small numbers aren't lost."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row pair of two matrices of scaled rows; equal pairs give equal results wherever they stand."""
    return (a * b).sum(axis=1) / (lengths(a) * lengths(b))


def near_pairs(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b``, both scaled, have a cosine of ``least`` or more; exactly as :func:`cosines` says."""
    cosine = (a @ b.T) / (lengths(a)[:, None] * lengths(b))
    near = cosine >= least
    i, j = np.nonzero(np.abs(cosine - least) < 1e-12)  # a matrix product may differ in the last bits
    near[i, j] = cosines(a[i], b[j]) >= least
    return near


def runs(*keys: np.ndarray) -> list[slice]:
    """Slices of equal keys in sorted columns."""
    if not len(keys[0]):
        return []
    new = np.zeros(len(keys[0]) - 1, bool)
    for k in keys:
        new |= k[1:] != k[:-1]
    starts = np.r_[0, np.flatnonzero(new) + 1]
    return [slice(s, e) for s, e in zip(starts, np.r_[starts[1:], len(keys[0])])]
