"""Shared steps for embedding tables: usable vectors, bounded samples and cell centres."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """Rows (``id``, ``vector``, others) whose vector has a direction: not null, no null or
    non-finite component, not all zero, and of the table's commonest length."""
    own = table.select(table[id_column].alias("id"), table[vector_column].cast("array<double>").alias("vector"), *(table[c] for c in others))
    own = own.where(F.col("vector").isNotNull()).where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    own = own.where(F.exists("vector", lambda x: x != 0))
    sizes = own.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return own.where(F.size("vector") == (sizes[0]["n"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equal lengths."""
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component is taken out first, against overflow."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` unit vectors, chosen by a hash of their id, for fitting on the driver."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(most).select("vector").toArrow().column("vector").combine_chunks()
    rows = matrix(rows)
    return unit(rows) if len(rows) else rows


def centres(rows: np.ndarray, k: int, balance: float = 0.0, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Spherical k-means. ``balance`` lowers a cell's appeal by its size against the mean size."""
    rng = np.random.default_rng(seed)
    k = max(1, min(k, len(rows)))
    middle = rows[rng.choice(len(rows), k, replace=False)]
    penalty = np.zeros(k)
    for _ in range(rounds):
        home = np.concatenate([(part @ middle.T - penalty).argmax(1) for part in np.array_split(rows, 1 + len(rows) // 4096)])
        size = np.bincount(home, minlength=k)
        order = np.argsort(home, kind="stable")
        sums = np.zeros_like(middle)
        filled = size > 0
        sums[filled] = np.add.reduceat(rows[order], (np.cumsum(size) - size)[filled])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        new = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), 0)
        lost = length[:, 0] <= 1e-9
        new[lost] = rows[rng.choice(len(rows), int(lost.sum()))]
        middle = new
        penalty += balance * (size / size.mean() - 1)
    return middle
