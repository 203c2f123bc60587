"""Whiten embeddings: turn them so that their strongest directions are uncorrelated and of unit spread.

Components are first rounded down to whole steps, so that every sum over the table is exact
and does not depend on how rows are spread over tasks. The covariance comes from spreads
alone: for two dimensions i and j,

    2 cov(i, j) = var(i + j) - var(i) - var(j)

so tasks add up one squared, centred value for each dimension and each sum of two dimensions,
and only those totals, whose number depends on the vectors' length alone, reach the driver
for the eigenvectors.

Odd rows: a vector that is null, empty, or holds a null, non-finite or huge (1e9 or more)
component is left out, as is one whose length is not the table's commonest (ties: the longer).
Repeated rows count each time. A direction without spread has a null ``whitened``.
A deviation of more than 38 digits is null. An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharbor.sources.tables import read_table

STEP, SHIFT = 1024, 100_000
HUGE = 1e9
TOTALS = "i int, j int, total decimal(38,0)"
SAFE = 2 ** 62


def whole_steps(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Usable rows as (``id``, ``steps``): each component c as the long floor(1024 c) + 100000."""
    own = table.select(table[id_column].alias("id"), table[vector_column].cast("array<double>").alias("vector"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < HUGE))
    steps = F.when(usable, F.transform("vector", lambda c: F.floor(c * STEP) + SHIFT))
    return own.select("id", steps.alias("steps")).where(F.col("steps").isNotNull())


def matrices(batches, size: int):
    """(ids, steps as a matrix) of bounded slices of the incoming rows."""
    rows = max(1, 2 ** 20 // size)
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            yield part.column("id"), part.column("steps").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def exact_square_sums(values: np.ndarray) -> np.ndarray:
    """Sum of squares of each column as whole numbers of any size."""
    top = int(np.abs(values).max(initial=0))
    if top * top * max(1, len(values)) >= SAFE:
        values = values.astype(object)
    return (values * values).sum(0)


def spread_totals(steps: DataFrame, centre: np.ndarray) -> DataFrame:
    """(i, j, total): the squares of every centred dimension (i = j) and of every sum of two
    dimensions (i < j), added up over all rows."""
    size = len(centre)
    first, second = np.triu_indices(size)

    def add(batches):
        total = np.zeros(len(first), object)
        for _, rows in matrices(batches, size):
            rows = rows - centre
            total[first == second] += exact_square_sums(rows).astype(object)
            for i in range(size - 1):
                total[(first == i) & (second > i)] += exact_square_sums(rows[:, i, None] + rows[:, i + 1:]).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                                          pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))], ["i", "j", "total"])

    return steps.mapInArrow(add, TOTALS).groupBy("i", "j").agg(F.sum("total").alias("total"))


@dataclass
class Whitening:
    """What is needed to whiten a vector: row count, sums, and the strongest directions."""

    n: int
    sums: np.ndarray          # per dimension, exact
    directions: np.ndarray    # one unit column for each component
    spreads: np.ndarray       # eigenvalues, falling
    explained: np.ndarray     # shares of the total spread

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened components of rows of steps; NaN where a direction has no spread."""
        near = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        scale = np.where(self.spreads > 0, np.sqrt(np.maximum(self.spreads, 1e-300)), np.nan)
        return ((rows - near) - rest) @ self.directions / scale

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Exact squared distance of each row from the mean, times n squared."""
        far = rows.astype(object) * self.n - self.sums
        if max(abs(int(far.max())), abs(int(far.min()))) ** 2 * far.shape[1] < SAFE:
            far = far.astype(np.int64)
        return [int(x) for x in (far * far).sum(1)]


def fit(steps: DataFrame, components: int = 8) -> tuple[Whitening | None, DataFrame]:
    """The whitening of all rows of the commonest length, and those rows."""
    sizes = steps.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None, steps
    size, n = sizes["size"], sizes["count"]
    steps = steps.where(F.size("steps") == size)

    def add(batches):
        total = np.zeros(size, object)
        for _, rows in matrices(batches, size):
            total += rows.sum(0).astype(object)
        dims = pa.array(range(size), pa.int32())
        yield pa.RecordBatch.from_arrays([dims, dims, pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))], ["i", "j", "total"])

    sums = np.zeros(size, object)
    for row in steps.mapInArrow(add, TOTALS).groupBy("i").agg(F.sum("total").alias("total")).collect():
        sums[row["i"]] = int(row["total"])
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    left = sums - n * centre.astype(object)    # what the rounded centre leaves over

    variance = np.zeros((size, size), object)   # times n squared
    for i, j, total in spread_totals(steps, centre).collect():
        rest = left[i] if i == j else left[i] + left[j]
        variance[i, j] = n * int(total) - rest * rest
    covariance = np.zeros((size, size))
    for i in range(size):
        covariance[i, i] = variance[i, i] / (n * n)
        for j in range(i + 1, size):
            covariance[i, j] = covariance[j, i] = (variance[i, j] - variance[i, i] - variance[j, j]) / (2 * n * n)
    spreads, directions = np.linalg.eigh(covariance)
    whole = np.trace(covariance)
    top = slice(None, -components - 1, -1)
    spreads, directions = spreads[top], directions[:, top]
    spreads = np.where(spreads > 1e-13 * whole, spreads, 0)
    return Whitening(n, sums, directions, spreads, spreads / whole if whole else spreads), steps


def identity_error(steps: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of all whitened rows differs from the identity,
    measured on the rows themselves."""
    size, live = len(model.sums), np.flatnonzero(model.spreads > 0)
    if not len(live):
        return 0.0

    def add(batches):
        one, two = np.zeros(len(live)), np.zeros((len(live), len(live)))
        for _, rows in matrices(batches, size):
            white = model.apply(rows)[:, live]
            one, two = one + white.sum(0), two + white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array([one.tolist()]), pa.array([two.ravel().tolist()])], ["one", "two"])

    parts = steps.mapInArrow(add, "one array<double>, two array<double>")
    sums = parts.select(F.posexplode(F.concat("one", "two"))).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    sums = np.array([r["total"] for r in sums]) / model.n
    mean, square = sums[:len(live)], sums[len(live):].reshape(len(live), -1)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(len(live))).max())


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8) -> DataFrame:
    """One row for each usable vector and each of its first ``components`` whitened values:
    id, ``component`` (from 1, strongest first), ``n`` (rows fitted), ``deviation`` (exact squared
    distance from the mean in steps, times n squared), ``whitened``, ``explained`` (the
    direction's share of all spread) and ``identity_error`` (one value for the whole table)."""
    model, steps = fit(whole_steps(table, id_column, vector_column), components)
    id_type = steps.schema["id"].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    error, size, width = identity_error(steps, model), len(model.sums), len(model.spreads)

    def turn(batches):
        for ids, rows in matrices(batches, size):
            again = np.repeat(np.arange(len(rows)), width)
            far = pa.array([Decimal(x) if x < 10 ** 38 else None for x in model.deviations(rows)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(again)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(again), model.n)), far.take(pa.array(again)),
                pa.array(model.apply(rows).ravel(), from_pandas=True),
                pa.array(np.tile(model.explained, len(rows))), pa.array(np.full(len(again), error))],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return steps.mapInArrow(turn, schema)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the ``embeddings`` table. A deviation beyond the range of a long is null."""
    white = whiten(read_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
