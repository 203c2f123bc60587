"""Nearest vectors from posting lists on balanced clusters.

Vectors near a border stand in the lists of several clusters. A query finds its clusters by
walking an in-memory graph of their centres, and takes those whose distance is within a
ratio of the nearest one's. The ratio is measured on a bounded sample of the vectors, so
that the lists taken hold nearly all true neighbours, whether the data clusters or not.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoharbor.llm import vectors as vec
from geoharbor.llm.stored import stored

SAMPLE = 20_000
ROWS_PER_LIST = 500
MOST_LISTS = 4096
LIST_BLOCK = 4096
#: A vector also stands in lists whose centre is at most this many times as far as its nearest.
BORDER = 1.02
MOST_COPIES = 4


def distances(rows: np.ndarray, middle: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ middle.T, 0))


def postings(rows: np.ndarray, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and list of every posting: the nearest list and up to three more at the border."""
    far = distances(rows, middle)
    nearest = np.argsort(far, 1, kind="stable")[:, :MOST_COPIES]
    own = np.take_along_axis(far, nearest, 1)
    row, place = np.nonzero(own <= BORDER * own[:, :1])
    return row, nearest[row, place]


def graph(middle: np.ndarray, degree: int = 16) -> np.ndarray:
    """Neighbours of each centre: its nearest, and the next by number so that all are reachable."""
    far = distances(middle, middle)
    np.fill_diagonal(far, np.inf)
    return np.concatenate([np.argsort(far, 1)[:, :degree], (np.arange(len(middle))[:, None] + 1) % len(middle)], 1)


def lists_for(query: np.ndarray, middle: np.ndarray, near: np.ndarray, ratio: float, patience: int = 64) -> list[int]:
    """Lists within ``ratio`` times the nearest centre's distance, found by best-first walk.

    The walk ends after ``patience`` steps in a row beyond that distance.
    """
    far = {0: float(distances(query[None], middle[:1])[0, 0])}
    heap, best, idle = [(far[0], 0)], far[0], 0
    while heap and idle < patience:
        length, at = heapq.heappop(heap)
        idle = idle + 1 if length > ratio * best else 0
        new = [i for i in dict.fromkeys(near[at].tolist()) if i not in far]
        if new:
            for i, d in zip(new, distances(query[None], middle[new])[0].tolist()):
                far[i] = d
                heapq.heappush(heap, (d, i))
                best = min(best, d)
    return [i for i, d in far.items() if d <= ratio * best]


def enough_lists(query: np.ndarray, lists: list[int], middle: np.ndarray, sizes: np.ndarray, least: int) -> list[int]:
    """``lists``, and the next nearest ones until together they hold ``least`` rows or none is left.
    ``sizes`` counts each row once, in its nearest list."""
    if sizes[lists].sum() >= least:
        return lists
    rest = [i for i in np.argsort(distances(query[None], middle)[0], kind="stable").tolist() if i not in set(lists)]
    short = int(np.searchsorted(sizes[lists].sum() + np.cumsum(sizes[rest]), least)) + 1
    return lists + rest[:short]


def pruning_ratio(rows: np.ndarray, middle: np.ndarray, k: int, aim: float, queries: int = 500) -> float:
    """The smallest ratio at which the lists taken hold ``aim`` of the sample's true neighbours."""
    asked = rows[:queries]
    near = asked @ rows.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -2
    true = np.argsort(-near, 1)[:, :k]
    far = distances(asked, middle)
    row, cell = postings(rows, middle)
    least = np.full((len(asked), true.shape[1]), np.inf)
    held: dict[int, list[int]] = {}
    for r, c in zip(row.tolist(), cell.tolist()):
        held.setdefault(r, []).append(c)
    for q in range(len(asked)):
        for j, r in enumerate(true[q].tolist()):
            least[q, j] = far[q, held[r]].min() / max(far[q].min(), 1e-9)
    return float(np.quantile(least, aim)) if least.size else 1.0


def nearest(table: DataFrame, queries: DataFrame, k: int = 5, aim: float = 0.97,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For every query row its ``k`` nearest other rows of ``table`` by cosine: ``query_id``,
    ``rank`` from 1, the row's id and ``score``. Ties go to the smaller id.

    Equal vectors are one posting with its smallest ids. Crowded lists are searched in
    blocks, and each block returns only its best rows per query. Rows with unusable vectors
    (see ``usable``) take no part on either side; a table without usable rows gives no rows.
    """
    spark = table.sparkSession
    own = vec.usable(table, id_column, vector_column)
    copy = Window.partitionBy("vector").orderBy("id")
    few = own.withColumn("copy", F.row_number().over(copy)).where(F.col("copy") <= k + 1)
    distinct = stored(few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.min("id").alias("id")), "distinct_vectors")
    total = distinct.count()
    out = f"query_id long, `{id_column}` long, score double"
    if not total:
        return spark.createDataFrame([], out).select("query_id", F.lit(1).alias("rank"), id_column, "score")
    rows = vec.sample(distinct, SAMPLE)
    middle = vec.centres(rows, min(MOST_LISTS, 1 + total // ROWS_PER_LIST), balance=0.02)
    centres = spark.sparkContext.broadcast(middle)

    def post(batches):
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                row, cell = postings(vec.unit(vec.matrix(part.column("vector"))), centres.value)
                taken = part.take(pa.array(row))
                first = np.diff(row, prepend=-1) > 0
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(first)], names=[*taken.schema.names, "list", "first"])

    kept = stored(distinct.select("ids", "vector", "id").mapInArrow(post, "ids array<long>, vector array<double>, id long, list long, first boolean"), "postings")
    sizes = np.zeros(len(middle), int)
    for row in kept.where("first").groupBy("list").agg(F.sum(F.size("ids")).alias("n")).collect():
        sizes[row["list"]] = row["n"]
    index = spark.sparkContext.broadcast((middle, graph(middle), pruning_ratio(rows, middle, k, aim)))

    def ask(batches):
        for batch in batches:
            unit = vec.unit(vec.matrix(batch.column("vector"))) if len(batch) else []
            found = [enough_lists(q, lists_for(q, *index.value), index.value[0], sizes, k + 1) for q in unit]
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array([i for x in found for i in x], pa.int64())],
                                             names=[*taken.schema.names, "list"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", id_column, "score"]
        if not len(asked) or not len(held):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        own_ids, ids = asked.column("id").to_numpy(), held.column("ids").combine_chunks()
        count = np.diff(ids.offsets.to_numpy())
        flat, owner = ids.flatten().to_numpy(), np.repeat(np.arange(len(count)), count)
        left, right = (vec.matrix(t.column("vector").combine_chunks()) for t in (asked, held))
        left_unit, right_unit = vec.unit(left), vec.unit(right)
        found = []
        for at in range(0, len(left), 256):
            near = left_unit[at:at + 256] @ right_unit.T
            want = min(k + 1, near.shape[1])
            edge = np.partition(near, -want, 1)[:, -want]
            q, r = np.nonzero(near >= edge[:, None] - 1e-9)
            a, b = left[q + at], right[r]
            a, b = (x / np.abs(x).max(1, keepdims=True) for x in (a, b))    # against squares that vanish or overflow
            score = np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))
            times, first = count[r], np.searchsorted(owner, r)
            place = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            found.append((np.repeat(own_ids[q + at], times), flat[place], np.repeat(score, times)))
        q, r, score = (np.concatenate(x) for x in zip(*found))
        other = q != r
        q, r, score = q[other], r[other], score[other]
        order = np.lexsort((r, -score, q))
        q, r, score = q[order], r[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best = rank < k
        return pa.table([q[best], r[best], score[best]], names=names)

    blocks = kept.groupBy("list").agg(F.ceil(F.count("*") / LIST_BLOCK).cast("int").alias("blocks"))
    held = kept.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    held = held.select("ids", "vector", "list", "block")
    parts = blocks.select(F.col("list").alias("at"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
    asked = vec.usable(queries, id_column, vector_column).select("id", "vector").mapInArrow(ask, "id long, vector array<double>, list long")
    asked = asked.join(parts, F.col("list") == F.col("at")).select("id", "vector", "at", "part")
    found = asked.groupBy("at", "part").cogroup(held.groupBy("list", "block")).applyInArrow(search, out)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    once = found.groupBy("query_id", id_column).agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every embedding whose id is divisible by 50."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(table, table.where("vec_id % 50 = 0"))
