"""Near-duplicate vectors: cells by spherical k-means, blocked cosine products within cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharbor.llm import vectors as vec
from geoharbor.llm.components import connected, local_roots
from geoharbor.llm.stored import stored

SAMPLE = 20_000
ROWS_PER_CELL = 1000
MOST_CELLS = 2048
BLOCK = 1024
#: Other cells in which a vector is compared at most, unless the caller asks for all.
NEAREST = 8


def cells_of(rows: np.ndarray, middle: np.ndarray, least: float, nearest: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether it is the row's own: the nearest cell, and every lower-numbered
    cell whose border is no farther than two vectors of the least linking cosine are apart.
    Of those, only the ``nearest`` ones of the row count, or all if that is None."""
    near = rows @ middle.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * middle @ middle.T, 1e-12))
    reach = np.sqrt(max(2 - 2 * least, 0)) + 1e-6  # beyond this distance no vector can link
    # distance to the border with each cell, in proportion to the gap of the cosines
    border = (near[np.arange(len(rows)), home][:, None] - near) / apart[home]
    close = (border <= reach) & (np.arange(len(middle)) < home[:, None])
    if nearest is not None and nearest < len(middle):
        border[~close] = np.inf
        close &= border <= np.partition(border, nearest - 1, 1)[:, nearest - 1:nearest]
    close[np.arange(len(rows)), home] = True
    row, cell = np.nonzero(close)
    return row, cell, cell == home[row]


def link_vectors(table: DataFrame, least: float = 0.93, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label",
                 nearest: int | None = NEAREST) -> DataFrame:
    """Compare vectors of equal label and return for every row of the table its id,
    ``n_links`` (other rows with cosine of at least ``least``), ``component_id`` (smallest
    id reachable by links) and ``kept`` (it is that smallest).

    Equal vectors count as one with a weight, so a vector repeated any number of times costs
    one comparison. A crowded cell is dealt as pairs of blocks. Every pair of cells is
    compared on one side only, so no link counts twice. A vector near the borders of more than
    ``nearest`` cells is compared in the nearest of them, which can miss a few links; None
    compares it in all and finds every link, at a cost that grows faster than the table. Rows with a null label or an unusable
    vector (see ``usable``) link with nothing. Ids are expected to be unique.
    """
    spark = table.sparkSession
    own = vec.usable(table, id_column, vector_column, label_column).withColumnRenamed(label_column, "label").where("label is not null")
    copies = own.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    distinct = stored(copies, "distinct_vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    if largest:
        middle = spark.sparkContext.broadcast(vec.centres(
            vec.sample(distinct, SAMPLE), min(MOST_CELLS, 1 + largest // ROWS_PER_CELL)))
    kind = table.schema[label_column].dataType.simpleString()

    def deal(batches):
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                row, cell, home = cells_of(vec.unit(vec.matrix(part.column("vector"))), middle.value, least, nearest)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(home)],
                                                 names=[*taken.schema.names, "cell", "home"])

    def compare(group: pa.Table) -> pa.Table:
        """Compare the cell's own vectors of block ``one`` with all of block ``two``."""
        rows = vec.unit(vec.matrix(group.column("vector").combine_chunks()))
        ids, n, home, block = (group.column(c).to_numpy() for c in ("id", "n", "home", "block"))
        one, two = group.column("one")[0].as_py(), group.column("two")[0].as_py()
        left, right = np.flatnonzero(home & (block == one)), np.flatnonzero(block == two)
        linked = rows[left] @ rows[right].T >= least
        linked &= left[:, None] != right
        a, b = np.nonzero(linked)
        a, b = left[a], right[b]
        once = ~home[b] if one == two else np.ones(len(b), bool)  # own pairs of one block occur both ways round
        links = np.bincount(a, n[b], len(rows)) + np.bincount(b[once], n[a[once]], len(rows))
        some = np.flatnonzero(links)
        inner = np.zeros((len(some), len(some)), bool)
        a, b = np.searchsorted(some, a), np.searchsorted(some, b)
        inner[a, b] = inner[b, a] = True
        return pa.table({"a": ids[some], "b": ids[some][local_roots(inner)], "links": links[some].astype(np.int64)})

    if not largest:
        found = spark.createDataFrame([], "a long, b long, links long")
    else:
        dealt = stored(distinct.select("id", "n", "label", "vector").mapInArrow(
            deal, f"id long, n long, label {kind}, vector array<double>, cell long, home boolean"), "cells")
        # A small cell is one block. In a larger one its own vectors fill the first blocks and
        # visitors the others, and no two blocks of visitors meet.
        small = F.count("*") <= BLOCK
        sizes = dealt.groupBy("label", "cell").agg(
            F.when(small, 1).otherwise(F.ceil(F.count_if("home") / BLOCK)).cast("int").alias("own"),
            F.when(small, 0).otherwise(F.ceil(F.count_if(~F.col("home")) / BLOCK)).cast("int").alias("visiting")).where("own > 0")
        visits = ~F.col("home") & (F.col("visiting") > 0)
        blocked = dealt.join(sizes, ["label", "cell"]).withColumn("block", F.when(
            visits, F.col("own") + F.pmod(F.xxhash64("id"), F.greatest("visiting", F.lit(1)))).otherwise(
            F.pmod(F.xxhash64("id"), F.col("own"))).cast("int"))
        other = F.explode(F.sequence(F.lit(0), F.col("own") - 1 + F.when(visits, 0).otherwise(F.col("visiting"))))
        pairs = blocked.withColumn("other", other).select(
            "*", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        found = stored(pairs.groupBy("label", "cell", "one", "two").applyInArrow(compare, "a long, b long, links long"), "vector_links")

    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected(found.select("a", "b"))
    classes = distinct.join(links, distinct["id"] == links["a"], "left").join(groups, distinct["id"] == groups["node"], "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    members = own.join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    every = table.select(table[id_column].alias("id"))
    return every.join(members, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))


def dedup_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
