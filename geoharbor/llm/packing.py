"""Pack documents into as few fixed-length token sequences as possible.

Only the histogram of piece lengths goes to the driver: at most one count per length.
There a linear program over configurations (multisets of lengths that fit one sequence) is
solved by multiplicative weights: each round prices the lengths, finds the most valuable
configurations by a knapsack recursion, uses them a little, and lowers the prices of what
they cover. The solution is rounded down, and best fit places what is left. The result is a
short list of runs, "this configuration that many times", from which every task places its
own pieces.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoharbor.llm import wordhash as wh
from geoharbor.llm.encoding import SLICE_BYTES, append_id, library_cache
from geoharbor.llm.stored import stored

Runs = list[tuple[tuple[int, ...], int]]


def knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best total price for every capacity, and the length taken there last (0: none)."""
    best, taken = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        value = best[room - 1::-1] + prices[1:room + 1]
        at = int(value.argmax())
        best[room], taken[room] = (value[at], at + 1) if value[at] > best[room - 1] else (best[room - 1], 0)
    return best, taken


def configurations(counts: np.ndarray, rounds: int = 250, columns: int = 64, step: float = 0.1) -> dict[tuple[int, ...], float]:
    """Fractional uses of configurations that together cover about ``counts`` pieces per length."""
    room = len(counts) - 1
    some = counts > 0
    prices = np.where(some, np.arange(room + 1) / room, -1.0)
    uses: dict[tuple[int, ...], float] = defaultdict(float)
    covered = np.zeros(room + 1)
    for _ in range(rounds):
        best, taken = knapsack(prices)
        through = np.where(some, prices + best[room - np.arange(room + 1)], -1.0)
        used = np.zeros(room + 1)
        for length in np.argsort(-through, kind="stable")[:columns].tolist():
            if through[length] < (1 - step) * best[room] or used[length] >= step * counts[length]:
                continue
            chosen, left = [length], room - length
            while left > 0:
                if taken[left]:
                    chosen.append(int(taken[left]))
                    left -= int(taken[left])
                else:
                    left -= 1
            need = Counter(chosen)
            amount = step * min(counts[k] / n for k, n in need.items())
            uses[tuple(sorted(chosen, reverse=True))] += amount
            for k, n in need.items():
                used[k] += n * amount
        covered += used
        prices[some] *= np.exp(-step * used[some] / (step * counts[some]))
        prices[some] /= prices[some].max()
    scale = 1 / max(1e-9, np.average(covered[some] / counts[some], weights=counts[some]))
    return {k: v * scale for k, v in uses.items()}


def best_fit(counts: np.ndarray) -> Runs:
    """Best-fit decreasing on the histogram; equal sequences are handled together."""
    room = len(counts) - 1
    open_at: dict[int, list[list]] = defaultdict(list)
    free = np.zeros(room + 1, bool)
    for length in np.flatnonzero(counts)[::-1].tolist():
        todo = int(counts[length])
        while todo:
            fitting = np.flatnonzero(free[length:])
            if len(fitting):
                left = int(fitting[0]) + length
                held, times = open_at[left].pop()
                free[left] = bool(open_at[left])
            else:
                left, held, times = room, (), todo
            each = min(left // length, todo)
            now = min(times, todo // each)
            if times > now and left < room:
                open_at[left].append([held, times - now])
                free[left] = True
            todo -= now * each
            rest = left - each * length
            open_at[rest].append([held + (length,) * each, now])
            free[rest] = rest > 0
    merged: Counter = Counter()
    for groups in open_at.values():
        for held, times in groups:
            merged[held] += times
    return list(merged.items())


def plan(counts: np.ndarray) -> Runs:
    """Configurations with their number of sequences, using every counted piece exactly once."""
    left = np.asarray(counts, np.int64).copy()
    runs: Counter = Counter()
    if left[-1]:
        runs[(len(left) - 1,)] = int(left[-1])
        left[-1] = 0
    if left.any():
        for held, amount in sorted(configurations(left).items(), key=lambda x: (-sum(x[0]), -x[1], x[0])):
            need = Counter(held)
            times = min(int(0.9 * amount), *(int(left[k]) // n for k, n in need.items()))
            if times > 0 and sum(held) == len(left) - 1:
                runs[held] += times
                for k, n in need.items():
                    left[k] -= n * times
        for held, times in best_fit(left):
            runs[held] += times
    return sorted(runs.items())


def slots(runs: Runs) -> dict[str, np.ndarray]:
    """For each length, runs of places: the pieces ranked from ``rank`` on go to sequences
    from ``sequence`` on, at ``offset``. Sorted by length and rank."""
    rank: Counter = Counter()
    rows, sequence = [], 0
    for held, times in runs:
        offset = 0
        for length in held:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def cut(total: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of each piece; only the first may be shorter."""
    number = np.maximum(1, -(-total // size))
    doc = np.repeat(np.arange(len(total)), number)
    piece = wh.spread(number)
    first = total - (number - 1) * size
    start = np.where(piece == 0, 0, first[doc] + (piece - 1) * size)
    return doc, piece, start, np.where(piece == 0, first[doc], size)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: its document, ``piece``, ``start`` among the document's ids,
    ``length``, ``ids_crc32``, and where it goes: ``sequence_id`` and ``offset``.

    Every text (null: empty) becomes its ids and ``end_id``; only texts of more than
    ``size`` ids are cut. Repeated rows are packed each; an empty table gives no rows;
    other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = library_cache(tokenizer.value, spaces=True)
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for rows in wh.slices(batch, "text", SLICE_BYTES):
                ids, bounds = append_id(*cache.texts(rows.column("text")), end_id)
                doc, piece, start, length = cut(np.diff(bounds), size)
                raw = memoryview(ids.astype("<u4").tobytes())
                low = (bounds[doc] + start) * 4
                crc = [zlib.crc32(raw[a:a + 4 * n]) for a, n in zip(low.tolist(), length.tolist())]
                order = np.argsort(length, kind="stable")
                count = np.bincount(length, minlength=size + 1)
                place = np.empty(len(length), np.int64)
                place[order] = wh.spread(count) + seen[length[order]]
                seen += count
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(doc)), *(pa.array(x) for x in (
                        piece.astype(np.int32), start, length, np.array(crc, np.int64), np.full(len(doc), part), place))],
                    names=["id", "piece", "start", "length", "ids_crc32", "part", "place"])

    own = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    pieces = stored(own.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, part long, place long"), "pieces")

    counted = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per length, at most ``size``
        counts[length] = n
    table = spark.sparkContext.broadcast(slots(plan(counts)))
    widest = int(counts.max()) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = table.value
        keys = at["length"] * widest + at["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            slot = np.searchsorted(keys, length * widest + rank, "right") - 1
            extra = {"sequence_id": at["sequence"][slot] + rank - at["rank"][slot], "offset": at["offset"][slot]}
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, extra.values())], names=[*kept, *extra])

    ranked = pieces.join(offsets, ["part", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("rank"))
    placed = ranked.mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_column)


def pack_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 byte-level tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
