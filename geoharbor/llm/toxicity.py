"""Toxicity of a text by a factorization machine over hashed terms.

Terms are words and the beginnings of words. Each has a weight of its own and a short vector;
the product of two vectors weighs the two terms occurring together, so an insult next to the
mention of a group can count for more than both alone. The machine is fitted on a bounded
sample of labelled rows, over the frequent terms, which may matter only beside another one, and
the rarer ones whose share differs between toxic and other texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharbor.llm import wordhash as wh
from geoharbor.llm.language_id import apart

SAMPLE = 12_000
#: Terms in at least this share of the texts are kept; others are chosen by a chi-squared test
#: at this value (one in a thousand by chance).
FREQUENT = 0.2
LEAST_CHI = 10.8
BEGINNINGS = (4, 5)
_OUTSIDE = np.ones(256, bool)
_OUTSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms (32 bits) of all texts, and the text that each belongs to."""
    data, at = wh.utf8(texts)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    starts, ends = wh.ranges(data, at, _OUTSIDE)
    text = np.searchsorted(at, starts, "right") - 1
    found, owner = [wh.hash_ranges(data, starts, ends, wh._LOWER)], [text]
    for n in BEGINNINGS:
        long = ends - starts > n
        found.append(wh.hash_ranges(data, starts[long], starts[long] + n, wh._LOWER) + np.uint64(n << 32))
        owner.append(text[long])
    return (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate(owner)


@dataclass
class FactorizationMachine:
    """Chosen terms in ascending order, their weights and their vectors."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float = 0.0

    def known(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these terms were chosen, and their places."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[place] == found)
        return hit, place[hit]

    def scores(self, found: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Probability of toxicity of each text; every distinct term counts once."""
        hit, place = self.known(found)
        both = np.unique(owner[hit] * max(1, len(self.terms)) + place)
        owner, place = both // max(1, len(self.terms)), both % max(1, len(self.terms))
        total = self.bias + np.bincount(owner, self.weights[place], texts)
        for factor in self.factors.T:
            own = factor[place]
            total += 0.5 * (np.bincount(owner, own, texts) ** 2 - np.bincount(owner, own ** 2, texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(rows: list[tuple[np.ndarray, int]], size: int = 8, rounds: int = 20, rate: float = 0.3, decay: float = 1e-4, seed: int = 5) -> FactorizationMachine:
    """Train on (distinct terms, 0 or 1) by stochastic gradient descent with adaptive steps."""
    truth = np.array([y for _, y in rows], float)
    every, count = np.unique(np.concatenate([x for x, _ in rows]), return_counts=True)
    toxic = np.zeros(len(every))
    for found, y in rows:
        if y:
            toxic[np.searchsorted(every, found)] += 1
    n, share = len(rows), truth.mean()
    expected = count * share
    chi = (toxic - expected) ** 2 * n / np.maximum(expected * (1 - share) * (n - count), 1e-9)
    chosen = ((chi >= LEAST_CHI) | (count >= FREQUENT * n)) & (count >= 2) & (count < n)
    rng = np.random.default_rng(seed)
    machine = FactorizationMachine(every[chosen], np.zeros(int(chosen.sum())), rng.normal(0, 0.01, (int(chosen.sum()), size)))
    machine.bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    known = [machine.known(found)[1] for found, _ in rows]
    seen_w, seen_v, seen_b = np.full(len(machine.weights), 1e-2), np.full(machine.factors.shape, 1e-2), 1.0
    for _ in range(rounds):
        for i in rng.permutation(n).tolist():
            at = known[i]
            own = machine.factors[at]
            both = own.sum(0)
            total = machine.bias + machine.weights[at].sum() + 0.5 * float((both ** 2 - (own ** 2).sum(0)).sum())
            error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - truth[i]
            seen_b += error ** 2
            machine.bias -= rate * error / np.sqrt(seen_b)
            if len(at):
                step = error + decay * machine.weights[at]
                seen_w[at] += step ** 2
                machine.weights[at] -= rate * step / np.sqrt(seen_w[at])
                slope = error * (both - own) + decay * own
                seen_v[at] += slope ** 2
                machine.factors[at] -= 0.2 * rate * slope / np.sqrt(seen_v[at])
    return machine


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> FactorizationMachine | None:
    """Fit on at most ``most`` documents with a ``toxic`` label that are not held out; None
    without any."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in wh.slices(batch, "text"):
                found, owner = terms(rows.column("text"))
                both = np.unique(owner.astype(np.uint64) << np.uint64(32) | found)
                bounds = np.searchsorted(both >> np.uint64(32), np.arange(len(rows) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), lists], names=["toxic", "terms"])

    marked = labels.where(~apart(F.col("doc_id")) & F.col("toxic").isNotNull())
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    table = rows.mapInArrow(describe, "toxic int, terms array<int>").toArrow()
    found = [(x.values.to_numpy().view(np.uint32), y.as_py()) for x, y in zip(table.column("terms"), table.column("toxic"))]
    return fit(sorted(found, key=lambda x: (x[1], len(x[0]), x[0].tobytes()))) if found else None


def score(docs: DataFrame, machine: FactorizationMachine | None, least: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of at least ``least``).

    A null or empty text has no terms and scores as the machine's bias says. Without a
    machine all scores are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            for rows in wh.slices(batch, "text"):
                scores = np.zeros(len(rows)) if machine is None else machine.scores(*terms(rows.column("text")), len(rows))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("held_out"), pa.array(scores), pa.array((scores >= least).astype(np.int32))],
                                                 names=["doc_id", "held_out", "score", "predicted"])

    own = docs.select("doc_id", apart(F.col("doc_id")).alias("held_out"), "text")
    return own.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
