"""Language of a text from averaged subword embeddings and a linear softmax.

Subwords are runs of three and four bytes within a word or at its edges, hashed into a fixed
table of embeddings. A text's embedding is their mean. The model is fitted by stochastic
gradient descent on a bounded sample of labelled rows. Its scores are then calibrated on rows
kept apart, and a text whose calibrated score is under one half is rejected: its best language
is more likely wrong than right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharbor.llm import wordhash as wh

BUCKETS = 1 << 15
SAMPLE = 4000
UNKNOWN = "und"
#: Texts are scored so many bytes at a time: each byte takes over a hundred bytes of memory.
SLICE_BYTES = 1 << 18

#: ASCII letters fold to lower case; other ASCII characters count as spaces.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = 32
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of all texts, and the n + 1 places where each text's start."""
    data, at = wh.utf8(texts)
    padded = np.full(len(data) + 2 * len(texts), 32, np.uint8)  # a space around every text
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    padded[np.arange(len(data)) + 2 * text + 1] = _FOLDED[data]
    start = at + 2 * np.arange(len(at))
    code = padded.astype(np.uint64)
    space = padded == 32
    found, place = [], []
    for n in (3, 4):
        if len(padded) < n:
            continue
        gram = np.full(len(padded) - n + 1, n, np.uint64)
        inner = np.zeros(len(gram), bool)
        for i in range(n):
            gram = gram << np.uint64(8) | code[i:len(gram) + i]
            if 0 < i < n - 1:
                inner |= space[i:len(gram) + i]
        keep = np.flatnonzero(~inner)
        found.append((wh.mix(gram[keep]) >> np.uint64(49)).astype(np.int32))
        place.append(keep)
    if not found:
        return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
    order = np.argsort(np.concatenate(place), kind="stable")
    return np.concatenate(found)[order], sum(np.searchsorted(p, start) for p in place)


@dataclass
class LanguageModel:
    """Per bucket the share it adds to each language's score; ``heat`` is the calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    heat: float = 1.0

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language for each text."""
        total = np.empty((len(bounds) - 1, len(self.languages)))
        for i, own in enumerate(self.weights.T):  # one language at a time, as running sums are as long as the texts
            sums = np.concatenate([[0.0], np.cumsum(own[buckets], dtype=float)])
            total[:, i] = sums[bounds[1:]] - sums[bounds[:-1]]
        mean = total / np.maximum(np.diff(bounds), 1)[:, None]
        return softmax((mean + self.bias) * self.heat)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray, str]], size: int = 16, rounds: int = 6, rate: float = 0.3, seed: int = 3) -> LanguageModel:
    """Train on (distinct buckets, their counts, language); every fifth row only calibrates."""
    languages = sorted({language for _, _, language in rows})
    rng = np.random.default_rng(seed)
    embedding, layer, bias = rng.normal(0, 0.1, (BUCKETS, size)), np.zeros((size, len(languages))), np.zeros(len(languages))
    label = [languages.index(language) for _, _, language in rows]
    learn = [i for i in range(len(rows)) if i % 5 or len(rows) < 50]
    for turn in range(rounds):
        for done, i in enumerate(rng.permutation(learn).tolist()):
            step = rate * (1 - (turn + done / len(learn)) / rounds)
            buckets, count, _ = rows[i]
            share = count / max(1, count.sum())
            mean = share @ embedding[buckets]
            error = softmax(mean @ layer + bias)
            error[label[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            embedding[buckets] -= step * 20 * share[:, None] * back
    model = LanguageModel(languages, (embedding @ layer).astype(np.float32), bias)
    apart = [i for i in range(len(rows)) if i % 5 == 0]
    raw = np.array([(rows[i][1] / max(1, rows[i][1].sum())) @ model.weights[rows[i][0]] + bias for i in apart])
    truth = np.array([label[i] for i in apart])
    loss = {heat: -np.log(softmax(raw * heat)[np.arange(len(raw)), truth] + 1e-12).mean() for heat in np.geomspace(0.25, 16, 25)}
    model.heat = float(min(loss, key=loss.get))
    return model


def apart(id_column: Column) -> Column:
    """Whether a row is held out: by the checksum of its id, a quarter of all rows."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, most: int = SAMPLE) -> LanguageModel | None:
    """Fit on at most ``most`` rows with a language that are not held out; None without any."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in wh.slices(batch, "text", SLICE_BYTES):
                buckets, bounds = subwords(rows.column("text"))
                own = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("lang"), pa.array([x for x, _ in own], pa.list_(pa.int32())), pa.array([n for _, n in own], pa.list_(pa.int64()))],
                    names=["lang", "buckets", "counts"])

    labelled = docs.where(~apart(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = labelled.join(F.broadcast(chosen.distinct()), "doc_id").select("lang", "text").mapInArrow(count, "lang string, buckets array<int>, counts array<long>")
    table = rows.toArrow()
    columns = (table.column(c) for c in ("buckets", "counts", "lang"))
    found = [(a.values.to_numpy(), b.values.to_numpy(), c.as_py()) for a, b, c in zip(*columns)]
    return fit(sorted(found, key=lambda x: (x[2], len(x[0]), x[0].tobytes()))) if found else None


def judge(texts: pa.Array, model: LanguageModel | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, calibrated score and rejection of each text.

    A null text or one without a letter has the language 'und', score 0, and is rejected.
    Without a model every text is 'und' with score 0 and only those are rejected.
    """
    written = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if model is None:
        return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), ~written
    scores = model.scores(*subwords(texts))
    best = np.where(written, scores.max(1), 0.0)
    return np.where(written, np.array(model.languages, object)[scores.argmax(1)], UNKNOWN), best, best < 0.5


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``held_out``, ``lang_pred``, ``score`` and ``rejected`` (see ``judge``) to (``doc_id``, ``text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in wh.slices(batch, "text", SLICE_BYTES):
                name, best, rejected = judge(rows.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("held_out"), pa.array(name, pa.string()), pa.array(best), pa.array(rejected)],
                                                 names=["doc_id", "held_out", "lang_pred", "score", "rejected"])

    own = docs.select("doc_id", apart(F.col("doc_id")).alias("held_out"), "text")
    return own.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")


def identify_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify(docs, train(docs))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language the model does not reject, also those with a null or repeated id."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in wh.slices(batch, "text", SLICE_BYTES):
                yield rows.filter(pa.array(~judge(rows.column("text"), shared.value)[2]))

    return docs.mapInArrow(keep, docs.schema)
