"""Remove passages that an earlier document already has, by relative Lempel-Ziv parsing.

Every document is parsed into factors: stretches of at least 50 words that also stand in a
document with a smaller id. The reference is the corpus itself, cut into indexed blocks. A
block holds every 50-word window whose smallest inner 25-word hash (its anchor) falls to it,
so equal windows always meet in one block, and neighbouring windows mostly share one. In its
block a document's windows are matched greedily: a factor goes on as long as the next window
continues the same source. Where a factor ends at the border of a block or source, the
windows across that border have been looked up on their own, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from geoharbor.llm import wordhash as wh
from geoharbor.llm.dealing import pack, unpack
from geoharbor.llm.stored import input_parts

WINDOW = 50
ANCHOR = 25
#: A run of neighbouring windows with one anchor: the document, the word at which the first
#: window starts, and the number of windows.
RUN = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "<u4")])
#: Kept bytes of a window's hash; windows are compared only where all of the anchor agrees.
HASH_BYTES = 5
FACTOR = "id long, start long, words long, source long, source_start long"


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every ``width`` neighbours."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def windows(texts: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows of all texts, and the windows' hashes in the same order."""
    words = wh.words(texts)
    count = np.diff(words.first)
    if len(words.hashes) < WINDOW or count.max() < WINDOW:
        return np.zeros(0, RUN), np.zeros(0, np.uint64)
    least = sliding(wh.grams(words.hashes, ANCHOR), WINDOW - ANCHOR + 1, np.minimum)
    doc = np.repeat(np.arange(len(count)), np.maximum(count - WINDOW + 1, 0))
    at = words.first[doc] + wh.spread(np.maximum(count - WINDOW + 1, 0))
    hashes, anchor = wh.grams(words.hashes, WINDOW)[at], least[at]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]))
    runs = np.empty(len(first), RUN)
    runs["anchor"], runs["doc"] = anchor[first], ids[doc[first]]
    runs["start"], runs["count"] = (at - words.first[doc])[first], np.diff(np.append(first, len(at)))
    return runs, hashes


def known_here(runs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs that repeat an equal run of a document with a smaller id in the same batch, and
    that run's place. They need no look-up, so a passage in very many documents is sent to
    its block about once per batch."""
    first = np.cumsum(runs["count"], dtype=np.int64) - runs["count"]
    content = np.add.reduceat(wh.mix(hashes), first) + runs["anchor"] + runs["count"]
    order = np.lexsort((runs["start"], runs["doc"], content))
    same = np.concatenate([[True], content[order][1:] != content[order][:-1]])
    head = np.empty(len(runs), np.int64)
    head[order] = order[np.maximum.accumulate(np.where(same, np.arange(len(order)), 0))]
    return runs["doc"] > runs["doc"][head], head


def factors(runs: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """Parse the runs of one block against each other into factors from smaller documents."""
    count = runs["count"].astype(np.int64)
    owner = np.repeat(np.arange(len(runs)), count)
    doc, start = runs["doc"][owner], runs["start"][owner].astype(np.int64) + wh.spread(count)
    anchor = runs["anchor"][owner]
    order = np.lexsort((start, doc, hashes, anchor))
    new = np.concatenate([[True], (hashes[order][1:] != hashes[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])])
    head = np.empty(len(order), np.int64)
    head[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.flatnonzero(doc[head] < doc)
    doc, start, source, place = doc[found], start[found], doc[head[found]], start[head[found]]
    if not len(found):
        return [found] * 5
    goes_on = (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + 1) & (source[1:] == source[:-1]) & (place[1:] == place[:-1] + 1)
    first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    length = np.diff(np.append(first, len(found))) + WINDOW - 1
    return [doc[first], start[first], length, source[first], place[first]]


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Factors of all documents: ``id``, ``start`` (word number), ``words``, and where they
    come from, ``source`` and ``source_start``. Factors may overlap or touch.

    Texts that are null or have fewer than 50 words have none. Rows with the same id are one
    document to each other: none is a source for another.
    """
    parts = input_parts(docs)
    names = ["id", "start", "words", "source", "source_start"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in wh.slices(batch, "text", 2 << 20):
                runs, hashes = windows(rows.column("text"), rows.column("id").to_numpy())
                if not len(runs):
                    continue
                known, head = known_here(runs, hashes)
                settled = np.stack([runs["doc"], runs["start"], runs["count"] + np.uint32(WINDOW - 1), runs["doc"][head], runs["start"][head]], 1)[known].astype(np.int64)
                hashes = hashes[np.repeat(~known, runs["count"])]
                runs = runs[~known]
                part = (wh.mix(runs["anchor"]) % np.uint64(parts)).astype(np.int64)
                to, packed = pack(part, runs)
                own = np.ascontiguousarray(hashes.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                _, content = pack(np.repeat(part, runs["count"]), np.ascontiguousarray(own).view(f"V{HASH_BYTES}").ravel())
                done = [settled[:0].tobytes()] * len(to)
                if len(to):
                    done[0] = settled.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(to.astype(np.int32)), *(pa.array(x, pa.binary()) for x in (packed, content, done))],
                                                 names=["part", "runs", "hashes", "settled"])

    def parse(group: pa.Table) -> pa.Table:
        raw = unpack(group.column("hashes"), np.dtype((np.uint8, HASH_BYTES)))
        hashes = np.zeros((len(raw), 8), np.uint8)
        hashes[:, :HASH_BYTES] = raw
        found = factors(unpack(group.column("runs"), RUN), hashes.view("<u8").ravel())
        settled = unpack(group.column("settled"), np.dtype("<i8")).reshape(-1, 5).T
        return pa.table([np.concatenate([a, b]).astype(np.int64) for a, b in zip(found, settled)], names=names)

    own = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).where("text is not null")
    dealt = own.mapInArrow(index, "part int, runs binary, hashes binary, settled binary")
    return dealt.groupBy("part").applyInArrow(parse, FACTOR)


def without(texts: pa.Array, spans: list) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Texts without the words of their spans and the white space after those words; the
    number of words that each text had, and how many of them are gone."""
    words = wh.words(texts)
    data, at = wh.utf8(texts)
    n = np.diff(words.first)
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    for base, own in zip(words.first.tolist(), spans):
        for x in own or ():
            edge[base + x["start"]] += 1
            edge[base + x["start"] + x["words"]] -= 1
    gone = np.cumsum(edge)[:-1] > 0
    ends = np.append(words.starts[1:], len(data))
    text = np.repeat(np.arange(len(n)), n)
    ends = np.minimum(ends, at[1:][text]) if len(text) else ends[:0]
    keep = np.zeros(len(data) + 1, np.int8)
    np.add.at(keep, words.starts[gone], 1)
    np.add.at(keep, ends[gone], -1)
    keep = np.cumsum(keep[:-1], dtype=np.int8) == 0
    left = np.concatenate([[0], np.cumsum(keep)])[at]
    raw = data[keep].tobytes()
    removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
    return [raw[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())], n, np.diff(removed)


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with every repeated passage cut from their text, and two more columns:
    ``n_words`` before cutting and ``n_removed``.

    A word goes if some 50 consecutive words around it also stand, in the given texts, in a
    document with a smaller id. White space between kept words stays as it was; a null text
    stays null. Other columns are passed on unless they have one of the two new names.
    """
    found = repeated_passages(docs, id_column, text_column).groupBy("id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    found = found.withColumnRenamed("id", "__id").withColumnRenamed("spans", "__spans")
    rest = docs.drop("n_words", "n_removed")
    joined = rest.join(found, rest[id_column] == found["__id"], "left").drop("__id")
    names = rest.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in wh.slices(batch, text_column, 2 << 20):
                texts = rows.column(text_column)
                kept, n, gone = without(texts, rows.column("__spans").to_pylist())
                new = pa.array([k if ok else None for k, ok in zip(kept, texts.is_valid().to_pylist())], pa.binary()).cast(texts.type)
                columns = [new if c == text_column else rows.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n.astype(np.int64)), pa.array(gone.astype(np.int64))],
                                                 names=[*names, "n_words", "n_removed"])

    schema = StructType([*rest.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return joined.mapInArrow(cut, schema)


def cut_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of the kept words of every document."""
    kept = remove_repeated(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
