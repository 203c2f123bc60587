"""Byte-level byte-pair encoding and decoding by a table of ranks.

Pieces of like length stand as rows of one padded matrix. In each round every row merges
its leftmost pair of least rank, and rows without a pair that has a rank leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from geoharbor.llm import wordhash as wh
from geoharbor.llm.encoding import SLICE_BYTES, WordCache

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A longer piece would need thousands of rounds for one row; it merges by a heap instead.
LONGEST_ROW = 256
NONE = np.int64(1 << 40)


class BytePairs:
    """Encoder and decoder for the ranks of a .tiktoken file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes):
        self.rank = {base64.b64decode(a): int(b) for a, b in (line.split() for line in rank_file.splitlines() if line)}
        self.token = {b: a for a, b in self.rank.items()}
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        self.split = regex.compile(PATTERN)
        pairs = {}
        for token, rank in self.rank.items():
            for cut in range(1, len(token)):
                left, right = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 20 | right] = rank
        size = 1 << (2 * len(pairs)).bit_length()
        self.pairs, self.mask = pairs, size - 1
        self.table_key, self.table_rank = np.full(size, -1, np.int64), np.full(size, NONE)
        keys, ranks = np.fromiter(pairs, np.int64), np.fromiter(pairs.values(), np.int64)
        slot = self._slot(keys)
        self.most_steps = 0
        while len(keys):  # open addressing: of the keys at a free slot one stays, the others move on
            free = self.table_key[slot] < 0
            self.table_key[slot[free]], self.table_rank[slot[free]] = keys[free], ranks[free]
            lost = self.table_key[slot] != keys
            keys, ranks, slot = keys[lost], ranks[lost], (slot[lost] + 1) & self.mask
            self.most_steps += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (wh.mix(keys.astype(np.uint64)) & np.uint64(self.mask)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or NONE."""
        keys = (left << 20 | right).ravel()
        out, todo = np.full(len(keys), NONE), np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slot = self._slot(keys[todo])
        for _ in range(self.most_steps):
            found = self.table_key[slot] == keys[todo]
            out[todo[found]] = self.table_rank[slot[found]]
            more = ~found & (self.table_key[slot] >= 0)
            todo, slot = todo[more], (slot[more] + 1) & self.mask
            if not len(todo):
                break
        return out.reshape(left.shape)

    def merge_rows(self, ids: np.ndarray, length: np.ndarray) -> None:
        """Merge each row of ``ids`` (padded with -1) in place until no pair has a rank."""
        live = np.arange(len(ids))
        rows, size = ids, length
        ranks = self.pair_ranks(rows[:, :-1], rows[:, 1:])
        while len(live):
            at = ranks.argmin(1)
            row = np.arange(len(live))
            best = ranks[row, at]
            some = best < NONE
            if not some.all():  # compaction: finished rows leave
                ids[live[~some], :rows.shape[1]], length[live[~some]] = rows[~some], size[~some]
                live, rows, size, ranks, at, best = live[some], rows[some], size[some], ranks[some], at[some], best[some]
                if not len(live):
                    break
                wide = int(size.max())
                ids[live, wide:] = -1
                rows, ranks = rows[:, :wide], ranks[:, :max(1, wide - 1)]
                row = np.arange(len(live))
            column = np.arange(rows.shape[1])
            shift = column[None, :-1] > at[:, None]
            rows = np.concatenate([np.where(shift, rows[:, 1:], rows[:, :-1]), np.full((len(rows), 1), -1)], 1)
            rows[row, at] = best
            size = size - 1
            shift = shift[:, :-1]
            ranks = np.concatenate([np.where(shift, ranks[:, 1:], ranks[:, :-1]), np.full((len(rows), 1), NONE)], 1)
            right = np.minimum(at + 1, rows.shape[1] - 1)
            after = np.where(at + 1 < rows.shape[1], rows[row, right], -1)
            ranks[row, at] = self.pair_ranks(rows[row, at], after)
            has = at > 0
            ranks[row[has], at[has] - 1] = self.pair_ranks(rows[row[has], at[has] - 1], rows[row[has], at[has]])

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, found by a heap of (rank, place)."""
        ids = self.of_byte[list(piece)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i) for i in range(len(ids) - 1) if (r := self.pairs.get(ids[i] << 20 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or self.pairs.get(ids[i] << 20 | ids[j]) != rank:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(ids) and (r := self.pairs.get(ids[a] << 20 | ids[after[a]])) is not None:
                    heapq.heappush(heap, (r, a))
        return [i for i in ids if i >= 0]

    def pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every piece, one after another, and the number of ids of each."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        found: list[np.ndarray | None] = [None] * len(pieces)
        count = np.zeros(len(pieces), np.int64)
        place, flat = [], []
        order = np.argsort(size, kind="stable")
        edges = [0, 2, 4, 6, 8, 10, 12, 16, 24, 48, 96, LONGEST_ROW]
        for low, high in zip(edges, edges[1:]):
            inside = order[np.searchsorted(size[order], low, "right"):np.searchsorted(size[order], high, "right")]
            for part in np.array_split(inside, 1 + len(inside) * high // 2_000_000):
                if not len(part):
                    continue
                length = size[part]
                ids = np.full((len(part), max(2, int(length.max()))), -1, np.int64)
                filled = np.arange(ids.shape[1]) < length[:, None]
                ids[filled] = self.of_byte[np.frombuffer(b"".join([pieces[i] for i in part.tolist()]), np.uint8)]
                self.merge_rows(ids, length)
                count[part] = length
                flat.append(ids[np.arange(ids.shape[1]) < length[:, None]])
                place.append(part)
        for i in order[np.searchsorted(size[order], LONGEST_ROW, "right"):].tolist():
            ids = np.array(self.merge_long(pieces[i]), np.int64)
            count[i] = len(ids)
            flat.append(ids)
            place.append(np.array([i]))
        if not place:
            return np.zeros(0, np.int64), count
        start = np.cumsum(count) - count
        done = np.concatenate(place)
        out = np.zeros(int(count.sum()), np.int64)
        out[np.repeat(start[done], count[done]) + wh.spread(count[done])] = np.concatenate(flat)
        return out, count

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text, one after another, and the number of ids of each."""
        split = [self.split.findall(text) for text in texts]
        distinct = {piece: i for i, piece in enumerate(dict.fromkeys(p for s in split for p in s))}
        ids, count = self.pieces([p.encode() for p in distinct])
        start = np.cumsum(count) - count
        used = np.fromiter((distinct[p] for s in split for p in s), np.int64)
        per_text = np.fromiter(map(len, split), np.int64, len(split))
        ends = np.concatenate([[0], np.cumsum(count[used])])
        bounds = ends[np.concatenate([[0], np.cumsum(per_text)])]
        return ids[np.repeat(start[used], count[used]) + wh.spread(count[used])], np.diff(bounds)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that these ids stand for."""
        return b"".join(map(self.token.__getitem__, ids.tolist()))


_loaded: dict[int, tuple[BytePairs, WordCache]] = {}


def loaded(rank_file: bytes) -> tuple[BytePairs, WordCache]:
    """This worker's encoder and its word cache for a rank file."""
    if (key := hash(rank_file)) not in _loaded:
        pairs = BytePairs(rank_file)
        _loaded[key] = (pairs, WordCache(pairs.encode, spaces=True))
    return _loaded[key]


def encode_documents(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return per row its id, ``n_tokens``,
    ``ids_sha256`` (decimal ids joined by commas) and ``decoded_sha256`` (the decoded bytes).

    A null text counts as empty. Repeated rows each give a row; other columns are ignored.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, cache = loaded(ranks.value)
        decimal = {i: b"%d" % i for i in pairs.token}
        for batch in batches:
            for rows in wh.slices(batch, "text", SLICE_BYTES):
                ids, bounds = cache.texts(rows.column("text"))
                out, back = [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = ids[a:b].tolist()
                    out.append(hashlib.sha256(b",".join(map(decimal.__getitem__, own))).hexdigest())
                    back.append(hashlib.sha256(b"".join(map(pairs.token.__getitem__, own))).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(bounds)), pa.array(out, pa.string()), pa.array(back, pa.string())],
                    names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    own = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(run, f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Round trip of all documents through the multilingual byte-pair ranks."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
