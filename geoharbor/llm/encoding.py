"""Token ids of whole texts, made from the ids of their distinct words.

Text repeats its words, so each worker encodes a word once and keeps its ids in a bounded
cache; a text's ids are then gathered with numpy. The split points are white space, where
the tokenizers used here always start a new piece, so the result equals encoding the text
in one go. That is tested against the tokenizer libraries themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoharbor.llm import wordhash as wh

#: Spaces beyond ASCII. They join with neighbouring white space, so a text with one is encoded whole.
WIDE_SPACES = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
SLICE_BYTES = 2 << 20
MOST_CACHED = 1_000_000

_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def with_spaces(data: np.ndarray, at: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges that a byte-level split pattern never joins, covering every byte in order.

    A word takes one space before it. Of other white space before a word, the last
    character stands alone unless it is that space; the rest, and white space at the end
    of a text, stays together. Texts marked in ``whole`` are one range each.
    """
    starts, ends = wh.ranges(data, at, wh._SPACE)
    text = np.searchsorted(at, starts, "right") - 1
    before = at[text]
    before[1:] = np.maximum(before[1:], ends[:-1])
    spaced = (starts > before) & (data[np.maximum(starts - 1, 0)] == 32)
    begin = starts - spaced
    left = begin > before
    alone = left & ~spaced
    last = at[:-1].copy()
    np.maximum.at(last, text, ends)
    tail = last < at[1:]
    low = np.concatenate([begin, before[left], begin[alone] - 1, last[tail]])
    high = np.concatenate([ends, begin[left] - alone[left], begin[alone], at[1:][tail]])
    if whole.any():
        keep = ~whole[np.searchsorted(at, low, "right") - 1]
        low = np.concatenate([low[keep], at[:-1][whole]])
        high = np.concatenate([high[keep], at[1:][whole]])
    some = high > low
    order = np.argsort(low[some], kind="stable")
    return low[some][order], high[some][order]


def cut_at_marks(data: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the ranges where an ASCII mark other than the apostrophe follows a letter or digit.

    The split patterns always end a piece there, so "word," needs no cache entry beside "word".
    """
    letter = _LETTER[data]
    accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter[1:] |= accented
    cuts = np.flatnonzero(letter[:-1] & _MARK[data[1:]]) + 1
    cuts = cuts[~np.isin(cuts, low)] if len(cuts) else cuts
    return np.sort(np.concatenate([low, cuts])), np.sort(np.concatenate([high, cuts]))


class WordCache:
    """Ids by word hash for one tokenizer; starts anew when it holds ``MOST_CACHED`` words."""

    def __init__(self, encode: Encode, spaces: bool, lower: bool = False):
        """``spaces``: white space has ids. ``lower``: A-Z and a-z have the same ids."""
        self.encode, self.spaces, self.lower = encode, spaces, lower
        self.clear()

    def clear(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, count = self.encode(words)
        start = np.cumsum(count) - count + len(self.ids)
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.start, self.count = np.insert(self.start, place, start), np.insert(self.count, place, count)
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and the n + 1 places where each text's ids start."""
        data, at = wh.utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        if self.spaces:
            odd = pc.fill_null(pc.match_substring_regex(texts, WIDE_SPACES), False)
            low, high = with_spaces(data, at, odd.to_numpy(zero_copy_only=False))
        else:
            low, high = wh.ranges(data, at, wh._SPACE)
        low, high = cut_at_marks(data, low, high)
        hashes = wh.hash_ranges(data, low, high, wh._LOWER if self.lower else wh._BYTES)
        unique, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > MOST_CACHED:
            self.clear()
        place = np.searchsorted(self.keys, unique)
        known = np.zeros(len(unique), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == unique[inside]
        if not known.all():
            new = first[~known]
            raw = data.tobytes()
            self.learn(unique[~known], [raw[a:b].decode() for a, b in zip(low[new].tolist(), high[new].tolist())])
            place = np.searchsorted(self.keys, unique)
        start, count = self.start[place][back], self.count[place][back]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(start - ends[:-1], count) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(low, at)]


_caches: dict[tuple[int, bool], WordCache] = {}


def library_cache(tokenizer_json: str, spaces: bool, lower: bool = False) -> WordCache:
    """This worker's cache for a tokenizer of the tokenizers library; special strings count as plain text."""
    key = (hash(tokenizer_json), spaces)
    if key not in _caches:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            count = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum())), count

        _caches[key] = WordCache(encode, spaces, lower)
    return _caches[key]


def append_id(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after every text's ids."""
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))
