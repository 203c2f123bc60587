"""Text operators against brute-force versions and the tokenizer libraries, on small rows."""

import base64
import os
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoharbor.llm import byte_pairs, language_id, packing, passages, shingle_join, token_files, toxicity

# Made-up words; no text here is real.
RNG = np.random.default_rng(11)
VOCABULARY = ["".join(RNG.choice(list("abdegilmnorstu"), 2 + i % 6)) for i in range(900)]
ODD = [None, "", "  \n ", "one", "One  two\tthree", "a,b 'tis don't\n\n x ", "é, ñ» 日本語     y", "x" * 700]


def text(n):
    return " ".join(RNG.choice(VOCABULARY, n))


def table(spark, texts, **more):
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string").repartition(3)


def words(value):
    return re.findall(rb"[^\x20\x09-\x0D]+", (value or "").encode())


def test_byte_pairs_equal_the_library_and_decode_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, text(300), *(f"{chr(i)} {chr(i)}a1{chr(i)}" for i in range(1, 0x500))]
    found = {r.doc_id: r for r in byte_pairs.encode_documents(table(spark, texts), path).collect()}
    pairs, cache = byte_pairs.loaded(open(path, "rb").read())
    for i, value in enumerate(texts):
        expected = library.encode_ordinary(value or "")
        assert found[i].n_tokens == len(expected)
        assert pairs.decode(np.array(expected, int)) == (value or "").encode()
        assert pairs.encode([value or ""])[0].tolist() == expected


def test_packing_places_every_piece_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, *(text(int(n)) for n in RNG.integers(1, 900, 60))]
    library = Tokenizer.from_file(path)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    rows = packing.pack_documents(table(spark, texts), path, size=256).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids))
    used = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(used) <= 1.05 * sum(map(len, ids)) / 256 + 1


def test_plan_uses_every_length_as_often_as_counted():
    counts = np.bincount(RNG.integers(1, 101, 5000), minlength=101)
    used = np.zeros(101, int)
    for held, times in packing.plan(counts):
        assert sum(held) <= 100
        np.add.at(used, list(held), times)
    assert (used == counts).all()


def test_token_files_read_back_in_id_order(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, text(400), "Same", "same"]
    token_files.write_tokens(table(spark, texts), f"{scratch_dir}/tokens", path)
    stored = token_files.read_tokens(spark, f"{scratch_dir}/tokens")
    library, start = Tokenizer.from_file(path), 0
    rows = token_files.token_starts(stored).join(stored, "doc_id").orderBy("doc_id").collect()
    for row, value in zip(rows, texts, strict=True):
        expected = library.encode(value or "", add_special_tokens=False).ids + [1]
        assert (row.tokens, row.start) == (expected, start)
        start += len(expected)


def test_passages_go_exactly_where_an_earlier_document_has_them(spark):
    shared, long = text(60), text(140)
    texts = [*ODD, f"{text(30)} {shared} {text(20)}", f"{text(10)}\n{shared}", long, long, f"{shared} {long[:400]}", text(49)]
    kept = {r.doc_id: r for r in passages.remove_repeated(table(spark, texts)).collect()}
    seen = {}
    for i, value in enumerate(texts):
        own = words(value)
        gone = np.zeros(len(own), bool)
        for j in range(len(own) - 49):
            gone[j:j + 50] |= seen.setdefault(tuple(own[j:j + 50]), i) < i
        assert words(kept[i].text) == [w for w, g in zip(own, gone) if not g]
        assert (kept[i].n_words, kept[i].n_removed, kept[i].id) == (len(own), gone.sum(), "clash")
    assert kept[0].text is None


@pytest.mark.parametrize("groups, copies, block", [(12, (0, 0, 1, 2, 4, 8, 12), 1 << 16), (2, [*range(12)] * 6, 3000)])
def test_shingle_join_finds_every_similar_pair(spark, monkeypatch, groups, copies, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)  # the small one spreads a group over many blocks
    monkeypatch.setattr(shingle_join, "SETTLED", 5)
    texts = [*ODD, "one two three", "ONE two\nthree"]
    for _ in range(groups):
        base = text(int(RNG.integers(100, 200) if len(copies) > 9 else RNG.integers(6, 300))).split(" ")
        for edits in copies:
            own = list(base)
            for at in RNG.integers(0, len(own), edits):
                own[at] = str(RNG.choice(VOCABULARY))
            texts.append(" ".join(own))
    sets = []
    for value in texts:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
        sets.append({tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = shingle_join.link_documents(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), r) for s, r in zip(sets, root)]


def test_sketches_rule_out_no_similar_sets_and_most_others():
    near, far = [], []
    for n in (5, 60, 300, 2000):
        whole = RNG.integers(0, 2**63, 2 * n).astype(np.uint64) << np.uint64(1)
        # n of n + n // 3 shingles are shared, or only half of each set
        for out, other in (near, whole[:n + n // 3]), (far, whole[n // 2:n // 2 + n]):
            sets = [np.sort(whole[:n]), np.sort(other)]
            assert shingle_join.may_be_similar(*sets, sum(map(len, sets))) == (out is near)
            drawn = [shingle_join.halved(shingle_join.halved(shingle_join.sketch(x))).tobytes() for x in sets]
            pairs = shingle_join.near_pairs(np.array([7, 3]), np.array([len(x) for x in sets]), np.array([7, 3]), drawn)
            out.append(pairs.tolist())
    assert near == [[[3, 7]]] * 4 and far[1:] == [[]] * 3


def test_sets_with_shingles_of_their_own_are_ruled_out():
    common = np.zeros(400, bool)
    one = np.sort(RNG.integers(0, 2**63, 400).astype(np.uint64) << np.uint64(1))
    near, far = np.sort(np.append(one[:390], one[:10] + np.uint64(2))), np.sort(one ^ np.uint64(2**40))
    far[:5] = one[:5]
    records, least = [], {}
    for name, x in enumerate((one, near, far)):
        rare, least[name] = shingle_join.counted(x, common)
        part = np.zeros(len(rare), shingle_join.SEEN)
        part["shingle"], part["set"] = rare >> np.uint64(32), name
        records.append(part)
    found = dict(zip(*(x.tolist() for x in shingle_join.found_elsewhere(np.concatenate(records)))))
    assert [found.get(name, 0) >= least[name] for name in least] == [True, True, False]


def changed(line, n):
    """The line with ``n`` letters replaced by one that no other line has."""
    letters = list(line)
    for at in RNG.choice(len(letters), n, replace=False).tolist():
        letters[at] = "q"
    return "".join(letters)


def edits(a, b):
    row = np.arange(len(b) + 1)
    other = np.array(list(b))
    for i, letter in enumerate(a, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (other != letter))
        row = np.minimum.accumulate(np.concatenate([[i], best]) - np.arange(len(b) + 1)) + np.arange(len(b) + 1)
    return row[-1]


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.identify(docs, language_id.train(docs)).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = {r.doc_id: r for r in language_id.identify(table(spark, [None, "", "12 !"]), language_id.train(docs)).collect()}
    assert all(r.lang_pred == "und" and r.score == 0 and r.rejected for r in odd.values())


def test_language_scores_take_no_more_memory_for_more_languages():
    peaks = []
    for n in (2, 40):
        model = language_id.LanguageModel([str(i) for i in range(n)], np.ones((language_id.BUCKETS, n), np.float32), np.zeros(n))
        tracemalloc.start()
        scores = model.scores(np.zeros(200_000, np.int32), np.array([0, 50_000, 200_000]))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert np.allclose(scores, 1 / n)
    assert peaks[1] < 1.5 * peaks[0]


def test_documents_in_a_known_language_stay_whatever_their_id(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rejected = {r.doc_id for r in language_id.identify(docs, language_id.train(docs)).where("rejected").collect()}
    twice = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = language_id.keep_identified(twice)
    assert kept.schema == docs.schema
    assert kept.where("doc_id is not null").count() == docs.count() - len(rejected)
    assert kept.where("doc_id is null").count() >= 0.95 * docs.count()


def test_toxicity_learns_terms_and_their_pairs(spark):
    # Made-up rows: each of two words is harmless alone and toxic beside the other.
    rows = []
    for i in range(1200):
        found = set(RNG.integers(100, 2000, 20).tolist()) | ({1} if i % 2 else set()) | ({2} if i % 4 > 1 else set())
        rows.append((np.array(sorted(found), np.uint32), int({1, 2} <= found)))
    machine = toxicity.fit(rows)
    scores = [float(machine.scores(np.array(x, np.uint32), np.zeros(len(x), int), 1)[0]) for x in ([1], [2], [1, 2])]
    assert scores[2] > 0.8 and max(scores[:2]) < 0.3
    assert toxicity.score(table(spark, ODD), machine).count() == len(ODD)


def test_toxicity_learns_terms_that_matter_only_together():
    # Made-up rows: exactly one of two words is toxic, so neither says anything alone.
    rows = []
    for i in range(1200):
        found = set(RNG.integers(100, 2000, 20).tolist()) | ({1} if i % 2 else set()) | ({2} if i % 4 > 1 else set())
        rows.append((np.array(sorted(found), np.uint32), int((1 in found) != (2 in found))))
    machine = toxicity.fit(rows)
    one, two, both, none = (float(machine.scores(np.array(x, np.uint32), np.zeros(len(x), int), 1)[0]) for x in ([1], [2], [1, 2], []))
    assert min(one, two) > 0.8 and max(both, none) < 0.3
