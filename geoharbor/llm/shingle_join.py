"""Documents with similar sets of five-word shingles, by partition-and-enumerate signatures.

Sets whose sizes lie in one band divide the space of shingle hashes into the same parts. Two
sets with a Jaccard similarity of at least 3/4 differ in at most (a + b) / 7 shingles, so they
agree in all but so many parts. A set's signatures are the contents of its occupied parts;
of these, one more than the parts that may differ are enough, taken in one common order.
A set that occupies too few parts for this also signs with single shingles. So every pair
above the threshold shares a signature, and the exact similarity is then checked.

Similar sets also share at least 3/4 of the shingles of either. Before any signatures are made,
shingles in a fixed part of the hash range are therefore counted over the corpus. A set of which
too many occur nowhere else is similar to none and takes no further part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharbor.llm import wordhash as wh
from geoharbor.llm.components import connected, local_roots
from geoharbor.llm.dealing import pack, unpack
from geoharbor.llm.stored import input_parts, stored

WORDS = 5
#: Shingles seen in this many of at most SAMPLE documents count as common: they sign
#: last and need no search in other sets. This changes only the work, never the result.
SAMPLE, COMMON, BITS = 8000, 3, 24
#: Sets that share a signature are paired up to this many; more are compared in blocks.
SMALL = 4
#: A block's shingles, counting this many more for every set, and so also its sets, are bounded.
BLOCK, SET_COST = 1 << 16, 100
#: Sets of longer lists are first compared by sketches, which count this much in a block.
SKETCH_COST = 16
#: This many connected sets of one list are not compared with each other again.
SETTLED = 2048
#: Up to this many (id, size) rows are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000
RECORD = np.dtype([("signature", "<u4"), ("size", "<u4"), ("set", "<i8")])
#: Shingles below this hash, 3/8 of all, are counted over the corpus. It must be more than the
#: quarter that similar sets may lack, or no set is ruled out.
COUNTED = np.uint64(3 << 61)
SEEN = np.dtype([("shingle", "<u4"), ("set", "<i8")])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, with A-Z as a-z. A text of fewer
    than five words has its whole sequence as one shingle; one without words has none."""
    words = wh.words(texts, lower=True)
    grams = wh.grams(words.hashes, WORDS)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= WORDS:
            own = np.sort(grams[a:b - WORDS + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            out.append(wh.mix(wh.grams(words.hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def set_id(shingles: np.ndarray) -> int:
    """One number for the whole set."""
    return int(wh.mix(wh.mix(shingles ^ wh.BASE).sum(keepdims=True))[0].astype(np.int64))


def counted(shingles: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles of a set to look for in others, and how many of them a similar set has at
    least. ``common`` marks shingles that count as found without a search."""
    own = int(np.searchsorted(shingles, COUNTED))
    rare = shingles[:own][~common[:own]]
    return rare, len(rare) - len(shingles) // 4


def found_elsewhere(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sets with shingles that another set has too, and the number of these."""
    records = records[np.argsort(records["shingle"])]
    shingle, sets = records["shingle"], records["set"]
    first = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
    several = np.minimum.reduceat(sets, first) != np.maximum.reduceat(sets, first)
    return np.unique(sets[np.repeat(several, np.diff(np.append(first, len(sets))))], return_counts=True)


def signatures(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """All signatures of a set; ``common`` marks its shingles that sign last."""
    n = len(shingles)
    band = max(3, int(n - 1).bit_length())
    out, few = [], False
    for level in (band, band + 1):
        top = 1 << level
        if level > band and 4 * n <= 3 * (top >> 1):
            continue  # no similar set is large enough for the next band
        differ = max(2 * n, n + min(top, 4 * n // 3)) // 7
        part = shingles >> np.uint64(64 - (level - 1))
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        content = wh.mix(np.add.reduceat(wh.mix(shingles), first) + np.uint64(level))
        if len(first) <= differ:
            few = True
        if len(first) > differ + 1:
            last = np.logical_and.reduceat(common, first)
            content = content[np.lexsort((content, last))[:differ + 1]]
        out.append(content)
    if few:
        out.append(wh.mix(shingles[np.lexsort((shingles, common))[:n - -(-3 * n // 4) + 1]] + wh.BASE))
    return np.concatenate(out)


def short(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of every hash, packed."""
    return np.ascontiguousarray((shingles >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def long(packed: bytes) -> np.ndarray:
    """What ``short`` has packed."""
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def may_be_similar(a: np.ndarray, b: np.ndarray, sizes: int) -> bool:
    """Whether the given shingles of two sets differ in no more than similar sets may.

    The intersection is at least 3/4 of the union exactly if at most a seventh of the summed
    ``sizes`` differ. So with whole sets this decides, and with a part of each it rules out.
    """
    both = np.concatenate([a, b])
    both.sort()
    return 7 * (len(both) - 2 * int((both[1:] == both[:-1]).sum())) <= sizes


def similar(sets: list[np.ndarray], size: np.ndarray) -> np.ndarray:
    """Which sets ``may_be_similar``, as a symmetric matrix; ``size`` is that of the whole sets."""
    given = np.array([len(x) for x in sets])
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), given)
    order = np.argsort(every)
    every, owner = every[order], owner[order]
    number = np.cumsum(np.concatenate([[False], every[1:] != every[:-1]]))
    shared = np.bincount(number)[number] > 1
    number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, 2048):
        a, b = np.searchsorted(number, [start, start + 2048])
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[a:b], number[a:b] - start] = 1
        common += has @ has.T
    return 7 * (given[:, None] + given - 2 * common) <= size[:, None] + size


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from rows sorted by block."""
    held, current = [], None
    for batch in batches:
        block = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
        for start, end in zip(edges, edges[1:]):
            if start < end:
                if held and block[start] != current:
                    yield pa.Table.from_batches(held)
                    held = []
                current = block[start]
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar sets of each block."""
    for rows in blocks_of(batches):
        sets, size = rows.column("set").to_numpy(), rows.column("n").to_numpy()
        root = local_roots(similar([long(x) for x in rows.column("shingles").to_pylist()], size))
        moved = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(sets[moved]), pa.array(sets[root[moved]])], names=["a", "b"])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls on them, four to eight per shingle.

    Shingles that two sets share cancel out, so the sketches of two sets differ in no more
    bits than the sets differ in shingles.
    """
    bits = 4 * max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(16)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def halved(sketches: np.ndarray) -> np.ndarray:
    """The sketches that the same sets have with half as many bits."""
    middle = sketches.shape[-1] // 2
    return sketches[..., :middle] ^ sketches[..., middle:]


def near_pairs(sets: np.ndarray, size: np.ndarray, root: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """Pairs with different roots that may be similar by their sizes and sketches."""
    order = np.argsort(size, kind="stable")
    sets, size, root = sets[order], size[order], root[order]
    width = np.array([len(sketches[i]) for i in order])
    end = np.searchsorted(size, 4 * size // 3, "right")
    out = [np.zeros((0, 2), np.int64)]
    for wide in np.unique(width).tolist():
        low, high = np.searchsorted(width, [wide, wide + 1]).tolist()
        above = int(np.searchsorted(width, 2 * wide, "right"))
        own = np.frombuffer(b"".join(sketches[i] for i in order[low:high]), np.uint64).reshape(high - low, -1)
        if above > high and width[high] == 2 * wide:
            more = np.frombuffer(b"".join(sketches[i] for i in order[high:above]), np.uint64).reshape(above - high, -1)
            own = np.concatenate([own, halved(more)])
        for i in range(low, high):
            other = i + 1 + np.flatnonzero(root[i + 1:end[i]] != root[i])
            if len(other):
                differ = np.bitwise_count(own[other - low] ^ own[i - low]).sum(1, dtype=np.int64)
                other = other[7 * differ <= size[i] + size[other]]
                out.append(np.stack([np.full(len(other), sets[i]), sets[other]], 1))
    return np.sort(np.concatenate(out), 1)


def near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``near_pairs`` of each block."""
    for rows in blocks_of(batches):
        found = near_pairs(*(rows.column(c).to_numpy() for c in ("set", "n", "root")), rows.column("sketch").to_pylist())
        yield pa.RecordBatch.from_arrays(list(map(pa.array, found.T)), names=["a", "b"])


def near_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those of the given pairs that may be similar by their sketches."""
    for batch in batches:
        good = []
        for a, b, sizes in zip(*(batch.column(c).to_pylist() for c in ("left", "right", "sizes"))):
            a, b = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
            good.append(7 * int(np.bitwise_count(a ^ (halved(b) if len(b) > len(a) else b)).sum()) <= sizes)
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def groups_of(records: np.ndarray) -> list[np.ndarray]:
    """Distinct lists of sets that share a signature: pairs, or longer lists for the rest."""
    records = records[np.lexsort((records["set"], records["signature"]))]
    sign, sets, size = records["signature"], records["set"], records["size"].astype(np.int64)
    new = np.concatenate([[True], (sign[1:] != sign[:-1]) | (sets[1:] != sets[:-1])])
    sign, sets, size = sign[new], sets[new], size[new]
    first = np.flatnonzero(np.concatenate([[True], sign[1:] != sign[:-1]]))
    count = np.diff(np.append(first, len(sign)))
    pairs = []
    for n in range(2, SMALL + 1):
        at = first[count == n]
        for i in range(n):
            for j in range(i + 1, n):
                fit = 4 * np.minimum(size[at + i], size[at + j]) >= 3 * np.maximum(size[at + i], size[at + j])
                pairs.append(np.stack([sets[at + i], sets[at + j]], 1)[fit])
    out = list(np.unique(np.concatenate(pairs), axis=0)) if pairs else []
    large = {sets[a:a + n].tobytes() for a, n in zip(first[count > SMALL].tolist(), count[count > SMALL].tolist())}
    return out + [np.frombuffer(x, np.int64) for x in sorted(large)]


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row its id, ``n_shingles`` and ``component_id``, the smallest id reachable
    over pairs with a shingle similarity of at least 75 per cent.

    Equal sets count as one, so exact copies cost one comparison in all. A null, empty or
    blank text has no shingles and links with nothing. An empty table gives no rows; other
    columns are ignored.
    """
    spark = docs.sparkSession
    own = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    parts = input_parts(docs)

    rate = min(1.0, SAMPLE / max(1, own.count()))

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in wh.slices(batch, "text"):
                for x in shingle_sets(rows.column("text")):
                    yield pa.RecordBatch.from_arrays([pa.array((x >> np.uint64(64 - BITS)).astype(np.int32))], names=["top"])

    chosen = own.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(rate * (1 << 20)))
    often = chosen.mapInArrow(tops, "top int").groupBy("top").count().where(F.col("count") >= COMMON).select("top").toArrow()
    marks = np.zeros(1 << BITS, bool)
    marks[often.column("top").to_numpy()] = True
    shared = spark.sparkContext.broadcast(np.packbits(marks))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for rows in wh.slices(batch, "text"):
                sets = shingle_sets(rows.column("text"))
                least = [counted(x, marks[x >> np.uint64(64 - BITS)])[1] for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(map(set_id, sets), pa.int64()), pa.array(least, pa.int64())],
                    names=["id", "n", "set", "least"])

    table = stored(own.mapInArrow(describe, "id long, n long, set long, least long"), "shingle_sets")
    bearer = table.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.min("n").alias("n"), F.min("least").alias("least"))

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, done = np.unpackbits(shared.value).astype(bool), set()
        for batch in batches:
            for rows in wh.slices(batch, "text", 2 << 20):
                found, ids = [np.zeros(0, np.uint64)], [0]
                for x in shingle_sets(rows.column("text")):
                    if len(x) and (name := set_id(x)) not in done:  # copies count once per task
                        done.add(name)
                        found.append(counted(x, marks[x >> np.uint64(64 - BITS)])[0])
                        ids.append(name)
                every = np.concatenate(found)
                records = np.empty(len(every), SEEN)
                records["shingle"], records["set"] = every >> np.uint64(32), np.repeat(np.array(ids, np.int64), [len(x) for x in found])
                part, packed = pack((every & np.uint64(0xFFFFFFFF)).astype(np.int64) % parts, records)
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(packed, pa.binary())], names=["part", "records"])

    def count(group: pa.Table) -> pa.Table:
        return pa.table(list(found_elsewhere(unpack(group.column("records"), SEEN))), names=["set", "found"])

    seen = own.mapInArrow(show, "part int, records binary").groupBy("part").applyInArrow(count, "set long, found long")
    seen = seen.groupBy("set").agg(F.sum("found").alias("found"))
    open_to_others = bearer.join(seen, "set", "left").where("coalesce(found, 0) >= least").select("set", "id", "n")
    bearer = stored(open_to_others, "set_bearers")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in wh.slices(batch, "text"):
                sets = shingle_sets(rows.column("text"))
                own = pa.array(map(set_id, sets), pa.int64())  # ids may repeat with other texts
                yield pa.RecordBatch.from_arrays([*map(rows.column, ("set", "n")), pa.array(map(short, sets), pa.binary())],
                                                 names=["set", "n", "shingles"]).filter(pc.equal(own, rows.column("set")))

    needed = F.broadcast(bearer) if bearer.count() <= MOST_BROADCAST else bearer
    contents = stored(own.join(needed, "id").select("set", "n", "text").mapInArrow(gather, "set long, n long, shingles binary"), "set_contents")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                sets = [long(x) for x in rows.column("shingles").to_pylist()]
                found = [signatures(x, marks[x >> np.uint64(64 - BITS)]) for x in sets]
                every, count = np.concatenate(found), [len(x) for x in found]
                records = np.empty(len(every), RECORD)
                records["signature"] = every >> np.uint64(32)
                records["size"], records["set"] = (np.repeat(rows.column(c).to_numpy(), count) for c in ("n", "set"))
                part, packed = pack((every & np.uint64(0xFFFFFFFF)).astype(np.int64) % parts, records)
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(packed, pa.binary())], names=["part", "records"])

    def match(group: pa.Table) -> pa.Table:
        return pa.table({"sets": pa.array(groups_of(unpack(group.column("records"), RECORD)), pa.list_(pa.int64()))})

    dealt = contents.mapInArrow(sign, "part int, records binary")
    groups = stored(dealt.groupBy("part").applyInArrow(match, "sets array<long>"), "shared_signatures")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fine = [sketch(long(x)) for x in batch.column("shingles").to_pylist()]
            both = [pa.array([x.tobytes() for x in some], pa.binary()) for some in (fine, [halved(halved(x)) for x in fine])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("set", "n")), *both], names=["set", "n", "fine", "sketch"])

    sketches = stored(contents.mapInArrow(draw, "set long, n long, fine binary, sketch binary"), "set_sketches")

    def sides(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        """The pairs with ``column`` of both sets as ``left`` and ``right``, and their summed ``sizes``."""
        left = sets.select(F.col("set").alias("a"), F.col("n").alias("m"), F.col(column).alias("left"))
        right = sets.select(F.col("set").alias("b"), "n", F.col(column).alias("right"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right", (F.col("m") + F.col("n")).alias("sizes"))

    def compared(pairs: DataFrame) -> DataFrame:
        """The similar ones of the pairs. Only those with similar sketches are compared in full."""
        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 200):
                    part = batch.slice(at, 200)
                    both = zip(*(part.column(c).to_pylist() for c in ("left", "right", "sizes")))
                    good = [may_be_similar(long(a), long(b), sizes) for a, b, sizes in both]
                    yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

        near = stored(sides(pairs.distinct(), sketches, "fine").mapInArrow(near_by_sketch, "a long, b long"), "candidate_pairs")
        return stored(sides(near, contents, "shingles").mapInArrow(check, "a long, b long"), "similar_sets")

    pairs = groups.where(F.size("sets") == 2).select(F.col("sets")[0].alias("a"), F.col("sets")[1].alias("b"))
    links = compared(pairs)

    # Longer lists overlap a lot. Each set gets one home, the longest list that it is in, and
    # homes are cut into blocks of bounded size, whose sets are compared with each other at once.
    lists = groups.where(F.size("sets") > 2).select(F.xxhash64("sets").alias("list"), F.size("sets").alias("length"), F.explode("sets").alias("set"))
    lists = stored(lists.distinct(), "long_lists")
    homes = lists.groupBy("set").agg(F.max(F.struct("length", "list")).alias("longest")).select("set", F.col("longest.list").alias("home"))
    homes = stored(homes.join(bearer.select("set", "n"), "set"), "homes")
    cuts = homes.groupBy("home").agg(F.ceil(F.sum(F.col("n") + SET_COST) / BLOCK).alias("cuts"))
    homes = stored(homes.join(cuts, "home").select("set", "home", "cuts"), "homes")

    def within(blocks: DataFrame) -> DataFrame:
        rows = blocks.join(contents, "set").repartition("block").sortWithinPartitions("block")
        return stored(rows.mapInArrow(link_blocks, "a long, b long"), "block_links")

    def block(seed: int) -> Column:
        return F.xxhash64("home", F.pmod(F.xxhash64("set", F.lit(seed)), F.col("cuts")))

    # Cutting a large home in two ways joins most of its similar sets across the blocks.
    links = links.union(within(homes.select("set", block(1).alias("block"))))
    links = links.union(within(homes.where("cuts > 1").select("set", block(2).alias("block"))))

    # What is left are lists whose sets are not all connected. Their sketches are compared, in
    # blocks of bounded size, and the few pairs that may be similar by them in full.
    places = bearer.select("set").join(connected(links), F.col("set") == F.col("node"), "left").select("set", F.coalesce("component", "set").alias("root"))
    inside = stored(lists.join(places, "set"), "places")
    split = inside.groupBy("list").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("list")
    settled = inside.groupBy("list", "root").count().where(F.col("count") >= SETTLED).select("list", "root", F.col("root").alias("settled"))
    inside = inside.join(split, "list").join(settled, ["list", "root"], "left")
    cut = F.pmod(F.xxhash64("set"), F.ceil(F.col("length") * SKETCH_COST / BLOCK))
    inside = stored(inside.select("list", "set", "root", "settled", F.xxhash64("settled", cut).alias("cut")), "open_lists")
    one = inside.select("list", "cut", "settled").distinct()
    two = one.select("list", F.col("cut").alias("other"), F.col("settled").alias("other_settled"))
    both = one.join(two, "list").where("coalesce(settled <> other_settled, true)").select(
        "list", "cut", F.xxhash64("list", F.least("cut", "other"), F.greatest("cut", "other")).alias("block"))
    rows = inside.join(both, ["list", "cut"]).join(sketches, "set").select("block", "set", "n", "root", "sketch")
    near = rows.repartition("block").sortWithinPartitions("block").mapInArrow(near_in_blocks, "a long, b long")
    links = links.union(compared(near))

    named = table.join(connected(links), F.col("set") == F.col("node"), "left").select("id", "n", F.coalesce("component", "set").alias("root"))
    least = named.where("n > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return named.join(least.withColumnRenamed("root", "at"), (F.col("root") == F.col("at")) & (F.col("n") > 0), "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def link_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate texts among all documents."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without those whose group has a document with a smaller ``doc_id``."""
    groups = link_documents(docs).where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_semi").select(*docs.columns)
