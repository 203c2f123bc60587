"""Repair conversations so that an optional system turn is followed by user and assistant in turn.

A conversation's turns are read in order of ``turn`` (nulls first; equal numbers by a hash of
their content). Each edit has a price: keep 0, change the role to user or assistant 1, delete
2, insert an empty turn 5, and 5 more for keeping a turn that breaks off. Blank and repeated
turns must go. The cheapest edits are a shortest path over a lattice whose nodes are (turns
read, what the last kept role allows next), found by Dijkstra searches from both ends that
meet in the middle. Of equally cheap repairs, the one whose edit letters (D, I, K, R) come
first in ASCII order wins.

However long a conversation is, no task searches all of it: it is cut into blocks, every
block reports the cheapest way from each state to each other one, and these few numbers for
each block are chained. Only the final text, which a checksum has to read in order, streams
through one task. An insertion is never part of a cheapest repair, as deleting the neighbour
it was made for costs less; so equally cheap edits of a block are equally long and can be
ranked block by block.

Odd rows: a null role or text reads as one space; a null id is a conversation of its own.
Repeated rows are repeated turns. A role of another initial than s, u or a (also an empty
one) can only be changed or deleted. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from geoharbor.llm.stored import stored

KEEP, ROLE, DELETE, INSERT, BROKEN = 0, 1, 2, 5, 5
# State: 0 nothing kept yet, 1 after system, 2 after user, 3 after assistant.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
BEFORE = {}
for (_state, _initial), _then in NEXT.items():
    BEFORE.setdefault(_then, []).append((_state, _initial))
DONE = (0, 3)
STATES = range(4)
BLOCK = 256
SPACES = " \t\n\x0b\f\r"

BLOCKS = "conv_id {id}, block bigint, blank bigint, duplicate bigint, truncated bigint, costs array<bigint>, ranks array<int>, edits array<string>"


def edits(step: tuple, initial: str | None) -> list[tuple[int, str]]:
    """(price, letter) of the ways to read one turn so that the repaired text goes on with a
    role of this initial, or stays as it is (None)."""
    own, forced, broken, times = step
    if initial is None:
        return [(DELETE * times, "D" * times)]
    if forced:
        return []
    extra = BROKEN if broken else 0
    ways = [(KEEP + extra, "K")] if own == initial else []
    return ways + ([(ROLE + extra, "R")] if initial in "ua" else [])


def forward(steps: list, node: tuple[int, int]):
    """Edges out of a lattice node: (price, letter, node)."""
    place, state = node
    for (before, initial), then in NEXT.items():
        if before == state:
            if initial in "ua":
                yield INSERT, "I", (place, then)
            if place < len(steps):
                for price, letter in edits(steps[place], initial):
                    yield price, letter, (place + 1, then)
    if place < len(steps):
        for price, letter in edits(steps[place], None):
            yield price, letter, (place + 1, state)


def backward(steps: list, node: tuple[int, int]):
    """Edges into a lattice node: (price, letter, node)."""
    place, state = node
    for before, initial in BEFORE.get(state, ()):
        if initial in "ua":
            yield INSERT, "I", (place, before)
        if place:
            for price, letter in edits(steps[place - 1], initial):
                yield price, letter, (place - 1, before)
    if place:
        for price, letter in edits(steps[place - 1], None):
            yield price, letter, (place - 1, state)


def cheapest(steps: list, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Price and letters of the cheapest edits that lead from ``start`` to one of ``ends``.

    Both searches settle nodes by price and, at one price, in the order of turns away from
    their end, so a node's letters are final when it is settled. They go on while their next
    prices together do not exceed the best total: every equally cheap path then crosses from
    a node settled forwards to one settled backwards.
    """
    ahead, back = {}, {}
    heap_a, heap_b = [(0, 0, "", start)], []
    for end in ends:
        heappush(heap_b, (0, -len(steps), "", end))
    best = None

    def meet(price: int, letters: str) -> None:
        nonlocal best
        if best is None or (price, letters) < best:
            best = price, letters

    while heap_a and heap_b and (best is None or heap_a[0][0] + heap_b[0][0] <= best[0]):
        if heap_a[0][0] <= heap_b[0][0]:
            price, place, letters, state = heappop(heap_a)
            if (place, state) in ahead:
                continue
            ahead[place, state] = price, letters
            if (place, state) in back:
                meet(price + back[place, state][0], letters + back[place, state][1])
            for more, letter, node in forward(steps, (place, state)):
                if node in back:
                    meet(price + more + back[node][0], letters + letter + back[node][1])
                if node not in ahead:
                    heappush(heap_a, (price + more, node[0], letters + letter, node[1]))
        else:
            price, place, letters, state = heappop(heap_b)
            node = -place, state
            if node in back:
                continue
            back[node] = price, letters
            if node in ahead:
                meet(ahead[node][0] + price, ahead[node][1] + letters)
            for more, letter, other in backward(steps, node):
                if other in ahead:
                    meet(ahead[other][0] + more + price, ahead[other][1] + letter + letters)
                if other not in back:
                    heappush(heap_b, (price + more, -other[0], letter + letters, other[1]))
    return best


def summary(steps: list, first: bool, last: bool) -> tuple[list, list, list]:
    """Costs, ranks and letters of a block for each pair of states (entry * 4 + exit); -1 where
    there is no way. A block known to end its conversation has one exit for all final states."""
    found = {}
    for start in (0,) if first else STATES:
        for end in (3,) if last else STATES:
            way = cheapest(steps, start, DONE if last else (end,))
            if way:
                found[start * 4 + end] = way
    order = {letters: rank for rank, letters in enumerate(sorted({way[1] for way in found.values()}))}
    pairs = range(16)
    return ([found[p][0] if p in found else -1 for p in pairs], [order[found[p][1]] if p in found else -1 for p in pairs],
            [found[p][1] if p in found else None for p in pairs])


def chain(blocks: list[dict]) -> tuple[int, str]:
    """Price and letters of the cheapest repair of a conversation from its blocks in order."""
    never = float("inf")
    left = [[0 if s in DONE else never for s in STATES]]
    for block in reversed(blocks):
        costs = block["costs"]
        left.append([min([costs[s * 4 + e] + left[-1][e] for e in STATES if costs[s * 4 + e] >= 0], default=never) for s in STATES])
    left.reverse()
    total, states, letters = left[0][0], {0: 0}, []
    for block, after in zip(blocks, left[1:]):
        ways = [(block["ranks"][s * 4 + e], e, spent + block["costs"][s * 4 + e], block["edits"][s * 4 + e]) for s, spent in states.items()
                for e in STATES if block["costs"][s * 4 + e] >= 0 and spent + block["costs"][s * 4 + e] + after[e] == total]
        least = min(ways)[0]
        states = {e: spent for rank, e, spent, _ in ways if rank == least}
        letters.append(next(way[3] for way in ways if way[0] == least))
    return total, "".join(letters)


def records(batches, names: list[str]):
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names))


def summarise(batches, schema: pa.Schema):
    """Cut the sorted turns of a partition into blocks and summarise each."""
    names = ["conv_id", "initial", "blank", "duplicate", "truncated", "copies"]
    number = TaskContext.get().partitionId() << 40
    out, held, start = [], None, True    # held: a conversation's last block, until it is known to be the last

    def close(block, first: bool, last: bool) -> None:
        nonlocal number
        conversation, rows = block
        blank = sum(r[5] for r in rows if r[2])
        again = sum(r[5] if r[3] else r[5] - 1 for r in rows if not r[2])
        steps = []
        for _, initial, is_blank, duplicate, truncated, copies in rows:
            if not (is_blank or duplicate):
                steps.append((initial, False, truncated, 1))
                copies -= 1
            if copies:
                steps.append((initial, True, False, copies))
        costs, ranks, letters = summary(steps, first, last)
        out.append((conversation, number, blank, again, sum(1 for r in rows if r[4] and not r[2] and not r[3]), costs, ranks, letters))
        number += 1

    def flush():
        nonlocal out
        done, out = out, []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    for conversation, rows in groupby(records(batches, names), key=lambda r: r[0]):
        if held:
            close(*held, last=True)
        first, block = not start, []    # the partition before may have begun the first one
        start = False
        for row in rows:
            if len(block) == BLOCK:
                close((conversation, block), first, last=False)
                first, block = False, []
            block.append(row)
            if len(out) >= 1000:
                yield flush()
        held = (conversation, block), first
    if held:
        close(*held, last=False)    # the next partition may go on with this conversation
    if out:
        yield flush()


def replay(letters: str, rows):
    """Apply edit letters to (role, text) rows: (letter, role, text), deleted rows included."""
    before, rows = "", iter(rows)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter in "IR":
            role = "assistant" if before == "u" else "user"
        if letter != "D":
            before = role[:1]
        yield letter, role, text


class Reader:
    """A conversation's turns as they stream past, with what can be counted on the way."""

    def __init__(self, rows):
        self.rows, self.low, self.high, self.turns, self.illegal = rows, None, None, 0, 0

    def __iter__(self):
        before = None
        for _, _, _, turn, role, text in self.rows:
            if turn is not None:
                self.low = turn if self.low is None else self.low
                self.turns += turn != self.high
                self.high = turn
            self.illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            yield role, text

    def gaps(self) -> int:
        return 0 if self.low is None else self.high - self.low + 1 - self.turns


def repaired(batches):
    """Each conversation of a sorted partition with its blocks' sums and its edited turns."""
    names = ["conv_id", "kind", "summary", "turn", "role", "text"]
    for conversation, rows in groupby(records(batches, names), key=lambda r: r[0]):
        blocks, texts = [], ()
        for kind, part in groupby(rows, key=lambda r: r[1]):
            if kind == 1:
                blocks = [r[2] for r in part]
            elif kind == 2:
                texts = part
                break
        price, letters = chain(blocks)
        reader = Reader(texts)
        yield conversation, blocks, price, letters, reader, replay(letters, reader)


def batched(rows, schema: pa.Schema, size: int = 1000):
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def with_edits(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Sorted partitions of whole conversations: ids, then block summaries, then turns."""
    spark = turns.sparkSession
    text, role = (F.coalesce(turns[c], F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("content"), role.alias("role"), text.alias("text"))
    trimmed = F.rtrim("text", F.lit(SPACES))
    facts = rows.select("conv_id", "turn", "content", F.substring("role", 1, 1).alias("initial"), (trimmed == "").alias("blank"),
                        (~F.right(trimmed, F.lit(1)).isin(*".!?")).alias("truncated"))
    counted = stored(facts.groupBy(*facts.columns).agg(F.count("*").alias("copies")), "turn_facts")
    # The order of structs puts nulls first, as the order of turns does.
    firsts = counted.groupBy(F.col("conv_id").alias("_id"), F.col("content").alias("_content")).agg(F.min(F.struct("turn")).alias("_first"))
    marked = counted.join(firsts, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content"))).select(
        *counted.columns, (~F.struct("turn").eqNullSafe(F.col("_first"))).alias("duplicate"))
    marked = stored(marked, "turn_faults")

    order = ["conv_id", "turn", "content"]
    schema = BLOCKS.format(id=turns.schema["conv_id"].dataType.simpleString())
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = marked.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(lambda b: summarise(b, arrow), schema)

    def as_kind(frame: DataFrame, kind: int, **columns: Column) -> DataFrame:
        empty = {"block": "bigint", "summary": blocks.drop("conv_id", "block").schema.simpleString(), "turn": rows.schema["turn"].dataType.simpleString(),
                 "content": "binary", "role": "string", "text": "string"}
        return frame.select("conv_id", F.lit(kind).alias("kind"), *(columns.get(n, F.lit(None).cast(t)).alias(n) for n, t in empty.items()))

    every = as_kind(blocks, 1, block=F.col("block"), summary=F.struct(*blocks.columns[2:]))
    every = every.union(as_kind(rows, 2, **{c: F.col(c) for c in ("turn", "content", "role", "text")}))
    if ids is not None:
        every = every.union(as_kind(ids.select("conv_id").distinct(), 0))
    return every.repartition(parts, "conv_id").sortWithinPartitions("conv_id", "kind", "block", "turn", "content")


def repair(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, ``place`` (from 0), role, text and ``edit`` (K, R or I).
    ``turns`` has conv_id, turn, role and text; other columns are left out."""
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place bigint, role string, text string, edit string"
    arrow = to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)

    def rows(batches):
        for conversation, _, _, _, _, edited in repaired(batches):
            kept = (e for e in edited if e[0] != "D")
            for place, (letter, role, text) in enumerate(kept):
                yield conversation, place, role, text, letter

    return with_edits(turns, None).mapInArrow(lambda b: batched(rows(b), arrow), schema)


def report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` and, if given, of ``ids`` (conv_id).

    ``gaps`` in turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns (first fault
    of each), ``illegal`` neighbours, the repair's ``cost`` and letters (``audit``), and
    ``repaired_sha256`` over its lines ``role:text``. A conversation without turns has zeros,
    an empty audit and the checksum of an empty text."""
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {', '.join(c + ' bigint' for c in counts)}, audit string, repaired_sha256 string"
    arrow = to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)

    def rows(batches):
        for conversation, blocks, price, letters, reader, edited in repaired(batches):
            digest, between = hashlib.sha256(), b""
            for letter, role, text in edited:
                if letter != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield (conversation, reader.gaps(), *(sum(b[c] for b in blocks) for c in ("blank", "duplicate", "truncated")),
                   reader.illegal, price, letters, digest.hexdigest())

    return with_edits(turns, ids).mapInArrow(lambda b: batched(rows(b), arrow), schema)
