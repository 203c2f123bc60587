"""Conversation repair against a plain search over all edits, on made-up chat turns."""

import hashlib
import random
import re
from functools import cache

from geoharbor.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain(rows):
    """(faults, cost, letters, repaired lines) of one conversation's (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(cr.SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(place, before, inserts):
        ways = [(0, "")] if place == len(rows) and before in ("", "a") else []

        def way(price, letter, *after):
            rest = best(*after)
            if rest:
                ways.append((price + rest[0], letter + rest[1]))

        for role in LEGAL[before].replace("s", ""):
            if inserts < 2:
                way(5, "I", place, role, inserts + 1)
        if place < len(rows):
            way(2, "D", place + 1, before, 0)
            more = 5 if faults[place] == "truncated" else 0
            if faults[place] not in ("blank", "duplicate"):
                for role in LEGAL[before]:
                    if rows[place][1][:1] == role:
                        way(more, "K", place + 1, role, 0)
                    if role != "s":
                        way(more + 1, "R", place + 1, role, 0)
        return min(ways, default=None)

    cost, letters = best(0, "", 0)
    kept = [(e, r, t) for e, (_, r, t) in zip(letters, rows) if e != "D"]
    lines = []
    for edit, role, text in kept:
        before = lines[-1][0][:1] if lines else ""
        lines.append((role if edit == "K" else "assistant" if before == "u" else "user", text))
    assert re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in lines))
    return faults, cost, letters, lines


def digest(lines):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()


def made_up(seed, length):
    pick = random.Random(seed).choice
    return [(i, pick(["user", "assistant", "user", "assistant", "system", "tool"]), pick(["", " \n", "Breaks off", "Again."] + [f"Line {i}."] * 9)) for i in range(length)]


def test_searches_from_both_ends_and_chained_blocks_find_the_cheapest_edits():
    for seed in range(600):
        rows = made_up(seed, seed % 10)
        faults, cost, letters, _ = plain(rows)
        assert "I" not in letters
        steps = [(role[:1], f in ("blank", "duplicate"), f == "truncated", 1) for (_, role, _), f in zip(rows, faults)]
        assert cr.cheapest(steps, 0, cr.DONE) == (cost, letters)
        a, b = sorted(random.Random(seed).choices(range(len(rows) + 1), k=2))
        blocks = [dict(zip(("costs", "ranks", "edits"), cr.summary(part, False, False))) for part in (steps[:a], steps[a:b], steps[b:])]
        assert cr.chain(blocks) == (cost, letters)


def test_report_and_repaired_turns(spark):
    chats = {i: made_up(i, i % 9 + 1) for i in range(60)}
    chats[100] = made_up(100, 900)    # several blocks, spread over partitions
    data = [(c, *row, "own") for c, rows in chats.items() for row in rows]
    random.Random(5).shuffle(data)
    turns = spark.createDataFrame(data, SCHEMA)
    found = {r.conv_id: r for r in cr.report(turns, spark.createDataFrame([(5,), (777,)], "conv_id long")).collect()}
    texts = {}
    for r in cr.repair(turns).orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found.keys() == chats.keys() | {777}
    for c, rows in chats.items():
        faults, cost, letters, lines = plain(rows) if len(rows) < 50 else (None, None, found[c].audit, texts[c])
        r = found[c]
        assert (r.audit, r.repaired_sha256, texts.get(c, [])) == (letters, digest(lines), lines)
        if faults is not None:
            assert (r.blank, r.duplicate, r.truncated, r.cost) == (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost)
        assert r.gaps == 0 and r.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    steps, seen = [], set()
    for _, role, text in chats[100]:
        steps.append((role[:1], not text.strip() or (role, text) in seen, text[-1:] not in ".!?", 1))
        seen.add((role, text))
    assert (found[100].cost, found[100].audit) == cr.cheapest(steps, 0, cr.DONE)
    assert tuple(found[777])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_nulls_repeated_rows_gaps_and_odd_roles(spark):
    rows = [(1, None, "user", "Hi.", ""), (1, 4, "assistant", "Yes.", ""), (1, 4, "assistant", "Yes.", ""), (1, 9, None, None, ""),
            (None, 2, "", "What?", ""), (None, 3, "User", "So.", ""), (2, None, "user", "x" * 300_000 + ".", "")]
    found = {r.conv_id: r for r in cr.report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].cost, found[1].audit) == (4, 1, 1, 4, "KKDD")
    assert (found[None].audit, found[None].repaired_sha256) == ("RR", digest([("user", "What?"), ("assistant", "So.")]))
    assert (found[2].gaps, found[2].audit) == (0, "D")


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cr.report(none).count() == cr.repair(none).count() == 0
