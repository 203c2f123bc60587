"""Address rules against plain Python, and the character models against a direct computation."""

import math
from collections import Counter
from urllib.parse import urlsplit

from geoharbor.llm import url_filter

SCHEMA = "page_id long, url string, score string"

# Made-up addresses.
ODD = ["http://a.NET/x?y=/z", "http://net/", "http://net", "http://planet/", "https://b.example.net/en/1#t", "ftp://example.net/en",
       "x://example.com/de/", "x://my-example.com/de/", "http://h.org/fr/?a", "http://h.org/fr", "http://É.ORG/fr/é", "no scheme.net/", "", None,
       "http://?q", "http://a.org#/fr/", "http://one://two.net/", "http://x.org/" + "long" * 5000]


def judged(spark, urls):
    table = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], SCHEMA)
    return {r.page_id: r for r in url_filter.judge(table).collect()}


def test_longest_rule_and_parts_of_odd_addresses(spark):
    found = judged(spark, ODD)
    assert len(found) == len(ODD)
    for i, url in enumerate(ODD):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
        fits = [(h + p, v) for v, h, p in url_filter.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda r: len(r[0]), default=(None, None))
        row = found[i]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert found[12].score == found[13].score == 0
    assert urlsplit(ODD[4]).hostname == found[4].host


def test_ratios_equal_a_direct_computation(spark):
    sides = {"allow": ["ab/1", "abc", "ab.ab"], "block": ["ba-2", "bbb", "ab"]}
    rows = spark.createDataFrame([(u, v) for v in sides for u in sides[v]], "url string, verdict string")
    grams = url_filter.with_grams(rows, "url").selectExpr("explode(grams) gram", "verdict")
    counts = grams.groupBy("gram").pivot("verdict", list(sides)).count().na.fill(0)
    found = {r.gram: r.ratio for r in url_filter.log_ratios(counts).join(counts.select("gram"), "gram").collect()}

    def share(texts, context, letter):
        after = Counter(t[i] for t in texts for i in range(3, len(t)) if t[i - len(context):i] == context)
        shorter = share(texts, context[1:], letter) if context else 1 / 32
        n = sum(after.values())
        return (after[letter] + len(after) * shorter) / (n + len(after)) if n else shorter

    marks = {"/": 28, "1": 27, "2": 27, ".": 29, "-": 30, "^": 31}
    texts = {v: ["^^^" + u.replace("2", "1") for u in sides[v]] for v in sides}
    for text in texts["allow"] + texts["block"]:
        for i in range(3, len(text)):
            gram = 0
            for c in text[i - 3:i + 1]:
                gram = gram * 32 + marks.get(c, ord(c) - 96)
            want = math.log(share(texts["allow"], text[i - 3:i], text[i])) - math.log(share(texts["block"], text[i - 3:i], text[i]))
            assert math.isclose(found[gram], want, abs_tol=1e-12)


def test_unruled_addresses_follow_what_the_rules_decide(spark):
    # Made-up hosts: words of one kind are allowed under org/fr/, of the other blocked under net/.
    good, bad = ["library", "museum", "school"], ["casino", "jackpot", "winbig"]
    urls = [f"http://{w}{i}.org/fr/{w}" for i in range(60) for w in good] + [f"http://{w}{i}.net/{w}" for i in range(60) for w in bad]
    urls += [f"http://{w}.info/{w}/" for w in good + bad]
    found = judged(spark, urls)
    assert [found[360 + i].verdict for i in range(6)] == ["allow"] * 3 + ["block"] * 3
    assert all(found[360 + i].rule is None for i in range(6))


def test_empty_table(spark):
    assert judged(spark, []) == {}
