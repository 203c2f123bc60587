"""Allow or block web addresses: by fixed rules where one fits, else by how their characters read.

Two variable-order Markov models of characters are learned from the addresses that the rules
decide, one from those allowed and one from those blocked. Each predicts a character from up
to three before it; a context seen seldom leans on the next shorter one (Witten-Bell
smoothing). An address's score is the mean, over its characters, of the difference between
both models' log-likelihoods. The cut between allowed and blocked scores is set on a fifth of
the decided addresses, which the models never saw.

Characters fall into 32 classes (letters, digits, ``/``, ``.``, ``-``, others and the start),
so the models have at most 32**4 entries however large the table is. Everything runs as
Spark SQL expressions and joins.

Odd rows: an address that is null or has no ``://`` has an empty host and path, so no rule
fits it. An address without characters scores 0. If the rules allow nothing or block nothing
among the addresses kept for the cut, the cut is 0. Every row is judged, repeated ones too.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoharbor.llm.stored import stored
from geoharbor.sources.tables import read_table

# (verdict, host, start of the path); a host stands for its subdomains too.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

CLASSES = 32    # 0 other, 1-26 letters, 27 digit, 28 "/", 29 ".", 30 "-", 31 before the start
BEFORE = 3      # characters that a prediction looks back on
STEPS = 100     # score steps of 0.01 when the cut is chosen
WIDEST = 1000


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does."""
    name = verdict = F.lit(None).cast("string")
    for says, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name, verdict = F.when(fits, rule_host + rule_path).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def with_grams(rows: DataFrame, url: str) -> DataFrame:
    """Add ``grams``: for each character, its class and those of the three before it in one number."""
    plain = F.regexp_replace(ascii_lower(F.coalesce(url, F.lit(""))), r"[^a-z0-9/.-]", "`")
    # The 32 code points from "`" to DEL end in the class numbers 0 to 31.
    marked = F.concat(F.lit("\x7f" * BEFORE), F.translate(plain, "0123456789/.-", "{" * 10 + "|}~"))
    classes = F.transform(F.split(marked, ""), lambda c: F.ascii(c).bitwiseAND(CLASSES - 1))

    def gram(i: Column) -> Column:
        number = F.lit(0)
        for back in range(BEFORE + 1):
            number = number * CLASSES + F.get("_classes", i + back)
        return number

    count = F.size("_classes") - BEFORE
    return rows.withColumn("_classes", classes).withColumn(
        "grams", F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), gram))).drop("_classes")


def log_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio) for every possible gram: log-likelihood of its last character after the
    others among allowed addresses, less that among blocked ones.

    ``counts`` has gram, allow and block. From the empty context to the longest, a context
    with N characters of T kinds after it gives a share T / (N + T) to the shorter one.
    """
    spark = counts.sparkSession
    table = spark.range(1).select(F.col("id").alias("shorter"), *(F.lit(1 / CLASSES).alias(f"p_{side}") for side in ("allow", "block")))
    for length in range(1, BEFORE + 2):
        size = CLASSES ** length
        seen = counts.groupBy(F.col("gram").bitwiseAND(size - 1).cast("long").alias("id")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        after = seen.groupBy(F.shiftright("id", 5).alias("context")).agg(
            *(F.sum(side).alias(f"n_{side}") for side in ("allow", "block")),
            *(F.count(F.when(F.col(side) > 0, 1)).alias(f"t_{side}") for side in ("allow", "block")))
        every = spark.range(size).select("id", F.shiftright("id", 5).alias("context"), F.col("id").bitwiseAND(size // CLASSES - 1).alias("shorter"))
        joined = every.join(F.broadcast(seen), "id", "left").join(F.broadcast(after), "context", "left").join(F.broadcast(table), "shorter")

        def smoothed(side: str) -> Column:
            n, t, own = (F.coalesce(F.col(f"{x}{side}"), F.lit(0)) for x in ("n_", "t_", ""))
            return F.when(n > 0, (own + t * F.col(f"p_{side}")) / (n + t)).otherwise(F.col(f"p_{side}"))

        table = joined.select(F.col("id").alias("shorter"), *(smoothed(side).alias(f"p_{side}") for side in ("allow", "block")))
    return table.select(F.col("shorter").cast("int").alias("gram"), (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def best_cut(scored: DataFrame) -> float:
    """The score from which on addresses are allowed: where the shares of allowed ones at or
    above it and of blocked ones below it have the greatest sum (ties: nearest to 0), midway
    between the scores on both sides.

    ``scored`` has verdict and score. At most 2 * WIDEST + 1 steps are compared.
    """
    step = F.greatest(F.least(F.floor(F.col("score") * STEPS), F.lit(WIDEST)), F.lit(-WIDEST))
    steps = scored.groupBy(step.alias("step")).agg(*(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")))
    every, below = Window.partitionBy(), Window.partitionBy().orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    kept = 1 - F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.sum("allow").over(every)
    gone = F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(every)
    sides = steps.agg(F.sum("allow"), F.sum("block")).first()
    if not (sides[0] and sides[1]):
        return 0.0
    middle = (F.col("step") + F.coalesce(F.lag("step").over(Window.partitionBy().orderBy("step")), "step")) / (2 * STEPS)
    return steps.select(middle.alias("cut"), (kept + gone).alias("right")).orderBy(F.desc("right"), F.abs("cut"), "cut").first()["cut"]


def judge(pages: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` (``allow`` or ``block``) and the models' ``score``. Columns of these names
    are replaced."""
    host, path = host_and_path(F.col("_url"))
    name, says = fitting_rule(F.col("host"), F.col("path"), rules)
    new = ("host", "path", "rule", "verdict", "score")
    own = [c for c in pages.columns if c not in new]
    rows = pages.select(F.struct(*(pages[c] for c in own)).alias("_row"), pages[url].alias("_url"))
    rows = rows.select("_row", "_url", host.alias("host"), path.alias("path"))
    rows = rows.select("*", name.alias("rule"), says.alias("verdict"), (F.pmod(F.xxhash64("_url"), F.lit(5)) == 0).alias("_held"))

    known = with_grams(rows.where("verdict is not null and not _held").select("_url", "verdict"), "_url")
    # A plain explode would add a filter that works out every gram's address anew.
    counts = known.select(F.explode_outer("grams").alias("gram"), "verdict").where("gram is not null").groupBy("gram").agg(
        *(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")))
    ratios = stored(log_ratios(stored(counts, "url_grams")), "url_ratios")

    # A row's characters stay in its task until their ratios are added up.
    each = with_grams(rows.withColumn("_n", F.monotonically_increasing_id()), "_url")
    each = each.withColumn("gram", F.explode_outer("grams")).join(F.broadcast(ratios), "gram", "left")
    scored = each.groupBy("_n").agg(*(F.first(c).alias(c) for c in ("_row", "host", "path", "rule", "verdict", "_held")),
                                    F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score"))
    scored = stored(scored, "url_scores")
    cut = best_cut(scored.where("verdict is not null and _held"))
    verdict = F.coalesce("verdict", F.when(F.col("score") >= cut, "allow").otherwise("block"))
    return scored.select(*(F.col("_row").getField(c).alias(c) for c in own), "host", "path", "rule", verdict.alias("verdict"), "score")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every row of ``pages``."""
    return judge(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
