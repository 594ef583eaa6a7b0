"""Addresses allowed or blocked by rules, and by two character models elsewhere.

The addresses that rules allow and those they block train a Markov model
each. Its contexts are up to three characters long, and a longer context
counts more the more often it was seen (Witten-Bell smoothing). An address
that no rule covers is allowed if its characters are more likely under the
first model than under the second, by a margin per character that is set on
addresses kept out of training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsense.llm.graphs import saved

#: Characters of context.
ORDER = 3
#: A character that no context has seen has one chance in this many.
ALPHABET = 256
CLASSES = ("allow", "block")
_UPPER, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(df: DataFrame) -> DataFrame:
    """``df`` with ``host`` (A-Z in lower case) and ``path`` of its ``url``; empty without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _SMALL)
    return df.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def longest_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith(slash + path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, action).otherwise(verdict)
    return name, verdict


def _windows(df: DataFrame) -> DataFrame:
    """A row for each character of ``address``, with the ORDER characters before it."""
    padded = F.concat(F.lit("\n" * ORDER), "address")
    places = F.sequence(F.lit(1), F.length("address"))
    window = F.transform(places, lambda k: F.substring(padded, k, F.lit(ORDER + 1)))
    return df.where("address <> ''").withColumn("window", F.explode(window))


def character_scores(windows: DataFrame) -> DataFrame:
    """Log-likelihood difference of the last character of every ``window``.

    ``windows`` has ``window`` and its ``verdict`` in training, or null. The
    models know counts of all training windows.
    """
    count = [F.count(F.when(F.col("verdict") == c, 1)).alias(c) for c in CLASSES]
    seen = windows.groupBy("window").agg(*count)
    out = seen.select("window", *[F.lit(1 / ALPHABET).alias(f"p_{c}") for c in CLASSES])
    for k in range(ORDER + 1):
        tail = F.substring("window", ORDER + 1 - k, k + 1)
        pairs = seen.groupBy(tail.alias("tail")).agg(*[F.sum(c).alias(c) for c in CLASSES])
        context = F.substring("tail", 1, k)
        after = [x for c in CLASSES for x in (F.sum(c).alias(f"n_{c}"), F.count(F.when(F.col(c) > 0, 1)).alias(f"t_{c}"))]
        known = pairs.withColumn("context", context).join(pairs.groupBy(context.alias("context")).agg(*after), "context").drop("context")
        out = out.withColumn("tail", tail).join(known, "tail")
        better = {f"p_{c}": F.when(F.col(f"n_{c}") > 0, (F.col(c) + F.col(f"t_{c}") * F.col(f"p_{c}")) / (F.col(f"n_{c}") + F.col(f"t_{c}"))).otherwise(F.col(f"p_{c}")) for c in CLASSES}
        out = out.withColumns(better).select("window", *better)
    return out.select("window", F.ln(F.col("p_allow") / F.col("p_block")).alias("difference"))


def calibrated_margin(scored: DataFrame) -> float:
    """The ``score`` above which most allowed and fewest blocked addresses lie.

    Looks at scores in steps of a hundredth, between -10 and 10.
    """
    step = F.round(F.least(F.greatest("score", F.lit(-10)), F.lit(10)), 2).alias("step")
    steps = scored.groupBy(step).agg(*[F.count(F.when(F.col("verdict") == c, 1)).alias(c) for c in CLASSES])
    above, all_rows = Window.orderBy(F.desc("step")), Window.partitionBy()
    share = [F.sum(c).over(above) / F.greatest(F.sum(c).over(all_rows), F.lit(1)) for c in CLASSES]
    best = steps.select("step", (share[0] - share[1]).alias("gain")).orderBy(F.desc("gain"), F.abs("step")).first()
    return best["step"] if best and best["gain"] > 0 else 0.0


def judge_urls(pages: DataFrame, key: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Verdict on the ``url`` of every row, with what led to it.

    ``rules`` are pairs of ``allow`` or ``block`` and a host with a path, such
    as ``example.com/en/``; a rule holds for subdomains and longer paths, and
    the longest one wins. Returns ``key``, ``host``, ``path``, ``rule`` (null
    if none fits), ``score`` (mean log-likelihood difference per character,
    0 for an empty address) and ``verdict``.
    """
    name, verdict = longest_rule(rules)
    judged = with_host_and_path(pages.select(key, "url")).withColumns({"rule": name, "verdict": verdict})
    judged = judged.withColumns({"address": F.concat("host", "path"), "tested": F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0})
    addresses = judged.groupBy("address").agg(F.first("verdict").alias("verdict"), F.first("tested").alias("tested"))
    windows = _windows(addresses)
    scores = character_scores(windows.withColumn("verdict", F.when(~F.col("tested"), F.col("verdict"))))
    scored = windows.join(scores, "window").groupBy("address").agg(F.avg("difference").alias("score"), F.first("verdict").alias("verdict"), F.first("tested").alias("tested"))
    scored = saved(scored)
    margin = calibrated_margin(scored.where("tested and verdict is not null"))
    out = judged.join(scored.select("address", "score"), "address", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    decided = F.coalesce("verdict", F.when(F.col("score") >= margin, "allow").otherwise("block"))
    return out.select(key, "host", "path", "rule", "score", decided.alias("verdict"))
