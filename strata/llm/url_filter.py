"""URL filtering by rules on host and path, and by character models where no rule fits.

The URLs that a rule decides are examples: some accepted, some rejected. Each side gets a Markov
model of its characters, which predicts a character from up to four before it. A context that a
side has never seen leaves the prediction to the next shorter one (Witten-Bell smoothing). A URL
without a rule is accepted if its characters are likelier on the accepted side. The difference
of the log-likelihoods is divided by the number of characters, and its threshold is
calibrated on examples that the models have not seen.

All work is done by DataFrame functions. The tables of character counts grow with the URLs
and are never collected or broadcast whole.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.lookup import attach
from strata.llm.shared import written

ALLOW, BLOCK = "allow", "block"
ORDER = 4  # characters that predict the next one
START, END = "\u0002", "\u0003"
CODE_POINTS = 1_114_112
FOLDS = 10  # one in ten examples calibrates the threshold, the others are counted
BINS = 100  # steps of the threshold in one unit of the score


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path; both empty for null and for URLs without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule is ``(verdict, host/path)``. It fits its host and all subdomains, where the path starts with its own.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, name in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, rest = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def grams(url: Column) -> Column:
    """Every character of the URL, and its end, each behind the ``ORDER`` characters before it."""
    padded = F.concat(F.lit(START * ORDER), url, F.lit(END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))."), F.lit(1))


def log_ratios(counts: DataFrame) -> DataFrame:
    """``gram`` and the log of how much likelier its last character is on the accepted side.

    ``counts`` has every gram with its numbers of ``accepted`` and ``rejected`` uses.
    """
    known = None
    for size in range(1, ORDER + 2):
        level = counts.groupBy(F.expr(f"right(gram, {size})").alias("gram")).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        # A context has no more rows than there are characters.
        context = Window.partitionBy(F.expr(f"left(gram, {size - 1})"))
        level = level.select("gram", *[c for side in ("accepted", "rejected") for c in (
            F.col(side), F.sum(side).over(context).alias(f"{side}_total"), F.count_if(F.col(side) > 0).over(context).alias(f"{side}_kinds"))])
        if known is None:
            level = level.withColumns({f"{side}_p": F.lit(1 / CODE_POINTS) for side in ("accepted", "rejected")})
        else:
            level = level.withColumn("shorter", F.expr(f"right(gram, {size - 1})")).join(known, "shorter")
        share = {side: F.when(F.col(f"{side}_total") == 0, F.col(f"{side}_p")).otherwise(
            (F.col(side) + F.col(f"{side}_kinds") * F.col(f"{side}_p")) / (F.col(f"{side}_total") + F.col(f"{side}_kinds")))
            for side in ("accepted", "rejected")}
        level = level.select("gram", *[p.alias(f"{side}_p") for side, p in share.items()])
        known = level.withColumnRenamed("gram", "shorter")
    return level.select("gram", F.log(F.col("accepted_p") / F.col("rejected_p")).alias("ratio"))


def best_threshold(examples: DataFrame) -> float:
    """The score that best parts accepted from rejected examples, both counting alike; 0 if a side is missing.

    Only a histogram reaches the driver. Its size depends on the range of the score, not on the number of rows.
    """
    bins = sorted(examples.groupBy(F.floor(F.col("score") * BINS).alias("bin")).agg(
        F.count_if(F.col("verdict") == ALLOW), F.count_if(F.col("verdict") == BLOCK)).collect())
    accepted, rejected = sum(b[1] for b in bins), sum(b[2] for b in bins)
    if not accepted or not rejected:
        return 0.0
    best, gain, most = 0.0, 0.0, float("-inf")
    for place, taken, refused in bins:  # the threshold lies below this bin
        if gain > most:
            best, most = place / BINS, gain
        gain += refused / rejected - taken / accepted
    return best if most >= gain else (bins[-1][0] + 1) / BINS


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` for the column ``url``.

    ``verdict`` is that of the longest rule that fits, and else allows scores from the calibrated
    threshold on. Null URLs are judged like empty ones. Equal URLs get the same result, and each
    row is returned as often as it is given. Without examples of both sides the threshold is 0.
    Columns of ``pages`` that have a result's name are replaced. An empty table gives an empty result.
    """
    results = ("host", "path", "rule", "verdict", "score")
    text = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    host, path = host_and_path(F.col("url"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    urls = written(pages.select(text.alias("url")).groupBy("url").agg(F.count("*").alias("uses"))
                   .select("url", "uses", host.alias("host"), path.alias("path"))
                   .select("*", F.unhex(F.md5("url")).alias("url_key"), rule.alias("rule"), verdict.alias("verdict")), "urls")

    held_out = F.pmod(F.xxhash64("url"), F.lit(FOLDS)) == 0
    uses = lambda side: F.coalesce(F.sum(F.when((F.col("verdict") == side) & ~F.col("held_out"), 1)), F.lit(0))
    places = urls.select("url_key", "verdict", held_out.alias("held_out"), F.explode(grams(F.col("url"))).alias("gram"))
    counts = written(places.groupBy("gram").agg(F.count("*").alias("uses"), uses(ALLOW).alias("accepted"), uses(BLOCK).alias("rejected")), "grams")
    ratios = written(log_ratios(counts).join(counts.select("gram", "uses"), "gram"), "ratios")
    scores = attach(places.select("url_key", "gram"), ratios, "gram", "uses").groupBy("url_key").agg(F.avg("ratio").alias("score"))
    scored = written(urls.withColumn("held_out", held_out).join(scores, "url_key"), "url-scores")

    threshold = best_threshold(scored.where("held_out and verdict is not null"))
    judged = scored.select("url_key", "uses", "host", "path", "rule", "score", F.coalesce(
        "verdict", F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)).alias("verdict"))
    kept = [c for c in pages.columns if c.lower() not in results]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], F.unhex(F.md5(text)).alias("url_key"))
    return attach(rows, judged, "url_key", "uses").select(*[F.col(f"`{c}`") for c in kept], *results)
