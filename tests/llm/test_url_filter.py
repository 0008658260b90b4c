import math
from collections import Counter, defaultdict

import pytest
import xxhash

from strata.llm.url_filter import END, ORDER, START, best_threshold, judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "b.example.org/"), ("allow", "com/fr/"), ("block", "com/de/")]


def plain_scores(urls):
    """Scores of all URLs (url -> verdict of its rule) from counts of the characters after each context."""
    counts = {side: defaultdict(Counter) for side in ("allow", "block")}
    for url, verdict in urls.items():
        signed = xxhash.xxh64(url.encode(), seed=42).intdigest()
        signed -= (signed >> 63) << 64
        if verdict and signed % 10:
            padded = START * ORDER + url + END
            for at in range(ORDER, len(padded)):
                for size in range(ORDER + 1):
                    counts[verdict][padded[at - size:at]][padded[at]] += 1

    def chance(side, context, char):
        shorter = chance(side, context[1:], char) if context else 1 / 1_114_112
        seen = counts[side].get(context, {})
        total = sum(seen.values())
        return (seen.get(char, 0) + len(seen) * shorter) / (total + len(seen)) if total else shorter

    out = {}
    for url in urls:
        padded = START * ORDER + url + END
        ratios = [math.log(chance("allow", padded[at - ORDER:at], padded[at]) / chance("block", padded[at - ORDER:at], padded[at]))
                  for at in range(ORDER, len(padded))]
        out[url] = sum(ratios) / len(ratios)
    return out


def test_scores_equal_those_from_plain_counts(spark):
    # made-up URLs, some of them repeated or odd
    urls = [f"http://{host}/{lang}/{n * n}" for n in range(12) for lang in ("en", "es", "fr", "de") for host in ("a.example.org", "shop.com", "Pills.COM", "x.net")]
    odd = [None, "", "no scheme", "http://", "ftp://u@h.org:80?q/x#y", "http://é😀.net/ü ", "http://long.net/" + "ab/" * 30_000, "x\nhttp://a.org/"]
    rows = [(k % 7 or None, u, "old") for k, u in enumerate(urls + urls[:20] + ["http://hot.net/a"] * 200 + odd)]
    got = judge_urls(spark.createDataFrame(rows, "page_id int, url string, Rule string").repartition(5), RULES).collect()
    assert sorted((r.page_id or 0, r.url or "") for r in got) == sorted((k or 0, u or "") for k, u, _ in rows)
    verdicts = {r.url or "": r.verdict if r.rule else None for r in got}
    want = plain_scores(verdicts)
    free = [r for r in got if not r.rule]
    assert all(r.score == pytest.approx(want[r.url or ""], abs=1e-9) for r in got)
    assert max(r.score for r in free if r.verdict == "block") < min(r.score for r in free if r.verdict == "allow")


def test_longest_rule_on_host_and_path(spark):
    want = {
        "https://WWW.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"), "http://example.org/en/": ("example.org", "/en/", "org/", "allow"),
        "http://b.example.org/es/": ("b.example.org", "/es/", "example.org/es/", "block"), "http://b.example.org/e": ("b.example.org", "/e", "b.example.org/", "block"),
        "http://xcom/de/": ("xcom", "/de/", None, None), "http://a.org": ("a.org", "", None, None), "http://a.com/de/#/fr/": ("a.com", "/de/", "com/de/", "block")}
    got = judge_urls(spark.createDataFrame([(u,) for u in want], "url string"), RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict if r.rule else None) for r in got} == want


def test_without_rows_or_examples(spark):
    empty = spark.createDataFrame([], "url string")
    assert judge_urls(empty, RULES).collect() == []
    assert [r.verdict for r in judge_urls(spark.createDataFrame([("http://a.net/",)], "url string"), []).collect()] == ["allow"]


def test_threshold_parts_the_examples(spark):
    examples = [(0.1 * k - 1, "allow" if k > 12 else "block") for k in range(20)]
    threshold = best_threshold(spark.createDataFrame(examples, "score double, verdict string"))
    assert all((score >= threshold) == (side == "allow") for score, side in examples)
