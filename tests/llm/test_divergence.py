import os
import re
from collections import Counter

from strata.llm.divergence import judge_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words, seen, copies, covered = WORD.findall(text or ""), set(), 0, set()
    for line in (text or "").split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    for k, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(k, k + 5))
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(covered), failed


def test_counts_equal_the_plain_rules(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).dropDuplicates(["doc_id"])
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "en"), (-3, " \t\n\n", "en"), (-4, "a b\r\na b\r\n" * 9, None),
                                 (-5, "w " * 60_000, "en")], "doc_id bigint, text string, lang string")
    df = df.select("doc_id", "text", "lang").unionByName(odd).repartition(4)
    texts = {r.doc_id: r.text for r in df.collect()}
    rows = judge_texts(df).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == {
        k: plain(t) for k, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in rows) and sum(r.kept for r in rows) > 0.7 * len(rows)
