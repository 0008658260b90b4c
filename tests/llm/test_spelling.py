import random
import re
from collections import Counter

from strata.llm.spelling import letter_runs, spelling_variants
from pyspark.sql import functions as F


def plain(words, length=6, uses=5, ratio=5):
    """Variants by comparing every word with all others."""
    count = Counter(w for w in words if w is not None and len(w) >= length)
    count = {w: n for w, n in count.items() if n >= uses}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))
    found = {}
    for word, n in count.items():
        close = sorted((-m, other) for other, m in count.items() if near(word, other))
        best = close[0] if close and -close[0][0] >= ratio * n else None
        found[word] = (best and best[1], n, len(close), best and -best[0])

    def root(word):
        return root(found[word][0]) if found[word][0] else word
    return {(w, form, root(w), n, n_near, form_n) for w, (form, n, n_near, form_n) in found.items()}


def test_equals_comparing_all_words(spark):
    draw = random.Random(3)
    words = []
    for k in range(25):
        word, n = "".join(draw.choices("abcdeé", k=draw.randint(5, 9))), 5
        for _ in range(6):
            words += [word] * n
            n *= draw.choice([1, 2, 5, 6])
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "ÿ", word[at] * 2]) + word[at + draw.choice([0, 1]):]
    words += ["aaaaaaa"] * 5 + ["aaaaaa"] * 5 + ["aaaaaaaa"] * 30 + ["b" * 20_000] * 5 + ["b" * 19_999] * 25 + [None] * 50 + [""] * 50 + ["short"] * 9 + ["longer"] * 4 + ["a😀cdef"] * 5 + ["abcdef"] * 40
    rows = spark.createDataFrame([(w, "x") for w in words], "word string, n string").repartition(4)
    got = {tuple(r) for r in spelling_variants(rows).collect()}
    want = plain(words)
    assert got == want
    assert sum(w[1] is not None for w in want) > 20 and any(w[1] not in (None, w[2]) for w in want)


def test_without_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "word string")).collect() == []


def test_letter_runs(spark):
    texts = [None, "", "Tea-time, ÀÉ straße × ok2go ДА Łódź", "AB\nÜber"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(letter_runs(F.col("text"))).collect()]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    assert got == [re.findall("[A-Za-zÀ-ÿ]+", t) for t in lower]
