import random

import numpy as np

from strata.llm import leaks


def plain_score(region, item):
    rows = [[0] * (len(item) + 1)]
    for word in region:
        row = [0]
        for k, other in enumerate(item):
            row.append(max(0, rows[-1][k] + (1 if word == other else -1), rows[-1][k + 1] - 1, row[k] - 1))
        rows.append(row)
    return max(map(max, rows))


def test_alignment_equals_the_plain_recurrence():
    draw = random.Random(3)
    for _ in range(50):
        region, item = [[draw.randrange(1, 5) for _ in range(draw.randrange(1, 12))] for _ in range(2)]
        assert leaks.align(np.array([region]), np.array([item]))[0] == plain_score(region, item)


def test_exact_edited_and_foreign_passages(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    items = [[word() for _ in range(30)] for _ in range(20)]
    noise = lambda n: [word() for _ in range(n)]
    edited = lambda words: [w if draw.random() > 0.08 else word() for w in words if draw.random() > 0.04]
    docs = [(900, None), (901, ""), (902, " ".join(noise(4000)))]
    for k, item in enumerate(items):
        docs += [(k, " ".join(noise(40) + item + noise(9)).upper()), (100 + k, " ".join(noise(7) + edited(item) + noise(50))),
                 (200 + k, " ".join(noise(20) + item[:6] + noise(20)))]
    docs += [(950 + k, " ".join(items[0])) for k in range(40)]  # a passage that many documents share
    expected = {(d, k) for d, text in docs for k in {0, d % 50} if k < 20 and d != 902
                and plain_score((text or "").lower().split(), items[k]) >= 0.4 * len(items[k])}
    assert len(expected) > 75
    documents = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("item_id", leaks.F.lit(1)).repartition(5)
    benchmark = spark.createDataFrame([*((k, " ".join(item)) for k, item in enumerate(items)), (50, None), (51, "")],
                                      "item_id bigint, text string")
    for block in (32 << 20, 2000):
        found = leaks.find_leaks(documents, benchmark, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)


def test_short_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "say hello world"), (2, "hello there")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "Hello, world!"), (8, "say: HELLO world")], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items, similarity=0.9).collect()] == [(1, 8)]
    assert leaks.find_leaks(docs, items.limit(0)).collect() == []
    assert leaks.find_leaks(docs.limit(0), items).collect() == []


def test_neighbouring_documents_lend_no_words(spark):
    item = "a b c d e f g h i j k l m n o"
    docs = [(1, "x a b c d"), (2, item), (3, "m n o x")]
    documents = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1)
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert [tuple(r) for r in leaks.find_leaks(documents, benchmark).collect()] == [(2, 7, 1.0)]


def test_common_phrases_are_no_copies_of_short_items(spark):
    docs = [(1, "He asked what is the capital of Spain, and why."), (2, "Quiz: what is the capital of France? Paris."),
            (3, "one two three four five"), (4, "zero one two three four five six, eight nine ten")]
    items = [(7, "What is the capital of France?"), (8, "one two three four five six seven eight nine ten")]
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(2, 7), (4, 8)]
