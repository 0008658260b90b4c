import hashlib
import os
import random

from corpus_pipeline import cut_repeats, keep_one_copy
from strata.llm.repeats import kept_text, removal_digests, without_repeats


def plain(texts, length=100):
    """The rule applied string by string."""
    seen, out = set(), {}
    for key in sorted(texts):
        raw = (texts[key] or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            part = raw[at:at + length]
            if part in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(part)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        out[key] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def removal(df):
    return {r.doc_id: tuple(r)[1:] for r in removal_digests(without_repeats(df)).collect()}


def test_made_up_repeats(spark):
    draw = random.Random(2)
    noise = lambda n: "".join(draw.choices("abcde é", k=n))
    passage = noise(160)
    texts = {1: None, 2: "", 3: "x" * 99, 4: "x" * 100, 5: "x" * 101, 6: "ab" * 5000, 7: noise(3000), 8: "é" * 300}
    texts |= {k: noise(draw.randrange(200)) + passage[draw.randrange(50):110 + draw.randrange(50)] + noise(draw.randrange(200)) for k in range(10, 90)}
    texts |= {90: texts[7], 91: texts[7][:1500] + "!" + texts[7][1500:], 92: texts[7][700:] + texts[7][:900], 93: texts[7].upper()}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    assert removal(df) == plain(texts)
    whole = {r.doc_id: r.text for r in without_repeats(df).select("doc_id", kept_text("kept").alias("text")).collect()}
    assert whole[90] == "" and whole[7] == texts[7]
    assert removal(df.limit(0)) == {}


def test_a_table_of_documents(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).dropDuplicates(["doc_id"])
    assert removal(df.repartition(4)) == plain({r.doc_id: r.text for r in df.collect()})


def test_repeated_rows_keep_their_text(spark):
    draw = random.Random(6)
    noise = lambda n: "".join(draw.choices("abcde ", k=n))
    passage = noise(400)
    texts = {1: noise(900), 2: passage + noise(300), 3: noise(50) + passage[30:350] + noise(200), 4: noise(150) * 3, 5: None}
    rows = [(k, text, 0 if text is None else len(text)) for k, text in texts.items()]
    df = spark.createDataFrame(rows + rows[::-1] + rows[1:4], "doc_id bigint, text string, n_chars bigint").repartition(3)
    found = removal_digests(without_repeats(df)).collect()
    assert sorted(map(tuple, found)) == sorted((r.doc_id, *plain(texts)[r.doc_id]) for r in df.collect())
    cut = cut_repeats(spark, keep_one_copy(spark, df, ""), "").collect()
    assert sorted(r.doc_id for r in cut) == [1, 2, 3, 4, 5]
    assert {r.doc_id: r.text for r in cut}[1] == texts[1]
