import os

import pytest
from pyspark.sql import functions as F

from strata.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "a", "  two  spaces ", "line\nend\n", "▁ literal ▁mark", "日本語 und ß", "\x00\t\r", "<0x0A></s>",
       "the the the", "é" * 300, "word " * 5000]


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(MODEL)


def test_odd_texts_survive_a_round_trip(spark, model):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "id int, text string").repartition(3)
    ids = df.withColumn("ids", pieces.encode(F.col("text"), model))
    rows = ids.withColumn("back", pieces.decode(F.col("ids"), model)).collect()
    assert {r.id: r.back for r in rows} == dict(enumerate(ODD))
    assert next(r.ids for r in rows if r.text is None) is None
    assert next(r.ids for r in rows if r.text == "") == []


def test_an_empty_table_stays_empty(spark, model):
    df = spark.createDataFrame([], "text string")
    assert df.select(pieces.decode(pieces.encode(F.col("text"), model), model)).collect() == []


def test_ids_equal_those_of_the_library(spark, model):
    import sentencepiece
    reference = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text is not null")
    for row in docs.select("text", pieces.encode(F.col("text"), model).alias("ids")).collect():
        assert row.ids == reference.encode(row.text)


def test_scored_segmentation_is_the_best_of_all():
    model = pieces.PieceModel(MODEL, unigram=True)
    words = ["▁the", "▁theathe", "▁lereé", "▁onanest", "the", "▁▁a"]
    score = {i: s for i, s in model.pieces.values()}

    def best(word):
        return max((score[model.pieces[word[:k]][0]] + best(word[k:]) for k in range(1, len(word) + 1)
                    if word[:k] in model.pieces), default=-float("inf")) if word else 0.0
    for word, ids in model.encode_words(words):
        assert sum(score[i] for i in ids) == best(word)
