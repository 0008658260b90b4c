import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import quality_votes, toxicity
from strata.llm.queries import score_quality, score_toxicity


@pytest.mark.parametrize("score,label,least", [(score_quality, "quality", 0.93), (score_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, score, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = score(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r[label] for r in rows]) >= least
    assert all(0 <= r.score <= 1 for r in found.collect())


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    network = toxicity.Network.fresh()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, there, y = draw.normal(size=(6, 5, toxicity.EVIDENCE)), np.ones((6, 5), bool), draw.integers(0, 2, 5)
    there[4:, 2] = False

    def loss():
        p = toxicity.sigmoid(network.forward(x, there))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    for name, gradient in network.gradients(x, there, y).items():
        weight = network.weights[name]
        at = tuple(draw.integers(0, n) for n in weight.shape)
        kept, values = weight[at], []
        for step in (1e-3, -1e-3):
            weight[at] = kept + step
            values.append(loss())
        weight[at] = kept
        assert np.isclose((values[0] - values[1]) / 2e-3, gradient[at], atol=1e-4)


def test_long_words_are_read_to_their_end(spark):
    """All words are made up for the test, the insults too."""
    draw = random.Random(4)
    noise = lambda letters, n: "".join(draw.choices(letters, k=n))
    texts, labels = [], []
    for k in range(400):
        words = [noise("abcdefgh", draw.randint(2, 9)) for _ in range(20)] + [noise("天地人山川水火木", draw.randint(2, 20))]
        if k % 2:
            words[draw.randrange(20)] = draw.choice(["zorgblat", "丑丒专且丕世"])
        texts.append(" ".join(words))
        labels.append(k % 2)
    model = toxicity.train(texts, np.array(labels, np.float32))
    start, end, signs = noise("abcdefgh", 40), noise("abcdefgh", 30), noise("天地人山川水火木", 30)
    docs = spark.createDataFrame([(1, start + end), (2, start + "zorgblat" + end), (3, signs), (4, signs + "丑丒专且丕世" + signs)], "doc_id int, text string")
    found = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.score(docs.text, model, docs).alias("score")).collect()}
    assert max(found[1], found[3]) < 0.3 < min(found[2], found[4]), found


def test_quality_without_labels_or_with_one_class(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id bigint, text string")
    for labels, want in (([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, None)], 0.0)):
        model = quality_votes.fit(documents, spark.createDataFrame(labels, "doc_id bigint, quality int"), "quality")
        assert [r[0] for r in documents.select(quality_votes.score(F.col("text"), model, documents)).collect()] == [want] * 3


def test_toxicity_without_labels_or_with_one_class(spark):
    documents = spark.createDataFrame([(1, "some words", 0), (2, None, 0), (3, "", 0)], "doc_id bigint, text string, toxic int")
    for labels, want in (([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, None)], 0.0)):
        model = toxicity.fit(documents.drop("toxic"), spark.createDataFrame(labels, "doc_id bigint, toxic int"), "toxic")
        found = [r[0] for r in documents.select(toxicity.score(F.col("text"), model, documents)).collect()]
        assert np.allclose(found, [want, 0, 0])
    assert documents.limit(0).select(toxicity.score(F.col("text"), model, documents)).collect() == []


def test_calibration_of_well_separated_texts():
    """Few toxic texts far from the others must not drive the curve away from both."""
    for low, high in ((-12, 12), (-11, 3), (-3, 11), (-12, -9)):
        model = toxicity.ToxicityModel(np.zeros(1), toxicity.Network.fresh())
        worst, labels = np.array([low] * 268 + [high] * 37, np.float32), np.array([0] * 268 + [1] * 37, np.float32)
        toxicity.calibrate(model, worst, labels)
        clean, toxic = model.calibrated(np.array([low, high], np.float32))
        assert clean < 0.3 < toxic
