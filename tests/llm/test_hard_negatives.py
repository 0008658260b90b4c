import math
import random

import pytest

from strata.llm import hard_negatives as module
from strata.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string"


def plain(rows, every):
    """Hard negatives by comparing each anchor with every row."""
    known = {k: (label, [math.floor(256 * x) for x in v]) for k, label, v, _ in rows
             if None not in (k, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (label, vector) in known.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), k, other) for k, (other, v) in known.items() if k != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 80 * positive >= 100 * s[0] >= 100 * positive][:5]
            out |= {(anchor, positive_id, rank, k, -positive, -s) for rank, (s, k, _) in enumerate(fitting, 1)}
    return out


def random_rows(count, width, spread, seed):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for k in range(count):
        label = draw.randrange(4)
        centre = centres[label if draw.random() < 0.7 else draw.randrange(4)]
        vector = [c + draw.gauss(0, spread) for c in centre]
        norm = math.sqrt(sum(x * x for x in vector))
        # a float has fewer digits than a Python number
        rows.append((k, label, [round(x / norm * 4096) / 4096 for x in vector], "x"))
    return rows


@pytest.mark.parametrize("width, spread", [(3, 0.5), (21, 0.6), (64, 3.0)])
def test_equals_comparing_all_pairs(spark, monkeypatch, width, spread):
    monkeypatch.setattr(module, "ANCHORS", 40)  # several blocks
    rows = random_rows(900, width, spread, width)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), module.F.col("vec_id") % 10 == 0)
    want = plain(rows, 10)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == sorted(want)


def test_odd_rows_ties_and_repeats(spark):
    rows = [(0, 1, [1.0, 0.0], "a"), (1, 1, [0.5, 1.0], "a"), (2, None, [1.0, 1.0], "a"), (3, 2, None, "a"), (4, 2, [math.nan, 1.0], "a"),
            (5, 2, [math.inf, 1.0], "a"), (6, 2, [None, 1.0], "a"), (7, 2, [], "a"), (8, 2, [0.45], "a"), (9, 2, [0.5, 9.0, 7.0], "a"),
            (10, 3, [0.0, 0.0], None), (20, 3, [-1.0, 0.0], None), (21, 3, [1.0, 0.0], None)]
    rows += [(k, 2, [0.5, 0.5], "hot") for k in range(100, 400) if k % 10]
    frame = spark.createDataFrame(rows + rows[:9] + rows[-50:], SCHEMA).repartition(4)
    got = hard_negatives(frame, module.F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, 10))


def test_without_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), module.F.col("vec_id") % 10 == 0).collect() == []
