"""Neighbours in ordered groups: the sliced computation equals plain windows, also when
one key holds most of the rows and spans many slices."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.sequence import neighbours


@pytest.fixture(scope="module")
def hot(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = None if i % 3 == 0 else ("HOT" if i % 3 == 1 else f"k{rng.randint(0, 40)}")
        start = None if rng.random() < 0.05 else dt.date(2020, 1, 1) + dt.timedelta(rng.randint(0, 300))
        rows.append((key, start, i, rng.choice([None, 1, 2, 3])))
    rows += rows[:50]  # repeated rows
    return spark.createDataFrame(rows, "k string, d date, id int, v int")


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_sliced_neighbours_equal_plain_windows(spark, hot, slices):
    order = [F.col("d").asc_nulls_first(), F.col("id").asc(), F.col("v").asc_nulls_first()]
    got = neighbours(hot, ["k"], order, ["d", "v"], nxt=True, prev=True, position="pos",
                     slices=slices)
    w = Window.partitionBy("k").orderBy(*order)
    want = hot.select("*", F.lead("d").over(w).alias("next_d"), F.lead("v").over(w).alias("next_v"),
                      F.lead(F.lit(1)).over(w).isNotNull().alias("has_next"),
                      F.lag("d").over(w).alias("prev_d"), F.lag("v").over(w).alias("prev_v"),
                      F.lag(F.lit(1)).over(w).isNotNull().alias("has_prev"),
                      F.row_number().over(w).alias("pos"))
    cols = want.columns
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, got.select(*cols).collect()), key=key) == \
        sorted(map(tuple, want.collect()), key=key)
