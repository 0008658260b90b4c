"""Row selection per key.

``first_per_key`` keeps one row per key under a total order. It is written as
``row_number() == 1`` over a window so that Spark plans a partial ``WindowGroupLimit``
before the shuffle: every map task keeps only its best row per key, so even a key that
holds a third of the table sends one row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str | Column],
                  order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order_by``.

    ``order_by`` should end with enough columns to make the order total; otherwise
    ties are broken arbitrarily.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    rank_col = "__first_per_key_rn"
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) == 1).drop(rank_col))


def dedup_latest(df: DataFrame, key: str, ts: str, tiebreak: Sequence[str]) -> DataFrame:
    """Latest row per non-NULL ``key``: ``ts`` descending with NULL dates last, then the
    ``tiebreak`` columns ascending with NULLs last (identical rows give one row)."""
    order = [F.col(ts).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return first_per_key(df.where(F.col(key).isNotNull()), [key], order)
