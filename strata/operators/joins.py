"""Join helpers: existence flags that never add rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_matches(df: DataFrame, key: Column, keys: DataFrame, key_col: str,
                 flag: str) -> DataFrame:
    """Add a boolean ``flag``: true when ``key`` equals some ``keys[key_col]``.

    ``keys`` is reduced to distinct values first, so the left join cannot multiply
    rows; a NULL key never matches.
    """
    distinct = keys.select(F.col(key_col).alias("__match_key")).where(
        F.col("__match_key").isNotNull()).distinct().withColumn("__matched", F.lit(True))
    return (df.join(distinct, key == distinct["__match_key"], "left")
              .withColumn(flag, F.coalesce(F.col("__matched"), F.lit(False)))
              .drop("__match_key", "__matched"))
