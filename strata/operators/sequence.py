"""Neighbours and positions of rows within ordered groups, safe for hot groups.

``Window.partitionBy(key)`` sends every row of a key to one task. When one key holds a
large share of the rows (a NULL product key, say), that task sorts it alone. The
helpers here split such a group across tasks:

1. range-partition the rows on (keys, order), so every task holds one contiguous slice
   of the global order and a big group spans several consecutive slices;
2. compute the neighbour and position inside each (slice, key) piece with an ordinary
   window, whose partitions are bounded by the slice size;
3. repair the pieces' boundaries from two tiny tables, the first and the last row of
   every slice (one row per slice, broadcast), and shift positions by the row counts
   of the key in earlier slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import written

SLICE = "__seq_slice"


def _slices(df: DataFrame, slices: int | None) -> int:
    return slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               values: Sequence[str], nxt: bool = True, prev: bool = False,
               position: str | None = None, slices: int | None = None) -> DataFrame:
    """Add ``next_<v>`` / ``prev_<v>`` for each value column and, when ``position`` is
    given, the 1-based row number within the key group, plus ``has_next`` /
    ``has_prev`` flags. ``order`` must be a total order for reproducible results.

    Key groups are compared null-safely (NULL keys form one group).
    """
    keys = list(keys)
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    # written once: every use below must see the same slices
    ranged = written(df.repartitionByRange(_slices(df, slices), *key_order, *order)
                     .withColumn(SLICE, F.spark_partition_id()), "slices")
    piece = Window.partitionBy(SLICE, *keys).orderBy(*order)
    whole = Window.partitionBy(SLICE, *keys)
    cols = [F.row_number().over(piece).alias("__pos"),
            F.count(F.lit(1)).over(whole).alias("__n")]
    for v in values:
        if nxt:
            cols.append(F.lead(v).over(piece).alias(f"__next_{v}"))
        if prev:
            cols.append(F.lag(v).over(piece).alias(f"__prev_{v}"))
    local = ranged.select("*", *cols)

    key_struct = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    ends = local.where((F.col("__pos") == 1) | (F.col("__pos") == F.col("__n"))).select(
        SLICE, key_struct.alias("__key"), "__pos", "__n", *values)
    # first row of a slice: the first row of its smallest key; last row: of its largest
    firsts = ends.where(F.col("__pos") == 1).groupBy(SLICE).agg(
        F.min_by(F.struct(*values), "__key").alias("__first"),
        F.min("__key").alias("__first_key"))
    lasts = ends.where(F.col("__pos") == F.col("__n")).groupBy(SLICE).agg(
        F.max_by(F.struct(*values), "__key").alias("__last"),
        F.max("__key").alias("__last_key"))
    bounds = firsts.join(lasts, SLICE)
    by_slice = Window.orderBy(SLICE)
    bounds = bounds.select(
        SLICE,
        F.lead("__first").over(by_slice).alias("__after"),
        F.lead("__first_key").over(by_slice).alias("__after_key"),
        F.lag("__last").over(by_slice).alias("__before"),
        F.lag("__last_key").over(by_slice).alias("__before_key"))
    joined = local.join(F.broadcast(bounds), SLICE, "left")

    is_tail = F.col("__pos") == F.col("__n")
    is_head = F.col("__pos") == 1
    continues = F.coalesce(F.col("__after_key").eqNullSafe(key_struct) & is_tail, F.lit(False))
    continued = F.coalesce(F.col("__before_key").eqNullSafe(key_struct) & is_head,
                           F.lit(False))
    out = [F.col(c) for c in df.columns]
    if nxt:
        for v in values:
            out.append(F.when(is_tail, F.when(continues, F.col("__after")[v]))
                       .otherwise(F.col(f"__next_{v}")).alias(f"next_{v}"))
        out.append((~is_tail | continues).alias("has_next"))
    if prev:
        for v in values:
            out.append(F.when(is_head, F.when(continued, F.col("__before")[v]))
                       .otherwise(F.col(f"__prev_{v}")).alias(f"prev_{v}"))
        out.append((~is_head | continued).alias("has_prev"))
    if position is not None:
        out.extend([F.col(SLICE), F.col("__pos")])
    result = joined.select(*out)
    if position is None:
        return result
    counts = local.groupBy(SLICE, *keys).agg(F.count(F.lit(1)).alias("__cnt"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(SLICE, *keys, F.coalesce(F.sum("__cnt").over(earlier),
                                                     F.lit(0)).alias("__offset"))
    cond = [result[SLICE] == offsets[SLICE]] + [result[k].eqNullSafe(offsets[k]) for k in keys]
    with_pos = result.join(offsets, cond, "left")
    return with_pos.select(
        *[result[c] for c in result.columns if c not in (SLICE, "__pos")],
        (F.col("__offset") + F.col("__pos")).cast("int").alias(position))
