"""Exact ranks and running sums over a global order, without a single-partition window.

A window with no ``partitionBy`` (or a few huge partitions such as product categories)
moves every row into one task. These helpers compute the same numbers in parallel:

1. collapse the input to its distinct ordering values with their counts and sums
   (a partial aggregate, so a value held by a third of all rows costs one row per task);
2. range-partition the distinct values on (groups, value) so each task holds one
   contiguous slice of the order, and tag each row with its slice;
3. total each slice per group (one small row per slice and group) and turn the slice
   totals into offsets with a window over that small table;
4. add the running sum inside the slice to the slice offset.

Ties (equal values) always land in the same slice, so ``rank`` follows SQL ``RANK()``:
tied rows share the lowest rank and the next rank skips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import written

def _slices(df: DataFrame, slices: int | None) -> int:
    """Number of range slices: as many as shuffle partitions unless given."""
    return slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _order_expr(value: str, descending: bool) -> Column:
    col = F.col(value)
    return col.desc_nulls_last() if descending else col.asc_nulls_last()


def value_prefix(df: DataFrame, value: str, measures: dict[str, Column] | None = None,
                 groups: Sequence[str] = (), descending: bool = False,
                 slices: int | None = None) -> DataFrame:
    """One row per (groups, distinct value) with exclusive running totals.

    Output columns: the groups, ``value``, ``rows_at`` (rows holding the value),
    ``rows_before`` (rows of the same group strictly earlier in the order) and, for
    each measure ``m``, ``m_at`` and ``m_before``. NULL values sort last.
    """
    measures = measures or {}
    groups = list(groups)
    aggs = [F.count(F.lit(1)).alias("rows_at")] + [
        F.sum(expr).alias(f"{name}_at") for name, expr in measures.items()]
    distinct = df.groupBy(*groups, value).agg(*aggs)
    sums = ["rows_at"] + [f"{name}_at" for name in measures]

    order = [F.col(g).asc_nulls_last() for g in groups] + [_order_expr(value, descending)]
    # written once: every use below must see the same slices
    sliced = written(distinct.repartitionByRange(_slices(df, slices), *order).withColumn(
        "__slice", F.spark_partition_id()), "slices")

    slice_totals = sliced.groupBy("__slice", *groups).agg(
        *[F.sum(c).alias(f"{c}__slice") for c in sums])
    across = Window.partitionBy(*groups).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        "__slice", *groups,
        *[F.coalesce(F.sum(f"{c}__slice").over(across), F.lit(0)).alias(f"{c}__offset")
          for c in sums])

    within = Window.partitionBy("__slice", *groups).orderBy(
        _order_expr(value, descending)).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select(
        "__slice", *groups, value, *sums,
        *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"{c}__local") for c in sums])

    joined = local.join(offsets, ["__slice", *groups])
    before = {c: (F.col(f"{c}__offset") + F.col(f"{c}__local")) for c in sums}
    return joined.select(
        *groups, value, *sums,
        before["rows_at"].cast("bigint").alias("rows_before"),
        *[before[f"{name}_at"].alias(f"{name}_before") for name in measures])


def rank_by(df: DataFrame, value: str, rank_col: str = "rank",
            groups: Sequence[str] = (), descending: bool = False,
            slices: int | None = None) -> DataFrame:
    """Add ``rank_col``: SQL ``RANK()`` of ``value`` within ``groups`` (NULLs last)."""
    prefix = value_prefix(df, value, groups=groups, descending=descending, slices=slices)
    ranks = prefix.select(*groups, value, (F.col("rows_before") + 1).cast("int").alias(rank_col))
    keys = list(groups) + [value]
    cond = [df[k].eqNullSafe(ranks[k]) for k in keys]
    return df.join(ranks, cond, "left").select(df["*"], ranks[rank_col])
