"""Incremental merges of delivered batches into the cleansed tables.

Each merge keeps, per key, the winner under a total order ("newest wins"). Picking the
winner is associative and idempotent, so applying deliveries one batch at a time gives
the same table as applying them all at once, and reapplying a batch changes nothing.

A batch only touches the keys it delivers: the state is split by the batch's key set
(adaptive execution broadcasts that set when its measured size is small), only the
touched keys are re-ranked, and untouched rows pass through without moving.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.rows import first_per_key
from strata.plans import silver
from strata.sources.specs import CUST_INFO, PRD_INFO
from strata.sources.store import TableStore

BATCH = "source_batch"
LINE = "source_line"


def merge_winners(state: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """Merge ``batch`` into ``state``: one row per key, the first under ``order``."""
    if state is None:
        return first_per_key(batch, keys, order)
    touched = batch.select(*keys).distinct()
    untouched = state.join(touched, list(keys), "left_anti")
    contested = state.join(touched, list(keys), "left_semi").unionByName(batch)
    return untouched.unionByName(first_per_key(contested, keys, order))


def merge_into(store: TableStore, layer: str, name: str, batch: DataFrame, keys: Sequence[str],
               order: Sequence[Column], block: Column, block_col: str = "key_block") -> None:
    """Merge ``batch`` into a stored state table, rewriting only the touched blocks.

    A block is a function of the key, so a key always lives in the same one, and is never
    NULL. Only the blocks that the batch touches are read, merged and written again. They
    change all at once: a stop half-way leaves the old table, and reapplying a batch changes
    nothing. Rows move once, to the task that merges and writes their block. Choose the block
    size so that a block holds at most a few million rows.
    """
    rows = batch.withColumn(block_col, block)
    if store.has_blocks(layer, name):
        rows = store.blocks(layer, name, rows.select(block_col).distinct()).unionByName(rows)
    merged = first_per_key(rows.repartition(block_col), [block_col, *keys], order)
    store.replace_blocks(merged, layer, name, block_col)


def order_block(order_number: Column, size: int = 10_000) -> Column:
    """Block of a sales key: the digits of the order number divided by ``size``, -1 for
    an order number without digits (a block is never NULL, so the partition filter is a
    plain equality). Order numbers are issued in sequence, so a delivery touches mostly
    the newest blocks."""
    digits = F.regexp_extract(order_number, r"[0-9]+", 0)
    block = F.when(digits != "", F.call_function("div", digits.try_cast("bigint"),
                                                 F.lit(size)))
    return F.coalesce(block, F.lit(-1).cast("bigint"))


def id_block(key: Column, size: int = 10_000) -> Column:
    """Block of a numeric key: the key divided by ``size``."""
    return F.call_function("div", key, F.lit(size))


def _with_lineage(df: DataFrame, columns: list[str], batch: Column, line: Column) -> DataFrame:
    return df.select(*columns, batch.cast("int").alias(BATCH), line.cast("int").alias(LINE))


def bronze_lineage(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of a bronze table as source batch 0 with no line number."""
    return _with_lineage(df, columns, F.lit(0), F.lit(None))


def delivered_lineage(df: DataFrame, columns: list[str]) -> DataFrame:
    """Delivered rows (with ``batch_id`` and ``line_no``) in lineage form."""
    return _with_lineage(df, columns, F.col("batch_id"), F.col("line_no"))


# ------------------------------------------------------------------- customers

def customer_order() -> list[Column]:
    """Latest create date (NULL last), then latest batch and line, then raw values."""
    return [F.col("cst_create_date").desc_nulls_last(), F.col(BATCH).desc(),
            F.col(LINE).desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in silver.CUSTOMER_TIEBREAK]


def merge_customers(state: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """State: raw winner row per customer id with its source batch and line."""
    return merge_winners(state, candidates.where(F.col("cst_id").isNotNull()),
                         ["cst_id"], customer_order())


def publish_customers(state: DataFrame) -> DataFrame:
    """Cleansed customers (as in the silver layer) with the batch that set them."""
    return silver.silver_customers(state, carry=[F.col(BATCH).alias("last_batch")])


def customer_rows(bronze: DataFrame | None, delivered: DataFrame | None) -> DataFrame:
    parts = ([bronze_lineage(bronze, CUST_INFO.columns)] if bronze is not None else []) + \
            ([delivered_lineage(delivered, CUST_INFO.columns)] if delivered is not None else [])
    return _union(parts)


# ----------------------------------------------------------------------- sales

SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]

def sales_order() -> list[Column]:
    """Latest batch and line (bronze rows have none), then the greatest values."""
    return [F.col(BATCH).desc(), F.col(LINE).desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ("sls_sales", "sls_quantity", "sls_price",
                                             "sls_order_dt", "sls_cust_id", "sls_ship_dt",
                                             "sls_due_dt")]


def sales_rows(bronze: DataFrame | None, delivered: DataFrame | None) -> DataFrame:
    """Cleansed sales rows in lineage form; the merge compares cleansed values."""
    parts = []
    if bronze is not None:
        parts.append(bronze_lineage(silver.silver_sales(bronze), SALES_COLUMNS))
    if delivered is not None:
        parts.append(delivered_lineage(
            silver.silver_sales(delivered, carry=["batch_id", "line_no"]), SALES_COLUMNS))
    return _union(parts)


def restated_months(candidates: DataFrame) -> DataFrame:
    """Lines and sales of each month before and after every delivery that changed them.

    A later delivery always replaces an earlier line of the same key. So each delivered version
    adds to its own month and takes its predecessor out of the month where that stood, and the
    running sums of these changes give every state without building it.
    """
    keys = ["sls_ord_num", "sls_prd_key"]
    versions = first_per_key(candidates.dropna(subset=keys), [*keys, BATCH], sales_order())
    own = F.struct(F.trunc("sls_order_dt", "month").alias("month"), F.lit(1).alias("lines"),
                   F.coalesce("sls_sales", F.lit(0)).alias("sales"))
    pairs = versions.select(BATCH, own.alias("now"), F.lag(own).over(Window.partitionBy(*keys).orderBy(BATCH)).alias("was"))
    gone = F.struct(F.col("was.month").alias("month"), (-F.col("was.lines")).alias("lines"), (-F.col("was.sales")).alias("sales"))
    changes = (pairs.select(F.col(BATCH).alias("batch_id"), F.inline(F.array("now", gone))).where("month is not null")
               .groupBy("batch_id", "month").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales")))
    so_far = Window.partitionBy("month").orderBy("batch_id")
    after = changes.select("*", *[F.sum(c).over(so_far).alias(f"{c}_after") for c in ("lines", "sales")])
    return after.where("batch_id > 0 and (lines != 0 or sales != 0)").select(
        "batch_id", "month", (F.col("lines_after") - F.col("lines")).alias("lines_before"), "lines_after",
        (F.col("sales_after") - F.col("sales")).alias("sales_before"), "sales_after")


def merge_sales(state: DataFrame | None, candidates: DataFrame) -> DataFrame:
    keyed = candidates.where(F.col("sls_ord_num").isNotNull()
                             & F.col("sls_prd_key").isNotNull())
    keys = ["sls_ord_num", "sls_prd_key"]
    # few lines share a key: sorting them before they meet would only take memory
    return merge_winners(state, keyed.repartition(*keys), keys, sales_order())


def publish_sales(state: DataFrame) -> DataFrame:
    return state.select(*SALES_COLUMNS, F.col(BATCH).alias("last_batch"))


# -------------------------------------------------------------------- products

def product_rows(bronze: DataFrame) -> DataFrame:
    return bronze_lineage(bronze, PRD_INFO.columns).withColumn(
        LINE_ID, F.lit(None).cast("bigint"))


LINE_ID = "source_line_id"


def fresh_products(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered versions to append: the first delivery of each new id (by batch, file
    and line), ids absent from the history; NULL ids always count as new, but a
    delivered line already in the history (same line id) is never added twice, so
    reapplying a batch adds nothing."""
    w = Window.partitionBy("prd_id").orderBy("batch_id", "file_path", "line_no")
    first = delivered.withColumn("__rn", F.row_number().over(w)).where(
        F.col("prd_id").isNull() | (F.col("__rn") == 1))
    known = history.select("prd_id").where(F.col("prd_id").isNotNull()).distinct()
    applied = history.select(F.col(LINE_ID).alias("line_id")).where(
        F.col("line_id").isNotNull())
    fresh = first.join(known, "prd_id", "left_anti").join(applied, "line_id", "left_anti")
    return fresh.select(
        *PRD_INFO.columns, F.col("batch_id").cast("int").alias(BATCH),
        F.col("line_no").cast("int").alias(LINE), F.col("line_id").cast("bigint").alias(LINE_ID))


def merge_products(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """The history with the fresh delivered versions appended."""
    return history.unionByName(fresh_products(history, delivered))


def publish_products(history: DataFrame) -> DataFrame:
    """Cleansed versions, end dates recomputed over the whole history."""
    return silver.silver_products(history, carry=[F.col(BATCH).alias("source_batch")])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

