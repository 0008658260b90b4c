"""Batch-by-batch processing of deliveries with restart and resume.

Deliveries are processed whole and in increasing ``batch_id`` order. For each batch the
files are parsed under the bronze rules and the good lines are merged into the customer
and sales state tables (only the key blocks a batch touches are rewritten) and appended
to the product history; only then is the batch recorded as done. A job stopped at any
point resumes at the first batch not recorded: a batch that was partly applied is
applied again, which changes nothing because every merge is idempotent.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import incremental as inc
from strata.sources import landing as lines_mod
from strata.sources.specs import CUST_INFO, PRD_INFO, SALES_DETAILS
from strata.sources.store import TableStore

PROGRESS = "delivery_batches"
PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.IntegerType()), T.StructField("data_lines", T.LongType()),
    T.StructField("loaded", T.LongType()), T.StructField("rejected", T.LongType()),
    T.StructField("done", T.BooleanType())])
STATE = {"customers": "customers_state", "sales": "sales_state", "products": "product_history"}


class DeliveryProcessor:
    """Applies deliveries from ``landing`` on top of the given bronze tables.

    ``block_size`` sets how many customer ids or order numbers share a partition of
    the state tables; raise it with the data so partitions stay large and few.
    """

    def __init__(self, store: TableStore, landing: DataFrame, bronze: dict[str, DataFrame],
                 block_size: int = 10_000):
        self.store = store
        self.landing = landing
        self.bronze = bronze
        self.block_size = block_size

    def _state(self, name: str) -> DataFrame:
        if name == "products":
            return self.store.table("silver", STATE[name])
        return self.store.blocks("silver", STATE[name])

    def initialize(self) -> None:
        """Seed the state tables from bronze once (batch 0)."""
        if not self.store.has_blocks("silver", STATE["customers"]):
            inc.merge_into(self.store, "silver", STATE["customers"],
                           inc.customer_rows(self.bronze["crm_cust_info"], None).where(
                               F.col("cst_id").isNotNull()),
                           ["cst_id"], inc.customer_order(),
                           inc.id_block(F.col("cst_id"), self.block_size))
        if not self.store.has_blocks("silver", STATE["sales"]):
            inc.merge_into(self.store, "silver", STATE["sales"],
                           inc.sales_rows(self.bronze["crm_sales_details"], None).where(
                               F.col("sls_ord_num").isNotNull()
                               & F.col("sls_prd_key").isNotNull()),
                           ["sls_ord_num", "sls_prd_key"], inc.sales_order(),
                           inc.order_block(F.col("sls_ord_num"), self.block_size))
        if not self.store.exists("silver", STATE["products"]):
            self.store.replace(inc.product_rows(self.bronze["crm_prd_info"]), "silver",
                               STATE["products"])

    def done_batches(self) -> set[int]:
        if not self.store.exists("audit", PROGRESS):
            return set()
        return {r["batch_id"] for r in self.store.table("audit", PROGRESS)
                .where(F.col("done")).select("batch_id").distinct().collect()}

    def pending_batches(self) -> list[int]:
        delivered = [r["batch_id"] for r in
                     self.landing.select("batch_id").distinct().collect()]
        done = self.done_batches()
        return sorted(b for b in delivered if b not in done)

    def apply_batch(self, batch_id: int) -> None:
        lines = lines_mod.data_lines(self.landing.where(F.col("batch_id") == batch_id))
        lines = lines.persist()
        try:
            bound = {spec.extract: lines_mod.bind_extract(lines, spec)
                     for spec in (CUST_INFO, SALES_DETAILS, PRD_INFO)}
            good = {k: lines_mod.good_rows(b, lines_mod.spec_for(k), keep_source=True)
                    for k, b in bound.items()}
            customers = inc.customer_rows(None, good["cust_info"]).where(
                F.col("cst_id").isNotNull())
            sales = inc.sales_rows(None, good["sales_details"]).where(
                F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
            delivered = bound["prd_info"].where(F.col("reason").isNull())

            def merge_customers():
                inc.merge_into(self.store, "silver", STATE["customers"], customers,
                               ["cst_id"], inc.customer_order(),
                           inc.id_block(F.col("cst_id"), self.block_size))

            def merge_sales():
                inc.merge_into(self.store, "silver", STATE["sales"], sales,
                               ["sls_ord_num", "sls_prd_key"], inc.sales_order(),
                               inc.order_block(F.col("sls_ord_num"), self.block_size))

            def append_products():
                fresh = self.store.stage(inc.fresh_products(self._state("products"), delivered))
                self.store.append(fresh, "silver", STATE["products"])

            # The three tables are independent: run their jobs side by side and wait for
            # all of them before the batch counts as done.
            with ThreadPoolExecutor(max_workers=3) as pool:
                for done in [pool.submit(f) for f in (merge_customers, merge_sales,
                                                      append_products)]:
                    done.result()
            tally = lines.select(F.lit(1).alias("one")).agg(F.count("one").alias("n")) \
                .crossJoin(lines_mod.reasons_by_file(lines).agg(
                    F.coalesce(F.sum("lines"), F.lit(0)).alias("rejected"))).first()
            total, rejected = tally["n"], tally["rejected"]
        finally:
            lines.unpersist()
        row = (batch_id, int(total), int(total - rejected), int(rejected), True)
        self.store.append(self.store.spark.createDataFrame([row], PROGRESS_SCHEMA),
                          "audit", PROGRESS)

    def run(self, max_batches: int | None = None) -> DataFrame:
        """Apply pending batches in order (at most ``max_batches``); returns progress."""
        self.initialize()
        for i, batch_id in enumerate(self.pending_batches()):
            if max_batches is not None and i >= max_batches:
                break
            self.apply_batch(batch_id)
        return self.progress()

    def progress(self) -> DataFrame:
        return self.store.table("audit", PROGRESS).select(*PROGRESS_SCHEMA.fieldNames())

    def customers(self) -> DataFrame:
        return inc.publish_customers(self._state("customers"))

    def sales(self) -> DataFrame:
        return inc.publish_sales(self._state("sales"))

    def products(self) -> DataFrame:
        return inc.publish_products(self._state("products"))


def late_arrivals(good_sales: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per delivery batch: sales lines with an order date, how many arrived more than
    ``late_after_days`` after it, and the worst delay in days."""
    from strata.functions.parse import parse_compact_date
    dated = good_sales.select(
        "batch_id", F.datediff(F.to_date("received_at"),
                               parse_compact_date(F.col("sls_order_dt"))).alias("delay")) \
        .where(F.col("delay").isNotNull())
    return dated.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") > late_after_days).cast("bigint").alias("late_lines"),
        F.max("delay").alias("max_delay"))
