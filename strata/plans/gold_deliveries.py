"""Gold tables kept up to date delivery by delivery.

Each delivery is merged into the silver tables. From there only the gold rows that it can change are
computed again: customers it names in any extract, the sales lines it brings, and earlier lines
whose customer or product was unknown until now. A customer's row is compared with its current one,
and every change becomes a new version in the customer history.

The customer tables only grow: a delivery adds its records and the versions that they cause. The
latest record of a customer is the merged one, and the latest version is the dimension's row. The keys
of a delivery are written first, so that Spark sees how few they are and sends them to the large
tables, whose rows then neither move nor are written again.

The fact is kept as its lines and a list of orphans, the few lines whose customer or product is
unknown. A customer that arrives late takes lines off that list, wherever they lie in the fact, and
the lines themselves need no rewriting.

Applying a delivery again changes nothing: merges keep the same winners, and appended rows carry
their batch and are added once. A batch is recorded last, so a stopped run resumes with the first
batch that is not finished.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.rows import first_per_key
from strata.plans import gold, silver
from strata.plans import incremental as inc
from strata.sources import landing as lines_mod
from strata.sources.specs import BRONZE_SPECS, CUST_AZ12, CUST_INFO, LOC_A101, TableSpec
from strata.sources.store import TableStore

STATES = "gold_states"
STATE_SCHEMA = "batch_id int, customers bigint, products bigint, sales_lines bigint, total_sales bigint, orphan_lines bigint"
SALES_KEY = ["order_number", "product_number"]
FOUND = ["customer_found", "product_found"]
CUSTOMER_SPECS = (CUST_INFO, CUST_AZ12, LOC_A101)


def side_by_side(*steps: Callable[[], None]) -> None:
    """Run independent steps as concurrent jobs and wait for all of them."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()


def latest_versions(versions: DataFrame) -> DataFrame:
    """The dimension rows that hold after the last delivery."""
    return first_per_key(versions, ["customer_id"], [F.col("from_batch").desc()]).drop("from_batch")


class GoldDeliveries:
    """Applies the deliveries in ``landing`` on top of the ``bronze`` tables, which are batch 0.

    ``block_size`` is the number of order numbers in a block of the merged sales lines.
    """

    def __init__(self, store: TableStore, landing: DataFrame, bronze: dict[str, DataFrame],
                 as_of: dt.date = silver.DEFAULT_AS_OF, block_size: int = 250_000):
        self.store, self.landing, self.bronze = store, landing, bronze
        self.as_of, self.block_size = as_of, block_size

    # ------------------------------------------------------------ reading

    def silver(self, name: str) -> DataFrame:
        return self.store.table("silver", name)

    def customer_versions(self) -> DataFrame:
        return self.store.table("gold", "customer_versions")

    def dim_customers(self) -> DataFrame:
        return latest_versions(self.customer_versions())

    def dim_products(self) -> DataFrame:
        return self.store.table("gold", "dim_products")

    def fact_sales(self) -> DataFrame:
        """All lines with their flags: both are true for a line that is no orphan."""
        orphans = self.store.table("gold", "orphan_sales").select(*SALES_KEY, *FOUND)
        lines = self.store.blocks("gold", "fact_sales").drop("last_batch", "key_block").join(orphans, SALES_KEY, "left")
        return lines.withColumns({c: F.coalesce(c, F.lit(True)) for c in FOUND})

    def customer_history(self) -> DataFrame:
        """One row per version of a customer, with the days on which it was valid."""
        starts = self.landing.groupBy(F.col("batch_id").alias("from_batch")).agg(F.to_date(F.min("received_at")).alias("valid_from"))
        later = Window.partitionBy("customer_id").orderBy("from_batch")
        versions = self.customer_versions().join(F.broadcast(starts), "from_batch", "left")
        columns = [c for c in versions.columns if c not in ("from_batch", "valid_from")]
        return versions.select(
            *columns, "from_batch", "valid_from", F.date_sub(F.lead("valid_from").over(later), 1).alias("valid_to"),
            F.lead("from_batch").over(later).isNull().alias("is_current"))

    # ----------------------------------------------------------- applying

    def append_once(self, df: DataFrame, layer: str, name: str, batch: str, batch_id: int) -> None:
        """Append a batch's rows, unless the table already has rows of that batch."""
        if not self.store.exists(layer, name) or self.store.table(layer, name).where(F.col(batch) == batch_id).isEmpty():
            self.store.append(df, layer, name)

    def update_customers(self, batch_id: int, customers: DataFrame, erp: DataFrame, locations: DataFrame) -> None:
        """Append customer records and ERP rows, and a version of each dimension row that these change."""
        by = F.lit(batch_id).alias(inc.BATCH)
        delivered = {"crm_cust_info": customers.where(F.col("cst_id").isNotNull()),
                     "erp_cust_az12": silver.silver_erp_customers(erp, self.as_of).select("*", by),
                     "erp_loc_a101": silver.silver_locations(locations).select("*", by)}
        side_by_side(*[lambda name=name, rows=rows: self.append_once(rows, "silver", name, inc.BATCH, batch_id)
                       for name, rows in delivered.items()])
        rows = self.changed_customers(batch_id) if batch_id else self.first_customers()
        self.append_once(rows.withColumn("from_batch", F.lit(batch_id)), "gold", "customer_versions", "from_batch", batch_id)

    def first_customers(self) -> DataFrame:
        """The customer dimension of the given tables."""
        records = self.silver("crm_cust_info").repartition("cst_id")
        merged = first_per_key(records, ["cst_id"], inc.customer_order())
        return gold.dim_customers(silver.silver_customers(merged), self.silver("erp_cust_az12"), self.silver("erp_loc_a101"))

    def changed_customers(self, batch_id: int) -> DataFrame:
        """Dimension rows that differ from their current version, among the customers a delivery names in any extract."""
        records, erp, locations = map(self.silver, ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"))
        new = F.col(inc.BATCH) == batch_id
        keys = self.store.stage(erp.where(new).select("cid").union(locations.where(new).select("cid")).distinct())
        by_key = records.join(keys, F.col("cst_key") == F.col("cid"), "left_semi")
        ids = self.store.stage(records.where(new).select("cst_id").union(by_key.select("cst_id")).distinct())
        merged = self.store.stage(first_per_key(records.join(ids, "cst_id", "left_semi"), ["cst_id"], inc.customer_order()))
        named = merged.select(F.col("cst_key").alias("cid"))
        rows = gold.dim_customers(silver.silver_customers(merged), erp.join(named, "cid", "left_semi"),
                                  locations.join(named, "cid", "left_semi"))
        current = latest_versions(self.customer_versions().join(ids, F.col("customer_id") == F.col("cst_id"), "left_semi"))
        same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in current.columns])
        return rows.alias("new").join(current.alias("old"), same, "left_anti")

    def update_products(self, batch_id: int, products: DataFrame, categories: DataFrame) -> None:
        """Add product versions and categories. The product dimension is small beside the sales and is written anew."""
        if batch_id:
            products = self.store.stage(inc.fresh_products(self.silver("product_history"), products))
            self.store.append(products, "silver", "product_history")
        elif not self.store.exists("silver", "product_history"):
            self.store.replace(inc.product_rows(products), "silver", "product_history")
        self.append_once(silver.silver_categories(categories).withColumn(inc.BATCH, F.lit(batch_id)), "silver", "erp_px_cat_g1v2", inc.BATCH, batch_id)
        self.store.replace(silver.silver_products(self.silver("product_history")), "silver", "crm_prd_info")
        self.store.replace(gold.dim_products(self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2").drop(inc.BATCH)), "gold", "dim_products")

    def merge_sales(self, sales: DataFrame) -> None:
        inc.merge_into(self.store, "silver", "crm_sales_details", sales, ["sls_ord_num", "sls_prd_key"], inc.sales_order(),
                       inc.order_block(F.col("sls_ord_num"), self.block_size))

    def update_fact(self, batch_id: int, sales: DataFrame) -> None:
        """Bring the fact's lines up to date with the merged silver lines, then renew the list of orphans.

        Customers and products never leave their dimensions, so a line once matched stays matched.
        """
        touched = sales.select(inc.order_block(F.col("sls_ord_num"), self.block_size).alias("key_block")).distinct() if batch_id else None
        merged = self.store.blocks("silver", "crm_sales_details", touched)
        lines = gold.sales_lines(merged, carry=[F.col(inc.BATCH).alias("last_batch"), F.col("key_block")])
        self.store.replace_blocks(lines.repartition("key_block"), "gold", "fact_sales", "key_block")

        open_lines = self.store.blocks("gold", "fact_sales", touched).where(F.col("last_batch") == batch_id).select(*SALES_KEY, "customer_id")
        if self.store.exists("gold", "orphan_sales"):
            earlier = self.store.table("gold", "orphan_sales").drop(*FOUND).join(open_lines, SALES_KEY, "left_anti")
            open_lines = open_lines.unionByName(earlier)
        matched = gold.match_dimensions(open_lines, self.customer_versions(), self.dim_products())
        self.store.replace(matched.where("not customer_found or not product_found"), "gold", "orphan_sales")

    def delivered(self, batch_id: int, specs: Sequence[TableSpec] = BRONZE_SPECS) -> dict[str, DataFrame]:
        """The batch's good rows by table."""
        if not batch_id:
            return self.bronze
        lines = lines_mod.data_lines(self.landing.where(F.col("batch_id") == batch_id))
        lines = self.store.stage(lines.where(F.col("extract").isin([s.extract for s in specs])))
        return {s.table: lines_mod.bind_extract(lines, s).where(F.col("reason").isNull()) for s in specs}

    @staticmethod
    def with_source(batch_id: int, to_rows: Callable[..., DataFrame], rows: DataFrame) -> DataFrame:
        """Customer or sales rows with the batch and line that they come from."""
        return to_rows(None, rows) if batch_id else to_rows(rows, None)

    def apply_customers(self, batch_id: int) -> None:
        """Bring only the customer tables up to date."""
        rows = self.delivered(batch_id, CUSTOMER_SPECS)
        customers = self.with_source(batch_id, inc.customer_rows, rows["crm_cust_info"])
        self.update_customers(batch_id, customers, rows["erp_cust_az12"], rows["erp_loc_a101"])

    def apply(self, batch_id: int) -> None:
        """Bring all silver and gold tables up to date and record the state that they reach."""
        rows = self.delivered(batch_id)
        customers = self.with_source(batch_id, inc.customer_rows, rows["crm_cust_info"])
        sales = self.with_source(batch_id, inc.sales_rows, rows["crm_sales_details"])
        sales = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
        side_by_side(
            lambda: self.update_customers(batch_id, customers, rows["erp_cust_az12"], rows["erp_loc_a101"]),
            lambda: self.update_products(batch_id, rows["crm_prd_info"], rows["erp_px_cat_g1v2"]),
            lambda: self.merge_sales(sales))
        self.update_fact(batch_id, sales)
        self.append_once(self.state(batch_id), "audit", STATES, "batch_id", batch_id)

    def state(self, batch_id: int) -> DataFrame:
        lines = self.store.blocks("gold", "fact_sales").agg(F.count(F.lit(1)), F.coalesce(F.sum("sales_amount"), F.lit(0))).first()
        counts = [df.count() for df in (self.dim_customers(), self.dim_products(), self.store.table("gold", "orphan_sales"))]
        return self.store.spark.createDataFrame([(batch_id, *counts[:2], *lines, counts[2])], STATE_SCHEMA)

    def batches(self) -> list[int]:
        return [0] + sorted(r["batch_id"] for r in self.landing.select("batch_id").distinct().collect())

    def run(self) -> DataFrame:
        """Apply all batches that are not finished, in order; returns one row per state."""
        done = {r["batch_id"] for r in self.store.table("audit", STATES).collect()} if self.store.exists("audit", STATES) else set()
        for batch_id in self.batches():
            if batch_id not in done:
                self.apply(batch_id)
        return self.store.table("audit", STATES)
