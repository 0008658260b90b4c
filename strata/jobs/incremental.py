"""Incremental jobs: merges of delivered batches and resumable batch processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.loads import new_store
from strata.plans import incremental as inc
from strata.plans.deliveries import DeliveryProcessor
from strata.plans.gold_deliveries import GoldDeliveries
from strata.sources import landing as lines_mod
from strata.sources.specs import BRONZE_SPECS, CUST_INFO, PRD_INFO, SALES_DETAILS
from strata.sources.tables import read_bronze, read_table


def _good(spark: SparkSession, source_dir: str, spec) -> DataFrame:
    landing = read_table(spark, source_dir, "landing_lines").where(
        F.col("file_path").contains(f"/{spec.extract}_"))
    bound = lines_mod.bind_extract(lines_mod.data_lines(landing), spec)
    return bound.where(F.col("reason").isNull())


def incremental_customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """All deliveries merged into the cleansed customers, newest record winning."""
    store = new_store(spark, "customer_upsert")
    rows = inc.customer_rows(read_table(spark, source_dir, "crm_cust_info"),
                             _good(spark, source_dir, CUST_INFO))
    store.replace(inc.publish_customers(inc.merge_customers(None, rows)), "silver",
                  "crm_cust_info")
    return store.table("silver", "crm_cust_info")


def incremental_sales_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """All delivered sales lines upserted by (order, product), later deliveries winning."""
    store = new_store(spark, "sales_merge")
    rows = inc.sales_rows(read_table(spark, source_dir, "crm_sales_details"),
                          _good(spark, source_dir, SALES_DETAILS))
    store.replace(inc.publish_sales(inc.merge_sales(None, rows)), "silver",
                  "crm_sales_details")
    return store.table("silver", "crm_sales_details")


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months whose lines or sales a delivery changed, with the figures before and after it."""
    return inc.restated_months(inc.sales_rows(read_table(spark, source_dir, "crm_sales_details"),
                                              _good(spark, source_dir, SALES_DETAILS)))


def product_versions_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered product versions added to the history, end dates recomputed."""
    store = new_store(spark, "product_merge")
    history = inc.merge_products(inc.product_rows(read_table(spark, source_dir,
                                                             "crm_prd_info")),
                                 _good(spark, source_dir, PRD_INFO))
    store.replace(inc.publish_products(history), "silver", "crm_prd_info")
    return store.table("silver", "crm_prd_info")


def batch_restart_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every delivery batch in order, recording each finished batch."""
    store = new_store(spark, "batches")
    bronze = {s.table: read_table(spark, source_dir, s.table) for s in BRONZE_SPECS}
    processor = DeliveryProcessor(store, read_table(spark, source_dir, "landing_lines"), bronze, block_size=250_000)
    return processor.run()


def dim_customers_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer's dimension row, from the given tables through all deliveries."""
    store = new_store(spark, "customer_history")
    deliveries = GoldDeliveries(store, read_table(spark, source_dir, "landing_lines"), read_bronze(spark, source_dir))
    for batch_id in deliveries.batches():
        deliveries.apply_customers(batch_id)
    store.replace(deliveries.customer_history(), "gold", "dim_customers_history")
    return store.table("gold", "dim_customers_history")


def apply_deliveries_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold layer's row counts and sales after every delivery."""
    store = new_store(spark, "gold_deliveries")
    return GoldDeliveries(store, read_table(spark, source_dir, "landing_lines"), read_bronze(spark, source_dir)).run()
