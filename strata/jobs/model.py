"""The warehouse derived lazily from a folder of bronze tables.

``Model`` builds the silver tables, dimensions and fact as DataFrame plans; nothing
runs until a job asks for a result, and Spark reuses identical sub-plans (the same
exchange) within one query.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.session import run_dir
from strata.sources.store import TableStore
from strata.sources.tables import read_table


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    prefix = f"{purpose}_{uuid.uuid4().hex[:8]}"
    return TableStore(spark, run_dir(spark, purpose), prefix)


def published(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write ``df`` as a table of a warehouse layer and return that table."""
    store = new_store(df.sparkSession, name)
    store.replace(df, layer, name)
    return store.table(layer, name)


class Model:
    def __init__(self, spark: SparkSession, source_dir: str,
                 as_of: dt.date = silver.DEFAULT_AS_OF):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of

    def bronze(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.bronze("crm_cust_info"))

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.bronze("crm_prd_info"))

    @cached_property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.bronze("crm_sales_details"))

    @cached_property
    def erp_customers(self) -> DataFrame:
        return silver.silver_erp_customers(self.bronze("erp_cust_az12"), self.as_of)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.bronze("erp_loc_a101"), "literal")

    @cached_property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.bronze("erp_px_cat_g1v2"), "literal")

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.erp_customers, self.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.sales, self.dim_customers, self.dim_products)
