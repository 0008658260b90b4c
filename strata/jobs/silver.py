"""Silver cleansing jobs over the bronze tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.model import published
from strata.plans import silver
from strata.sources.tables import read_table


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleansed CRM row per customer id (latest record)."""
    rows = silver.silver_customers(read_table(spark, source_dir, "crm_cust_info"))
    return published(rows, "silver", "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product versions with recomputed end dates."""
    rows = silver.silver_products(read_table(spark, source_dir, "crm_prd_info"))
    return published(rows, "silver", "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines; no row dropped."""
    rows = silver.silver_sales(read_table(spark, source_dir, "crm_sales_details"))
    return published(rows, "silver", "crm_sales_details")


def silver_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed ERP customer master."""
    rows = silver.silver_erp_customers(read_table(spark, source_dir, "erp_cust_az12"))
    return published(rows, "silver", "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP countries under the load's literal first-letter rule."""
    rows = silver.silver_locations(read_table(spark, source_dir, "erp_loc_a101"), "literal")
    return published(rows, "silver", "erp_loc_a101")


def silver_locations_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP countries mapped by full name or code."""
    rows = silver.silver_locations(read_table(spark, source_dir, "erp_loc_a101"), "corrected")
    return published(rows, "silver", "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP categories under the load's literal maintenance-flag rule."""
    rows = silver.silver_categories(read_table(spark, source_dir, "erp_px_cat_g1v2"), "literal")
    return published(rows, "silver", "erp_px_cat_g1v2")


def silver_categories_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP categories with the flag read after removing control characters."""
    rows = silver.silver_categories(read_table(spark, source_dir, "erp_px_cat_g1v2"), "corrected")
    return published(rows, "silver", "erp_px_cat_g1v2")
