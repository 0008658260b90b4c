"""Gold layer: customer and product dimensions and the sales fact.

Dimensions are keyed by natural keys (no history is kept). Every lookup side is first
reduced to one row per join key, so the joins can never multiply fact rows; the fact
keeps orphans and flags whether its customer and product were found.

At scale the fact joins are shuffle joins on the natural key; adaptive execution splits
the partition of the hot product number (about a tenth of all lines) into several
tasks, and converts a join to a broadcast only when the measured side is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import NOT_AVAILABLE
from strata.operators.joins import flag_matches
from strata.operators.rows import first_per_key


def dim_customers(customers: DataFrame, erp_customers: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """One row per silver customer with ERP birth date, gender fallback and country.

    Inputs are the silver tables. The ERP match is the row with the latest birth date
    (NULLs last), then the smallest gender; the location match the smallest country.
    """
    erp = first_per_key(
        erp_customers.where(F.col("cid").isNotNull()), ["cid"],
        [F.col("bdate").desc_nulls_last(), F.col("gen").asc_nulls_last()],
    ).select(F.col("cid").alias("erp_cid"), F.col("bdate").alias("erp_bdate"),
             F.col("gen").alias("erp_gen"))
    loc = (locations.where(F.col("cid").isNotNull()).groupBy("cid")
           .agg(F.min("cntry").alias("loc_cntry"))
           .select(F.col("cid").alias("loc_cid"), "loc_cntry"))
    joined = (customers
              .join(erp, customers["cst_key"] == erp["erp_cid"], "left")
              .join(loc, customers["cst_key"] == loc["loc_cid"], "left"))
    gender = F.when(F.col("cst_gndr") != NOT_AVAILABLE, F.col("cst_gndr")).otherwise(
        F.coalesce(F.col("erp_gen"), F.lit(NOT_AVAILABLE)))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_key"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.coalesce(F.col("loc_cntry"), F.lit(NOT_AVAILABLE)).alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("erp_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def current_products(products: DataFrame) -> DataFrame:
    """Current version per product number: open-ended versions only, then the latest
    start (NULLs last) and the greatest version id."""
    current = products.where(F.col("prd_end_dt").isNull()
                             & F.col("prd_key_order").isNotNull())
    return first_per_key(current, ["prd_key_order"], [
        F.col("prd_start_dt").desc_nulls_last(), F.col("prd_id").desc_nulls_last(),
        F.col("prd_key").asc_nulls_last(), F.col("prd_nm").asc_nulls_last(),
        F.col("prd_cost").asc_nulls_last(), F.col("prd_line").asc_nulls_last()])


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product number from current versions, with its category.

    Among several category rows for one id the smallest (cat, subcat, maintenance)
    wins. The category list is a small reference table; adaptive execution measures it
    at run time and broadcasts it when it is under the broadcast threshold.
    """
    cats = first_per_key(categories.where(F.col("id").isNotNull()), ["id"], [
        F.col("cat").asc_nulls_last(), F.col("subcat").asc_nulls_last(),
        F.col("maintenance").asc_nulls_last()])
    chosen = current_products(products)
    joined = chosen.join(cats, chosen["prd_cat_id"] == cats["id"], "left")
    na = F.lit(NOT_AVAILABLE)
    return joined.select(
        F.col("prd_key_order").alias("product_number"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cat_id").alias("category_id"),
        F.when(F.col("id").isNull(), na).otherwise(F.col("cat")).alias("category"),
        F.when(F.col("id").isNull(), na).otherwise(F.col("subcat")).alias("subcategory"),
        F.when(F.col("id").isNull(), na).otherwise(F.col("maintenance")).alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def match_dimensions(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with flags for a found customer and a found product."""
    fact = flag_matches(fact, F.col("customer_id"), customers, "customer_id", "customer_found")
    return flag_matches(fact, F.col("product_number"), products, "product_number",
                        "product_found")


def sales_lines(sales: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """Silver sales lines under the names of the fact."""
    return sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *carry,
    )


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame,
               carry: Sequence[Column] = ()) -> DataFrame:
    """Exactly one row per silver sales line, with found-flags for both dimensions."""
    return match_dimensions(sales_lines(sales, carry), customers, products)
