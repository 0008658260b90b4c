"""Silver layer: one cleansing transform per bronze table.

Each transform is a single projection (customers and products add one window), so
Spark runs it as one whole-stage-codegen stage straight after the Parquet scan. Only
``silver_customers`` (latest row per id) and ``silver_products`` (end dates from the
next version) shuffle; both partition on their key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import text
from strata.functions.amounts import repair_price, repair_sales
from strata.functions.parse import integer_or_zero, parse_bigint, parse_compact_date
from strata.operators.rows import dedup_latest
from strata.operators.sequence import neighbours

# Birth dates before this day are treated as data-entry errors.
EARLIEST_BIRTHDATE = dt.date(1924, 1, 1)
# Default "today" of the cleansing rules, fixed so that results are reproducible.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                     "cst_gndr"]


def silver_customers(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Latest CRM record per customer id, names trimmed, codes decoded.

    ``carry`` names extra columns passed through unchanged (lineage, for example).
    """
    latest = dedup_latest(df, "cst_id", "cst_create_date", CUSTOMER_TIEBREAK)
    return latest.select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        "cst_key",
        text.trim_spaces(F.col("cst_firstname")).alias("cst_firstname"),
        text.trim_spaces(F.col("cst_lastname")).alias("cst_lastname"),
        text.decode_marital_status(F.col("cst_marital_status")).alias("cst_marital_status"),
        text.decode_gender(F.col("cst_gndr")).alias("cst_gndr"),
        F.col("cst_create_date").cast("date").alias("cst_create_date"),
        *carry,
    )


def version_order() -> list:
    """Order of product versions within a key: start (NULL first), then version id,
    then the remaining columns so that the order is total."""
    return [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in ("prd_nm", "prd_cost", "prd_line", "prd_end_dt")]


def silver_products(df: DataFrame, carry: Sequence[str] = (), within: Sequence[str] = ()) -> DataFrame:
    """Product versions with split keys, hyphenated names, typed cost, decoded line and
    end dates recomputed from the next version of the same full key.

    ``within`` names columns that part the rows into separate histories.
    The next version is found with ``neighbours``, which splits a key holding many
    versions across tasks instead of sorting it in one.
    """
    with_next = neighbours(df, [*within, "prd_key"], version_order(), ["prd_start_dt"])
    cat_id, key_order = text.split_product_key(F.col("prd_key"))
    return with_next.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        "prd_key",
        cat_id.alias("prd_cat_id"),
        key_order.alias("prd_key_order"),
        text.hyphenate_name(F.col("prd_nm")).alias("prd_nm"),
        integer_or_zero(F.col("prd_cost")).alias("prd_cost"),
        text.decode_product_line(F.col("prd_line")).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col("next_prd_start_dt"), 1).alias("prd_end_dt"),
        *carry,
    )


def silver_sales(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Sales lines with parsed dates and typed, mutually repaired amounts.

    No row is dropped and quantity is never repaired. Sales and price are repaired in
    the same projection from the original values.
    """
    sales = parse_bigint(F.col("sls_sales"))
    quantity = parse_bigint(F.col("sls_quantity"))
    price = parse_bigint(F.col("sls_price"))
    return df.select(
        "sls_ord_num", "sls_prd_key",
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        parse_compact_date(F.col("sls_order_dt")).alias("sls_order_dt"),
        parse_compact_date(F.col("sls_ship_dt")).alias("sls_ship_dt"),
        parse_compact_date(F.col("sls_due_dt")).alias("sls_due_dt"),
        repair_sales(sales, quantity, price).alias("sls_sales"),
        quantity.alias("sls_quantity"),
        repair_price(sales, quantity, price).alias("sls_price"),
        *carry,
    )


def silver_erp_customers(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                         carry: Sequence[str] = ()) -> DataFrame:
    """ERP customer master: NAS prefix removed, impossible birth dates nulled, gender
    normalised. No dedup."""
    return df.select(
        text.strip_prefix_ci(F.col("cid"), "NAS").alias("cid"),
        text.null_outside(F.col("bdate").cast("date"), F.lit(EARLIEST_BIRTHDATE),
                          F.lit(as_of)).alias("bdate"),
        text.normalize_gender(F.col("gen")).alias("gen"),
        *carry,
    )


def silver_locations(df: DataFrame, rules: str = "literal",
                     carry: Sequence[str] = ()) -> DataFrame:
    """ERP customer countries; ids lose their dashes.

    ``rules="literal"`` keeps the load's first-letter country rule (United Kingdom
    becomes United States); ``rules="corrected"`` maps full names and codes after
    removing control characters.
    """
    standardize = (text.standardize_country_literal if rules == "literal"
                   else text.standardize_country)
    return df.select(
        text.remove_all(F.col("cid"), "-").alias("cid"),
        standardize(F.col("cntry")).alias("cntry"),
        *carry,
    )


def silver_categories(df: DataFrame, rules: str = "literal",
                      carry: Sequence[str] = ()) -> DataFrame:
    """ERP product categories with normalised ids and a Yes/No maintenance flag.

    ``rules="literal"`` tests the flag by length with the CR still attached (so
    ``No`` + CR reads as Yes); ``rules="corrected"`` removes control characters first.
    """
    flag = text.standardize_flag_literal if rules == "literal" else text.standardize_flag
    return df.select(
        F.replace(text.trim_spaces(F.col("id")), F.lit("_"), F.lit("-")).alias("id"),
        "cat", "subcat",
        flag(F.col("maintenance")).alias("maintenance"),
        *carry,
    )
