"""Data-quality, profiling and reconciliation jobs over a folder of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.model import Model, new_store, published
from strata.operators import quality as q
from strata.plans import catalog, pipeline
from strata.plans import quality as plans
from strata.plans.silver import DEFAULT_AS_OF, EARLIEST_BIRTHDATE
from strata.sources.landing import bind_extract, data_lines
from strata.sources.specs import BRONZE_SPECS
from strata.sources.tables import read_bronze, read_table, written

SUFFIX_KEY = "AW00011000"


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirteen-check suite as violation counts."""
    m = Model(spark, source_dir)
    bronze = {spec.table: m.bronze(spec.table) for spec in BRONZE_SPECS}
    return published(plans.quality_report(bronze, m.sales, m.products, m.as_of), "quality", "report")


def quality_report_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirteen checks on each delivery by itself, with violation rates and their change."""
    landing = read_table(spark, source_dir, "landing_lines")
    lines = written(data_lines(landing), "delivered")
    delivered = {s.table: bind_extract(lines, s).where("reason is null") for s in BRONZE_SPECS}
    return plans.quality_report_trend(delivered, landing.select("batch_id").distinct())


def data_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the bronze, silver and gold tables with its type, fill, distinct values and range."""
    store, bronze = new_store(spark, "catalog"), read_bronze(spark, source_dir)
    pipeline.load_silver(store, bronze)
    pipeline.load_gold(store)
    return catalog.data_catalog([("bronze", name, df) for name, df in bronze.items()] + [
        (layer, name, store.table(layer, name)) for layer, names in (("silver", pipeline.SILVER_ORDER), ("gold", pipeline.GOLD_ORDER)) for name in names])


def cleansing_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values kept, changed, lost and filled by the silver load, per column."""
    return catalog.cleansing_impact(read_bronze(spark, source_dir))


def preview_customer_cleansing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw customer row with its codes before and after the draft rules, without writing."""
    return plans.preview_customer_cleansing(Model(spark, source_dir).bronze("crm_cust_info"))


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines ordered after shipping or after the due date."""
    return plans.check_date_order(Model(spark, source_dir).sales)


def check_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines whose amounts are missing, not positive or do not multiply."""
    return plans.check_consistency(Model(spark, source_dir).sales)


def check_customer_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicated and NULL customer ids of the raw CRM table with row counts."""
    return q.check_primary_key(Model(spark, source_dir).bronze("crm_cust_info"), "cst_id")


def check_name_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names with leading or trailing spaces, per column and value."""
    return q.check_whitespace(Model(spark, source_dir).bronze("crm_cust_info"),
                              ["cst_firstname", "cst_lastname"])


def profile_code_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw values of the coded columns with row counts."""
    m = Model(spark, source_dir)
    return plans.profile_code_values(m.bronze("crm_cust_info"), m.bronze("erp_cust_az12"),
                                     m.bronze("erp_px_cat_g1v2"))


def profile_value_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw ERP text values with full and visible lengths."""
    m = Model(spark, source_dir)
    return plans.profile_value_lengths(m.bronze("erp_cust_az12"), m.bronze("erp_loc_a101"),
                                       m.bronze("erp_px_cat_g1v2"))


def profile_trimmed_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP gender grouped by its space-trimmed value with its length."""
    return q.profile_trimmed_lengths(Model(spark, source_dir).bronze("erp_cust_az12"), "gen")


def check_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP customers born before 1924 or in the future."""
    return q.check_date_range(Model(spark, source_dir).bronze("erp_cust_az12"), "bdate",
                              EARLIEST_BIRTHDATE, DEFAULT_AS_OF)


def check_location_id_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP location ids that are not 11 characters long."""
    return q.check_length(Model(spark, source_dir).bronze("erp_loc_a101"), "cid", 11,
                          "cid_length")


def find_customer_by_key_suffix(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP customer rows whose id ends in a given customer key."""
    return q.find_by_suffix(Model(spark, source_dir).bronze("erp_cust_az12"), "cid",
                            SUFFIX_KEY)


def preview_country_cleansing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw country beside both cleansing rules, without writing."""
    return plans.preview_country_cleansing(Model(spark, source_dir).bronze("erp_loc_a101"))


def draft_shape_decoders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length-and-letter draft decoders applied to ERP gender, country and flag values."""
    m = Model(spark, source_dir)
    return plans.draft_shape_decoders(m.bronze("erp_cust_az12"), m.bronze("erp_loc_a101"),
                                      m.bronze("erp_px_cat_g1v2"))


def orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose customer has no cleansed customer, per customer id."""
    m = Model(spark, source_dir)
    return plans.orphan_sales_customers(m.sales, m.customers)


def orphan_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose product number has no current product, per number."""
    m = Model(spark, source_dir)
    return plans.orphan_sales_products(m.sales, m.dim_products)


def products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose category id has no category row."""
    m = Model(spark, source_dir)
    return plans.products_without_category(m.products, m.categories)


def crm_erp_customer_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys present in CRM only, ERP only, or both."""
    m = Model(spark, source_dir)
    return plans.crm_erp_customer_match(m.customers, m.erp_customers, m.locations)


def gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose CRM and ERP genders disagree."""
    m = Model(spark, source_dir)
    return plans.gender_conflicts(m.customers, m.erp_customers)


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customers without any sales line."""
    m = Model(spark, source_dir)
    return plans.customers_without_orders(m.customers, m.bronze("crm_sales_details"))


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated raw sales lines with their copy count."""
    return plans.duplicate_sales_lines(Model(spark, source_dir).bronze("crm_sales_details"))


def order_header_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lines disagree on customer or order date."""
    return plans.order_header_conflicts(Model(spark, source_dir).sales)


def product_version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions with inverted or overlapping validity."""
    return plans.product_version_overlaps(Model(spark, source_dir).bronze("crm_prd_info"))
