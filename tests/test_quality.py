import pytest

from strata.jobs import quality as jobs

NAMES = ["quality_report", "check_date_order", "check_consistency",
         "check_customer_id_duplicates", "check_name_whitespace", "profile_code_values",
         "profile_value_lengths", "profile_trimmed_lengths", "check_birthdate_range",
         "check_location_id_length", "find_customer_by_key_suffix",
         "preview_country_cleansing", "draft_shape_decoders", "orphan_sales_customers",
         "orphan_sales_products", "products_without_category", "crm_erp_customer_match",
         "gender_conflicts", "customers_without_orders", "duplicate_sales_lines",
         "order_header_conflicts", "product_version_overlaps"]


def test_quality_report_has_thirteen_rows(spark, sf001):
    assert jobs.quality_report(spark, sf001).count() == 13
