import datetime as dt

import pytest

from strata.jobs import gold as jobs
from strata.jobs import gold_sql as sql
from strata.plans import reports
from tests.oracle import assert_same

NAMES = ["dim_customers", "dim_products", "fact_sales", "customer_behavior",
         "product_performance", "sales_trends", "sales_by_category", "sales_by_country",
         "sales_by_demographics", "customer_age_bands", "top_customers_by_sales",
         "top_products_per_category", "monthly_sales_by_category", "yearly_sales_growth",
         "sales_rollup_category_country_year", "moving_average_monthly_sales", "rfm_scores",
         "customer_cohort_retention", "repeat_customers", "days_between_orders",
         "product_pairs_bought_together", "order_size_distribution", "shipping_lead_times",
         "late_shipments", "product_cost_history", "sales_at_version_cost",
         "pareto_customers", "sales_pivot_year_category", "daily_sales_calendar",
         "unusual_sales_amounts", "lapsed_customers", "heavy_hitter_products",
         "customer_monthly_snapshot", "recommend_products"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_report_matches_reference_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    job = getattr(jobs, name)
    assert_same(job(spark, source), source, getattr(sql, name.upper()))


def test_version_cost_of_overlapping_versions(spark):
    """The latest start wins, then the greatest id; repeated lines stay."""
    day = lambda n: dt.date(2024, 1, n)
    lines = [("o1", "p", day(5), 100, 2)] * 2 + [("o2", "p", day(1), 10, 1), ("o3", "p", None, 10, 1), ("o4", None, day(5), 10, 1),
                                                ("o5", "q", day(9), 10, None)]
    fact = spark.createDataFrame(lines, "order_number string, product_number string, order_date date, sales_amount bigint, quantity bigint")
    versions = spark.createDataFrame(
        [("p", day(2), None, 1, 10), ("p", day(4), day(5), 2, 20), ("p", day(4), day(6), 3, 30), ("p", day(4), day(6), None, 40),
         ("p", day(5), day(4), 9, 90), ("p", None, None, 8, 80), ("q", day(9), day(9), 5, None), (None, day(1), None, 7, 70)],
        "prd_key_order string, prd_start_dt date, prd_end_dt date, prd_id bigint, prd_cost bigint")
    found = sorted((r.order_number, r.version_id, r.cost_at_order, r.margin) for r in reports.sales_at_version_cost(fact, versions).collect())
    assert found == [("o1", 3, 30, 40)] * 2 + [("o2", None, None, None), ("o3", None, None, None), ("o4", None, None, None), ("o5", 5, None, None)]
