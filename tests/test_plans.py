"""Physical-plan checks: the jobs stay JVM-side and shuffle only where they must."""

import contextlib
import inspect
import io

import pytest

from strata.jobs import gold, quality
from strata.jobs.model import Model
from strata.plans import quality as quality_plans
from strata.plans import silver

# Jobs that write a table return a bare scan of it, so the frames are explained before they are written.
WRITTEN = {
    "silver_customers": lambda m: m.customers, "silver_products": lambda m: m.products, "silver_sales": lambda m: m.sales,
    "silver_erp_customers": lambda m: m.erp_customers, "silver_locations": lambda m: m.locations,
    "silver_locations_corrected": lambda m: silver.silver_locations(m.bronze("erp_loc_a101"), "corrected"),
    "silver_categories": lambda m: m.categories,
    "silver_categories_corrected": lambda m: silver.silver_categories(m.bronze("erp_px_cat_g1v2"), "corrected"),
    "dim_customers": lambda m: m.dim_customers, "dim_products": lambda m: m.dim_products, "fact_sales": lambda m: m.fact_sales,
    "quality_report": lambda m: quality_plans.quality_report(
        {name: m.bronze(name) for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")},
        m.sales, m.products, m.as_of)}


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _jobs(module):
    return [(name, fn) for name, fn in inspect.getmembers(module, inspect.isfunction)
            if fn.__module__ == module.__name__ and not name.startswith("_")]


READ_ONLY = [(name, fn) for name, fn in _jobs(quality) if name not in WRITTEN] + [
    ("sales_trends", gold.sales_trends), ("product_pairs_bought_together", gold.product_pairs_bought_together),
    ("sales_at_version_cost", gold.sales_at_version_cost)]
PYTHON = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInArrow", "MapInPandas")


@pytest.mark.parametrize("name,job", READ_ONLY)
def test_no_python_evaluation_in_reports(spark, sf001, name, job):
    text = plan(job(spark, sf001))
    assert not [node for node in PYTHON if node in text]


@pytest.mark.parametrize("name", WRITTEN)
def test_no_python_evaluation_in_written_tables(spark, sf001, name):
    text = plan(WRITTEN[name](Model(spark, sf001)))
    assert "Project" in text
    assert not [node for node in PYTHON if node in text]


@pytest.mark.parametrize("name", ["silver_sales", "silver_erp_customers", "silver_locations", "silver_categories"])
def test_projection_only_steps_do_not_shuffle_on_keys(spark, sf001, name):
    text = plan(WRITTEN[name](Model(spark, sf001)))
    assert "Project" in text
    assert "hashpartitioning" not in text
    assert "Window" not in text


def test_latest_customer_is_limited_before_the_shuffle(spark, sf001):
    tree = plan(WRITTEN["silver_customers"](Model(spark, sf001))).split("\n\n")[0]
    # one partial limit below the key shuffle, one final limit above it
    assert tree.count("WindowGroupLimit") == 2
    assert tree.index("hashpartitioning" if "hashpartitioning" in tree else "Exchange") \
        < tree.rindex("WindowGroupLimit")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(quality.check_birthdate_range(spark, sf001))
    assert "PushedFilters: [Or(LessThan(bdate" in text, text
    trends = plan(gold.sales_trends(spark, sf001))
    schema = [line for line in trends.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("sls_due_dt" not in line for line in schema)
