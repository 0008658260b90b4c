"""Approximate and sampled reports checked against brute-force exact answers."""

import math
import os

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from strata.jobs import gold
from strata.jobs.model import Model
from strata.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_customers_within_five_percent(spark, folder):
    fact = Model(spark, folder).fact_sales.where(F.col("order_date").isNotNull())
    exact = {r.month: (r.lines, r.n) for r in fact.groupBy(
        F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("customer_id").alias("n")).collect()}
    got = {r.month: (r.lines, r.approx_customers)
           for r in gold.approx_distinct_customers_by_month(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for month, (lines, n) in exact.items():
        assert got[month][0] == lines
        est = got[month][1]
        assert (est == 0) == (n == 0)
        assert abs(est - n) <= 0.05 * n


def expected_order_values(folder_path: str) -> dict:
    """Order values by country, added up line by line from the fact and dimension."""
    spark = SparkSession.getActiveSession()
    m = Model(spark, folder_path)
    country = {r.customer_id: r.country for r in m.dim_customers.select("customer_id", "country").collect()}
    first, value = {}, {}
    for r in m.fact_sales.where("order_number is not null").select("order_number", "product_number", "customer_id", "sales_amount").collect():
        line = (r.product_number is None, (r.product_number or "").encode(), r.customer_id is None, r.customer_id or 0)
        first[r.order_number] = min(first.get(r.order_number, line), line)
        value[r.order_number] = value.get(r.order_number, 0) + (r.sales_amount or 0)
    out = {}
    for order, (_, _, no_customer, customer) in first.items():
        out.setdefault("n/a" if no_customer else country.get(customer, "n/a"), []).append(value[order])
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.01", "sf0.1"])
def test_order_value_quantiles_sit_at_their_ranks(spark, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    want = expected_order_values(path)
    got = {r.country: r for r in gold.approx_order_value_quantiles(spark, path).collect()}
    assert {c: r.orders for c, r in got.items()} == {c: len(v) for c, v in want.items()}
    for country, values in want.items():
        ordered = sorted(values)
        n = len(ordered)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            positions = [i + 1 for i, x in enumerate(ordered) if x == got[country][col]]
            assert positions, (country, col)
            assert min(abs(p - q * n) for p in positions) <= max(1, 0.01 * n) + 1e-9


def test_heavy_hitters_complete_and_exact_enough(spark, folder):
    fact = Model(spark, folder).fact_sales.where(F.col("product_number").isNotNull())
    counts = {r.product_number: r.n for r in fact.groupBy("product_number").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.product_number: r.est_lines
           for r in gold.heavy_hitter_products(spark, folder).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_sample_rate_per_category_and_reproducible(spark, folder):
    m = Model(spark, folder)
    sample = gold.sample_sales_by_category(spark, folder)
    rows = sample.collect()
    again = gold.sample_sales_by_category(spark, folder).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again), key=repr)
    sizes = {r.category: r.n for r in sample.groupBy("category").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    totals = {r.category: r.n for r in reports.sample_sales_by_category(
        m.fact_sales, m.dim_products, fraction=1.0).groupBy("category").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    for category, n in totals.items():
        k = sizes.get(category, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
