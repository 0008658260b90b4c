"""Gold star-schema jobs and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.model import Model, published
from strata.plans import reports


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: cleansed CRM customers with ERP birth date and country."""
    return published(Model(spark, source_dir).dim_customers, "gold", "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: current version per product number with its category."""
    return published(Model(spark, source_dir).dim_products, "gold", "dim_products")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per cleansed sales line with found-flags."""
    return published(Model(spark, source_dir).fact_sales, "gold", "fact_sales")


def customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, sales, quantity and active span per customer."""
    return reports.customer_behavior(Model(spark, source_dir).fact_sales)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity, buyers, margin at current cost and rank within category per product."""
    m = Model(spark, source_dir)
    return reports.product_performance(m.fact_sales, m.dim_products)


def sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, orders and customers with running total and month-over-month change."""
    return reports.sales_trends(Model(spark, source_dir).fact_sales)


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, sales, quantity and matched products per product category."""
    m = Model(spark, source_dir)
    return reports.sales_by_category(m.fact_sales, m.dim_products)


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, customers and sales per customer country."""
    m = Model(spark, source_dir)
    return reports.sales_by_country(m.fact_sales, m.dim_customers)


def sales_by_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and buyers per gender and marital status."""
    m = Model(spark, source_dir)
    return reports.sales_by_demographics(m.fact_sales, m.dim_customers)


def customer_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, buyers and sales per age band at the cleansing date."""
    m = Model(spark, source_dir)
    return reports.customer_age_bands(m.fact_sales, m.dim_customers, m.as_of)


def top_customers_by_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest sales."""
    m = Model(spark, source_dir)
    return reports.top_customers_by_sales(m.fact_sales, m.dim_customers, k=10)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products of each category."""
    m = Model(spark, source_dir)
    return reports.top_products_per_category(m.fact_sales, m.dim_products, k=5)


def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, sales and share of the month per order month and category."""
    m = Model(spark, source_dir)
    return reports.monthly_sales_by_category(m.fact_sales, m.dim_products)


def yearly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and orders per year with growth against the previous calendar year."""
    return reports.yearly_sales_growth(Model(spark, source_dir).fact_sales)


def sales_rollup_category_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rolled up over category, country and year with subtotals."""
    m = Model(spark, source_dir)
    return reports.sales_rollup_category_country_year(m.fact_sales, m.dim_products,
                                                      m.dim_customers)


def moving_average_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month moving average of monthly sales."""
    return reports.moving_average_monthly_sales(Model(spark, source_dir).fact_sales)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per buying customer."""
    return reports.rfm_scores(Model(spark, source_dir).fact_sales)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per first-order cohort and months since."""
    return reports.customer_cohort_retention(Model(spark, source_dir).fact_sales)


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers with two or more orders by first-order year."""
    return reports.repeat_customers(Model(spark, source_dir).fact_sales)


def days_between_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps in days between consecutive order dates per repeat customer."""
    return reports.days_between_orders(Model(spark, source_dir).fact_sales)


def product_pairs_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought in the same order above a minimum support."""
    return reports.product_pairs_bought_together(Model(spark, source_dir).fact_sales,
                                                 min_support=0.0002)


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and sales by number of lines per order."""
    return reports.order_size_distribution(Model(spark, source_dir).fact_sales)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-shipment days per order month."""
    return reports.shipping_lead_times(Model(spark, source_dir).fact_sales)


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines shipped after their due date per year and category."""
    m = Model(spark, source_dir)
    return reports.late_shipments(m.fact_sales, m.dim_products)


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product version's cost beside the previous version's."""
    return reports.product_cost_history(Model(spark, source_dir).products)


def sales_at_version_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the product version valid on its order date and the margin."""
    m = Model(spark, source_dir)
    return reports.sales_at_version_cost(m.fact_sales, m.products)


def pareto_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fewest top customers that make up 80% of sales."""
    return reports.pareto_customers(Model(spark, source_dir).fact_sales, share=0.8)


def sales_pivot_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per year with one column per category."""
    m = Model(spark, source_dir)
    return reports.sales_pivot_year_category(m.fact_sales, m.dim_products)


def daily_sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free daily sales with a trailing seven-day total."""
    return reports.daily_sales_calendar(Model(spark, source_dir).fact_sales)


def customer_monthly_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and sales of every customer by the end of each month, as a gold table."""
    snapshot = reports.customer_monthly_snapshot(Model(spark, source_dir).fact_sales)
    return published(snapshot, "gold", "customer_monthly_snapshot")


def unusual_sales_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose price is far from the product's median price."""
    return reports.unusual_sales_amounts(Model(spark, source_dir).fact_sales)


def lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers with no order in the last 365 days of the data."""
    return reports.lapsed_customers(Model(spark, source_dir).fact_sales)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per order month (HyperLogLog++)."""
    return reports.approx_distinct_customers_by_month(Model(spark, source_dir).fact_sales)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per country."""
    m = Model(spark, source_dir)
    return reports.approx_order_value_quantiles(m.fact_sales, m.dim_customers)


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least 1% of all sales lines."""
    return reports.heavy_hitter_products(Model(spark, source_dir).fact_sales)


def sample_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible 1% Bernoulli sample of sales lines with their category."""
    m = Model(spark, source_dir)
    return reports.sample_sales_by_category(m.fact_sales, m.dim_products, 0.01, seed=42)


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means segments (k=4) of buying customers by recency, frequency and value."""
    from strata.plans.modeling import customer_segments
    return customer_segments(Model(spark, source_dir).fact_sales, k=4, seed=42).drop(
        "features")


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-month forecast of total sales from the monthly history."""
    from strata.plans.modeling import monthly_sales_forecast as forecast
    return forecast(Model(spark, source_dir).fact_sales, horizon=12)


def purchase_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance of buying again within 180 days, learned from earlier purchases only."""
    from strata.plans import modeling
    return modeling.purchase_prediction(Model(spark, source_dir).fact_sales)


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five often sold products for every customer that the customer has not bought yet."""
    return reports.recommend_products(Model(spark, source_dir).fact_sales)
