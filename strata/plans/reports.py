"""Analytical reports over the gold star schema.

All reports are aggregations over ``fact_sales`` (optionally joined to a dimension).
Aggregates are computed partially on the map side before any shuffle, so hot keys
(the one product number that carries a tenth of all lines, very active customers) are
combined locally first. Windows run either per small key (one customer's distinct order
dates) or over already-aggregated calendars (months, days, years) whose size is bounded
by the calendar span, never by the number of lines. Global rankings use
``strata.operators.ranking`` instead of a single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import NOT_AVAILABLE
from strata.operators.ranking import rank_by, value_prefix
from strata.sources.tables import written


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder (shared by all
    executors) and continue from the saved copy; lineage is cut there, so a lost
    executor never recomputes the plan before it."""
    from strata.session import shared_dir
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _sum0(c: Column | str) -> Column:
    """Sum of non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def _month(c: str = "order_date") -> Column:
    return F.trunc(F.col(c), "month")


def _with_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    cats = products.select(F.col("product_number").alias("__pn"),
                           F.col("category").alias("__category"))
    joined = fact.join(cats, fact["product_number"] == cats["__pn"], "left")
    return joined.withColumn("category", F.coalesce("__category", F.lit(NOT_AVAILABLE))) \
                 .drop("__pn", "__category")


def _with_customer(fact: DataFrame, customers: DataFrame, *cols: str) -> DataFrame:
    dims = customers.select(F.col("customer_id").alias("__cid"),
                            *[F.col(c).alias(f"__{c}") for c in cols])
    joined = fact.join(dims, fact["customer_id"] == dims["__cid"], "left")
    for c in cols:
        joined = joined.withColumn(c, F.coalesce(F.col(f"__{c}"), F.lit(NOT_AVAILABLE)))
    return joined.drop("__cid", *[f"__{c}" for c in cols])


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def _buyers(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


# ---------------------------------------------------------------- customer reports

def customer_behavior(fact: DataFrame) -> DataFrame:
    """Per customer: orders, lines, sales, quantity, first/last order and active span."""
    agg = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
    return agg.withColumn("active_days", F.datediff("last_order", "first_order"))


def top_customers_by_sales(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest total sales; a top-k, so Spark keeps only k rows
    per task before the final merge."""
    totals = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _sum0("sales_amount").alias("total_sales"),
        F.countDistinct("order_number").alias("orders"))
    top = totals.orderBy(F.col("total_sales").desc(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn("sales_rank", F.row_number().over(
        Window.orderBy(F.col("total_sales").desc(), F.col("customer_id").asc())))
    names = customers.select(F.col("customer_id").alias("__cid"), "last_name")
    return (ranked.join(names, ranked["customer_id"] == names["__cid"], "left")
            .select("sales_rank", "customer_id", "last_name", "total_sales", "orders"))


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (5 best) for every buying customer.

    score = 1 + floor(5 (r - 1) / n), r the SQL rank (ties share the lowest rank).
    Ranks are computed in parallel over the distinct values of each measure.
    """
    buyers = _buyers(fact)
    ref_date = buyers.agg(F.date_add(F.max("order_date"), 1).alias("ref_date"))
    per_customer = buyers.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.countDistinct("order_number").alias("frequency"),
        _sum0("sales_amount").alias("monetary"))
    base = (per_customer.crossJoin(F.broadcast(ref_date))
            .select("customer_id",
                    F.datediff("ref_date", "last_order").alias("recency_days"),
                    "frequency", "monetary"))
    # The per-customer table feeds three rankings and a count: materialise it once in
    # the shared checkpoint folder instead of recomputing the fact pipeline for each.
    base = materialize(base)
    n = base.agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_by(base, "recency_days", "r_rank", descending=True)
    ranked = rank_by(ranked, "frequency", "f_rank")
    ranked = rank_by(ranked, "monetary", "m_rank")
    def score(rank: str) -> Column:
        scaled = F.lit(5).cast("bigint") * (F.col(rank) - 1)
        return (F.lit(1) + F.call_function("div", scaled, F.col("n"))).cast("int")

    return ranked.crossJoin(F.broadcast(n)).select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("r_rank").alias("r_score"), score("f_rank").alias("f_score"),
        score("m_rank").alias("m_score"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per first-order-month cohort and months since the cohort."""
    activity = _buyers(fact).select("customer_id", _month().alias("month")).distinct()
    cohorts = activity.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (activity.join(cohorts, "customer_id")
              .withColumn("months_since",
                          F.months_between("month", "cohort").cast("int"))
              .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort")
            .select("cohort", "months_since", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def repeat_customers(fact: DataFrame) -> DataFrame:
    """Share of customers with two or more orders, by year of first order."""
    per_customer = _buyers(fact).groupBy("customer_id").agg(
        F.year(F.min("order_date")).alias("first_year"),
        F.countDistinct("order_number").alias("orders"))
    return (per_customer.groupBy("first_year").agg(
                F.count(F.lit(1)).alias("customers"),
                F.count(F.when(F.col("orders") >= 2, True)).alias("repeaters"))
            .withColumn("repeat_rate", F.col("repeaters") / F.col("customers")))


def days_between_orders(fact: DataFrame) -> DataFrame:
    """Gaps in days between consecutive distinct order dates of each repeat customer.

    The window runs per customer over distinct dates, so its size is bounded by the
    calendar span, however many lines a customer has.
    """
    days = _buyers(fact).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w))) \
               .where(F.col("gap").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("avg_gap"),
        F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"))


def lapsed_customers(fact: DataFrame, window_days: int = 365) -> DataFrame:
    """Buying customers whose last order is more than ``window_days`` before the
    latest order date in the data."""
    buyers = _buyers(fact)
    max_date = buyers.agg(F.max("order_date").alias("max_date"))
    per_customer = buyers.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.countDistinct("order_number").alias("orders"))
    return (per_customer.crossJoin(F.broadcast(max_date))
            .withColumn("days_since", F.datediff("max_date", "last_order"))
            .where(F.col("days_since") > window_days)
            .select("customer_id", "last_order", "days_since", "orders"))


def pareto_customers(fact: DataFrame, share: float = 0.8) -> DataFrame:
    """The fewest top customers whose sales reach ``share`` of all positive sales.

    Customers sorted by total descending: every customer above the crossing value t is
    taken, then as many customers at exactly t as needed. Running totals come from
    the parallel prefix over distinct totals. The comparison is exact in integers:
    share is applied as a fraction num/den.
    """
    num, den = _fraction(share)
    totals = materialize(fact.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(_sum0("sales_amount").alias("total")))
    summary = totals.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(F.when(F.col("total") > 0, F.col("total"))), F.lit(0))
        .cast("bigint").alias("grand"))
    prefix = value_prefix(totals, "total", {"sales": F.col("total")}, descending=True)
    goal = F.lit(num) * F.col("grand")
    # Crossing value: positive t whose running sum first reaches the goal.
    crossing = (prefix.crossJoin(F.broadcast(summary))
                .where((F.col("total") > 0)
                       & (F.lit(den) * F.col("sales_before") < goal)
                       & (F.lit(den) * (F.col("sales_before") + F.col("sales_at")) >= goal))
                .select(
                    (F.col("rows_before")
                     + F.ceil((goal - F.lit(den) * F.col("sales_before"))
                              / (F.lit(den) * F.col("total")))).cast("bigint")
                    .alias("top_customers")))
    return (summary.crossJoin(crossing.agg(F.max("top_customers").alias("top_customers")))
            .select("customers",
                    F.when(F.col("grand") > 0, F.col("top_customers"))
                    .otherwise(F.lit(0)).cast("bigint").alias("top_customers"))
            .withColumn("top_share", F.col("top_customers") / F.col("customers")))


def _fraction(share: float) -> tuple[int, int]:
    from fractions import Fraction
    frac = Fraction(share).limit_denominator(10_000)
    return frac.numerator, frac.denominator


def customer_age_bands(fact: DataFrame, customers: DataFrame,
                       as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Customers, buyers and their sales per age band at ``as_of``."""
    ref = F.lit(as_of)
    b = F.col("birthdate")
    age = (F.year(ref) - F.year(b)
           - F.when((F.month(ref) < F.month(b))
                    | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b))),
                    1).otherwise(0))
    band = (F.when(b.isNull(), "unknown").when(age < 25, "<25").when(age < 35, "25-34")
            .when(age < 45, "35-44").when(age < 55, "45-54").when(age < 65, "55-64")
            .otherwise("65+"))
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("sales"))
    joined = customers.select("customer_id", band.alias("age_band")).join(
        per_customer, "customer_id", "left")
    return joined.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("lines") > 0, True)).alias("buyers"),
        _sum0("sales").alias("total_sales"))


# ----------------------------------------------------------------- product reports

def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: sales, quantity, distinct customers, margin at current cost and the
    sales rank within its category (SQL RANK, NULL totals last)."""
    per_product = fact.where(F.col("product_number").isNotNull()).groupBy(
        "product_number").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.countDistinct("customer_id").alias("customers"))
    dims = products.select(F.col("product_number").alias("__pn"), "category", "cost")
    joined = per_product.join(dims, per_product["product_number"] == dims["__pn"], "left")
    shaped = joined.select(
        "product_number",
        F.coalesce("category", F.lit(NOT_AVAILABLE)).alias("category"),
        "total_sales", "total_quantity", "customers",
        (F.col("total_sales") - F.col("total_quantity") * F.col("cost")).alias("margin"))
    return rank_by(materialize(shaped), "total_sales", "sales_rank", groups=["category"],
                   descending=True)


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products of each category (a per-group top-k: Spark keeps k
    rows per category in every task before the shuffle)."""
    per_product = _with_category(fact.where(F.col("product_number").isNotNull()),
                                 products).groupBy("category", "product_number").agg(
        _sum0("sales_amount").alias("total_sales"))
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc(),
                                               F.col("product_number").asc())
    return (per_product.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("category", "position", "product_number", "total_sales"))


def product_cost_history(products: DataFrame) -> DataFrame:
    """Each product version's cost beside the previous version's cost (versions of a
    key in start order; a key with many versions is split across tasks)."""
    from strata.operators.sequence import neighbours
    from strata.plans.silver import version_order
    keyed = products.where(F.col("prd_key").isNotNull())
    seq = neighbours(keyed, ["prd_key"], version_order(), ["prd_cost"], nxt=False,
                     prev=True, position="version_no")
    return seq.select("prd_key", "prd_id", "version_no", "prd_start_dt", "prd_cost",
                      F.col("prev_prd_cost").alias("previous_cost"),
                      (F.col("prd_cost") - F.col("prev_prd_cost")).alias("cost_change"))


def sales_at_version_cost(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the product version valid on each line's order date and the margin.

    All lines of a product and day have the same version. So versions are looked up once for each
    product and day, which the calendar bounds however many lines a product has, and
    the lines then join that list by equality. Versions of one product that cover the same days
    are reduced to the one that wins before the lookup. Every fact row gives one row.
    """
    day = ["product_number", "order_date"]
    versions = products.where(F.col("prd_key_order").isNotNull()).groupBy(
        F.col("prd_key_order").alias("__pn"), F.col("prd_start_dt").alias("__start"),
        F.col("prd_end_dt").alias("__end")).agg(
        F.max(F.struct("prd_id", "prd_cost")).alias("__version"))
    valid = ((F.col("product_number") == F.col("__pn"))
             & (F.col("__start") <= F.col("order_date"))
             & (F.col("__end").isNull() | (F.col("order_date") <= F.col("__end"))))
    best = (fact.select(*day).distinct().join(versions, valid).groupBy(*day)
            .agg(F.max(F.struct("__start", "__version")).alias("__best")))
    cost = F.col("__best.__version.prd_cost")
    return fact.join(best, day, "left").select(
        "order_number", *day, "sales_amount", "quantity",
        F.col("__best.__version.prd_id").alias("version_id"), cost.alias("cost_at_order"),
        (F.col("sales_amount") - F.col("quantity") * cost).alias("margin"))


def customer_monthly_snapshot(fact: DataFrame) -> DataFrame:
    """Where every customer stood at the end of each month since the first order.

    Lines are reduced to one row per customer, order and month first. An order counts
    towards ``orders_to_date`` in its first month only. The windows then run over a customer's
    months, so the calendar bounds them. Lines without a customer or a date are left out.
    """
    orders = _dated(fact).where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", "order_number", _month().alias("month")).agg(
        F.sum("sales_amount").alias("sales"), F.max("order_date").alias("latest"))
    first_month = F.min("month").over(Window.partitionBy("customer_id", "order_number"))
    active = materialize(
        orders.withColumn("is_new", F.col("month") == first_month).groupBy("customer_id", "month").agg(
            F.count("order_number").alias("orders"),
            F.count(F.when(F.col("is_new"), F.col("order_number"))).alias("new_orders"),
            _sum0("sales").alias("sales"), F.max("latest").alias("latest")))

    months = active.agg(F.collect_set("month").alias("months"))  # one row
    since_first = F.filter("months", lambda month: month >= F.col("first_month"))
    grid = (active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
            .crossJoin(F.broadcast(months)).select("customer_id", F.explode(since_first).alias("month")))
    customer = Window.partitionBy("customer_id")
    to_date = customer.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    last_year = customer.orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-11, 0)
    none = F.lit(0).cast("bigint")
    return grid.join(active, ["customer_id", "month"], "left").select(
        "customer_id", "month", F.coalesce("orders", none).alias("orders"),
        F.coalesce("sales", none).alias("sales"),
        F.sum("new_orders").over(to_date).alias("orders_to_date"),
        F.sum("sales").over(to_date).alias("sales_to_date"),
        F.coalesce(F.sum("sales").over(last_year), none).alias("sales_12m"),
        F.datediff(F.last_day("month"), F.max("latest").over(to_date)).alias("days_since_order"))


def unusual_sales_amounts(fact: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Lines whose price is more than ``tolerance`` x the product's typical price away.

    typical is the lower median of the product's positive prices. Lines are counted per product and
    price first, so only a product's distinct prices are sorted, however many lines it has. The
    join then holds the typical prices in memory and not the lines.
    """
    positive = fact.where(F.col("price") > 0)
    prices = positive.groupBy(F.col("product_number").alias("__pn"), "price").agg(F.count(F.lit(1)).alias("lines"))
    product = Window.partitionBy("__pn")
    typical = (prices.select("__pn", "price", F.sum("lines").over(product.orderBy("price")).alias("so_far"),
                             F.sum("lines").over(product).alias("all"))
               .where(2 * F.col("so_far") >= F.col("all")).groupBy("__pn").agg(F.min("price").alias("typical"))
               .hint("shuffle_hash"))
    joined = positive.join(typical, positive["product_number"].eqNullSafe(
        typical["__pn"])).select("order_number", "product_number", "price", "typical")
    return (joined.where(F.abs(F.col("price") - F.col("typical"))
                         > F.lit(tolerance) * F.col("typical"))
            .withColumn("deviation", (F.col("price") - F.col("typical")) / F.col("typical")))


def heavy_hitter_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all lines.

    Counts are exact: a grouped count is combined map-side, so it costs no more than a
    sketch here and has no error.
    """
    lines = fact.where(F.col("product_number").isNotNull())
    total = lines.agg(F.count(F.lit(1)).alias("n"))
    counts = lines.groupBy("product_number").agg(F.count(F.lit(1)).alias("est_lines"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("est_lines") >= F.lit(min_share) * F.col("n"))
            .select("product_number", "est_lines"))


# ------------------------------------------------------------------ sales reports

def sales_trends(fact: DataFrame) -> DataFrame:
    """Per order month: sales, orders, customers, running total and change from the
    previous month present. The window runs over months only."""
    monthly = _dated(fact).groupBy(_month().alias("month")).agg(
        _sum0("sales_amount").alias("total_sales"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_id").alias("customers"))
    w = Window.orderBy("month")
    return monthly.select(
        "month", "total_sales", "orders", "customers",
        F.sum("total_sales").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_sales"),
        (F.col("total_sales") - F.lag("total_sales").over(w)).alias("change_from_previous"))


def monthly_totals(fact: DataFrame) -> DataFrame:
    return _dated(fact).groupBy(_month().alias("month")).agg(
        _sum0("sales_amount").alias("total_sales"))


def moving_average_monthly_sales(fact: DataFrame, months: int = 3) -> DataFrame:
    """Mean of monthly sales over this and the previous ``months - 1`` calendar months
    that have sales (missing months are skipped, not counted as 0)."""
    monthly = monthly_totals(fact).withColumn(
        "__idx", F.year("month") * 12 + F.month("month"))
    w = Window.orderBy("__idx").rangeBetween(-(months - 1), 0)
    return monthly.select("month", "total_sales",
                          F.avg("total_sales").over(w).alias("moving_avg"))


def yearly_sales_growth(fact: DataFrame) -> DataFrame:
    """Sales per order year against the previous calendar year."""
    yearly = _dated(fact).groupBy(F.year("order_date").alias("order_year")).agg(
        _sum0("sales_amount").alias("total_sales"),
        F.countDistinct("order_number").alias("orders"))
    prev = yearly.select((F.col("order_year") + 1).alias("__year"),
                         F.col("total_sales").alias("previous_sales"))
    joined = yearly.join(prev, yearly["order_year"] == prev["__year"], "left")
    growth = F.when(F.col("previous_sales") != 0,
                    F.lit(100.0) * (F.col("total_sales") - F.col("previous_sales"))
                    / F.col("previous_sales"))
    return joined.select("order_year", "total_sales", "orders", "previous_sales",
                         growth.alias("growth_pct"))


def monthly_sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and sales per order month and category, with the share of the month."""
    grouped = _with_category(_dated(fact), products).groupBy(
        _month().alias("month"), "category").agg(
        F.count(F.lit(1)).alias("lines"), _sum0("sales_amount").alias("total_sales"))
    month_total = F.sum("total_sales").over(Window.partitionBy("month"))
    return grouped.withColumn(
        "share", F.when(month_total != 0, F.col("total_sales") / month_total))


def sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, sales, quantity and matched products per category (n/a when unmatched)."""
    return _with_category(fact, products).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("total_quantity"),
        F.countDistinct(F.when(F.col("product_found"), F.col("product_number")))
        .alias("products"))


def sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, orders, customers and sales per customer country; every country of the
    customer dimension appears, unmatched lines count under n/a."""
    agg = _with_customer(fact, customers, "country").groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        _sum0("sales_amount").alias("total_sales"))
    countries = customers.select("country").distinct()
    zero = F.lit(0).cast("bigint")
    return countries.join(agg, "country", "full").select(
        "country", *[F.coalesce(c, zero).alias(c)
                     for c in ("lines", "orders", "customers", "total_sales")])


def sales_by_demographics(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales and customers per gender and marital status of the buyer."""
    joined = _with_customer(fact, customers, "gender", "marital_status")
    return joined.groupBy("gender", "marital_status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        _sum0("sales_amount").alias("total_sales"),
        (F.sum("sales_amount") / F.count("sales_amount")).alias("avg_line_sales"))


def sales_rollup_category_country_year(fact: DataFrame, products: DataFrame,
                                       customers: DataFrame) -> DataFrame:
    """Sales rolled up over (category, country, order year) down to the grand total.

    ``level`` counts the grouped columns, so a NULL order year at level 3 (lines
    without a date) is told apart from the subtotal rows.
    """
    shaped = _with_customer(_with_category(fact, products), customers, "country") \
        .withColumn("order_year", F.year("order_date"))
    level = (F.lit(3) - F.grouping("category") - F.grouping("country")
             - F.grouping("order_year")).cast("int")
    return shaped.rollup("category", "country", "order_year").agg(
        level.alias("level"), F.count(F.lit(1)).alias("lines"),
        _sum0("sales_amount").alias("total_sales")).select(
        "level", "category", "country", "order_year", "lines", "total_sales")


PIVOT_CATEGORIES = {"bikes": "Bikes", "components": "Components", "clothing": "Clothing",
                    "accessories": "Accessories"}


def sales_pivot_year_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per order year with one column per category (conditional sums in one
    aggregation pass)."""
    shaped = _with_category(_dated(fact), products)
    cat = F.col("category")
    known = list(PIVOT_CATEGORIES.values()) + [NOT_AVAILABLE]
    cols = [_sum0(F.when(cat == label, F.col("sales_amount"))).alias(name)
            for name, label in PIVOT_CATEGORIES.items()]
    cols.append(_sum0(F.when(~cat.isin(known), F.col("sales_amount"))).alias("other"))
    cols.append(_sum0(F.when(cat == NOT_AVAILABLE, F.col("sales_amount")))
                .alias("not_available"))
    cols.append(_sum0("sales_amount").alias("total"))
    return shaped.groupBy(F.year("order_date").alias("order_year")).agg(*cols)


def daily_sales_calendar(fact: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Gap-free daily series from the first to the last order date with a trailing
    total. The calendar is generated from the two bounds, so its size is the span in
    days; the trailing window runs over that calendar."""
    daily = _dated(fact).groupBy(F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), _sum0("sales_amount").alias("total_sales"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    zero = F.lit(0).cast("bigint")
    series = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("lines", zero).alias("lines"),
        F.coalesce("total_sales", zero).alias("total_sales"))
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(trailing_days - 1), 0)
    return series.withColumn("trailing_7d", F.sum("total_sales").over(w))


def order_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders and their sales by number of lines per order."""
    orders = fact.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines_per_order"), _sum0("sales_amount").alias("sales"))
    return orders.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"), _sum0("sales").alias("total_sales"))


def shipping_lead_times(fact: DataFrame) -> DataFrame:
    """Days from order to shipment per order month."""
    shipped = fact.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()) \
        .withColumn("lead", F.datediff("ship_date", "order_date"))
    return shipped.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg("lead").alias("avg_lead"),
        F.min("lead").alias("min_lead"), F.max("lead").alias("max_lead"),
        F.count(F.when(F.col("lead") < 0, True)).alias("shipped_before_order"))


def late_shipments(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines shipped after their due date per order year and category."""
    dated = fact.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
                       & F.col("due_date").isNotNull())
    return (_with_category(dated, products)
            .groupBy(F.year("order_date").alias("order_year"), "category").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("ship_date") > F.col("due_date"), True)).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("lines")))


def product_pairs_bought_together(fact: DataFrame, min_support: float = 0.0002) -> DataFrame:
    """Pairs of products bought in the same order, counted once per order.

    Support is anti-monotone: a pair can only reach the threshold if both products do,
    so orders are first reduced to their distinct frequent products and only those are
    paired (a self-join on the order number with product_a < product_b).
    """
    items = fact.where(F.col("order_number").isNotNull()
                       & F.col("product_number").isNotNull()) \
        .select("order_number", "product_number").distinct()
    n_orders = items.agg(F.countDistinct("order_number").alias("n"))
    support = items.groupBy("product_number").agg(F.count(F.lit(1)).alias("item_orders"))
    threshold = n_orders.select((F.lit(min_support) * F.col("n")).alias("min_orders"))
    frequent = (support.crossJoin(F.broadcast(threshold))
                .where(F.col("item_orders") >= F.col("min_orders"))
                .select("product_number", "item_orders"))
    kept = items.join(frequent.select("product_number"), "product_number", "left_semi")
    a = kept.select("order_number", F.col("product_number").alias("product_a"))
    b = kept.select("order_number", F.col("product_number").alias("product_b"))
    pairs = (a.join(b, "order_number").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    counted = (pairs.crossJoin(F.broadcast(threshold))
               .where(F.col("orders") >= F.col("min_orders")))
    denom = frequent.select(F.col("product_number").alias("product_a"), "item_orders")
    return (counted.join(denom, "product_a")
            .select("product_a", "product_b", "orders",
                    (F.col("orders") / F.col("item_orders")).alias("confidence_a_to_b")))


# ------------------------------------------------------------ approximate reports

def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per order month."""
    return _dated(fact).groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def order_values(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Order value and country: the country is that of the customer on the order's first line
    by product number and customer, NULLs last."""
    line = F.struct(*[part for c in ("product_number", "customer_id")
                      for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    orders = fact.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        _sum0("sales_amount").alias("order_value"),
        F.min(line)["customer_id"].alias("customer_id"))
    return _with_customer(orders, customers, "country")


def approx_order_value_quantiles(fact: DataFrame, customers: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per country
    (Greenwald-Khanna summaries merged across tasks; rank error 1/accuracy)."""
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return order_values(fact, customers).groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("__q")).select(
        "country", "orders", *[F.col("__q")[i].cast("bigint").alias(name)
                               for i, name in enumerate(("p50", "p90", "p99"))])


def sample_sales_by_category(fact: DataFrame, products: DataFrame, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Bernoulli sample: every line is kept independently with probability
    ``fraction``, which samples each category at that rate. The draw is a hash of the
    line, its copy number and the seed, so the same lines give the same sample however
    Spark arranges them. Copies are counted after spreading the lines by all their columns;
    otherwise all lines of an often sold product would be grouped in one task."""
    shaped = _with_category(fact, products).select(
        "order_number", "product_number", "customer_id", "order_date", "sales_amount",
        "quantity", "price", "category")
    copies = shaped.repartition(*shaped.columns).groupBy(*shaped.columns).agg(F.count(F.lit(1)).alias("__copies"))
    draw = F.pmod(F.xxhash64(*shaped.columns, "__copy", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return (copies.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "__copies")))
            .where(draw < fraction).select(*shaped.columns))


def recommend_products(fact: DataFrame, k: int = 5, horizon: int = 180) -> DataFrame:
    """The ``k`` most often sold products that each customer has not bought yet.

    Only lines up to ``horizon`` days before the last order count; ``bought`` tells whether the
    customer did buy the product after that. A customer with n products finds k others among
    the first n + k, so no customer meets the whole product list.
    """
    lines = fact.select("customer_id", "product_number", "order_date").dropna()
    cut = lines.agg(F.date_sub(F.max("order_date"), horizon).alias("cut"))
    pairs = written(lines.crossJoin(F.broadcast(cut)).groupBy("customer_id", "product_number").agg(
        F.count_if(F.col("order_date") <= F.col("cut")).alias("known")), "purchases")
    known = pairs.where("known > 0")
    sold = known.groupBy("product_number").agg(F.struct((-F.sum("known")).alias("minus_lines"), "product_number").alias("place"))
    ranked = rank_by(sold, "place").select("product_number", "rank")
    own = known.join(ranked, "product_number").groupBy("customer_id").agg(F.collect_list("rank").alias("own"))
    others = F.slice(F.array_except(F.sequence(F.lit(1), F.size("own") + k), "own"), 1, k)
    later = pairs.where("known = 0").select("customer_id", "product_number", F.lit(True).alias("bought"))
    return (own.select("customer_id", F.posexplode(others).alias("before", "rank")).join(ranked, "rank")
            .join(later, ["customer_id", "product_number"], "left")
            .select("customer_id", (F.col("before") + 1).alias("position"), "product_number",
                    F.coalesce("bought", F.lit(False)).alias("bought")))
