"""Reference SQL (DuckDB dialect) for the gold tables and the reports, used by the
tests as an independent statement of each result over the bronze tables."""

from strata.jobs.silver_sql import (SILVER_CATEGORIES_CTE, SILVER_CUSTOMERS_CTE,
                                    SILVER_ERP_CUSTOMERS_CTE, SILVER_LOCATIONS_CTE,
                                    SILVER_PRODUCTS_CTE, SILVER_SALES_CTE)

GOLD_CTES = ",".join([SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, SILVER_SALES_CTE,
                      SILVER_ERP_CUSTOMERS_CTE, SILVER_LOCATIONS_CTE, SILVER_CATEGORIES_CTE, """
erp_best AS (
  SELECT cid, bdate, gen FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY bdate DESC NULLS LAST,
                                 gen ASC NULLS LAST) AS rn
    FROM silver_erp_customers WHERE cid IS NOT NULL) WHERE rn = 1),
loc_best AS (
  SELECT cid, min(cntry) AS cntry FROM silver_locations WHERE cid IS NOT NULL GROUP BY cid),
dim_customers AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_key,
         c.cst_firstname AS first_name, c.cst_lastname AS last_name,
         coalesce(l.cntry, 'n/a') AS country, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(e.gen, 'n/a') END
           AS gender,
         e.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN erp_best e ON c.cst_key = e.cid
  LEFT JOIN loc_best l ON c.cst_key = l.cid),
cat_best AS (
  SELECT id, cat, subcat, maintenance FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY cat ASC NULLS LAST,
           subcat ASC NULLS LAST, maintenance ASC NULLS LAST) AS rn
    FROM silver_categories WHERE id IS NOT NULL) WHERE rn = 1),
current_products AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_key_order
           ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST,
           prd_key ASC NULLS LAST, prd_nm ASC NULLS LAST, prd_cost ASC NULLS LAST,
           prd_line ASC NULLS LAST) AS rn
    FROM silver_products WHERE prd_end_dt IS NULL AND prd_key_order IS NOT NULL)
  WHERE rn = 1),
dim_products AS (
  SELECT p.prd_key_order AS product_number, p.prd_id AS product_id,
         p.prd_nm AS product_name, p.prd_cat_id AS category_id,
         CASE WHEN k.id IS NULL THEN 'n/a' ELSE k.cat END AS category,
         CASE WHEN k.id IS NULL THEN 'n/a' ELSE k.subcat END AS subcategory,
         CASE WHEN k.id IS NULL THEN 'n/a' ELSE k.maintenance END AS maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM current_products p LEFT JOIN cat_best k ON p.prd_cat_id = k.id),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number,
         s.sls_cust_id AS customer_id, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price,
         s.sls_cust_id IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
           IS TRUE AS customer_found,
         s.sls_prd_key IN (SELECT product_number FROM dim_products) IS TRUE AS product_found
  FROM silver_sales s),
fact_cat AS (
  SELECT f.*, coalesce(d.category, 'n/a') AS category
  FROM fact_sales f LEFT JOIN dim_products d ON f.product_number = d.product_number),
fact_cust AS (
  SELECT f.*, coalesce(d.country, 'n/a') AS country,
         coalesce(d.gender, 'n/a') AS gender,
         coalesce(d.marital_status, 'n/a') AS marital_status
  FROM fact_sales f LEFT JOIN dim_customers d ON f.customer_id = d.customer_id)"""])


def gold(body: str) -> str:
    """Prefix ``body`` with the gold CTEs (merging its own WITH list if it has one)."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + GOLD_CTES + ",\n" + body[5:]
    return "WITH " + GOLD_CTES + "\n" + body


S0 = "CAST(coalesce(sum(sales_amount), 0) AS BIGINT)"
MONTH = "CAST(date_trunc('month', order_date) AS DATE)"

DIM_CUSTOMERS = gold("SELECT * FROM dim_customers")
DIM_PRODUCTS = gold("SELECT * FROM dim_products")
FACT_SALES = gold("SELECT * FROM fact_sales")

CUSTOMER_BEHAVIOR = gold("""
SELECT customer_id, count(DISTINCT order_number) AS orders, count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS first_order, max(order_date) AS last_order,
       CAST(max(order_date) - min(order_date) AS INTEGER) AS active_days
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id""")

PRODUCT_PERFORMANCE = gold("""
SELECT product_number, category, total_sales, total_quantity, customers, margin,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST)
            AS INTEGER) AS sales_rank
FROM (SELECT f.product_number, coalesce(d.category, 'n/a') AS category,
             CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
             count(DISTINCT f.customer_id) AS customers,
             CAST(sum(f.sales_amount) - sum(f.quantity) * any_value(d.cost) AS BIGINT) AS margin
      FROM fact_sales f LEFT JOIN dim_products d ON f.product_number = d.product_number
      WHERE f.product_number IS NOT NULL GROUP BY f.product_number, d.category)""")

SALES_TRENDS = gold(f"""
SELECT month, total_sales, orders, customers,
       CAST(sum(total_sales) OVER (ORDER BY month) AS BIGINT) AS running_sales,
       total_sales - lag(total_sales) OVER (ORDER BY month) AS change_from_previous
FROM (SELECT {MONTH} AS month, {S0} AS total_sales,
             count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)""")

SALES_BY_CATEGORY = gold(f"""
SELECT category, count(*) AS lines, {S0} AS total_sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       count(DISTINCT CASE WHEN product_found THEN product_number END) AS products
FROM fact_cat GROUP BY category""")

SALES_BY_COUNTRY = gold(f"""
SELECT c.country, coalesce(a.lines, 0) AS lines, coalesce(a.orders, 0) AS orders,
       coalesce(a.customers, 0) AS customers, coalesce(a.total_sales, 0) AS total_sales
FROM (SELECT DISTINCT country FROM dim_customers
      UNION SELECT country FROM fact_cust) c
LEFT JOIN (SELECT country, count(*) AS lines, count(DISTINCT order_number) AS orders,
                  count(DISTINCT customer_id) AS customers, {S0} AS total_sales
           FROM fact_cust GROUP BY country) a ON a.country = c.country""")

SALES_BY_DEMOGRAPHICS = gold(f"""
SELECT gender, marital_status, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       {S0} AS total_sales, sum(sales_amount) / count(sales_amount) AS avg_line_sales
FROM fact_cust GROUP BY gender, marital_status""")

CUSTOMER_AGE_BANDS = gold(f"""
SELECT age_band, count(*) AS customers, count(CASE WHEN lines > 0 THEN 1 END) AS buyers,
       CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales
FROM (SELECT d.customer_id,
             CASE WHEN birthdate IS NULL THEN 'unknown'
                  WHEN date_sub('year', birthdate, DATE '2026-01-01') < 25 THEN '<25'
                  WHEN date_sub('year', birthdate, DATE '2026-01-01') < 35 THEN '25-34'
                  WHEN date_sub('year', birthdate, DATE '2026-01-01') < 45 THEN '35-44'
                  WHEN date_sub('year', birthdate, DATE '2026-01-01') < 55 THEN '45-54'
                  WHEN date_sub('year', birthdate, DATE '2026-01-01') < 65 THEN '55-64'
                  ELSE '65+' END AS age_band,
             f.lines, f.sales
      FROM dim_customers d LEFT JOIN (
        SELECT customer_id, count(*) AS lines, sum(sales_amount) AS sales
        FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id) f
      ON d.customer_id = f.customer_id)
GROUP BY age_band""")

TOP_CUSTOMERS_BY_SALES = gold(f"""
SELECT CAST(row_number() OVER (ORDER BY t.total_sales DESC, t.customer_id) AS INTEGER)
         AS sales_rank, t.customer_id, d.last_name, t.total_sales, t.orders
FROM (SELECT customer_id, {S0} AS total_sales, count(DISTINCT order_number) AS orders
      FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
      ORDER BY total_sales DESC, customer_id LIMIT 10) t
LEFT JOIN dim_customers d ON t.customer_id = d.customer_id""")

TOP_PRODUCTS_PER_CATEGORY = gold(f"""
SELECT category, position, product_number, total_sales FROM (
  SELECT category, product_number, total_sales,
         CAST(row_number() OVER (PARTITION BY category
              ORDER BY total_sales DESC, product_number) AS INTEGER) AS position
  FROM (SELECT category, product_number, {S0} AS total_sales FROM fact_cat
        WHERE product_number IS NOT NULL GROUP BY category, product_number))
WHERE position <= 5""")

MONTHLY_SALES_BY_CATEGORY = gold(f"""
SELECT month, category, lines, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY month) <> 0
            THEN total_sales / sum(total_sales) OVER (PARTITION BY month) END AS share
FROM (SELECT {MONTH} AS month, category, count(*) AS lines, {S0} AS total_sales
      FROM fact_cat WHERE order_date IS NOT NULL GROUP BY 1, 2)""")

YEARLY_SALES_GROWTH = gold(f"""
WITH y AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, {S0} AS total_sales,
                  count(DISTINCT order_number) AS orders
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT a.order_year, a.total_sales, a.orders, b.total_sales AS previous_sales,
       CASE WHEN b.total_sales <> 0
            THEN 100.0 * (a.total_sales - b.total_sales) / b.total_sales END AS growth_pct
FROM y a LEFT JOIN y b ON b.order_year = a.order_year - 1""")

SALES_ROLLUP_CATEGORY_COUNTRY_YEAR = gold(f"""
SELECT CAST(3 - grouping(category) - grouping(country) - grouping(order_year) AS INTEGER)
         AS level, category, country, order_year, count(*) AS lines, {S0} AS total_sales
FROM (SELECT c.category, coalesce(d.country, 'n/a') AS country,
             CAST(year(c.order_date) AS INTEGER) AS order_year, c.sales_amount
      FROM fact_cat c LEFT JOIN dim_customers d ON c.customer_id = d.customer_id)
GROUP BY ROLLUP (category, country, order_year)""")

MOVING_AVERAGE_MONTHLY_SALES = gold(f"""
SELECT month, total_sales,
       avg(total_sales) OVER (ORDER BY year(month) * 12 + month(month)
                              RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM (SELECT {MONTH} AS month, {S0} AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)""")

RFM_SCORES = gold("""
WITH b AS (SELECT * FROM fact_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id,
             CAST((SELECT max(order_date) FROM b) + 1 - max(order_date) AS INTEGER)
               AS recency_days,
             count(DISTINCT order_number) AS frequency,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
      FROM b GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY monetary) - 1)) // n AS INTEGER) AS m_score
FROM c, n""")

CUSTOMER_COHORT_RETENTION = gold(f"""
WITH a AS (SELECT DISTINCT customer_id, {MONTH} AS month FROM fact_sales
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active,
       count(*) / any_value(s.cohort_size) AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY 1, 2""")

REPEAT_CUSTOMERS = gold("""
SELECT first_year, count(*) AS customers, count(CASE WHEN orders >= 2 THEN 1 END) AS repeaters,
       count(CASE WHEN orders >= 2 THEN 1 END) / count(*) AS repeat_rate
FROM (SELECT customer_id, CAST(year(min(order_date)) AS INTEGER) AS first_year,
             count(DISTINCT order_number) AS orders
      FROM fact_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
      GROUP BY customer_id) GROUP BY first_year""")

DAYS_BETWEEN_ORDERS = gold("""
SELECT customer_id, count(*) AS gaps, avg(gap) AS avg_gap, CAST(min(gap) AS INTEGER) AS min_gap,
       CAST(max(gap) AS INTEGER) AS max_gap
FROM (SELECT customer_id,
             order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
               AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM fact_sales
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL))
WHERE gap IS NOT NULL GROUP BY customer_id""")

PRODUCT_PAIRS_BOUGHT_TOGETHER = gold("""
WITH i AS (SELECT DISTINCT order_number, product_number FROM fact_sales
           WHERE order_number IS NOT NULL AND product_number IS NOT NULL),
n AS (SELECT count(DISTINCT order_number) AS n FROM i),
s AS (SELECT product_number, count(*) AS item_orders FROM i GROUP BY product_number)
SELECT a.product_number AS product_a, b.product_number AS product_b, count(*) AS orders,
       count(*) / any_value(s.item_orders) AS confidence_a_to_b
FROM i a JOIN i b ON a.order_number = b.order_number AND a.product_number < b.product_number
JOIN s ON s.product_number = a.product_number
GROUP BY 1, 2 HAVING count(*) >= 0.0002 * (SELECT n FROM n)""")

ORDER_SIZE_DISTRIBUTION = gold("""
SELECT lines_per_order, count(*) AS orders, CAST(sum(sales) AS BIGINT) AS total_sales
FROM (SELECT order_number, count(*) AS lines_per_order,
             coalesce(sum(sales_amount), 0) AS sales
      FROM fact_sales WHERE order_number IS NOT NULL GROUP BY order_number)
GROUP BY lines_per_order""")

SHIPPING_LEAD_TIMES = gold(f"""
SELECT {MONTH} AS month, count(*) AS lines, avg(ship_date - order_date) AS avg_lead,
       CAST(min(ship_date - order_date) AS INTEGER) AS min_lead,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_lead,
       count(CASE WHEN ship_date < order_date THEN 1 END) AS shipped_before_order
FROM fact_sales WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1""")

LATE_SHIPMENTS = gold("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, count(*) AS lines,
       count(CASE WHEN ship_date > due_date THEN 1 END) AS late,
       count(CASE WHEN ship_date > due_date THEN 1 END) / count(*) AS late_share
FROM fact_cat WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND due_date IS NOT NULL
GROUP BY 1, 2""")

PRODUCT_COST_HISTORY = gold("""
SELECT prd_key, prd_id,
       CAST(row_number() OVER w AS INTEGER) AS version_no, prd_start_dt, prd_cost,
       lag(prd_cost) OVER w AS previous_cost, prd_cost - lag(prd_cost) OVER w AS cost_change
FROM silver_products WHERE prd_key IS NOT NULL
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST,
             prd_id ASC NULLS FIRST, prd_cost ASC NULLS FIRST)""")

SALES_AT_VERSION_COST = gold("""
WITH f AS (SELECT row_number() OVER () AS rid, * FROM fact_sales),
m AS (SELECT f.rid, p.prd_id, p.prd_cost,
             row_number() OVER (PARTITION BY f.rid ORDER BY p.prd_start_dt DESC,
                                p.prd_id DESC NULLS LAST) AS rn
      FROM f JOIN silver_products p ON p.prd_key_order = f.product_number
       AND p.prd_start_dt <= f.order_date
       AND (p.prd_end_dt IS NULL OR f.order_date <= p.prd_end_dt))
SELECT f.order_number, f.product_number, f.order_date, f.sales_amount, f.quantity,
       m.prd_id AS version_id, m.prd_cost AS cost_at_order,
       f.sales_amount - f.quantity * m.prd_cost AS margin
FROM f LEFT JOIN m ON m.rid = f.rid AND m.rn = 1""")

PARETO_CUSTOMERS = gold("""
WITH t AS (SELECT customer_id, coalesce(sum(sales_amount), 0) AS total FROM fact_sales
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
g AS (SELECT count(*) AS customers,
             coalesce(sum(CASE WHEN total > 0 THEN total END), 0) AS grand FROM t),
r AS (SELECT row_number() OVER (ORDER BY total DESC, customer_id) AS m,
             sum(total) OVER (ORDER BY total DESC, customer_id) AS running FROM t)
SELECT customers,
       CAST(CASE WHEN grand = 0 THEN 0
            ELSE (SELECT min(m) FROM r WHERE 5 * running >= 4 * grand) END AS BIGINT)
         AS top_customers,
       CASE WHEN grand = 0 THEN 0
            ELSE (SELECT min(m) FROM r WHERE 5 * running >= 4 * grand) END / customers
         AS top_share
FROM g""")

SALES_PIVOT_YEAR_CATEGORY = gold("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(coalesce(sum(CASE WHEN category = 'Bikes' THEN sales_amount END), 0)
            AS BIGINT) AS bikes,
       CAST(coalesce(sum(CASE WHEN category = 'Components' THEN sales_amount END), 0)
            AS BIGINT) AS components,
       CAST(coalesce(sum(CASE WHEN category = 'Clothing' THEN sales_amount END), 0)
            AS BIGINT) AS clothing,
       CAST(coalesce(sum(CASE WHEN category = 'Accessories' THEN sales_amount END), 0)
            AS BIGINT) AS accessories,
       CAST(coalesce(sum(CASE WHEN category NOT IN ('Bikes', 'Components', 'Clothing',
                                                    'Accessories', 'n/a')
                         THEN sales_amount END), 0) AS BIGINT) AS other,
       CAST(coalesce(sum(CASE WHEN category = 'n/a' THEN sales_amount END), 0)
            AS BIGINT) AS not_available,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total
FROM fact_cat WHERE order_date IS NOT NULL GROUP BY 1""")

DAILY_SALES_CALENDAR = gold(f"""
WITH d AS (SELECT order_date AS day, count(*) AS lines, {S0} AS total_sales
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM d)
SELECT c.day, coalesce(d.lines, 0) AS lines, coalesce(d.total_sales, 0) AS total_sales,
       CAST(sum(coalesce(d.total_sales, 0)) OVER (ORDER BY c.day
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_7d
FROM c LEFT JOIN d ON c.day = d.day""")

CUSTOMER_MONTHLY_SNAPSHOT = gold("""
WITH b AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT f.customer_id, m.month
      FROM (SELECT customer_id, min(month) AS first_month FROM b GROUP BY 1) f
      JOIN (SELECT DISTINCT month FROM b) m ON m.month >= f.first_month)
SELECT g.customer_id, g.month,
       count(DISTINCT b.order_number) FILTER (b.month = g.month) AS orders,
       CAST(coalesce(sum(b.sales_amount) FILTER (b.month = g.month), 0) AS BIGINT) AS sales,
       count(DISTINCT b.order_number) AS orders_to_date,
       CAST(coalesce(sum(b.sales_amount), 0) AS BIGINT) AS sales_to_date,
       CAST(coalesce(sum(b.sales_amount) FILTER (b.month > g.month - INTERVAL 12 MONTH), 0)
            AS BIGINT) AS sales_12m,
       CAST(last_day(g.month) - max(b.order_date) AS INTEGER) AS days_since_order
FROM g JOIN b ON b.customer_id = g.customer_id AND b.month <= g.month
GROUP BY g.customer_id, g.month""")

UNUSUAL_SALES_AMOUNTS = gold("""
WITH p AS (SELECT * FROM fact_sales WHERE price > 0),
t AS (SELECT product_number, quantile_disc(price, 0.5) AS typical FROM p GROUP BY product_number)
SELECT p.order_number, p.product_number, p.price, t.typical,
       (p.price - t.typical) / t.typical AS deviation
FROM p JOIN t ON p.product_number IS NOT DISTINCT FROM t.product_number
WHERE abs(p.price - t.typical) > 0.5 * t.typical""")

LAPSED_CUSTOMERS = gold("""
WITH b AS (SELECT * FROM fact_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id, max(order_date) AS last_order,
       CAST((SELECT max(order_date) FROM b) - max(order_date) AS INTEGER) AS days_since,
       count(DISTINCT order_number) AS orders
FROM b GROUP BY customer_id
HAVING (SELECT max(order_date) FROM b) - max(order_date) > 365""")

HEAVY_HITTER_PRODUCTS = gold("""
SELECT product_number, count(*) AS est_lines FROM fact_sales WHERE product_number IS NOT NULL
GROUP BY product_number
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact_sales WHERE product_number IS NOT NULL)""")

RECOMMEND_PRODUCTS = gold("""
SELECT customer_id, CAST(position AS INTEGER) AS position, product_number, bought FROM (
  WITH lines AS (SELECT customer_id, product_number, order_date FROM fact_sales
                 WHERE customer_id IS NOT NULL AND product_number IS NOT NULL AND order_date IS NOT NULL),
  known AS (SELECT * FROM lines WHERE order_date <= (SELECT max(order_date) - 180 FROM lines)),
  later AS (SELECT DISTINCT customer_id, product_number FROM lines
            WHERE order_date > (SELECT max(order_date) - 180 FROM lines)),
  products AS (SELECT product_number, count(*) AS n FROM known GROUP BY product_number),
  open AS (SELECT c.customer_id, p.product_number, p.n
           FROM (SELECT DISTINCT customer_id FROM known) c CROSS JOIN products p
           ANTI JOIN known k ON k.customer_id = c.customer_id AND k.product_number = p.product_number)
  SELECT o.customer_id, o.product_number, l.product_number IS NOT NULL AS bought,
         row_number() OVER (PARTITION BY o.customer_id ORDER BY o.n DESC, o.product_number) AS position
  FROM open o LEFT JOIN later l ON l.customer_id = o.customer_id AND l.product_number = o.product_number)
WHERE position <= 5""")
