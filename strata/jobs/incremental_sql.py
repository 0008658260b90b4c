"""Reference SQL (DuckDB dialect) for the all-at-once incremental merges."""

from strata.jobs.loads_sql import BOUND_CTES
from strata.jobs.silver_sql import SILVER_PRODUCTS_CTE, SILVER_SALES_CTE

INCREMENTAL_CUSTOMER_UPSERT = f"""WITH {BOUND_CTES},
cand AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
         cst_create_date, 0 AS b, CAST(NULL AS INTEGER) AS ln FROM crm_cust_info
  UNION ALL
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
         cst_create_date, batch_id, line_no FROM bound_cust_info WHERE reason IS NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
             b DESC, ln DESC NULLS LAST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
             cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST,
             cst_gndr ASC NULLS LAST) AS rn
      FROM cand WHERE cst_id IS NOT NULL)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married'
            WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date, CAST(b AS INTEGER) AS last_batch
FROM w WHERE rn = 1"""

_SALES = (SILVER_SALES_CTE
          .replace("SELECT sls_ord_num, sls_prd_key, sls_cust_id,\n",
                   "SELECT b, ln, sls_ord_num, sls_prd_key, sls_cust_id,\n", 1)
          .replace("FROM crm_sales_details)", "FROM sales_union)")
          .replace("  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, "
                   "sls_due_dt,\n", "  SELECT b, ln, sls_ord_num, sls_prd_key, sls_cust_id, "
                   "sls_order_dt, sls_ship_dt, sls_due_dt,\n"))

_SALES_CANDIDATES = f"""
sales_union AS (
  SELECT 0 AS b, CAST(NULL AS INTEGER) AS ln, sls_ord_num, sls_prd_key, sls_cust_id,
         sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
  FROM crm_sales_details
  UNION ALL
  SELECT batch_id, line_no, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt,
         sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
  FROM bound_sales_details WHERE reason IS NULL),{_SALES}"""

_LATEST_FIRST = """b DESC, ln DESC NULLS LAST, sls_sales DESC NULLS LAST,
             sls_quantity DESC NULLS LAST, sls_price DESC NULLS LAST,
             sls_order_dt DESC NULLS LAST, sls_cust_id DESC NULLS LAST,
             sls_ship_dt DESC NULLS LAST, sls_due_dt DESC NULLS LAST"""

INCREMENTAL_SALES_MERGE = f"""WITH {BOUND_CTES},{_SALES_CANDIDATES},
w AS (SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key
                                   ORDER BY {_LATEST_FIRST}) AS rn
      FROM silver_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price, CAST(b AS INTEGER) AS last_batch
FROM w WHERE rn = 1"""

# Builds the merged table after every delivery and compares neighbours.
SALES_RESTATEMENTS = f"""WITH {BOUND_CTES},{_SALES_CANDIDATES},
states AS (SELECT DISTINCT batch_id AS state FROM landing_lines UNION SELECT 0),
w AS (SELECT state, date_trunc('month', sls_order_dt) AS month, sls_sales,
             row_number() OVER (PARTITION BY state, sls_ord_num, sls_prd_key
                                ORDER BY {_LATEST_FIRST}) AS rn
      FROM states JOIN silver_sales ON b <= state
      WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
months AS (SELECT state, month, count(*) AS lines, coalesce(sum(sls_sales), 0) AS sales
           FROM w WHERE rn = 1 AND month IS NOT NULL GROUP BY ALL),
steps AS (SELECT state, lag(state) OVER (ORDER BY state) AS earlier FROM states),
both_sides AS (
  SELECT s.state, m.month, coalesce(x.lines, 0) AS lines_before, coalesce(y.lines, 0) AS lines_after,
         coalesce(x.sales, 0) AS sales_before, coalesce(y.sales, 0) AS sales_after
  FROM steps s CROSS JOIN (SELECT DISTINCT month FROM months) m
  LEFT JOIN months x ON x.state = s.earlier AND x.month = m.month
  LEFT JOIN months y ON y.state = s.state AND y.month = m.month WHERE s.earlier IS NOT NULL)
SELECT CAST(state AS INTEGER) AS batch_id, CAST(month AS DATE) AS month, lines_before, lines_after,
       CAST(sales_before AS BIGINT) AS sales_before, CAST(sales_after AS BIGINT) AS sales_after
FROM both_sides WHERE lines_before <> lines_after OR sales_before <> sales_after"""

_PRODUCTS = (SILVER_PRODUCTS_CTE
             .replace("FROM crm_prd_info)", "FROM product_union)")
             .replace("AS prd_end_dt\n", "AS prd_end_dt, CAST(sb AS INTEGER) AS source_batch\n"))

PRODUCT_VERSIONS_MERGE = f"""WITH {BOUND_CTES},
delivered AS (
  SELECT *, row_number() OVER (PARTITION BY prd_id ORDER BY batch_id, file_path, line_no) AS rn
  FROM bound_prd_info WHERE reason IS NULL),
product_union AS (
  SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt, 0 AS sb
  FROM crm_prd_info
  UNION ALL
  SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt, batch_id
  FROM delivered d
  WHERE d.prd_id IS NULL
     OR (d.rn = 1 AND NOT EXISTS (SELECT 1 FROM crm_prd_info p WHERE p.prd_id = d.prd_id))),
{_PRODUCTS}
SELECT * FROM silver_products"""

BATCH_RESTART_RESUME = f"""WITH {BOUND_CTES},
rej AS (""" + "\nUNION ALL ".join(
    f"SELECT batch_id, reason FROM bound_{e}" for e in
    ("cust_info", "prd_info", "sales_details", "cust_az12", "loc_a101", "px_cat_g1v2")) + """)
SELECT l.batch_id, count(*) AS data_lines,
       count(*) - coalesce(any_value(r.n), 0) AS loaded, coalesce(any_value(r.n), 0) AS rejected,
       true AS done
FROM lines l LEFT JOIN (SELECT batch_id, count(*) AS n FROM rej WHERE reason IS NOT NULL
                        GROUP BY batch_id) r ON l.batch_id = r.batch_id
GROUP BY l.batch_id"""
