"""Reference SQL (DuckDB dialect) for the streaming jobs: the result each stream must
reach once every delivered line has been processed, whatever the micro-batches."""

from strata.jobs.loads_sql import BOUND_CTES, INGEST_SALES_EXTRACT
from strata.jobs.silver_sql import compact_date, int_text

STREAM_INGEST_SALES = INGEST_SALES_EXTRACT

_TEXTS = r"""
texts AS (
  SELECT line_id, file_path, received_at, batch_id,
         regexp_replace(line, '\r$', '') AS line_text,
         row_number() OVER (PARTITION BY regexp_replace(line, '\r$', '')
                            ORDER BY received_at, line_id) AS rn,
         count(*) OVER (PARTITION BY regexp_replace(line, '\r$', '')) AS copies
  FROM landing_lines WHERE line_no > 1 AND contains(file_path, '/sales_details_'))"""

STREAM_RESENT_LINE_DEDUP = f"""WITH {_TEXTS}
SELECT line_text, line_id AS first_line_id, file_path AS first_file_path,
       received_at AS first_received_at, copies FROM texts WHERE rn = 1"""

_CLEAN = f"""
firsts AS (SELECT b.* FROM bound_sales_details b JOIN texts t
           ON t.line_id = b.line_id AND t.rn = 1 WHERE b.reason IS NULL),
typed AS (SELECT batch_id, {compact_date('sls_order_dt')} AS d,
                 {int_text('sls_sales')} AS s, {int_text('sls_quantity')} AS q,
                 {int_text('sls_price')} AS p FROM firsts),
clean AS (SELECT batch_id, d,
                 CASE WHEN s IS NULL OR s <= 0 OR s <> q * abs(p) THEN q * abs(p) ELSE s END
                   AS sales
          FROM typed WHERE d IS NOT NULL)"""

STREAM_MONTHLY_SALES = f"""WITH {BOUND_CTES},{_TEXTS},{_CLEAN}
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS lines,
       CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales FROM clean GROUP BY 1"""

STREAM_MONTHLY_SALES_WATERMARK = f"""WITH {BOUND_CTES},{_TEXTS},{_CLEAN},
bm AS (SELECT batch_id, max(d) AS m FROM clean GROUP BY batch_id),
lim AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING) - INTERVAL 35 DAY AS lim FROM bm),
flag AS (SELECT c.*, coalesce(c.d < l.lim, false) AS dropped
         FROM clean c LEFT JOIN lim l ON c.batch_id = l.batch_id)
SELECT CAST(date_trunc('month', d) AS DATE) AS month,
       count(*) FILTER (WHERE NOT dropped) AS lines,
       CAST(coalesce(sum(sales) FILTER (WHERE NOT dropped), 0) AS BIGINT) AS total_sales,
       count(*) FILTER (WHERE dropped) AS dropped
FROM flag GROUP BY 1"""

LATE_ARRIVALS_REPORT = f"""WITH {BOUND_CTES},
d AS (SELECT batch_id, CAST(received_at AS DATE) - {compact_date('sls_order_dt')} AS delay
      FROM bound_sales_details WHERE reason IS NULL)
SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE delay > 30) AS late_lines,
       CAST(max(delay) AS INTEGER) AS max_delay
FROM d WHERE delay IS NOT NULL GROUP BY batch_id"""
