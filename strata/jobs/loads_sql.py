"""Reference SQL (DuckDB dialect) for the file-ingestion and load jobs.

The per-extract parsing SQL is spelled out from the table specs: field i of a line is
``nullif(fields[i], '')`` and the rejection rules are tested in order.
"""

from strata.sources.specs import BRONZE_SPECS, BY_EXTRACT, TableSpec

LINES = r"""
lines AS (
  SELECT file_path, line_no, batch_id, received_at, line_id, line,
         regexp_extract(file_path, '([^/]+)_[0-9]+\.csv$', 1) AS extract,
         string_split(regexp_replace(line, '\r$', ''), ',') AS fields
  FROM landing_lines WHERE line_no > 1)"""


def _v(i: int) -> str:
    return f"nullif(fields[{i + 1}], '')"


def _typed(spec: TableSpec) -> str:
    out = []
    for i, f in enumerate(spec.schema.fields):
        v = _v(i)
        if f.name in spec.id_fields:
            v = f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN try_cast({v} AS BIGINT) END"
        elif f.name in spec.date_fields:
            v = (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                 f"THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END")
        out.append(f"{v} AS {f.name}")
    return ", ".join(out)


def _reason(spec: TableSpec) -> str:
    cols = spec.columns
    num = " OR ".join(
        f"({_v(cols.index(c))} IS NOT NULL AND NOT coalesce(regexp_full_match({_v(cols.index(c))}, "
        f"'-?[0-9]+') AND try_cast({_v(cols.index(c))} AS BIGINT) IS NOT NULL, false))"
        for c in spec.id_fields) or "false"
    date = " OR ".join(
        f"({_v(cols.index(c))} IS NOT NULL AND NOT coalesce(regexp_full_match({_v(cols.index(c))}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({_v(cols.index(c))}, '%Y-%m-%d') "
        "IS NOT NULL, false))" for c in spec.date_fields) or "false"
    long = " OR ".join(f"coalesce(length({_v(i)}) > {spec.limit(c)}, false)"
                       for i, c in enumerate(cols))
    return (f"CASE WHEN len(fields) <> {len(cols)} THEN 'field_count' "
            f"WHEN {num} THEN 'bad_number' WHEN {date} THEN 'bad_date' "
            f"WHEN {long} THEN 'too_long' END")


def bound(spec: TableSpec) -> str:
    return (f"SELECT file_path, line_no, batch_id, received_at, line_id, line, extract, "
            f"{_typed(spec)}, {_reason(spec)} AS reason FROM lines "
            f"WHERE extract = '{spec.extract}'")


BOUND_CTES = LINES + "".join(
    f",\nbound_{s.extract.lower()} AS ({bound(s)})" for s in BRONZE_SPECS)

SALES = BY_EXTRACT["sales_details"]
CUST = BY_EXTRACT["cust_info"]

INGEST_SALES_EXTRACT = f"""WITH {BOUND_CTES}
SELECT file_path, line_no, batch_id, {', '.join(SALES.columns)} FROM bound_sales_details
WHERE reason IS NULL"""

INGEST_CUSTOMER_EXTRACT = f"""WITH {BOUND_CTES}
SELECT file_path, line_no, batch_id, received_at, {', '.join(CUST.columns)} FROM bound_cust_info
WHERE reason IS NULL"""

REJECT_QUARANTINE_SUMMARY = f"""WITH {BOUND_CTES}
SELECT file_path, reason, count(*) AS lines FROM (
""" + "\nUNION ALL ".join(f"SELECT file_path, reason FROM bound_{s.extract.lower()}"
                          for s in BRONZE_SPECS) + """
) WHERE reason IS NOT NULL GROUP BY file_path, reason"""

_HEADER = " ".join(f"WHEN '{s.extract}' THEN '{','.join(s.columns)}'" for s in BRONZE_SPECS)

VALIDATE_DELIVERED_FILES = rf"""
SELECT file_path, regexp_extract(file_path, '([^/]+)_[0-9]+\.csv$', 1) AS extract,
       min(batch_id) AS batch_id, min(received_at) AS received_at,
       coalesce(lower(max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\r$', '') END))
                = (CASE regexp_extract(file_path, '([^/]+)_[0-9]+\.csv$', 1) {_HEADER} END),
                false) AS header_ok,
       count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines,
       NOT (min(line_no) = 1 AND count(DISTINCT line_no) = max(line_no)) AS has_line_gaps
FROM landing_lines GROUP BY file_path"""

LOAD_BRONZE = f"""WITH {BOUND_CTES},
files AS (SELECT regexp_extract(file_path, '([^/]+)_[0-9]+\\.csv$', 1) AS extract,
                 count(DISTINCT file_path) AS files FROM landing_lines GROUP BY 1)
""" + "\nUNION ALL ".join(
    f"SELECT '{s.extract}' AS extract, '{s.table}' AS table_name, "
    f"coalesce((SELECT files FROM files WHERE extract = '{s.extract}'), 0) AS files, "
    f"count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS loaded, "
    f"count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM bound_{s.extract.lower()}"
    for s in BRONZE_SPECS)

ADD_BRONZE_COLUMNS = """
SELECT *, CAST(NULL AS VARCHAR) AS cst_segment, CAST(NULL AS TIMESTAMP) AS cst_updated_at
FROM crm_cust_info"""

_INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN try_cast({c} AS BIGINT) END"

RESTRUCTURE_BRONZE_TABLE = f"""
SELECT sls_ord_num AS order_number, sls_cust_id AS customer_id, sls_prd_key AS product_number,
       sls_order_dt AS order_date, sls_ship_dt AS ship_date, sls_due_dt AS due_date,
       {_INT.format(c='sls_sales')} AS sales_amount, {_INT.format(c='sls_quantity')} AS quantity,
       {_INT.format(c='sls_price')} AS unit_price
FROM crm_sales_details"""

LOAD_SILVER = """
SELECT 'crm_cust_info' AS table_name,
       (SELECT count(DISTINCT cst_id) FROM crm_cust_info) AS rows
UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2"""

_NEW_PRD = """
new_prd AS (SELECT prd_id, prd_key, prd_start_dt,
                   CASE WHEN prd_key IS NULL THEN NULL
                        WHEN length(prd_key) - length(replace(prd_key, '-', '')) < 2 THEN prd_key
                        ELSE substr(prd_key, strpos(prd_key, '-')
                             + strpos(substr(prd_key, strpos(prd_key, '-') + 1), '-') + 1) END
                     AS prd_key_order,
                   lead(prd_start_dt) OVER (PARTITION BY prd_key
                        ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS nxt
            FROM bound_prd_info WHERE reason IS NULL)"""

REFRESH_WAREHOUSE = f"""WITH {BOUND_CTES},{_NEW_PRD}
""" + "\nUNION ALL ".join(
    f"SELECT 'bronze' AS layer, '{s.table}' AS table_name, count(*) AS rows "
    f"FROM bound_{s.extract.lower()} WHERE reason IS NULL" for s in BRONZE_SPECS) + """
UNION ALL SELECT 'silver', 'crm_cust_info', count(DISTINCT cst_id) FROM bound_cust_info
  WHERE reason IS NULL""" + "".join(
    f"\nUNION ALL SELECT 'silver', '{s.table}', count(*) FROM bound_{s.extract.lower()} "
    "WHERE reason IS NULL" for s in BRONZE_SPECS[1:]) + """
UNION ALL SELECT 'gold', 'dim_customers', count(DISTINCT cst_id) FROM bound_cust_info
  WHERE reason IS NULL
UNION ALL SELECT 'gold', 'dim_products', count(DISTINCT prd_key_order) FROM new_prd
  WHERE nxt IS NULL AND prd_key_order IS NOT NULL
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM bound_sales_details WHERE reason IS NULL"""

DELIVERY_QUALITY_TREND = f"""WITH {BOUND_CTES},
b AS (""" + "\nUNION ALL ".join(
    f"SELECT batch_id, extract, reason FROM bound_{s.extract.lower()}" for s in BRONZE_SPECS) + r"""),
c AS (SELECT batch_id, extract, count(*) AS data_lines,
             count(*) FILTER (WHERE reason = 'field_count') AS field_count,
             count(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
             count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
             count(*) FILTER (WHERE reason = 'too_long') AS too_long,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
      FROM b GROUP BY 1, 2),
f AS (SELECT batch_id, regexp_extract(file_path, '([^/]+)_[0-9]+\.csv$', 1) AS extract,
             count(DISTINCT file_path) AS files,
             count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf, count(*) AS n
      FROM landing_lines GROUP BY 1, 2)
SELECT f.batch_id, f.extract, f.files, coalesce(c.data_lines, 0) AS data_lines,
       coalesce(c.field_count, 0) AS field_count, coalesce(c.bad_number, 0) AS bad_number,
       coalesce(c.bad_date, 0) AS bad_date, coalesce(c.too_long, 0) AS too_long,
       coalesce(c.rejected, 0) AS rejected,
       CASE WHEN c.data_lines > 0 THEN c.rejected / c.data_lines END AS reject_rate,
       f.crlf / f.n AS crlf_share
FROM f LEFT JOIN c ON f.batch_id = c.batch_id AND f.extract = c.extract"""
