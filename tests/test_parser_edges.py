"""Edge cases of the delivered-line parser on small made-up lines."""

import datetime as dt

from strata.sources import landing
from strata.sources.specs import CUST_AZ12, CUST_INFO, SALES_DETAILS


def _bind(spark, spec, path, lines):
    # made-up delivered file for the test: line 1 is the header
    rows = [(i, 1, dt.datetime(2024, 1, 1), path, i + 1, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, batch_id int, received_at timestamp_ntz, "
                                     "file_path string, line_no int, line string")
    bound = landing.bind_extract(landing.data_lines(df), spec)
    return {r.line_no: r for r in bound.collect()}


def test_customer_rules_in_order(spark):
    long_name = "x" * 51
    got = _bind(spark, CUST_INFO, "crm/batch=001/cust_info_000.csv", [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "11000,AW00011000, Ann ,Lee,M,F,2024-01-05\r",
        "11001,AW00011001,Bo,Ng,S,M,2024-02-30",
        " 11002,AW00011002,Cy,Ox,S,M,2024-01-01",
        "11003,AW00011003,Di,Po,S,M",
        f"11004,AW00011004,{long_name},Qu,S,M,2024-01-01",
        "x,AW00011005,Ed,Ra,S,M,2024-13-01",
        ",,,,,,",
        "99999999999999999999,AW1,A,B,M,F,2024-01-01",
        '11006,"AW00011006",Fa,Su,M,F,2024-01-01\r\r',
    ])
    assert got[2].reason is None and got[2].cst_firstname == " Ann " \
        and got[2].cst_create_date == dt.date(2024, 1, 5)
    assert got[3].reason == "bad_date"
    assert got[4].reason == "bad_number"
    assert got[5].reason == "field_count"
    assert got[6].reason == "too_long"
    assert got[7].reason == "bad_number"          # the first failed rule wins
    assert got[8].reason is None and got[8].cst_id is None and got[8].cst_key is None
    assert got[9].reason == "bad_number"          # beyond BIGINT
    assert got[10].reason == "bad_date"           # only one trailing CR is removed


def test_erp_id_limit_and_sales_text_kept(spark):
    got = _bind(spark, CUST_AZ12, "erp/batch=001/CUST_AZ12_000.csv", [
        "CID,BDATE,GEN\r", "N" * 100 + ",1980-01-01,Male\r", "N" * 101 + ",1980-01-01,M\r"])
    assert got[2].reason is None and len(got[2].cid) == 100 and got[2].gen == "Male"
    assert got[3].reason == "too_long"
    sales = _bind(spark, SALES_DETAILS, "crm/batch=001/sales_details_000.csv", [
        "header", 'SO1, "MT-1" ,11000,0,20240105,x,12.00,two,-5'])
    row = sales[2]
    assert row.reason is None and row.sls_prd_key == ' "MT-1" ' and row.sls_order_dt == "0"
    assert (row.sls_sales, row.sls_quantity, row.sls_price) == ("12.00", "two", "-5")
