"""The catalogue, the cleansing impact, the quality trend and the previews against plain Python over the same rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.jobs import gold, quality
from strata.jobs.model import Model
from strata.plans import catalog
from strata.plans import quality as quality_plans
from strata.sources.landing import bind_extract, data_lines
from strata.sources.specs import BRONZE_SPECS
from strata.sources.tables import read_bronze, read_table


def plain_columns(df):
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    rows = [tuple(r) for r in df.collect()]
    out = []
    for i, (name, kind) in enumerate(df.dtypes):
        values = [r[i] for r in rows if r[i] is not None]
        order = (lambda v: v.encode()) if kind == "string" else None
        out.append((i + 1, name, kind.upper(), len(rows), len(rows) - len(values), len(set(values)),
                    text(min(values, key=order, default=None)), text(max(values, key=order, default=None))))
    return out


def test_catalogue_counts_every_column(spark, odd_dir):
    m = Model(spark, odd_dir)
    empty = spark.createDataFrame([], "a bigint, `b c` string, d date, e boolean")
    tables = {"customers": m.customers, "fact": m.fact_sales, "raw": m.bronze("erp_cust_az12"), "empty": empty}
    got = {}
    for r in catalog.data_catalog([("x", name, df) for name, df in tables.items()]).collect():
        got.setdefault(r.table_name, []).append(tuple(r)[2:])
    assert {name: sorted(rows) for name, rows in got.items()} == {name: plain_columns(df) for name, df in tables.items()}


def test_catalogue_covers_all_layers(spark, odd_dir):
    rows = quality.data_catalog(spark, odd_dir).collect()
    assert Counter(r.layer for r in rows) == {"bronze": 32, "silver": 34, "gold": 30}
    assert {r.data_type for r in rows} == {"BIGINT", "STRING", "DATE", "BOOLEAN"}


def test_cleansing_impact_on_every_column(spark, odd_dir):
    bronze = read_bronze(spark, odd_dir)
    want = {}
    for table, df in catalog.with_sources(bronze).items():
        for r in df.collect():
            for c in set(bronze[table].columns) & set(df.columns):
                new = r[c].strftime("%Y%m%d") if c in catalog.COMPACT_DATES and r[c] else r[c]
                old, new = (None if v is None or str(v) == "n/a" or not str(v).strip(" \r\n") else str(v) for v in (r[f"raw_{c}"], new))
                kind = ("absent" if new is None else "filled") if old is None else "lost" if new is None else "kept" if old == new else "changed"
                want.setdefault((table, c), Counter())[kind] += 1
    got = quality.cleansing_impact(spark, odd_dir).collect()
    kinds = ("kept", "changed", "lost", "filled", "absent")
    assert {(r.table_name, r.column_name): {k: r[k] for k in kinds if r[k]} for r in got} == want
    assert len(got) == 32 and all(r.rows == sum(r[k] for k in kinds) for r in got)


def test_sources_belong_to_their_silver_rows(spark, odd_dir):
    sources = catalog.with_sources(read_bronze(spark, odd_dir))
    m = Model(spark, odd_dir)
    for name, silver in {"crm_cust_info": m.customers, "crm_prd_info": m.products, "crm_sales_details": m.sales,
                         "erp_cust_az12": m.erp_customers, "erp_loc_a101": m.locations, "erp_px_cat_g1v2": m.categories}.items():
        assert Counter(map(tuple, sources[name].select(silver.columns).collect())) == Counter(map(tuple, silver.collect()))
    assert sources["crm_cust_info"].where("not (cst_id <=> raw_cst_id and cst_create_date <=> raw_cst_create_date)").isEmpty()


@pytest.mark.parametrize("batch", [3, 10])
def test_trend_equals_the_report_of_each_delivery(spark, odd_dir, batch):
    from strata.plans import silver
    lines = data_lines(read_table(spark, odd_dir, "landing_lines").where(F.col("batch_id") == batch))
    rows = {s.table: bind_extract(lines, s).where("reason is null") for s in BRONZE_SPECS}
    report = quality_plans.quality_report(rows, silver.silver_sales(rows["crm_sales_details"]), silver.silver_products(rows["crm_prd_info"]))
    want = {tuple(r)[:3]: (rows[r.table_name].count(), r.violations) for r in report.collect()}
    trend = quality.quality_report_trend(spark, odd_dir).collect()
    assert {tuple(r)[1:4]: (r.rows, r.violations) for r in trend if r.batch_id == batch} == want
    assert len(trend) == 13 * len({r.batch_id for r in trend})
    last = {}
    for r in sorted(trend, key=lambda r: r.batch_id):
        rate = r.violations / r.rows if r.rows else None
        before = last.get(tuple(r)[1:4])
        assert r.violation_rate == rate and r.rate_change == (None if None in (rate, before) else pytest.approx(rate - before))
        if rate is not None:
            last[tuple(r)[1:4]] = rate


def test_customer_preview_compares_codes_untrimmed_on_the_left(spark, odd_dir):
    # made-up codes
    codes = ["M", "m", "M  ", " M", "S", "s ", "F", "f", "", None, "X", "M\r"]
    schema = read_table(spark, odd_dir, "crm_cust_info").schema
    rows = spark.createDataFrame([(k, " k ", " a", "b ", c, c, None) for k, c in enumerate(codes)], schema)
    got = quality_plans.preview_customer_cleansing(rows).orderBy("cst_id").collect()
    assert [r.cst_marital_status for r in got] == ["Married"] * 3 + ["n/a"] + ["Single"] * 2 + ["n/a"] * 6
    assert [r.cst_gndr for r in got] == ["Male"] * 3 + ["n/a"] * 3 + ["Female"] * 2 + ["n/a"] * 4
    assert [(r.cst_marital_status_old, r.cst_gndr_old, r.cst_key, r.cst_firstname) for r in got] == [(c, c, " k ", " a") for c in codes]
    assert quality.preview_customer_cleansing(spark, odd_dir).count() == read_table(spark, odd_dir, "crm_cust_info").count()


def test_purchase_scores_rank_and_are_calibrated(spark, sf001):
    rows = gold.purchase_prediction(spark, sf001).collect()
    scores = {b: sorted(r.score for r in rows if r.bought == b) for b in (True, False)}
    wins = sum((a > b) + (a == b) / 2 for a in scores[True] for b in scores[False])
    assert wins >= 0.6 * len(scores[True]) * len(scores[False])
    assert abs(sum(r.score for r in rows) / len(rows) - len(scores[True]) / len(rows)) <= 0.1
