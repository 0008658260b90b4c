import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.jobs import loads as jobs
from strata.jobs import loads_sql as sql
from strata.jobs.model import new_store
from strata.plans import pipeline
from strata.sources.specs import BRONZE_SPECS, CUST_INFO
from tests.oracle import assert_same

NAMES = ["ingest_sales_extract", "ingest_customer_extract", "reject_quarantine_summary",
         "validate_delivered_files", "load_bronze", "add_bronze_columns",
         "restructure_bronze_table", "load_silver", "refresh_warehouse",
         "delivery_quality_trend"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_load_matches_reference_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, source), source, getattr(sql, name.upper()))


def test_load_audit_rows_follow_the_laws(spark, sf001):
    rows = jobs.load_audit(spark, sf001).collect()
    assert len(rows) == 14
    assert {r.status for r in rows} == {"ok"}
    assert len({r.run_id for r in rows}) == 1
    for layer in ("bronze", "silver"):
        tables = [r for r in rows if r.layer == layer and r.table_name != "batch"]
        batch = [r for r in rows if r.layer == layer and r.table_name == "batch"][0]
        assert len(tables) == 6
        assert batch.rows == sum(r.rows for r in tables)
        assert batch.started <= min(r.started for r in tables)
        assert batch.ended >= max(r.ended for r in tables)
        assert all(r.ended >= r.started and r.error_class is None for r in tables)
    assert all(r.rejects == 0 for r in rows if r.layer == "silver")


def test_adding_an_existing_column_fails_and_keeps_the_table(spark, sf001):
    from strata.sources.store import TableStore
    from strata.sources.tables import read_table
    import tempfile
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-store-"), "addcol_test")
    store.replace(read_table(spark, sf001, "crm_cust_info"), "bronze", "crm_cust_info")
    before = store.table("bronze", "crm_cust_info").columns
    with pytest.raises(ValueError):
        store.add_columns("bronze", "crm_cust_info", {"cst_gndr": "STRING"})
    assert store.table("bronze", "crm_cust_info").columns == before


def test_a_stopped_load_goes_on_with_the_table_that_failed(spark):
    store = new_store(spark, "stopped_load")
    bronze = {s.table: spark.createDataFrame([], s.schema) for s in BRONZE_SPECS}
    bronze["crm_cust_info"] = spark.createDataFrame([(1, "AW1", "Made", "Up", "M", "F", None)], CUST_INFO.schema)
    broken = bronze["erp_loc_a101"].unionByName(spark.range(1).select(F.raise_error(F.lit("made up")).cast("string").alias("cid"), F.lit("").alias("cntry")))
    finished = {}
    with pytest.raises(PySparkException):
        pipeline.load_silver(store, {**bronze, "erp_loc_a101": broken}, finished=finished)
    assert list(finished) == pipeline.SILVER_ORDER[:4] and not store.exists("silver", "crm_cust_info")
    counts = dict(map(tuple, pipeline.load_silver(store, bronze, finished=finished).collect()))
    assert counts == {name: int(name == "crm_cust_info") for name in pipeline.SILVER_ORDER} and not finished
    written = store.table("audit", "load_audit").where("status = 'ok' and table_name != 'batch'")
    assert sorted(r.table_name for r in written.collect()) == sorted(pipeline.SILVER_ORDER)
