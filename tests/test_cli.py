import os
import tempfile

from strata.__main__ import job_table, main


def test_cli_writes_a_job_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="strata-cli-"), "categories")
    assert main(["silver_categories", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(sf001, "erp_px_cat_g1v2.parquet")).count()
    assert {"fact_sales", "refresh_warehouse", "stream_ingest_sales"} <= set(job_table())
