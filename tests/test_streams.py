import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.jobs import loads, streams as jobs
from strata.jobs import incremental_sql, streams_sql as sql
from strata.jobs import incremental
from strata.sources.tables import read_table
from strata.streaming import deliveries as streams
from tests.oracle import assert_same, normalize

NAMES = ["stream_ingest_sales", "stream_resent_line_dedup", "stream_monthly_sales",
         "stream_monthly_sales_watermark"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stream_matches_reference_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, source), source, getattr(sql, name.upper()))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_late_arrivals_and_batches_match_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(loads.late_arrivals_report(spark, source), source, sql.LATE_ARRIVALS_REPORT)
    assert_same(incremental.batch_restart_resume(spark, source), source,
                incremental_sql.BATCH_RESTART_RESUME)


def _deliveries_as_files(spark, source, first=None):
    """Lay the delivered lines out as one Parquet file per delivery batch, so that a
    file stream sees them arrive one delivery per trigger. Returns the flat folder and
    the files not yet placed in it (when ``first`` limits the initial deliveries)."""
    folder = tempfile.mkdtemp(prefix="strata-landing-")
    landing = read_table(spark, source, "landing_lines")
    for b in sorted(r[0] for r in landing.select("batch_id").distinct().collect()):
        landing.where(F.col("batch_id") == b).coalesce(1).write.parquet(
            os.path.join(folder, f"batch-{b:03d}"))
    flat = tempfile.mkdtemp(prefix="strata-landing-flat-")
    later = []
    for b, sub in enumerate(sorted(os.listdir(folder))):
        part = [f for f in os.listdir(os.path.join(folder, sub)) if f.endswith(".parquet")][0]
        item = (os.path.join(folder, sub, part), os.path.join(flat, f"{sub}.parquet"), b)
        if first is not None and b >= first:
            later.append(item)
        else:
            _place(item)
    return flat, later


def _place(item):
    src, dst, b = item
    os.link(src, dst)
    os.utime(dst, (1_700_000_000 + b, 1_700_000_000 + b))


def test_ingest_survives_stop_and_restart(spark, sf001):
    flat, later = _deliveries_as_files(spark, sf001, first=4)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    # first run: the deliveries present so far
    streams.run_to_end(streams.start_ingest_sales(
        streams.landing_stream(spark, flat, "*.parquet", files_per_trigger=1), out, ckpt))
    for item in later:
        _place(item)
    # second run is stopped while it works through the new deliveries
    query = streams.start_ingest_sales(
        streams.landing_stream(spark, flat, "*.parquet", files_per_trigger=1), out, ckpt,
        available_now=False)
    while query.lastProgress is None or query.lastProgress["batchId"] < 1:
        query.awaitTermination(0.5)
    query.stop()
    # third run resumes from the checkpoint and finishes
    streams.run_to_end(streams.start_ingest_sales(
        streams.landing_stream(spark, flat, "*.parquet", files_per_trigger=2), out, ckpt))
    got = normalize(tuple(r) for r in streams.read_ingested_sales(spark, out).collect())
    want = normalize(tuple(r) for r in loads.ingest_sales_extract(spark, sf001).collect())
    assert got == want


def test_watermark_stream_per_delivery_matches_reference(spark, sf001):
    flat, _ = _deliveries_as_files(spark, sf001)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    streams.run_to_end(streams.start_monthly_sales_watermark(
        streams.landing_stream(spark, flat, "*.parquet", files_per_trigger=1), out, ckpt))
    assert_same(streams.read_monthly_sales_watermark(spark, out), sf001,
                sql.STREAM_MONTHLY_SALES_WATERMARK)
