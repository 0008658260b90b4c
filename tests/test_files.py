import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.jobs import loads
from strata.plans import pipeline
from strata.plans.audit import AuditLog
from strata.sources import files
from strata.sources.specs import BRONZE_SPECS, LOC_A101, SALES_DETAILS
from strata.sources.store import TableStore
from strata.sources.tables import read_table


def test_made_up_location_file(spark):
    # made-up extract rows for the test: CRLF endings, a quote, a missing and an extra field
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    with open(os.path.join(folder, "LOC_A101_000.csv"), "w", newline="") as fh:
        fh.write("CID,CNTRY\r\nAW-1,US\r\nAW-2,\"Germany\r\nAW-3,DE,extra\r\nAW-4\r\n,\r\n")
    rows = {r.line: (r.cid, r.cntry, r.reason)
            for r in files.read_extract_csv(spark, folder, LOC_A101).collect()}
    assert rows["AW-1,US\r"] == ("AW-1", "US", None)
    assert rows["AW-2,\"Germany\r"] == ("AW-2", "\"Germany", None)
    assert rows["AW-3,DE,extra\r"][2] == "field_count"
    assert [v for k, v in rows.items() if k.startswith("AW-4")][0][2] == "field_count"
    assert rows[",\r"] == (None, None, None)
    kept = files.read_extract_csv(spark, folder, LOC_A101, keep_cr=True).where(
        F.col("cid") == "AW-1").first()
    assert kept.cntry == "US\r"


def test_round_trip_through_files_matches_line_parser(spark, sf001):
    """Write the delivered sales lines back out as files and read them as CSV: the good
    rows must equal those of the line-based ingestion."""
    folder = tempfile.mkdtemp(prefix="strata-roundtrip-")
    landing = read_table(spark, sf001, "landing_lines").where(
        F.col("file_path").contains("/sales_details_"))
    by_file = {}
    for r in landing.select("file_path", "line_no", "line").collect():
        by_file.setdefault(r.file_path, []).append((r.line_no, r.line))
    for path, lines in by_file.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write("\n".join(text for _, text in sorted(lines)) + "\n")
    cols = SALES_DETAILS.columns
    got = files.read_extract_csv(spark, folder, SALES_DETAILS).where(
        F.col("reason").isNull()).select(*cols)
    want = loads.ingest_sales_extract(spark, sf001).select(*cols)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_bronze_load_from_files_and_empty_warehouse(spark, sf001):
    folder = tempfile.mkdtemp(prefix="strata-files-")
    landing = read_table(spark, sf001, "landing_lines").collect()
    by_file = {}
    for r in landing:
        by_file.setdefault(r.file_path, []).append((r.line_no, r.line))
    for path, lines in by_file.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write("\n".join(text for _, text in sorted(lines)) + "\n")
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-wh-"), "files_test")
    pipeline.init_warehouse(store)
    assert store.table("bronze", "crm_cust_info").count() == 0
    report = pipeline.load_bronze_from_files(store, folder)
    assert {r.file_path for r in report.collect()} == set(by_file)
    got = {r.table_name: (r.loaded, r.rejected)
           for r in report.groupBy("table_name").agg(F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")).collect()}
    want = {r.table_name: (r.loaded, r.rejected)
            for r in loads.load_bronze(spark, sf001).collect()}
    assert got == want


def made_up_extracts(folder: str, locations: list[str]) -> None:
    """Files with headers only, but for the made-up lines of the location extract."""
    for spec in BRONZE_SPECS:
        lines = [",".join(spec.columns)] + (locations if spec is LOC_A101 else [])
        with open(os.path.join(folder, f"{spec.extract}.csv"), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")


def test_every_line_is_loaded_or_rejected_with_its_number(spark):
    folder = tempfile.mkdtemp(prefix="strata-lines-")
    locations = ["", "  "] + [f"AW-{k},US" for k in range(4, 3000)] + ["AW-1,DE,extra"]
    made_up_extracts(folder, locations)
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-wh-"), "lines_test")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several blocks in one file
    try:
        numbered = files.read_extract_csv(spark, folder, LOC_A101).where("cid is not null and reason is null")
        assert numbered.where("cid != concat('AW-', line_no)").count() == 0
        counts = {r.table_name: (r.data_lines, r.loaded, r.rejected) for r in pipeline.load_bronze_from_files(store, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert counts[LOC_A101.table] == (2999, 2996, 3)
    assert [r.line_no for r in store.table("bronze", "quarantine").orderBy("line_no").collect()] == [2, 3, 3000]


def test_files_over_the_error_limit_are_refused_as_a_whole(spark):
    # made-up location files: a rejected line has a single field
    folder = tempfile.mkdtemp(prefix="strata-limit-")
    contents = {"LOC_A101_001.csv": (0, 10), "LOC_A101_002.csv": (0, 11), "LOC_A101_003.csv": (1089, 11), "LOC_A101_004.csv": (1088, 11),
                "LOC_A101_005.csv": (0, 0), "erp/LOC A+101%_6.csv": (1, 0)}
    for name, (good, bad) in contents.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("CID,CNTRY\n" + f"{name[9:12]},US\n" * good + "one field\n" * bad)
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-wh-"), "limit_test")
    report = {r.file_path: tuple(r)[1:] for r in pipeline.load_bronze_from_files(store, folder).collect()}
    table = LOC_A101.table
    assert report == {
        "LOC_A101_001.csv": (table, "loaded", 10, 0, 10, 2), "LOC_A101_002.csv": (table, "refused", 11, 0, 11, 2),
        "LOC_A101_003.csv": (table, "loaded", 1100, 1089, 11, 1091), "LOC_A101_004.csv": (table, "refused", 1099, 0, 11, 1090),
        "LOC_A101_005.csv": (table, "loaded", 0, 0, 0, None), "erp/LOC A+101%_6.csv": (None, "refused", 1, 0, 0, None)}
    assert {(r.cid, r["count"]) for r in store.table("bronze", table).groupBy("cid").count().collect()} == {("003", 1089)}
    assert store.table("bronze", "quarantine").count() == 43


def test_failed_table_keeps_all_tables_and_is_logged(spark, monkeypatch):
    folder, later = tempfile.mkdtemp(prefix="strata-one-"), tempfile.mkdtemp(prefix="strata-two-")
    made_up_extracts(folder, ["AW-1,US", "one field"])
    made_up_extracts(later, ["AW-2,US"])
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-wh-"), "errors_test")
    pipeline.load_bronze_from_files(store, folder)
    audit, write = AuditLog(store), store.write_version

    def fail_at_locations(df, layer, name):
        if name == LOC_A101.table:
            raise OSError("disk full " * 1000)
        return write(df, layer, name)
    monkeypatch.setattr(store, "write_version", fail_at_locations)
    with pytest.raises(OSError):
        pipeline.load_bronze_from_files(store, later, audit=audit)
    assert [r.cid for r in store.table("bronze", LOC_A101.table).collect()] == ["AW-1"]
    assert store.table("bronze", "quarantine").count() == 1
    logged = {r.table_name: r for r in audit.rows().collect()}
    assert logged[LOC_A101.table].status == logged["batch"].status == "failed"
    assert logged[LOC_A101.table].message == "disk full " * 1000


def test_reset_recreates_the_layers_but_keeps_the_audit_log(spark):
    folder = tempfile.mkdtemp(prefix="strata-reset-")
    made_up_extracts(folder, ["AW-1,US", "AW-2,US"])
    store = TableStore(spark, tempfile.mkdtemp(prefix="strata-wh-"), "reset_test")
    pipeline.load_bronze_from_files(store, folder)
    pipeline.load_silver(store, pipeline.bronze_tables(store))
    logged = store.table("audit", "load_audit").count()

    def counts(**options):
        return {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in pipeline.init_warehouse(store, **options).collect()}
    locations = ("bronze", LOC_A101.table)
    assert counts()[locations] == (2, 2)
    assert store.exists("silver", LOC_A101.table)
    assert counts(reset=True)[locations] == (2, 0)
    assert not store.exists("silver", LOC_A101.table) and not store.exists("bronze", "quarantine")
    assert set(counts(reset=True).values()) == {(0, 0)}
    assert store.table("audit", "load_audit").count() == logged
    assert store.table("bronze", LOC_A101.table).schema == LOC_A101.schema
