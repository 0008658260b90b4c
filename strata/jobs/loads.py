"""Load, ingestion and table-maintenance jobs.

Jobs that write tables create a fresh warehouse under the shared folder for each run
(see ``strata.session.run_dir``), so repeated or concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.model import new_store
from strata.plans import pipeline
from strata.plans.audit import AuditLog
from strata.plans.restructure import restructure_table, sales_restructure_columns
from strata.plans.silver import DEFAULT_AS_OF
from strata.session import run_dir
from strata.sources import landing as lines
from strata.sources.specs import BRONZE_SPECS, CUST_INFO, SALES_DETAILS
from strata.sources.tables import read_table


def _landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landing_lines")


def _bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {s.table: read_table(spark, source_dir, s.table) for s in BRONZE_SPECS}


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the six bronze tables from every delivered file; per-extract counts."""
    store = new_store(spark, "load_bronze")
    return pipeline.load_bronze(store, _landing(spark, source_dir))


def warehouse_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset a warehouse whose bronze layer holds the given tables; rows per table before and after."""
    store = new_store(spark, "warehouse_init")
    for name, table in _bronze(spark, source_dir).items():
        store.replace(table, "bronze", name)
    return pipeline.init_warehouse(store, reset=True)


def _ingest(spark: SparkSession, source_dir: str, spec, extra: list[str]) -> DataFrame:
    store = new_store(spark, f"ingest_{spec.extract.lower()}")
    staged = pipeline.stage_landing(store, _landing(spark, source_dir).where(
        F.col("file_path").contains(f"/{spec.extract}_")))
    bound = lines.bind_extract(staged, spec)
    store.replace(lines.rejected_lines(bound), "bronze", f"{spec.table}_rejects")
    return bound.where(F.col("reason").isNull()).select(
        "file_path", "line_no", *extra, *spec.columns)


def ingest_sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze sales rows of the delivered sales files, with file and line."""
    return _ingest(spark, source_dir, SALES_DETAILS, ["batch_id"])


def ingest_customer_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze customer rows of the delivered customer files."""
    return _ingest(spark, source_dir, CUST_INFO, ["batch_id", "received_at"])


def reject_quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected data lines per delivered file and first failed rule."""
    return lines.reasons_by_file(lines.data_lines(_landing(spark, source_dir)))


def validate_delivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header, line-ending and line-count checks per delivered file."""
    return lines.validate_files(_landing(spark, source_dir))


def add_bronze_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add two nullable columns to the stored bronze customer table, in place."""
    store = new_store(spark, "add_columns")
    store.replace(read_table(spark, source_dir, "crm_cust_info"), "bronze", "crm_cust_info")
    store.add_columns("bronze", "crm_cust_info",
                      {"cst_segment": "STRING", "cst_updated_at": "TIMESTAMP_NTZ"})
    return store.table("bronze", "crm_cust_info")


def restructure_bronze_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the stored bronze sales table with business names and typed amounts."""
    store = new_store(spark, "restructure")
    store.replace(read_table(spark, source_dir, "crm_sales_details"), "bronze",
                  "crm_sales_details")
    return restructure_table(store, "bronze", "crm_sales_details",
                             sales_restructure_columns())


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six silver tables from the bronze tables; rows per table."""
    store = new_store(spark, "load_silver")
    return pipeline.load_silver(store, _bronze(spark, source_dir), DEFAULT_AS_OF)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files to bronze, silver, quality report and gold; rows per table written."""
    store = new_store(spark, "refresh")
    return pipeline.refresh_warehouse(store, _landing(spark, source_dir), DEFAULT_AS_OF)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of one bronze load from the delivered files and the silver load
    that follows it."""
    store = new_store(spark, "audit")
    audit = AuditLog(store)
    pipeline.load_bronze(store, _landing(spark, source_dir), audit)
    pipeline.load_silver(store, pipeline.bronze_tables(store), DEFAULT_AS_OF, audit)
    return audit.rows()


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: sales lines arriving more than 30 days after their order date."""
    from strata.plans.deliveries import late_arrivals
    landing = _landing(spark, source_dir).where(F.col("file_path").contains("/sales_details_"))
    bound = lines.bind_extract(lines.data_lines(landing), SALES_DETAILS)
    return late_arrivals(bound.where(F.col("reason").isNull()), 30)


def delivery_quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reject counts by rule, reject rate and CRLF share per delivery batch and extract."""
    return lines.quality_by_delivery(_landing(spark, source_dir))
