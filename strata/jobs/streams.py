"""Streaming jobs run to completion over the delivered lines of a folder.

Each job starts its query with an available-now trigger (all data present is processed,
then the query stops), keeps its checkpoint and outputs in a fresh run folder under the
shared folder, and returns the sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import run_dir
from strata.streaming import deliveries as streams

LANDING_FILE = "landing_lines.parquet*"


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = run_dir(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_ingest_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly-once ingestion of delivered sales lines into bronze."""
    out, ckpt = _folders(spark, "stream_ingest")
    streams.run_to_end(streams.start_ingest_sales(
        streams.landing_stream(spark, source_dir, LANDING_FILE), out, ckpt))
    return streams.read_ingested_sales(spark, out)


def stream_resent_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """First arrival and copies of every distinct delivered sales line."""
    out, ckpt = _folders(spark, "stream_dedup")
    streams.run_to_end(streams.start_resent_line_dedup(
        streams.landing_stream(spark, source_dir, LANDING_FILE), out, ckpt))
    return streams.read_resent_line_dedup(spark, out)


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running monthly sales over first arrivals of delivered lines."""
    out, ckpt = _folders(spark, "stream_monthly")
    streams.run_to_end(streams.start_monthly_sales(
        streams.landing_stream(spark, source_dir, LANDING_FILE), out, ckpt))
    return streams.read_monthly_sales(spark, out)


def stream_monthly_sales_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a 35-day lateness limit per delivery; late lines counted."""
    out, ckpt = _folders(spark, "stream_watermark")
    streams.run_to_end(streams.start_monthly_sales_watermark(
        streams.landing_stream(spark, source_dir, LANDING_FILE), out, ckpt,
        lateness_days=35))
    return streams.read_monthly_sales_watermark(spark, out)
