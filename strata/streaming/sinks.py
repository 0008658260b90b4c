"""Idempotent per-epoch sinks and readers for changelog-style outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.rows import first_per_key

EPOCH = "epoch"


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch to ``path/epoch=<id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")


def read_epochs(spark: SparkSession, path: str, schema) -> DataFrame:
    """All committed micro-batches of a sink (empty when nothing was written yet)."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # no epoch written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key in an update-mode changelog."""
    return first_per_key(changes, keys, [F.col(EPOCH).desc()]).drop(EPOCH)
