"""Readers for tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.session import run_dir


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def known_schemas() -> dict[str, T.StructType]:
    """Declared schemas of the warehouse's input tables (no footer inference needed)."""
    from strata.sources.specs import BRONZE_SPECS, LANDING_SCHEMA
    schemas = {spec.table: spec.schema for spec in BRONZE_SPECS}
    schemas["landing_lines"] = LANDING_SCHEMA
    return schemas


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the folder that all executors share and read it back.

    Later steps then neither recompute it nor depend on an executor that may be lost. The
    files stay for as long as results may read them; the retention rule of that folder
    removes them.
    """
    path = f"{run_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema when it is known; Catalyst prunes its
    columns and pushes filters into the scan."""
    reader = spark.read
    schema = known_schemas().get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six bronze tables by name."""
    from strata.sources.specs import BRONZE_SPECS
    return {spec.table: read_table(spark, source_dir, spec.table) for spec in BRONZE_SPECS}
