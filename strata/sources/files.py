"""Extract CSV files read straight from storage.

Files are split on LF only and keep every line, blank ones too, with its number. From there
on they are treated like delivered lines: ``strata.sources.landing`` binds and checks them.
A CR at the end of a line is removed unless ``keep_cr`` is set.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources import landing as lines_mod
from strata.sources.specs import BRONZE_SPECS, TableSpec
from strata.sources.tables import written


def path_below(base_uri: str) -> Column:
    """The path of the file that a row comes from, relative to ``base_uri``."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    base = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", base_uri).rstrip("/") + "/"
    start = F.instr(path, base)
    return F.when(start > 0, F.substring(path, start + len(base), F.length(path))).otherwise(path)


def read_lines(spark: SparkSession, base_uri: str) -> DataFrame:
    """Every line of every ``*.csv`` under ``base_uri`` (an absolute path or URI), with the columns
    of delivered lines; ``file_path`` is relative to ``base_uri``.

    Large files are read in several blocks. A line's number is its place in its block plus
    the lines of the blocks before it.
    """
    lines = written(
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv").text(base_uri)
        .select(F.monotonically_increasing_id().alias("line_id"),
                F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
                path_below(base_uri).alias("file_path"),
                F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")), "lines")
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_path", "block").agg(F.min("line_id").alias("first"), F.count("*").alias("n")).select(
        "file_path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(blocks, ["file_path", "block"]).select(
        "line_id", F.lit(None).cast("int").alias("batch_id"), "received_at", "file_path",
        (F.col("line_id") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_extract_csv(spark: SparkSession, base_uri: str, spec: TableSpec, keep_cr: bool = False) -> DataFrame:
    """The data lines of one extract's files under ``base_uri``: where they came from, the
    raw line, the typed bronze columns and ``reason`` (NULL when good)."""
    return lines_mod.bind_extract(lines_mod.data_lines(read_lines(spark, base_uri), keep_cr), spec)


def read_extracts(spark: SparkSession, base_uri: str, keep_cr: bool = False) -> dict[str, DataFrame]:
    """The data lines of all six extracts under ``base_uri``, by table."""
    lines = lines_mod.data_lines(read_lines(spark, base_uri), keep_cr)
    return {spec.table: lines_mod.bind_extract(lines, spec) for spec in BRONZE_SPECS}
