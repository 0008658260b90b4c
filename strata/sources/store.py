"""Warehouse tables in the Spark catalog, replaced atomically.

Each layer is a catalog database; each table is a Parquet table whose data lives in a
versioned folder under the warehouse root. Replacing a table writes the new content
to a fresh folder first (Spark's commit protocol makes that write all-or-nothing) and
only then points the table at it with one catalog operation. A job that dies while
writing leaves the table on its previous, complete content, so a rerun can start from
the beginning and produces the same tables without duplicates.

Old versions are left in place; removing them is an operator's decision.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold", "quality", "audit")


@dataclass(frozen=True)
class Version:
    """Written content of a table."""
    location: str
    schema: T.StructType
    rows: int


class TableStore:
    """Catalog databases ``<prefix>_<layer>`` backed by folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "strata"):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", prefix):
            raise ValueError(f"invalid database prefix {prefix!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def ensure_layers(self, layers=LAYERS) -> None:
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                           f"LOCATION '{self.root}/_databases/{layer}'")

    def drop_layers(self, layers: Sequence[str]) -> None:
        """Drop layers with their tables. The tables' files lie outside the databases' own folders and stay."""
        for layer in layers:
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database(layer)}` CASCADE")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def _new_location(self, layer: str, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/{layer}/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def replace(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace a table with ``df``; returns the number of rows written.

        The rows are counted while writing (an observed metric), not by a second scan.
        If the write fails, the table keeps its previous content and the error is
        raised.
        """
        version = self.write_version(df, layer, name)
        self.switch(layer, {name: version})
        return version.rows

    def write_version(self, df: DataFrame, layer: str, name: str) -> Version:
        """Write ``df`` as the next content of a table, which shows it only after ``switch``."""
        self.ensure_layers([layer])
        location = self._new_location(layer, name)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
        return Version(location, df.schema, int(obs.get["rows"]))

    def read_version(self, version: Version) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(version.location)

    def switch(self, layer: str, versions: dict[str, Version]) -> None:
        """Show new content in several tables. If one can't be switched, all go back."""
        before = {name: (self._location(layer, name), self.table(layer, name).schema) if self.exists(layer, name) else None
                  for name in versions}
        switched = []
        try:
            for name, version in versions.items():
                self._point(layer, name, version.location, version.schema)
                switched.append(name)
        except BaseException:
            for name in switched:
                if before[name]:
                    self._point(layer, name, *before[name])
                else:
                    self.spark.sql(f"DROP TABLE {self.qualified(layer, name)}")
            raise

    def _location(self, layer: str, name: str) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").collect()
        return next(r["data_type"] for r in described if r["col_name"] == "Location")

    def _create(self, layer: str, name: str, location: str, schema) -> None:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {self.qualified(layer, name)} ({ddl}) USING parquet LOCATION '{location}'")

    def _point(self, layer: str, name: str, location: str, schema) -> None:
        """Show the content of ``location`` as the table. If that fails, the old table comes back."""
        if not self.exists(layer, name):
            self._create(layer, name, location, schema)
            return
        target, current = self.qualified(layer, name), self.table(layer, name).schema
        if [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in schema]:
            self.spark.sql(f"ALTER TABLE {target} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(f"{self.database(layer)}.{name}")
            return
        before = self._location(layer, name)
        self.spark.sql(f"DROP TABLE {target}")
        try:
            self._create(layer, name, location, schema)
        except Exception:
            self._create(layer, name, before, current)
            raise

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Append rows (each append commits as a whole, so readers never see half)."""
        self.ensure_layers([layer])
        if not self.exists(layer, name):
            self._create(layer, name, self._new_location(layer, name), df.schema)
        df.write.mode("append").insertInto(self.qualified(layer, name))

    def has_blocks(self, layer: str, name: str) -> bool:
        return self.exists(layer, f"{name}_blocks")

    def blocks(self, layer: str, name: str, only: DataFrame | None = None) -> DataFrame:
        """A table kept in blocks, or only those blocks whose number is in ``only``.

        The table ``<name>_blocks`` says where the current version of each block lies.
        """
        places = self.table(layer, f"{name}_blocks")
        if only is not None:
            places = places.join(only.toDF("block"), "block", "left_semi")
        rows = places.collect()  # one row for each block
        schema = T.StructType.fromJson(json.loads(self.table(layer, f"{name}_blocks").first()["schema"]))
        if not rows:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{r['location']}/block={r['block']}" for r in rows])

    def replace_blocks(self, df: DataFrame, layer: str, name: str, block_col: str) -> None:
        """Replace the blocks present in ``df``; all others stay as they are.

        Partition ``df`` by ``block_col`` first, or every task writes a file for each block it meets.
        The new blocks are written beside the old ones. Replacing the small table of
        locations then switches all of them at once, so a stop at any point leaves the
        table either old or new.
        """
        location = self._new_location(layer, name)
        df.withColumn("block", F.col(block_col).cast("bigint")).write.partitionBy("block").parquet(location)
        fresh = self.spark.read.schema("block bigint").parquet(location).distinct()
        places = fresh.select("block", F.lit(location).alias("location"), F.lit(df.schema.json()).alias("schema"))
        if self.has_blocks(layer, name):
            places = self.table(layer, f"{name}_blocks").join(fresh, "block", "left_anti").unionByName(places)
        self.replace(places.coalesce(1), layer, f"{name}_blocks")

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a fresh staging folder under the root and read it back, so a
        later write may replace the tables ``df`` was computed from."""
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def add_columns(self, layer: str, name: str, columns: dict[str, str]) -> None:
        """Append nullable columns in place; existing rows read NULL in them. Adding a
        column that already exists fails and leaves the table unchanged."""
        existing = {c.lower() for c in self.table(layer, name).columns}
        clash = [c for c in columns if c.lower() in existing]
        if clash:
            raise ValueError(f"columns already exist: {clash}")
        cols = ", ".join(f"`{c}` {t}" for c, t in columns.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} ADD COLUMNS ({cols})")
