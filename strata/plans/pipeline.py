"""Loads of the warehouse: delivered files to bronze, bronze to silver, and the full
refresh through the quality report and the gold tables.

The tables of a layer are all written before any of them is switched to its new content.
Each step is audited, and a failed one stops the run and is raised: all tables of its layer
and of later ones keep their previous content. Because a replace is all-or-nothing, rerunning a stopped load
from the beginning, or from the table that failed, yields exactly the tables of one clean run.

Later steps read what earlier steps wrote, not their plans, so lineage is cut at every
layer: a lost executor only recomputes the current step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import gold, quality, silver
from strata.plans.audit import AuditLog, LayerRun
from strata.sources import landing as lines_mod
from strata.sources.files import read_lines
from strata.sources.specs import BRONZE_SPECS
from strata.sources.store import TableStore, Version

SILVER_ORDER = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
                "erp_loc_a101", "erp_px_cat_g1v2"]
GOLD_ORDER = ["dim_customers", "dim_products", "fact_sales"]
QUARANTINE = "quarantine"
FILES = "loaded_files"
WAREHOUSE_LAYERS = ("bronze", "silver", "gold")


def _counts(store: TableStore, layer: str, names: list[str]) -> DataFrame:
    parts = [store.table(layer, n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(layer).alias("layer"), F.lit(n).alias("table_name"), "rows")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _replace_together(store: TableStore, audit: AuditLog, run: LayerRun,
                      plans: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]],
                      finished: dict[str, Version] | None = None) -> None:
    """Write every table of a layer, then switch them all. A plan may read the tables
    written before it, which it gets by name. Tables in ``finished`` are not written again."""
    versions = {} if finished is None else finished
    run.rows += sum(version.rows for version in versions.values())

    def write(name: str) -> tuple[int, int]:
        plan = plans[name](lambda other: store.read_version(versions[other]))
        versions[name] = store.write_version(plan, run.layer, name)
        return versions[name].rows, 0

    for name in [n for n in plans if n not in versions]:
        audit.step(run, name, lambda name=name: write(name))
    store.switch(run.layer, versions)
    versions.clear()


def stage_landing(store: TableStore, landing: DataFrame, keep_cr: bool = False) -> DataFrame:
    """Split delivered lines into fields once and keep them, partitioned by extract,
    under the warehouse root; every table load then reads only its own partition."""
    path = f"{store.root}/_staging/landing-{uuid.uuid4().hex[:12]}"
    lines_mod.data_lines(landing, keep_cr).drop("text").write.partitionBy("extract").parquet(path)
    return store.spark.read.parquet(path)


@dataclass(frozen=True)
class ErrorLimit:
    """A file is refused if more of its data lines are rejected than ``lines`` and ``percent`` of them."""
    lines: int = 10
    percent: int = 1


def _file_report(landing: DataFrame, rejected: DataFrame, limit: ErrorLimit | None) -> DataFrame:
    """One row per file: its table, whether it is loaded or refused, and its line counts.

    A file whose name tells no extract is refused.
    """
    tables = F.create_map(*[F.lit(v) for s in BRONZE_SPECS for v in (s.extract, s.table)])
    errors = rejected.groupBy("file_path").agg(F.count(F.lit(1)).alias("errors"), F.min("line_no").alias("first_error"))
    report = (landing.groupBy("file_path").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
              .join(errors, "file_path", "left").withColumn("rejected", F.coalesce("errors", F.lit(0).cast("bigint")))
              .withColumn("table_name", tables[lines_mod.extract_name(F.col("file_path"))]))
    refused = F.col("table_name").isNull()
    if limit:
        refused |= (F.col("rejected") > limit.lines) & (100 * F.col("rejected") > limit.percent * F.col("data_lines"))
    return report.select(
        "file_path", "table_name", F.when(refused, "refused").otherwise("loaded").alias("status"), "data_lines",
        F.when(refused, F.lit(0).cast("bigint")).otherwise(F.col("data_lines") - F.col("rejected")).alias("loaded"),
        "rejected", F.col("first_error").cast("bigint").alias("first_rejected_line"))


def _replace_bronze(store: TableStore, landing: DataFrame, audit: AuditLog | None, keep_cr: bool, limit: ErrorLimit | None) -> None:
    """Replace the six bronze tables, the quarantine and the file report, all at once.

    Rejected lines go to ``bronze.quarantine`` with their file, line number, raw text and first
    failed rule. Files over ``limit`` load no line.
    """
    audit = audit or AuditLog(store)
    with audit.batch("bronze") as run:
        staged = stage_landing(store, landing, keep_cr)
        bound = {spec.extract: lines_mod.bind_extract(staged, spec) for spec in BRONZE_SPECS}
        quarantine = reduce(DataFrame.unionByName, map(lines_mod.rejected_lines, bound.values()))
        versions = {QUARANTINE: store.write_version(quarantine, "bronze", QUARANTINE)}
        rejected = store.read_version(versions[QUARANTINE])
        rejects = {r["extract"]: int(r["count"]) for r in rejected.groupBy("extract").count().collect()}
        versions[FILES] = store.write_version(_file_report(landing, rejected, limit), "bronze", FILES)
        refused = store.read_version(versions[FILES]).where(F.col("status") == "refused").select("file_path")
        for spec in BRONZE_SPECS:
            def load(spec=spec):
                admitted = bound[spec.extract].join(refused, "file_path", "left_anti") if limit else bound[spec.extract]
                versions[spec.table] = store.write_version(lines_mod.good_rows(admitted, spec), "bronze", spec.table)
                return versions[spec.table].rows, rejects.get(spec.extract, 0)
            audit.step(run, spec.table, load)
        store.switch("bronze", versions)


def load_bronze(store: TableStore, landing: DataFrame, audit: AuditLog | None = None, keep_cr: bool = False) -> DataFrame:
    """Replace the six bronze tables with all good lines of every delivered file.

    Returns one row per extract: files, data lines, loaded and rejected counts.
    """
    _replace_bronze(store, landing, audit, keep_cr, None)
    names = store.spark.createDataFrame([(s.extract, s.table) for s in BRONZE_SPECS], "extract string, table_name string")
    files = store.table("bronze", FILES).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), *[F.sum(c).alias(c) for c in ("data_lines", "loaded", "rejected")])
    zero = F.lit(0).cast("bigint")
    return names.join(files, "table_name", "left").select(
        "extract", "table_name", *[F.coalesce(c, zero).alias(c) for c in ("files", "data_lines", "loaded", "rejected")])


def load_bronze_from_files(store: TableStore, base_uri: str, keep_cr: bool = False, audit: AuditLog | None = None,
                           limit: ErrorLimit | None = ErrorLimit()) -> DataFrame:
    """Replace the six bronze tables from the extract CSV files under ``base_uri``.

    A file with more rejected lines than ``limit`` allows is refused as a whole. Returns one row
    per file: its table, status, data lines, loaded and rejected lines, and the number of its
    first rejected line (the header is line 1).
    """
    _replace_bronze(store, read_lines(store.spark, base_uri), audit, keep_cr, limit)
    return store.table("bronze", FILES)


def init_warehouse(store: TableStore, reset: bool = False) -> DataFrame:
    """Create the layers bronze, silver and gold and the empty, typed bronze tables.

    Tables that exist keep their rows, unless ``reset`` is set: then the three layers are dropped first,
    with all their tables. The audit log and the quality reports always stay.
    Returns one row per bronze table with its rows before and after, and one for each other layer.
    """
    before = {s.table: store.table("bronze", s.table).count() if store.exists("bronze", s.table) else 0 for s in BRONZE_SPECS}
    if reset:
        store.drop_layers(WAREHOUSE_LAYERS)
    store.ensure_layers(WAREHOUSE_LAYERS)
    rows = []
    for spec in BRONZE_SPECS:
        if not store.exists("bronze", spec.table):
            store.replace(store.spark.createDataFrame([], spec.schema), "bronze", spec.table)
        table = store.table("bronze", spec.table)
        rows.append(("bronze", spec.table, table.columns, before[spec.table], table.count()))
    rows += [(layer, None, [], 0, 0) for layer in WAREHOUSE_LAYERS[1:]]
    return store.spark.createDataFrame(
        rows, "layer string, table_name string, column_names array<string>, rows_before bigint, rows_after bigint")


def silver_plans(bronze: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    return {
        "crm_cust_info": silver.silver_customers(bronze["crm_cust_info"]),
        "crm_prd_info": silver.silver_products(bronze["crm_prd_info"]),
        "crm_sales_details": silver.silver_sales(bronze["crm_sales_details"]),
        "erp_cust_az12": silver.silver_erp_customers(bronze["erp_cust_az12"], as_of),
        "erp_loc_a101": silver.silver_locations(bronze["erp_loc_a101"], "literal"),
        "erp_px_cat_g1v2": silver.silver_categories(bronze["erp_px_cat_g1v2"], "literal"),
    }


def load_silver(store: TableStore, bronze: dict[str, DataFrame],
                as_of: dt.date = silver.DEFAULT_AS_OF, audit: AuditLog | None = None,
                finished: dict[str, Version] | None = None) -> DataFrame:
    """Replace the six silver tables in order; none reads another's output.

    ``finished`` keeps the tables that a stopped load has written. Give the next load of the same
    bronze rows the same dictionary, and it goes on with the table that failed. A load that ends
    well empties it.

    Returns (table_name, rows) read back from the written tables.
    """
    audit = audit or AuditLog(store)
    plans = silver_plans(bronze, as_of)
    with audit.batch("silver") as run:
        _replace_together(store, audit, run, {name: lambda _, name=name: plans[name] for name in SILVER_ORDER}, finished)
    return _counts(store, "silver", SILVER_ORDER).select("table_name", "rows")


def bronze_tables(store: TableStore) -> dict[str, DataFrame]:
    return {spec.table: store.table("bronze", spec.table) for spec in BRONZE_SPECS}


def write_quality_report(store: TableStore, as_of: dt.date,
                         audit: AuditLog | None = None) -> DataFrame:
    audit = audit or AuditLog(store)
    report = quality.quality_report(bronze_tables(store),
                                    store.table("silver", "crm_sales_details"),
                                    store.table("silver", "crm_prd_info"), as_of)
    with audit.batch("quality") as run:
        _replace_together(store, audit, run, {"quality_report": lambda _: report})
    return store.table("quality", "quality_report")


def load_gold(store: TableStore, audit: AuditLog | None = None) -> DataFrame:
    """Write the dimensions, then the fact from the written dimensions."""
    audit = audit or AuditLog(store)
    def s(name: str) -> DataFrame:
        return store.table("silver", name)

    with audit.batch("gold") as run:
        _replace_together(store, audit, run, {
            "dim_customers": lambda _: gold.dim_customers(s("crm_cust_info"), s("erp_cust_az12"), s("erp_loc_a101")),
            "dim_products": lambda _: gold.dim_products(s("crm_prd_info"), s("erp_px_cat_g1v2")),
            "fact_sales": lambda new: gold.fact_sales(s("crm_sales_details"), new("dim_customers"), new("dim_products"))})
    return _counts(store, "gold", GOLD_ORDER)


def refresh_warehouse(store: TableStore, landing: DataFrame,
                      as_of: dt.date = silver.DEFAULT_AS_OF,
                      audit: AuditLog | None = None) -> DataFrame:
    """Files to bronze, bronze to silver, the quality report, then the gold tables.

    Returns (layer, table_name, rows) for the bronze, silver and gold tables.
    """
    audit = audit or AuditLog(store)
    load_bronze(store, landing, audit)
    load_silver(store, bronze_tables(store), as_of, audit)
    write_quality_report(store, as_of, audit)
    load_gold(store, audit)
    return (_counts(store, "bronze", [s.table for s in BRONZE_SPECS])
            .unionByName(_counts(store, "silver", SILVER_ORDER))
            .unionByName(_counts(store, "gold", GOLD_ORDER)))

