"""Descriptions of the warehouse's data: a column catalogue, and what cleansing changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import NOT_AVAILABLE
from strata.plans import silver

RAW = "raw_"
COMPACT_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _exploded(summary: DataFrame, columns: list[dict[str, Column]]) -> DataFrame:
    """One row for each of ``columns``, from a one-row summary that holds the values of all."""
    rows = F.array(*[F.struct(*[value.alias(name) for name, value in column.items()]) for column in columns])
    return summary.select(F.explode(rows).alias("row")).select("row.*")


def describe_column(df: DataFrame, layer: str, table: str, position: int) -> DataFrame:
    """One row about the column at ``position``: type, rows, NULLs, exact distinct values and range."""
    field = df.schema.fields[position - 1]
    values = df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    return values.agg(
        F.coalesce(F.sum("n"), none).alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), none).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("value").cast("string").alias("min_value"), F.max("value").cast("string").alias("max_value"),
    ).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(position).alias("position"), F.lit(field.name).alias("column_name"),
             F.lit(field.dataType.simpleString().upper()).alias("data_type"), "rows", "nulls", "distinct_values", "min_value", "max_value")


def describe_columns(df: DataFrame, layer: str, table: str) -> DataFrame:
    """One row per column.

    Each column is read and grouped by itself. Counting the distinct values of all columns in one aggregation
    would copy every row once for each column.
    """
    return reduce(DataFrame.unionByName, [describe_column(df, layer, table, i + 1) for i in range(len(df.columns))])


def data_catalog(tables: Iterable[tuple[str, str, DataFrame]]) -> DataFrame:
    """The columns of all ``(layer, name, table)``."""
    return reduce(DataFrame.unionByName, [describe_columns(df, layer, name) for layer, name, df in tables])


def with_sources(bronze: dict[str, DataFrame], as_of: dt.date = silver.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The silver tables, each row beside the bronze row it was made from (columns ``raw_<name>``)."""
    rows = {name: df.withColumns({RAW + c: F.col(c) for c in df.columns}) for name, df in bronze.items()}
    carry = {name: [RAW + c for c in df.columns] for name, df in bronze.items()}
    cleanse = {
        "crm_cust_info": silver.silver_customers, "crm_prd_info": silver.silver_products, "crm_sales_details": silver.silver_sales,
        "erp_cust_az12": lambda df, carry: silver.silver_erp_customers(df, as_of, carry=carry),
        "erp_loc_a101": silver.silver_locations, "erp_px_cat_g1v2": silver.silver_categories}
    return {name: step(rows[name], carry=carry[name]) for name, step in cleanse.items()}


def cleansing_impact(bronze: dict[str, DataFrame], as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    """For every column that both layers have: values kept, changed, lost, filled and absent.

    Values are compared as text. NULL, ``n/a`` and text of spaces and line ends count as missing.
    """
    def as_text(name: str) -> Column:
        return F.date_format(name, "yyyyMMdd") if name in COMPACT_DATES else F.col(name).cast("string")

    def missing(value: Column) -> Column:
        return F.coalesce((value == NOT_AVAILABLE) | value.rlike(r"\A[ \r\n]*\z"), F.lit(True))

    parts = []
    for table, df in with_sources(bronze, as_of).items():
        shared = [c for c in bronze[table].columns if c in df.columns]
        counts = []
        for i, c in enumerate(shared):
            old, new = F.col(RAW + c).cast("string"), as_text(c)
            both = ~missing(old) & ~missing(new)
            counts += [F.count_if(test).alias(f"{name}{i}") for name, test in {
                "kept": both & old.eqNullSafe(new), "changed": both & ~old.eqNullSafe(new), "lost": ~missing(old) & missing(new),
                "filled": missing(old) & ~missing(new), "absent": missing(old) & missing(new)}.items()]
        parts.append(_exploded(df.agg(F.count(F.lit(1)).alias("rows"), *counts), [
            {"table_name": F.lit(table), "column_name": F.lit(c), "rows": F.col("rows"),
             **{name: F.col(f"{name}{i}") for name in ("kept", "changed", "lost", "filled", "absent")}} for i, c in enumerate(shared)]))
    return reduce(DataFrame.unionByName, parts)
