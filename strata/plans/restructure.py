"""Schema changes of stored tables that keep every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parse import parse_bigint
from strata.sources.store import TableStore


def restructure_table(store: TableStore, layer: str, name: str,
                      columns: list[tuple[str, Column]]) -> DataFrame:
    """Rewrite a table with new column order, names and types, keeping all rows.

    ``columns`` lists (new name, expression over the old table). The new content is
    written completely before the table is switched to it, so a failed rewrite keeps
    the old table.
    """
    old = store.table(layer, name)
    store.replace(old.select(*[expr.alias(new) for new, expr in columns]), layer, name)
    return store.table(layer, name)


def sales_restructure_columns() -> list[tuple[str, Column]]:
    """Sales details renamed to business names, amounts retyped to BIGINT (text that is
    not an integer becomes NULL; the row stays)."""
    return [
        ("order_number", F.col("sls_ord_num")),
        ("customer_id", F.col("sls_cust_id").cast("bigint")),
        ("product_number", F.col("sls_prd_key")),
        ("order_date", F.col("sls_order_dt")),
        ("ship_date", F.col("sls_ship_dt")),
        ("due_date", F.col("sls_due_dt")),
        ("sales_amount", parse_bigint(F.col("sls_sales"))),
        ("quantity", parse_bigint(F.col("sls_quantity"))),
        ("unit_price", parse_bigint(F.col("sls_price"))),
    ]
