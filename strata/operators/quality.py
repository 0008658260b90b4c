"""Data-quality checks and profiles.

A *check* returns the offending rows or groups; an empty result is a pass. A *profile*
returns distinct values with their row counts. Checks that look at one table are
written as predicates (``*_violation`` columns), so a suite can evaluate many of them
in a single aggregation pass over the table instead of one scan per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import clean_text, trim_spaces, visible_len


# ------------------------------------------------------------------ predicates

def whitespace_violation(c: Column) -> Column:
    """The value differs from itself trimmed of spaces (NULL passes)."""
    return c != trim_spaces(c)


def date_range_violation(c: Column, low: dt.date, high: dt.date) -> Column:
    """The date lies before ``low`` or after ``high`` (NULL passes)."""
    return (c < F.lit(low)) | (c > F.lit(high))


def length_violation(c: Column, n: int) -> Column:
    """The length ignoring trailing spaces is not ``n`` (NULL passes)."""
    return visible_len(c) != n


def consistency_violation(sales: Column, quantity: Column, price: Column) -> Column:
    """Any amount missing or not positive, or sales != quantity x price (also if that overflows)."""
    broken = (sales.isNull() | quantity.isNull() | price.isNull()
              | (sales <= 0) | (quantity <= 0) | (price <= 0)
              | ~sales.eqNullSafe(F.try_multiply(quantity, price)))
    return F.coalesce(broken, F.lit(False))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# -------------------------------------------------------------------- checks

def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Each duplicated key with its row count, and the NULL key even if it occurs once."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
              .where((F.col("rows") > 1) | F.col(key).isNull()))


def primary_key_violations(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Number of rows whose key is NULL or shared with another row: one row out, or one for
    each group of ``by`` that has such rows."""
    groups = df.groupBy(*by, key).agg(F.count(F.lit(1)).alias("rows")).where((F.col("rows") > 1) | F.col(key).isNull())
    return groups.groupBy(*by).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))


def check_whitespace(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and failing value, the rows whose value has leading or trailing
    spaces. The columns are unpivoted so one scan checks all of them."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("__kv")).select("__kv.*")
    return (long.where(whitespace_violation(F.col("value")))
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def profile_values(df: DataFrame, columns: Sequence[str], table_name: str | None = None
                   ) -> DataFrame:
    """Distinct raw values per column with their row counts (NULL is one value)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("__kv")).select("__kv.*")
    out = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def profile_lengths(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Distinct raw values with their full and visible lengths, exposing CR and
    padding that do not show when printed."""
    return profile_values(df, columns, table_name).select(
        "table_name", "column_name", "value",
        F.length("value").alias("char_length"),
        F.length(clean_text(F.col("value"))).alias("visible_length"),
        "rows")


def profile_trimmed_lengths(df: DataFrame, column: str) -> DataFrame:
    """Values grouped on their space-trimmed form, with its length."""
    t = trim_spaces(F.col(column))
    return df.groupBy(t.alias("trimmed_value")).agg(F.count(F.lit(1)).alias("rows")) \
        .select("trimmed_value", F.length("trimmed_value").alias("trimmed_length"), "rows")


def check_date_range(df: DataFrame, column: str, low: dt.date, high: dt.date) -> DataFrame:
    """Rows dated outside [low, high]; a plain predicate, so Parquet skips row groups
    whose statistics lie inside the range."""
    return df.where(date_range_violation(F.col(column), low, high))


def check_length(df: DataFrame, column: str, n: int, length_col: str) -> DataFrame:
    """Each row whose value is not ``n`` characters long, with that length."""
    return df.where(length_violation(F.col(column), n)).select(
        column, visible_len(F.col(column)).alias(length_col))


def find_by_suffix(df: DataFrame, column: str, suffix: str) -> DataFrame:
    """Rows whose value ends in ``suffix`` in any letter case, whatever the prefix."""
    return df.where(F.lower(F.col(column)).endswith(suffix.lower()))


def count_distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` counting NULL as one more value when present."""
    return (F.countDistinct(c)
            + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).cast("bigint")


def check_date_order(df: DataFrame, earlier: str, *later: str) -> Column:
    """Predicate: ``earlier`` is after any of the ``later`` dates (NULLs pass)."""
    cond = F.lit(False)
    for col in later:
        cond = cond | _true(F.col(earlier) > F.col(col))
    return cond
