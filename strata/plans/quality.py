"""The data-quality suite and the reconciliation checks between sources.

``quality_report`` evaluates thirteen checks over six tables. Row-level checks of one
table are fused into a single aggregation (one scan per table, ``count_if`` per check);
primary-key checks add one grouped count each. The result is a small table of
violation counts meant to be written after every load.
"""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators import quality as q
from strata.plans import silver
from strata.plans.silver import DEFAULT_AS_OF, EARLIEST_BIRTHDATE

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "violations"]


def _row_checks(df: DataFrame, table: str, checks: list[tuple[str, str, object]],
                groups: DataFrame | None) -> DataFrame:
    """One scan of ``df``: count rows failing each (check, column, predicate), in each of ``groups``."""
    by = groups.columns if groups is not None else []
    counts = df.groupBy(*by).agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"c{i}")
                                   for i, (_, _, pred) in enumerate(checks)])
    if by:
        counts = groups.join(counts, by, "left")
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"),
                              F.lit(check).alias("check_name"),
                              F.lit(column).alias("column_name"),
                              F.coalesce(f"c{i}", F.lit(0)).cast("bigint").alias("violations"))
                     for i, (check, column, _) in enumerate(checks)])
    return counts.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def _key_check(df: DataFrame, table: str, key: str, groups: DataFrame | None) -> DataFrame:
    by = groups.columns if groups is not None else []
    counts = q.primary_key_violations(df, key, by)
    if by:
        counts = groups.join(counts, by, "left")
    return counts.select(
        *by, F.lit(table).alias("table_name"), F.lit("primary_key").alias("check_name"),
        F.lit(key).alias("column_name"), F.coalesce("violations", F.lit(0).cast("bigint")).alias("violations"))


def quality_report(bronze: dict[str, DataFrame], silver_sales: DataFrame,
                   silver_products: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   groups: DataFrame | None = None) -> DataFrame:
    """Violation counts per table, check and column (exactly thirteen rows).

    With ``groups``, there are thirteen rows for each of its rows. All tables must have its columns,
    and keys need to be unique only inside a group.
    """
    cust = bronze["crm_cust_info"]
    parts = [
        _key_check(cust, "crm_cust_info", "cst_id", groups),
        _row_checks(cust, "crm_cust_info", [
            ("whitespace", c, q.whitespace_violation(F.col(c)))
            for c in ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")], groups),
        _row_checks(bronze["erp_cust_az12"], "erp_cust_az12", [
            ("date_range", "bdate",
             q.date_range_violation(F.col("bdate"), EARLIEST_BIRTHDATE, as_of))], groups),
        _row_checks(bronze["erp_loc_a101"], "erp_loc_a101", [
            ("length", "cid", q.length_violation(F.col("cid"), 11))], groups),
        _row_checks(bronze["erp_px_cat_g1v2"], "erp_px_cat_g1v2", [
            ("whitespace", c, q.whitespace_violation(F.col(c))) for c in ("cat", "subcat")], groups),
        _row_checks(silver_sales, "crm_sales_details", [
            ("date_order", "sls_order_dt",
             q.check_date_order(silver_sales, "sls_order_dt", "sls_ship_dt", "sls_due_dt")),
            ("consistency", "sls_sales",
             q.consistency_violation(F.col("sls_sales"), F.col("sls_quantity"),
                                     F.col("sls_price")))], groups),
        _row_checks(silver_products, "crm_prd_info", [
            ("date_order", "prd_end_dt", F.col("prd_end_dt") < F.col("prd_start_dt"))], groups),
        _key_check(silver_products.where(F.col("prd_end_dt").isNull()), "crm_prd_info",
                   "prd_key_order", groups),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*(groups.columns if groups is not None else []), *REPORT_COLUMNS)


def quality_report_trend(delivered: dict[str, DataFrame], batches: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The quality report of every delivery by itself, with violation rates and their change.

    ``delivered`` has the good bronze rows of all deliveries with their ``batch_id``, and ``batches`` one row per
    ``batch_id``. The change is measured against the last earlier delivery that brought rows of the table.
    """
    report = quality_report(
        delivered, silver.silver_sales(delivered["crm_sales_details"], carry=["batch_id"]),
        silver.silver_products(delivered["crm_prd_info"], carry=["batch_id"], within=["batch_id"]), as_of, batches)
    sizes = reduce(DataFrame.unionByName, [
        df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name)) for name, df in delivered.items()])
    earlier = (Window.partitionBy("table_name", "check_name", "column_name").orderBy("batch_id")
               .rowsBetween(Window.unboundedPreceding, -1))  # one row for each delivery
    return (report.join(sizes, ["batch_id", "table_name"], "left")
            .withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))
            .withColumn("violation_rate", F.when(F.col("rows") > 0, F.col("violations") / F.col("rows")))
            .withColumn("rate_change", F.col("violation_rate") - F.last("violation_rate", ignorenulls=True).over(earlier))
            .select("batch_id", *REPORT_COLUMNS[:3], "rows", "violations", "violation_rate", "rate_change"))


def check_date_order(sales: DataFrame) -> DataFrame:
    """Cleansed sales lines ordered after they shipped or after they were due."""
    after_ship = F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False))
    after_due = F.coalesce(F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False))
    return sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                        "sls_ship_dt", "sls_due_dt", after_ship.alias("after_ship"),
                        after_due.alias("after_due")) \
        .where(F.col("after_ship") | F.col("after_due"))


def check_consistency(sales: DataFrame) -> DataFrame:
    """Cleansed sales lines whose amounts are missing, not positive or do not multiply."""
    return sales.where(q.consistency_violation(
        F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_sales", "sls_quantity", "sls_price")


def profile_code_values(cust: DataFrame, erp: DataFrame, cats: DataFrame) -> DataFrame:
    """Distinct raw values of the coded columns with their row counts."""
    return (q.profile_values(cust, ["cst_marital_status", "cst_gndr"], "crm_cust_info")
            .unionByName(q.profile_values(erp, ["gen"], "erp_cust_az12"))
            .unionByName(q.profile_values(cats, ["cat", "subcat", "maintenance"],
                                          "erp_px_cat_g1v2")))


def profile_value_lengths(erp: DataFrame, loc: DataFrame, cats: DataFrame) -> DataFrame:
    """Distinct raw ERP text values with their full and visible lengths."""
    return (q.profile_lengths(erp, ["gen"], "erp_cust_az12")
            .unionByName(q.profile_lengths(loc, ["cntry"], "erp_loc_a101"))
            .unionByName(q.profile_lengths(cats, ["maintenance"], "erp_px_cat_g1v2")))


def preview_customer_cleansing(cust: DataFrame) -> DataFrame:
    """Every raw customer row with its old codes beside the decoded ones; nothing is written.

    The codes are compared in any letter case and without trailing spaces, but with leading ones.
    """
    def decode(column: str, labels: dict[str, str]) -> Column:
        code, out = F.upper(F.rtrim(F.col(column))), F.lit(text.NOT_AVAILABLE)
        for value, label in labels.items():
            out = F.when(code == value, label).otherwise(out)
        return out
    return preview(cust, {"cst_marital_status": decode("cst_marital_status", {"M": "Married", "S": "Single"}),
                          "cst_gndr": decode("cst_gndr", {"F": "Female", "M": "Male"})})


def preview(df: DataFrame, rules: dict[str, Column], keep_old: bool = True) -> DataFrame:
    """``df`` with the columns in ``rules`` replaced by their new values, each behind its old one
    (``<column>_old``) if ``keep_old`` is set."""
    columns = []
    for c in df.columns:
        if c in rules and keep_old:
            columns.append(F.col(c).alias(f"{c}_old"))
        columns.append(rules[c].alias(c) if c in rules else F.col(c))
    return df.select(*columns)


def preview_country_cleansing(loc: DataFrame) -> DataFrame:
    """Each distinct raw country beside both cleansing rules; nothing is written."""
    return loc.groupBy(F.col("cntry").alias("cntry_old")).agg(
        F.count(F.lit(1)).alias("rows")).select(
        "cntry_old",
        text.standardize_country_literal(F.col("cntry_old")).alias("cntry_new"),
        text.standardize_country(F.col("cntry_old")).alias("cntry_corrected"),
        "rows")


def draft_shape_decoders(erp: DataFrame, loc: DataFrame, cats: DataFrame) -> DataFrame:
    """The draft length-and-letter decoders applied to each distinct raw value."""
    def decoded(df, column, rules, default):
        prof = q.profile_values(df, [column])
        return prof.select("column_name", "value",
                           F.when(F.col("value").isNull(),
                                  F.lit(None if default is None else text.NOT_AVAILABLE))
                           .otherwise(text.decode_by_shape(F.col("value"), rules, default))
                           .cast("string").alias("decoded"),
                           "rows")
    return (decoded(erp, "gen", text.DRAFT_GENDER_RULES, text.NOT_AVAILABLE)
            .unionByName(decoded(loc, "cntry", text.DRAFT_COUNTRY_RULES, text.NOT_AVAILABLE))
            .unionByName(decoded(cats, "maintenance", text.DRAFT_MAINTENANCE_RULES, None)))


def orphan_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines whose customer id has no cleansed customer, per id (NULL included)."""
    ids = customers.select(F.col("cst_id").alias("__id")).distinct()
    orphans = sales.join(ids, sales["sls_cust_id"] == ids["__id"], "left_anti")
    return orphans.groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sls_sales"), F.lit(0).cast("bigint")).alias("total_sales"))


def orphan_sales_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines whose product number matches no current product, per product number,
    with a hint whether a case- and space-insensitive match exists."""
    numbers = products.select(F.col("product_number").alias("__pn")).distinct()
    orphans = sales.join(numbers, sales["sls_prd_key"] == numbers["__pn"], "left_anti")
    per_key = orphans.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("lines"))
    upper = products.select(F.upper("product_number").alias("__up")).distinct() \
        .withColumn("__hit", F.lit(True))
    return (per_key.join(upper, F.upper(text.trim_spaces(F.col("sls_prd_key")))
                         == upper["__up"], "left")
            .select("sls_prd_key", "lines",
                    F.coalesce("__hit", F.lit(False)).alias("close_match")))


def products_without_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions whose category id has no category row, per category id."""
    ids = categories.select(F.col("id").alias("__id")).distinct()
    missing = products.join(ids, products["prd_cat_id"] == ids["__id"], "left_anti")
    return missing.groupBy("prd_cat_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("prd_key_order").alias("products"))


def _key_overlap(left: DataFrame, right: DataFrame, left_name: str, right_name: str
                 ) -> DataFrame:
    a = left.select(F.col("k").alias("a")).where(F.col("a").isNotNull()).distinct()
    b = right.select(F.col("k").alias("b")).where(F.col("b").isNotNull()).distinct()
    joined = a.join(b, a["a"] == b["b"], "full")
    return joined.agg(
        F.count_if(F.col("b").isNull()).cast("bigint").alias("only_left"),
        F.count_if(F.col("a").isNull()).cast("bigint").alias("only_right"),
        F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull()).cast("bigint")
        .alias("both")).select(F.lit(left_name).alias("left_source"),
                               F.lit(right_name).alias("right_source"), "*")


def crm_erp_customer_match(customers: DataFrame, erp: DataFrame, loc: DataFrame
                           ) -> DataFrame:
    """Counts of customer keys present in CRM only, ERP only, or both."""
    crm = customers.select(F.col("cst_key").alias("k"))
    return (_key_overlap(crm, erp.select(F.col("cid").alias("k")), "crm", "erp_customers")
            .unionByName(_key_overlap(crm, loc.select(F.col("cid").alias("k")), "crm",
                                      "erp_locations")))


def gender_conflicts(customers: DataFrame, erp: DataFrame) -> DataFrame:
    """Customers whose CRM and ERP genders are both known and disagree."""
    e = erp.select(F.col("cid"), F.col("gen").alias("erp_gender")).distinct()
    joined = customers.join(e, customers["cst_key"] == e["cid"])
    na = text.NOT_AVAILABLE
    return joined.where((F.col("cst_gndr") != na) & (F.col("erp_gender") != na)
                        & (F.col("cst_gndr") != F.col("erp_gender"))).select(
        "cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"), "erp_gender")


def customers_without_orders(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Cleansed customers with no sales line."""
    buyers = sales.select(F.col("sls_cust_id").alias("__id")).where(
        F.col("__id").isNotNull())
    return customers.join(buyers, customers["cst_id"] == buyers["__id"], "left_anti") \
        .select("cst_id", "cst_key", "cst_create_date")


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Exactly repeated raw sales lines with their number of copies.

    Lines are spread before they are grouped: hardly any repeat, so grouping them as they are read
    would only hold a whole part of the table in memory.
    """
    cols = raw_sales.columns
    return raw_sales.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)


def order_header_conflicts(sales: DataFrame) -> DataFrame:
    """Orders whose lines disagree on customer or order date (NULL is a value).

    An order has few lines, so they are brought together before any is grouped.
    """
    lines = sales.where(F.col("sls_ord_num").isNotNull()).select("sls_ord_num", "sls_cust_id", "sls_order_dt")
    per_order = lines.repartition("sls_ord_num").groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines"),
        q.count_distinct_with_null("sls_cust_id").alias("customers"),
        q.count_distinct_with_null("sls_order_dt").alias("order_dates"))
    return per_order.where((F.col("customers") > 1) | (F.col("order_dates") > 1))


def product_version_overlaps(raw_products: DataFrame) -> DataFrame:
    """Raw versions whose interval is inverted or overlaps the next version's start
    (versions of a key in start order; a key with many versions is split across
    tasks)."""
    from strata.operators.sequence import neighbours
    from strata.plans.silver import version_order
    dated = raw_products.where(F.col("prd_key").isNotNull()
                               & F.col("prd_start_dt").isNotNull())
    seq = neighbours(dated, ["prd_key"], version_order(), ["prd_start_dt"])
    inverted = F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False))
    overlap = F.col("has_next") & (
        F.col("prd_end_dt").isNull()
        | F.coalesce(F.col("prd_end_dt") >= F.col("next_prd_start_dt"), F.lit(False)))
    problem = F.when(inverted, "inverted").when(overlap, "overlap")
    return seq.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
                      F.col("next_prd_start_dt").alias("next_start_dt"),
                      problem.alias("problem")).where(F.col("problem").isNotNull())
