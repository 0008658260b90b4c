"""Edge vectors of the cleansing expressions, worked out by hand from the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import text
from strata.functions.amounts import repair_price, repair_sales
from strata.functions.parse import parse_bigint, parse_compact_date


def _one(spark, col_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


def test_split_product_key(spark):
    keys = ["CO-RF-FR-R92B-58", "ABC-DE-F", "AB-CD", "AB-CD-", None]
    cat = _one(spark, lambda c: text.split_product_key(c)[0], keys)
    num = _one(spark, lambda c: text.split_product_key(c)[1], keys)
    assert cat == ["CO-RF", "ABC-D", "AB-CD", "AB-CD", None]
    assert num == ["FR-R92B-58", "F", "AB-CD", "", None]


def test_hyphenate_name(spark):
    names = ["Road Frame - 58", "Helmet- Red", "Sport Helmet- Red", "a     b", "Plain"]
    assert _one(spark, text.hyphenate_name, names) == [
        "Road-Frame-58", "Helmet--Red", "Sport-Helmet-Red", "a--b", "Plain"]


def test_compact_dates(spark):
    values = ["20101229", "0", "20100230", "32154", "5489", "101229", "2010122", "", None,
              "20240229", "2023022 ", "20230229"]
    assert _one(spark, parse_compact_date, values) == [
        dt.date(2010, 12, 29), None, None, None, None, None, None, None, None,
        dt.date(2024, 2, 29), None, None]


def test_integer_text(spark):
    values = ["12", "-7", "007", " 12", "12.5", "12\n", "two", "", "9223372036854775808"]
    assert _one(spark, parse_bigint, values) == [12, -7, 7, None, None, None, None, None, None]


@pytest.mark.parametrize("s,q,p,sales,price", [
    (100, 2, 50, 100, 50), (None, 2, 50, 100, 50), (-100, 2, 50, 100, 50),
    (70, 2, 50, 100, 50), (101, 2, None, 101, 50), (100, 2, -50, 100, 50),
    (70, 2, -50, 100, 35), (100, 2, 0, 0, 50), (-101, 2, None, None, -50),
    (100, 0, None, 100, None), (100, None, 40, 100, 40)])
def test_sales_and_price_repairs(spark, s, q, p, sales, price):
    df = spark.createDataFrame([(s, q, p)], "s long, q long, p long")
    row = df.select(repair_sales(F.col("s"), F.col("q"), F.col("p")).alias("a"),
                    repair_price(F.col("s"), F.col("q"), F.col("p")).alias("b")).first()
    assert (row.a, row.b) == (sales, price)


def test_prefix_gender_and_keys(spark):
    assert _one(spark, lambda c: text.strip_prefix_ci(c, "NAS"),
                ["NASAW00011000", "nasAW00011000", "AW00011000", "NAS AW1", None]) == [
        "AW00011000", "AW00011000", "AW00011000", " AW1", None]
    assert _one(spark, text.normalize_gender,
                ["F \r", "female", "Male\r", "\r", None, "X", " m "]) == [
        "Female", "Female", "Male", "n/a", "n/a", "n/a", "Male"]
    assert _one(spark, lambda c: text.remove_all(c, "-"), ["AW-00011000", "AW--1"]) == [
        "AW00011000", "AW1"]


def test_country_rules(spark):
    raw = ["United Kingdom\r", "UK", "Finland", "DE", "Deutschland", "USA\r", "  ", None,
           "Spain", "germany"]
    assert _one(spark, text.standardize_country_literal, raw) == [
        "United States", "United States", "France", "n/a", "Deutschland", "United States",
        "n/a", "n/a", "n/a", "Germany"]
    assert _one(spark, text.standardize_country, raw) == [
        "United Kingdom", "n/a", "Finland", "Germany", "Deutschland", "United States",
        "n/a", "n/a", "n/a", "Germany"]


def test_flag_rules(spark):
    raw = ["Yes", "No\r", "Yes\r", "no", None, " YES "]
    assert _one(spark, text.standardize_flag_literal, raw) == [
        "Yes", "Yes", "n/a", "No", "n/a", "Yes"]
    assert _one(spark, text.standardize_flag, raw) == ["Yes", "No", "Yes", "No", "n/a", "Yes"]
