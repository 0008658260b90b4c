"""Steps whose tasks would hold more rows the larger a table gets: told by the order of steps in the plan."""

from strata.plans import catalog, quality, reports
from strata.plans import incremental as inc
from strata.plans.silver import silver_sales
from strata.sources.specs import SALES_DETAILS

FACT = "order_number string, product_number string, customer_id bigint, order_date date, sales_amount bigint, quantity bigint, price bigint"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def moved_first(df, step: str, key: str) -> bool:
    """Whether rows are moved by ``key`` before any of them goes through ``step`` (plans list their first step last)."""
    text = plan(df)
    return text.rindex(step) < text.rindex(f"hashpartitioning({key}")


def test_repeated_lines_meet_before_they_are_grouped(spark):
    raw = spark.createDataFrame([], SALES_DETAILS.schema)
    assert moved_first(quality.duplicate_sales_lines(raw), "HashAggregate", "sls_ord_num")


def test_order_lines_meet_before_they_are_grouped(spark):
    sales = silver_sales(spark.createDataFrame([], SALES_DETAILS.schema))
    assert moved_first(quality.order_header_conflicts(sales), "HashAggregate", "sls_ord_num")


def test_merged_lines_meet_before_they_are_ranked(spark):
    raw = spark.createDataFrame([], SALES_DETAILS.schema)
    assert moved_first(inc.merge_sales(None, inc.sales_rows(raw, None)), "WindowGroupLimit", "sls_ord_num")


def test_sampled_lines_are_spread_by_all_columns(spark):
    products = spark.createDataFrame([("P", "Bikes")], "product_number string, category string")
    sample = reports.sample_sales_by_category(spark.createDataFrame([], FACT), products)
    assert moved_first(sample, "HashAggregate", "order_number")


def test_typical_price_is_the_lower_median(spark):
    lines = [("O", "P", 1, None, 1, 1, price) for price in (10, 10, 30, 40)] + [("O", None, 1, None, 1, 1, price) for price in (5, 5, 9)]
    unusual = reports.unusual_sales_amounts(spark.createDataFrame(lines, FACT))
    assert sorted((r.price, r.typical) for r in unusual.collect()) == [(9, 5), (30, 10), (40, 10)]
    assert "ShuffledHashJoin" in plan(unusual) and "SortMergeJoin" not in plan(unusual)


def test_catalogue_copies_no_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 3)], "name string, n bigint")
    described = catalog.describe_columns(df, "gold", "made_up")
    assert "Expand" not in plan(described)
    assert [tuple(r)[5:] for r in described.orderBy("position").collect()] == [(3, 1, 1, "a", "a"), (3, 1, 2, "1", "3")]
    assert [tuple(r)[5:] for r in catalog.describe_columns(df.limit(0), "gold", "made_up").collect()] == [(0, 0, 0, None, None)] * 2
