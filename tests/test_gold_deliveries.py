"""Gold tables after each delivery against a rebuild from all rows delivered so far."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.jobs.model import new_store
from strata.plans import gold, silver
from strata.plans import incremental as inc
from strata.plans.gold_deliveries import GoldDeliveries
from strata.sources import landing as lines_mod
from strata.sources.specs import BRONZE_SPECS
from strata.sources.tables import read_bronze, read_table

FACT_FILES = {}  # files of the fact's lines after each delivery
CUSTOMER_FILES = {}  # files of the customer dimension after each delivery


def rows(df, columns=None) -> Counter:
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def rebuilt(bronze, landing):
    """The three gold tables from scratch."""
    lines = lines_mod.data_lines(landing)
    good = {s.table: lines_mod.bind_extract(lines, s).where("reason is null") for s in BRONZE_SPECS}
    both = lambda name: bronze[name].unionByName(good[name].select(bronze[name].columns))
    customers = inc.publish_customers(inc.merge_customers(None, inc.customer_rows(bronze["crm_cust_info"], good["crm_cust_info"])))
    products = inc.publish_products(inc.merge_products(inc.product_rows(bronze["crm_prd_info"]), good["crm_prd_info"]))
    sales = inc.publish_sales(inc.merge_sales(None, inc.sales_rows(bronze["crm_sales_details"], good["crm_sales_details"])))
    dim_customers = gold.dim_customers(customers, silver.silver_erp_customers(both("erp_cust_az12")), silver.silver_locations(both("erp_loc_a101")))
    dim_products = gold.dim_products(products, silver.silver_categories(both("erp_px_cat_g1v2")))
    return dim_customers, dim_products, gold.fact_sales(sales, dim_customers, dim_products)


@pytest.fixture(scope="module")
def deliveries(spark, odd_dir):
    """Two given deliveries and a made-up third one, which brings a customer and a product that earlier lines refer to."""
    bronze, landing = read_bronze(spark, odd_dir), read_table(spark, odd_dir, "landing_lines").where("batch_id <= 2")
    fact = rebuilt(bronze, landing)[2].where("order_number is not null and product_number is not null")
    customer = fact.where("not customer_found and customer_id is not null").first().customer_id
    product = fact.where("not product_found and product_number rlike '^[A-Z0-9-]+$'").first().product_number
    known = bronze["crm_cust_info"].where("cst_id is not null and cst_key is not null and cst_create_date is not null").first()
    key = known.cst_key
    files = {
        "crm/batch=003/cust_info_000.csv": [f"{customer},AW99999999,Made,Up,M,F,2024-05-01", f"{known.cst_id},{key},Renamed,Person,S,M,2025-01-01"],
        "crm/batch=003/prd_info_000.csv": [f"99999999,BK-MT-{product},Made up,12,M,2024-05-01,"],
        "erp/batch=003/LOC_A101_000.csv": ["AW-99999999,Germany\r"]}
    made_up = [(10**9 + 100 * k + n, 3, dt.datetime(2024, 5, 2), path, n + 1, line) for k, (path, lines) in enumerate(files.items())
               for n, line in enumerate(["header", *lines])]
    landing = landing.unionByName(spark.createDataFrame(made_up, landing.schema))
    done = GoldDeliveries(new_store(spark, "gold_test"), landing, bronze, block_size=5_000)
    states = {}
    for batch_id in done.batches():
        done.apply(batch_id)
        states[batch_id] = done.state(batch_id).first()
        FACT_FILES[batch_id] = set(done.store.blocks("gold", "fact_sales").inputFiles())
        CUSTOMER_FILES[batch_id] = set(done.dim_customers().inputFiles())
    return done, states, customer, product


def test_last_state_equals_a_rebuild(deliveries):
    done, states, customer, product = deliveries
    want = rebuilt(done.bronze, done.landing)
    for got, expected in zip((done.dim_customers(), done.dim_products(), done.fact_sales()), want):
        assert rows(got, expected.columns) == rows(expected)
    fact = done.fact_sales()
    assert fact.where((F.col("customer_id") == customer) & ~F.col("customer_found")).isEmpty()
    assert fact.where((F.col("product_number") == product) & ~F.col("product_found")).isEmpty()
    assert states[3].orphan_lines < states[2].orphan_lines and states[3].sales_lines == states[2].sales_lines


def test_earlier_state_equals_a_rebuild(deliveries):
    done, states, _, _ = deliveries
    customers, products, fact = rebuilt(done.bronze, done.landing.where("batch_id <= 1"))
    sums = fact.agg(F.count("*"), F.sum("sales_amount"), F.count_if(F.expr("not customer_found or not product_found"))).first()
    assert tuple(states[1]) == (1, customers.count(), products.count(), *sums)


def test_history_of_customers(deliveries):
    done, _, customer, _ = deliveries
    history = done.customer_history()
    current = done.dim_customers()
    assert rows(history.where("is_current"), current.columns) == rows(current)
    first = rebuilt(done.bronze, done.landing.where("batch_id < 1"))[0]
    assert rows(history.where("from_batch = 0"), first.columns) == rows(first)
    versions = {}
    for r in history.orderBy("customer_id", "from_batch").collect():
        versions.setdefault(r.customer_id, []).append(r)
    assert [(r.from_batch, r.valid_from, r.valid_to, r.country) for r in versions[customer]] == [(3, dt.date(2024, 5, 2), None, "Germany")]
    assert max(map(len, versions.values())) > 1
    for rows_of_one in versions.values():
        for older, newer in zip(rows_of_one, rows_of_one[1:]):
            assert older.valid_to == newer.valid_from - dt.timedelta(days=1) and not older.is_current
            assert older[:9] != newer[:9]


def test_applying_a_delivery_again_changes_nothing(deliveries):
    done, states, _, _ = deliveries
    before = [rows(t) for t in (done.dim_customers(), done.dim_products(), done.fact_sales(), done.customer_history())]
    done.apply(3)
    assert [rows(t) for t in (done.dim_customers(), done.dim_products(), done.fact_sales(), done.customer_history())] == before
    assert done.store.table("audit", "gold_states").count() == len(states)


def test_a_late_customer_rewrites_no_sales_lines(deliveries):
    _, states, _, _ = deliveries
    assert states[3].orphan_lines < states[2].orphan_lines
    assert FACT_FILES[3] == FACT_FILES[2] != FACT_FILES[1]


def test_a_delivery_rewrites_no_other_customers(deliveries):
    assert CUSTOMER_FILES[0] < CUSTOMER_FILES[1] < CUSTOMER_FILES[2] < CUSTOMER_FILES[3]
