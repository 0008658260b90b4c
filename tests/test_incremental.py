import tempfile

import pytest
from pyspark.sql import functions as F

from strata.jobs import incremental as jobs
from strata.jobs import incremental_sql as sql
from strata.plans import incremental as inc
from strata.plans.deliveries import DeliveryProcessor
from strata.sources import landing as lines_mod
from strata.sources.specs import BRONZE_SPECS, CUST_INFO, SALES_DETAILS
from strata.sources.store import TableStore
from strata.sources.tables import read_table
from tests.oracle import assert_same, normalize

NAMES = ["incremental_customer_upsert", "incremental_sales_merge", "sales_restatements", "product_versions_merge"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_merge_matches_reference_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, source), source, getattr(sql, name.upper()))


def _rows(df):
    return normalize(tuple(r) for r in df.collect())


def _good(spark, source, spec, batch=None):
    landing = read_table(spark, source, "landing_lines")
    if batch is not None:
        landing = landing.where(F.col("batch_id") == batch)
    bound = lines_mod.bind_extract(lines_mod.data_lines(landing), spec)
    return bound.where(F.col("reason").isNull())


def test_batch_by_batch_equals_all_at_once_and_reapply_is_noop(spark, sf001):
    bronze = read_table(spark, sf001, "crm_cust_info")
    all_at_once = inc.merge_customers(None, inc.customer_rows(bronze, _good(spark, sf001, CUST_INFO)))
    state = inc.merge_customers(None, inc.customer_rows(bronze, None))
    for b in (1, 2, 3):
        state = inc.merge_customers(state, inc.customer_rows(None, _good(spark, sf001, CUST_INFO, b)))
        state = spark.createDataFrame(state.collect(), state.schema)  # cut the plan
    again = inc.merge_customers(state, inc.customer_rows(None, _good(spark, sf001, CUST_INFO, 3)))
    assert _rows(again) == _rows(state)
    first_three = inc.merge_customers(None, inc.customer_rows(
        bronze, _good(spark, sf001, CUST_INFO).where(F.col("batch_id") <= 3)))
    assert _rows(state) == _rows(first_three)
    assert all_at_once.count() >= state.count()


def test_sales_merge_reapply_is_noop(spark, sf001):
    bronze = read_table(spark, sf001, "crm_sales_details")
    state = inc.merge_sales(None, inc.sales_rows(bronze, _good(spark, sf001, SALES_DETAILS, 1)))
    again = inc.merge_sales(state, inc.sales_rows(None, _good(spark, sf001, SALES_DETAILS, 1)))
    assert _rows(inc.publish_sales(again)) == _rows(inc.publish_sales(state))


def test_resume_after_stop_equals_one_run(spark, sf001):
    bronze = {s.table: read_table(spark, sf001, s.table) for s in BRONZE_SPECS}
    landing = read_table(spark, sf001, "landing_lines").where(F.col("batch_id") <= 4)
    whole = DeliveryProcessor(TableStore(spark, tempfile.mkdtemp(), "resume_a"), landing, bronze)
    whole.run()
    stopped_store = TableStore(spark, tempfile.mkdtemp(), "resume_b")
    DeliveryProcessor(stopped_store, landing, bronze).run(max_batches=2)
    resumed = DeliveryProcessor(stopped_store, landing, bronze)
    assert resumed.pending_batches() == [3, 4]
    resumed.run()
    assert _rows(resumed.progress()) == _rows(whole.progress())
    assert _rows(resumed.customers()) == _rows(whole.customers())
    assert _rows(resumed.sales()) == _rows(whole.sales())
    assert _rows(resumed.products()) == _rows(whole.products())
    # a batch applied again (as after a stop mid-batch) changes nothing
    before = _rows(resumed.products())
    resumed.apply_batch(4)
    assert _rows(resumed.products()) == before


def test_a_batch_rewrites_only_the_blocks_it_touches(spark, sf001):
    import os
    from strata.plans.deliveries import STATE
    bronze = {s.table: read_table(spark, sf001, s.table) for s in BRONZE_SPECS}
    landing = read_table(spark, sf001, "landing_lines").where(F.col("batch_id") <= 3)
    store = TableStore(spark, tempfile.mkdtemp(), "blocks_test")
    processor = DeliveryProcessor(store, landing, bronze)
    processor.run(max_batches=2)

    def files_by_block():
        out = {}
        for f in store.blocks("silver", STATE["sales"]).inputFiles():
            out.setdefault(os.path.dirname(f), set()).add(os.path.basename(f))
        return out

    before = files_by_block()
    touched = {r[0] for r in _good(spark, sf001, SALES_DETAILS, 3).select(
        inc.order_block(F.col("sls_ord_num"))).distinct().collect()}
    processor.run()
    after = files_by_block()
    number = lambda files: {d.rsplit("=", 1)[1] for d in files}
    assert number(before) <= number(after)
    unchanged = [d for d in before if not any(d.endswith(f"/block={b}") for b in touched)]
    assert unchanged and all(before[d] == after[d] for d in unchanged)
    assert any(before.get(d) != after.get(d) for d in after if d not in unchanged)
