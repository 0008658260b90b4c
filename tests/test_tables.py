import os

from strata.sources.tables import read_table


def test_reading_a_table_adds_no_shuffle(spark, sf001):
    df = read_table(spark, sf001, "crm_sales_details")
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert os.path.basename(df.inputFiles()[0]) == "crm_sales_details.parquet"
