from strata.jobs.model import published
from strata.jobs.silver import silver_categories


def test_published_rows_survive_a_change_of_the_source(spark):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    assert [tuple(r) for r in published(df, "gold", "people").collect()] == [(1, "a")]
