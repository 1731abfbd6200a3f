import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkwell.operators import ranking
from sparkwell.plans import commerce
from sparkwell.plans.shop import cleaned_star


@pytest.fixture(scope="module")
def star(spark, sf001):
    return cleaned_star(spark, sf001)


def test_revenue_totals_agree_by_customer_month_and_category(star):
    by_customer = commerce.customer_revenue(star).agg(F.sum("revenue")).collect()[0][0]
    by_month = commerce.order_values(star).groupBy(F.date_format("order_date", "yyyy-MM")).agg(
        F.sum("order_value").alias("r")).agg(F.sum("r")).collect()[0][0]
    by_product = commerce.product_sales(star).agg(F.sum("revenue")).collect()[0][0]
    assert by_customer == by_month == by_product


def test_every_cohort_starts_at_100_percent(star):
    zero = commerce.cohort_retention(star).where("month_number = 0")
    assert zero.where("retention_pct <> 100.0").count() == 0
    sizes = {r.cohort_month: r.customers_in_cohort for r in commerce.cohort_sizes(star).collect()}
    assert {r.cohort_month: r.cohort_size for r in zero.collect()} == sizes


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(0, 5), min_size=1, max_size=60), parts=st.sampled_from([1, 2, 3, 13]),
       k=st.integers(1, 6))
def test_numbering_does_not_depend_on_partitioning(spark, values, parts, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(3)
    order = [F.col("v").desc(), F.col("id")]
    got = ranking.global_row_number(df, order, "rn", num_partitions=parts)
    want = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    tiles = {r.id: r.t for r in ranking.global_ntile(df, order, k, "t").collect()}
    expected = {r.id: r.t for r in df.withColumn("t", F.ntile(k).over(Window.orderBy(*order))).collect()}
    assert tiles == expected
