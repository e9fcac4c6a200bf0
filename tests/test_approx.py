"""Approximate queries stay within their stated bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from ovenbird.plans import pizza, restaurant


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_unique_orders_within_two_percent(spark, sf_dir, odd_dir, which):
    path = sf_dir if which == "sf" else odd_dir
    exact = pizza.unique_orders(spark, path).first()[0]
    est = pizza.approx_unique_orders(spark, path).first()[0]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_visit_days_within_bound_for_every_customer(spark, sf_dir, odd_dir, which):
    path = sf_dir if which == "sf" else odd_dir
    exact = restaurant.customer_visit_days(spark, path).withColumnRenamed("num_visits", "e")
    est = restaurant.approx_customer_visit_days(spark, path).withColumnRenamed("num_visits", "a")
    joined = exact.join(est, exact.customer_id.eqNullSafe(est.customer_id), "full")
    assert joined.count() == exact.count() == est.count()
    bad = joined.where(
        F.col("a").isNull() | F.col("e").isNull() | (F.abs(F.col("a") - F.col("e")) > F.greatest(F.lit(1), F.col("e") * 0.05))
    )
    assert bad.count() == 0


def test_visit_days_sketch_handles_null_dates(spark):
    rows = [("A", None), ("A", None), (None, "2021-01-02"), ("B", "2021-01-02"), ("B", "2021-01-03")]
    sales = spark.createDataFrame(rows, "customer_id string, d string").select(
        "customer_id", F.col("d").cast("date").alias("order_date")
    )
    from ovenbird.operators.approx import approx_customer_visit_days

    got = {r.customer_id: r.num_visits for r in approx_customer_visit_days(sales).collect()}
    assert got == {"A": 0, None: 1, "B": 2}


def test_top_product_estimate_is_exact(spark, sf_dir):
    assert restaurant.approx_top_product(spark, sf_dir).collect() == restaurant.top_product(spark, sf_dir).collect()
