"""Restaurant questions against their DuckDB check SQL, on the shared tables and odd rows."""

import pytest

from compare import assert_same_rows
from conftest import duck_for
from ovenbird.operators import loyalty
from ovenbird.plans import restaurant

CASES = [
    ("customer_spend", restaurant.customer_spend, loyalty.CUSTOMER_SPEND_SQL),
    ("customer_visit_days", restaurant.customer_visit_days, loyalty.CUSTOMER_VISIT_DAYS_SQL),
    ("first_purchases", restaurant.first_purchases, loyalty.FIRST_PURCHASES_SQL),
    ("top_product", restaurant.top_product, loyalty.TOP_PRODUCT_SQL),
    ("customer_product_rank", restaurant.customer_product_rank, loyalty.CUSTOMER_PRODUCT_RANK_SQL),
    ("first_member_purchases", restaurant.first_member_purchases, loyalty.FIRST_MEMBER_PURCHASES_SQL),
    ("last_premember_purchases", restaurant.last_premember_purchases, loyalty.LAST_PREMEMBER_PURCHASES_SQL),
    ("premember_totals", restaurant.premember_totals, loyalty.PREMEMBER_TOTALS_SQL),
    ("loyalty_points", restaurant.loyalty_points, loyalty.LOYALTY_POINTS_SQL),
    ("member_promo_points", restaurant.member_promo_points, loyalty.MEMBER_PROMO_POINTS_SQL),
    ("customer_loyalty_summary", restaurant.customer_loyalty_summary, loyalty.CUSTOMER_LOYALTY_SUMMARY_SQL),
    ("member_purchase_split", restaurant.member_purchase_split, loyalty.MEMBER_PURCHASE_SPLIT_SQL),
    ("restaurant_sales_history", restaurant.restaurant_sales_history, loyalty.SALES_HISTORY_SQL),
    ("member_retention", restaurant.member_retention, loyalty.MEMBER_RETENTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_shared_tables(spark, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_sorted_outputs_put_null_customer_last(spark, odd_dir):
    rows = restaurant.customer_spend(spark, odd_dir).collect()
    ids = [r.customer_id for r in rows]
    non_null = [i for i in ids if i is not None]
    assert non_null == sorted(non_null)
    assert None not in ids[: len(non_null)]


def test_sales_are_not_paired_with_every_enrolment(spark):
    """A member with 300 purchase days and 200 enrolments gives the rows of one day only."""
    days = spark.range(300).selectExpr("'a' AS customer_id", "date_add(DATE'2021-01-01', CAST(id AS INT)) AS order_date", "1L AS product_id")
    joins = spark.range(200).selectExpr("'a' AS customer_id", "date_add(DATE'2021-03-02', CAST(id AS INT)) AS join_date")
    menu = spark.sql("SELECT 1L AS product_id, 'ramen' AS product_name, 9 AS price")
    first = loyalty.first_member_purchases(days, menu, joins).collect()
    assert [(r.first_purchased, str(r.order_date)) for r in first] == [("ramen", "2021-03-02")]
    last = loyalty.last_premember_purchases(days, menu, joins)
    assert [(str(r.order_date), str(r.join_date)) for r in last.collect()] == [("2021-09-16", "2021-09-17")]
    plan = loyalty.first_member_purchases(days, menu, joins)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1  # the menu's
