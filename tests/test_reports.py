"""Business reports and the feed audit, against check SQL and rows worked out by hand."""

import datetime as dt

import pytest

from compare import assert_same_rows
from conftest import duck_for
from ovenbird.operators import audit, cleaning, reports
from ovenbird.plans import reports as jobs
from ovenbird.sources import schemas

CASES = [
    (jobs.runner_idle_time, reports.RUNNER_IDLE_TIME_SQL),
    (jobs.runner_rating_trend, reports.RUNNER_RATING_TREND_SQL),
    (jobs.delivery_monthly_profit, reports.DELIVERY_MONTHLY_PROFIT_SQL),
    (jobs.restaurant_monthly_report, reports.RESTAURANT_MONTHLY_REPORT_SQL),
    (jobs.customer_first_quarter_spend, reports.CUSTOMER_FIRST_QUARTER_SPEND_SQL),
    (jobs.products_bought_together, reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.reference_audit, audit.REFERENCE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql):
    for path in (sf_dir, odd_dir):
        assert_same_rows(job(spark, path), duck_for(path), sql)


def test_idle_time_counts_orders_once_and_gaps_of_zero(spark):
    picked = [
        (1, 7, "2021-03-14 01:50:00"),
        (1, 7, "2021-03-14 01:50:00"),
        (2, 7, "2021-03-14 01:50:00"),
        (3, 7, "2021-03-14 03:10:10"),
        (4, 7, "2021-03-15 00:05:00"),
        (5, 7, None),
        (6, 8, "2021-03-14 09:00:00"),
        (7, 8, "2021-03-14 09:00:00"),
    ]
    rows = reports.runner_idle_time(spark.createDataFrame(picked, "order_id long, runner_id long, pickup_time string"))
    day = dt.date(2021, 3, 14)
    assert sorted(tuple(r) for r in rows.collect()) == [
        (7, day, 3, 40.08, 80.17),
        (7, dt.date(2021, 3, 15), 1, None, None),
        (8, day, 2, 0.0, 0.0),
    ]


def test_profit_pays_each_order_once(spark):
    time = dt.datetime(2021, 1, 31, 23, 59)
    lines = spark.createDataFrame([(1, 1, time), (1, 9, time), (2, 1, time)], "order_id long, pizza_id long, order_time timestamp_ntz")
    driven = [(1, "40.15km", None), (1, "40.15km", None), (2, "3", "Customer Cancellation")]
    raw = [(order, 7, None, km, None, note) for order, km, note in driven]
    runs = cleaning.clean_deliveries(spark.createDataFrame(raw, schemas.RUNNER_ORDERS))
    names = spark.createDataFrame([(1, "Meatlovers")], "pizza_id long, pizza_name string")
    rows = reports.delivery_monthly_profit(lines, runs, names).collect()
    # 12 + 10 for the pizzas; 0.3 x 40.15 = 12.045 for the runner, and 9.955 is left.
    assert [tuple(r) for r in rows] == [(dt.date(2021, 1, 1), 1, 2, 22, 12.05, 9.96)]


def test_lift_counts_baskets_with_a_single_product(spark):
    day = dt.date(2021, 1, 1)
    sales = [("a", day, 1), ("a", day, 1), ("a", day, 2), ("b", day, 1), ("c", day, 3), (None, day, 2), ("d", None, 2)]
    sales = spark.createDataFrame(sales, "customer_id string, order_date date, product_id long")
    menu = spark.createDataFrame([(1, "ramen"), (2, "curry"), (3, "curry")], "product_id long, product_name string")
    rows = reports.products_bought_together(sales, menu).collect()
    assert [tuple(r) for r in rows] == [("curry", "ramen", 1, 2, 2, 0.75)]


def test_audit_stores_unknown_keys(spark, odd_dir):
    report = {r["source"]: r for r in jobs.reference_audit(spark, odd_dir).collect()}
    stored = jobs.audit_store(spark, odd_dir).read("unknown_keys").collect()
    assert set(report) == set(audit.REFERENCES)
    assert len({(r["source"], r["key"]) for r in stored}) == len(stored)
    for source, row in report.items():
        assert row["unknown_entries"] == sum(r["entries"] for r in stored if r["source"] == source)
