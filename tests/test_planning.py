"""Runner demand and delivery times on small made-up deliveries, and on the shared tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_root, duck_for
from ovenbird.operators import cleaning, planning
from ovenbird.plans import pizza
from ovenbird.sources import schemas
from ovenbird.sources.stages import StageStore
from ovenbird.sources.tables import output_dir, read_table


def made_runs(spark, rows):
    return cleaning.clean_deliveries(spark.createDataFrame(rows, schemas.RUNNER_ORDERS))


def test_demand_counts_runners_once_and_leaves_out_the_end(spark):
    day = "2021-03-14 "
    runs = made_runs(spark, [
        (1, 7, day + "01:50:00", "1", "20 mins", None),  # into the next hour
        (1, 7, day + "01:50:00", "1", "20 mins", None),
        (2, 7, day + "01:55:00", "1", "10", "Customer Cancellation"),
        (3, 8, day + "02:10:00", "1", "5.5min", None),  # starts as the first one ends
        (4, 9, day + "04:00:00", "1", None, None),
        (5, 9, None, "1", "5", None),
    ])  # the second hour has two deliveries of one runner until 02:05
    got = sorted(map(tuple, planning.hourly_runner_demand(runs).collect()))
    assert got == [(dt.datetime(2021, 3, 14, 1), 2, 1), (dt.datetime(2021, 3, 14, 2), 2, 1)]


def test_demand_joins_overlapping_deliveries_of_a_runner(spark):
    at = lambda order, runner, minute, lasts: (order, runner, f"2021-03-14 05:{minute:02}:00", "1", str(lasts), None)
    runs = made_runs(spark, [
        at(1, 7, 0, 20), at(2, 7, 5, 5), at(3, 7, 5, 5),  # two within the first one
        at(4, 7, 15, 10),  # goes on after it
        at(5, 7, 25, 5),  # starts as that one ends
        at(6, None, 16, 12), at(7, None, 26, 4), at(None, 8, 27, 1),
        at(8, 9, 40, 0),
    ])
    demand = planning.hourly_runner_demand(runs)
    # Repeats, a runner's hour, the changes of a moment and an hour are each brought together once.
    assert demand._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    assert list(map(tuple, demand.collect())) == [(dt.datetime(2021, 3, 14, 5), 4, 3)]


def test_estimates_beat_the_median_and_ignore_later_durations(spark, sf_dir):
    estimates = pizza.delivery_time_estimates(spark, sf_dir)
    store = StageStore(spark, output_dir(spark, "delivery_time_estimates", sf_dir))
    errors = store.read("errors").first()
    assert errors.deliveries == estimates.count() > 0
    assert errors.error_of_estimated_minutes <= 0.8 * errors.error_of_median
    learned = store.read("learned")
    later = planning.timed_deliveries(pizza.runs(spark, sf_dir)).where("at >= '2021-10-01'")
    slower = planning.estimated_minutes(later.selectExpr("* EXCEPT (duration)", "duration * 3 AS duration"), learned)
    assert slower.select("order_id", "estimated_minutes").exceptAll(estimates.select("order_id", "estimated_minutes")).isEmpty()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_late_orders_match_sql(spark, name):
    data = f"{data_root()}/{name}"
    time = F.col("order_time")
    placed = read_table(spark, data, "customer_orders").groupBy("order_id").agg(F.min(time).alias("order_time"), F.max(time).alias("latest"))
    picked = pizza.runs(spark, data).select("order_id", "pickup_time").distinct()
    late = planning.late_orders(placed, picked, dt.timedelta(minutes=30))
    assert_same_rows(late, duck_for(data), planning.LATE_ORDERS_SQL)


def test_estimates_without_a_past(spark):
    runs = planning.timed_deliveries(made_runs(spark, [(1, 7, "2021-11-01 10:00:00", "3", "9", None)]))
    learned = planning.learn_delivery_minutes(runs)
    assert planning.estimated_minutes(runs, learned).first().estimated_minutes == planning.MINUTES_UNKNOWN
