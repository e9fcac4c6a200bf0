"""Streaming jobs: processed in several micro-batches, stopped and restarted half-way, they
end with exactly the rows of the batch queries over the whole tables."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from compare import normalise
from ovenbird.operators.planning import late_orders
from ovenbird.plans import pizza, restaurant
from ovenbird.plans import ratings as rating_jobs
from ovenbird.sources.schemas import CUSTOMER_ORDERS, PIZZA_NAMES, RATING_SUBMISSIONS, RUNNER_ORDERS
from ovenbird.sources.stages import RatingsTable
from ovenbird.sources.tables import read_table
from ovenbird.streaming import io, jobs
from ovenbird.streaming.ratings import StreamedRatings

STREAMED = {"customer_orders": "order_time", "runner_orders": "order_id", "diner_sales": "order_date",
            "rating_submissions": "submitted_at"}
STATIC = ["menu", "pizza_names", "pizza_toppings", "pizza_recipes", "runners", "members"]
PARTS = 4


def _write_parts(spark, src_dir, dst_dir, name, order_col, parts, first_half):
    """Write a feed as ``parts`` files in arrival order; half of them, or the other half."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    df = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    wanted = range(1, parts // 2 + 1) if first_half else range(parts // 2 + 1, parts + 1)
    for p in wanted:
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(f"{dst_dir}/{name}.parquet")
        time.sleep(0.05)


@pytest.fixture(scope="module")
def feeds(spark, odd_dir, tmp_path_factory):
    """A feed folder holding the first half of every streamed table, and a function that
    adds the second half."""
    dst = str(tmp_path_factory.mktemp("feeds"))
    for name in STATIC:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")
    for name, col in STREAMED.items():
        _write_parts(spark, odd_dir, dst, name, col, PARTS, True)

    def add_rest():
        for name, col in STREAMED.items():
            _write_parts(spark, odd_dir, dst, name, col, PARTS, False)

    return dst, add_rest


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_streams_resume_and_match_batch(spark, feeds, tmp_path):
    data, add_rest = feeds
    runners = {
        "lines": jobs.run_order_line_dedupe,
        "hourly": jobs.run_hourly_volume,
        "success": jobs.run_runner_success_rate,
        "spend": jobs.run_customer_spend,
        "revenue": jobs.run_runner_revenue,
        "ratings": jobs.run_ratings_load,
        "late": jobs.run_late_orders,
    }
    for key, run in runners.items():
        run(spark, data, str(tmp_path / key), max_files=1)
    add_rest()
    results = {key: run(spark, data, str(tmp_path / key), max_files=1) for key, run in runners.items()}

    assert _rows(results["lines"]) == _rows(pizza.dedupe_order_lines(spark, data))
    assert _rows(results["hourly"]) == _rows(pizza.hourly_volume(spark, data))
    assert _rows(results["success"]) == _rows(pizza.runner_success_rate(spark, data))
    assert _rows(results["spend"]) == _rows(restaurant.customer_spend(spark, data))
    assert _rows(results["revenue"]) == _rows(pizza.runner_revenue(spark, data))

    late = results["late"]
    placed = read_table(spark, data, "customer_orders").groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.max("order_time").alias("latest"))
    picked = pizza.runs(spark, data).select("order_id", "pickup_time").distinct()
    assert _rows(late) == _rows(late_orders(placed, picked, jobs.PICKUP_LIMIT)) and not late.isEmpty()

    batch = rating_jobs.load_submissions(
        spark, spark.read.parquet(f"{data}/rating_submissions.parquet"), RatingsTable(spark, str(tmp_path / "batch"))
    )
    cols = ["rating_id", "order_id", "runner_id", "rating"]
    assert _rows(results["ratings"].select(cols)) == _rows(batch.select(cols))
    ids = [r[0] for r in results["ratings"].select("rating_id").orderBy("rating_id").collect()]
    assert ids == list(range(1, len(ids) + 1))

    again = jobs.run_customer_spend(spark, data, str(tmp_path / "spend"), max_files=1)
    assert _rows(again) == _rows(results["spend"])


def test_alerts_are_withdrawn_when_a_delivery_was_in_time(spark, tmp_path):
    """Made-up orders: 1 is picked up in time but reported late, 2 is late, 3 is called off, 4 is new."""
    noon, feeds, root = dt.datetime(2021, 3, 1, 12), str(tmp_path / "in"), str(tmp_path / "out")
    orders = [(i, 1, 1, None, None, noon + dt.timedelta(minutes=m)) for i, m in ((1, 0), (2, 0), (3, 5), (4, 40))]
    spark.createDataFrame(orders, CUSTOMER_ORDERS).coalesce(1).write.parquet(f"{feeds}/customer_orders.parquet")

    def deliver(*rows):
        made = spark.createDataFrame([(*row, "1", "5", None) for row in rows], RUNNER_ORDERS)
        made.coalesce(1).write.mode("append").parquet(f"{feeds}/runner_orders.parquet")
        return sorted((r.order_id, r.wait_minutes) for r in jobs.run_late_orders(spark, feeds, root).collect())

    assert deliver((3, 7, "null")) == [(1, None), (2, None)]
    assert deliver((1, 7, "2021-03-01 12:30:00"), (2, 7, "2021-03-01 12:30:30")) == [(2, 30.5)]


def test_late_rows_count_in_their_batch(spark, tmp_path):
    schema = spark.createDataFrame([], RATING_SUBMISSIONS).schema
    day = dt.datetime(2021, 1, 1)

    def land(rows):
        made = spark.createDataFrame(rows, schema)
        made.coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "rating_submissions.parquet"))

    def run():
        got = jobs.run_ratings_load(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        return sorted((r.rating_id, r.order_id, r.rating) for r in got.collect())

    land([(1, 10, 5, 4, day), (2, 20, 5, 3, day + dt.timedelta(days=1))])
    assert run() == [(1, 10, 4), (2, 20, 3)]
    land([(1, 11, 5, 5, day + dt.timedelta(days=20))])  # late, and still part of batch 1
    assert run() == [(1, 10, 4), (2, 11, 5), (3, 20, 3)]
    land([(1, 12, 5, 9, day + dt.timedelta(days=40))])  # breaks a rule, so batch 1 is rejected
    assert run() == run() == [(1, 20, 3)]
    table = StreamedRatings(spark, str(tmp_path / "out"))
    assert [r.batch_id for r in table.rejected().collect()] == [1]
    # Each run wrote the batch it changed, and no other.
    written = [[r.batch_id for r in table.changes(epoch).orderBy("number").collect()] for epoch in range(3)]
    assert written == [[1, 2], [1, 1], []]


def test_ratings_are_stored_while_the_stream_runs(spark, tmp_path):
    made = spark.createDataFrame([(1, 10, 5, 4, dt.datetime(2021, 1, 1))], RATING_SUBMISSIONS)
    made.coalesce(1).write.parquet(str(tmp_path / "in" / "rating_submissions.parquet"))
    root = str(tmp_path / "out")
    query = jobs.start_ratings_load(spark, str(tmp_path / "in"), root, trigger={"processingTime": "200 milliseconds"})
    try:
        deadline = time.time() + 60
        while StreamedRatings(spark, root).read().isEmpty() and time.time() < deadline:
            time.sleep(0.2)
        assert query.isActive
        assert [r.rating for r in StreamedRatings(spark, root).read().collect()] == [4]
    finally:
        query.stop()


def test_state_is_kept_on_disk_and_picked_up_again(spark, odd_dir, tmp_path):
    feed, root = tmp_path / "in" / "customer_orders.parquet", tmp_path / "out"
    orders = spark.read.schema(CUSTOMER_ORDERS).parquet(f"{odd_dir}/customer_orders.parquet")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    for _ in range(2):  # the second file repeats every line of the first one
        orders.coalesce(1).write.mode("append").parquet(str(feed))
        found = jobs.run_order_line_dedupe(spark, str(tmp_path / "in"), str(root))
    assert _rows(found) == _rows(pizza.dedupe_order_lines(spark, str(tmp_path / "in")))
    started = [(root / "_checkpoint" / "offsets" / str(epoch)).read_text() for epoch in (0, 1)]
    assert all("RocksDBStateStoreProvider" in text for text in started)
    assert list((root / "_checkpoint" / "state").rglob("*.changelog"))
    assert spark.conf.get(provider, None) == before


def test_revenue_keeps_state_for_lines_only(spark, tmp_path):
    """Made-up orders: a repeated line counts once and a repeated delivery twice, in whichever file they come."""
    noon, feeds, root = dt.datetime(2021, 3, 1, 12), tmp_path / "in", tmp_path / "out"
    spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], PIZZA_NAMES).write.parquet(f"{feeds}/pizza_names.parquet")

    def arrive(lines, runs):
        lines = [(order, 1, pizza, None, extras, noon) for order, pizza, extras in lines]
        runs = [(order, runner, None, None, None, note) for order, runner, note in runs]
        for name, rows, schema in (("customer_orders", lines, CUSTOMER_ORDERS), ("runner_orders", runs, RUNNER_ORDERS)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{feeds}/{name}.parquet")
        return {r.runner_id: r.earnings for r in jobs.run_runner_revenue(spark, str(feeds), str(root)).collect()}

    first = arrive([(1, 1, None), (1, 2, "1, 4"), (2, 1, None), (None, 2, None)], [(1, 7, None), (3, 8, None), (None, 9, None)])
    assert first == {7: "$32", None: "$22"}
    later = arrive([(1, 1, ""), (1, 2, None), (3, None, None), (4, 1, None)], [(1, 7, "null"), (2, 7, "Customer Cancellation"), (4, None, "")])
    assert later == {7: "$84", 8: "$10", None: "$22"}
    assert [p.name for p in root.glob("*/state/*")] == ["0"]


def test_state_with_counted_rows_goes_on_uncounted(spark, tmp_path, monkeypatch):
    """Made-up lines: the second file repeats two of the first one's, and brings one late."""
    feed, root = str(tmp_path / "in"), str(tmp_path / "out")
    at = lambda order, hour: (order, 1, 1, None, None, dt.datetime(2021, 3, 1, hour))
    started, start = [], jobs._start
    monkeypatch.setattr(jobs, "_start", lambda *a, **b: started.append(start(*a, **b)) or started[-1])

    def arrive(*lines):
        spark.createDataFrame(lines, CUSTOMER_ORDERS).coalesce(1).write.mode("append").parquet(f"{feed}/customer_orders.parquet")
        return [(r.hr, r.orders) for r in jobs.run_hourly_volume(spark, feed, root).collect()]

    with monkeypatch.context() as earlier:
        earlier.setitem(io._DISK_STATE, "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
        assert arrive(at(1, 12), at(2, 12), at(None, 13)) == [(12, 2), (13, 1)]
    assert arrive(at(1, 12), at(None, 13), at(3, 11)) == [(11, 1), (12, 2), (13, 1)]
    kept = [max(s.numRowsTotal for p in query.recentProgress for s in p.stateOperators) for query in started]
    assert kept == [3, 0]
