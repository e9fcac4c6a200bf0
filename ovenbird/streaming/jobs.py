"""Streaming versions of the order-line, volume, success-rate, spend, revenue and ratings jobs, and alerts for late orders.

Every job reads its feed as a stream, keeps its state in Spark's checkpointed state store
and writes through an idempotent sink, so stopping and restarting at any point neither
loses nor repeats a row. Late rows are never dropped: no watermark evicts the keyed state,
which therefore grows with the number of keys (lines, hours, runners, customers, orders).
The jobs keep it on the executors' disks, not in their memory.

Each ``run_*`` function starts the query with ``trigger(availableNow=True)``, drains what
has arrived and returns the current result; scheduled again, it continues from its
checkpoint. Pass ``trigger={"processingTime": "1 minute"}`` to keep it running instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ovenbird.functions.columns import is_completed, money_text, percent
from ovenbird.operators import cleaning
from ovenbird.operators.planning import late_orders
from ovenbird.operators.pricing import PREMIUM_PIZZA, PREMIUM_PRICE, STANDARD_PRICE
from ovenbird.operators.relational import with_total
from ovenbird.sources.schemas import CUSTOMER_ORDERS
from ovenbird.sources.stages import StageStore, read_parquet_or_none
from ovenbird.sources.tables import output_dir, read_table
from ovenbird.streaming.io import Changelog, RunningSums, disk_backed_state, read_stream, run_to_end
from ovenbird.streaming.ratings import StreamedRatings


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "update", trigger: dict | None = None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with disk_backed_state(df.sparkSession):
        return writer.foreachBatch(sink).start()


def deduplicated_lines(raw_lines: DataFrame) -> DataFrame:
    """Cleaned lines with repeats removed across every micro-batch (state keyed on all six
    columns, NULL equal to NULL)."""
    return cleaning.clean_order_lines(raw_lines).dropDuplicates(cleaning.LINE_COLUMNS)


# Order lines.
def run_order_line_dedupe(spark: SparkSession, data_dir: str, root: str, trigger=None, max_files=None) -> DataFrame:
    """Keep the deduplicated ``lines`` table current; returns the table."""
    lines = deduplicated_lines(read_stream(spark, data_dir, "customer_orders", max_files))
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/lines")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
    )
    with disk_backed_state(spark):
        query = writer.start()
    run_to_end(query)
    stored = read_parquet_or_none(spark, f"{root}/lines", CUSTOMER_ORDERS)
    return stored if stored is not None else spark.createDataFrame([], CUSTOMER_ORDERS)


def streaming_order_line_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_order_line_dedupe(spark, data_dir, output_dir(spark, "streaming_order_line_dedupe", data_dir))


# Hourly volume.
_HOUR_COUNTS = StructType([StructField("hr", LongType()), StructField("orders", LongType())])


def run_hourly_volume(spark: SparkSession, data_dir: str, root: str, trigger=None, max_files=None) -> DataFrame:
    """Lines per hour over deduplicated lines; shares use the current total."""
    lines = deduplicated_lines(read_stream(spark, data_dir, "customer_orders", max_files))
    counts = lines.groupBy(F.hour("order_time").cast("long").alias("hr")).agg(F.count(F.lit(1)).alias("orders"))
    log = Changelog(spark, f"{root}/hour_counts", ["hr"], _HOUR_COUNTS)
    run_to_end(_start(counts, log.write_batch, f"{root}/_checkpoint", trigger=trigger))
    current = log.latest()
    return (
        with_total(current, "orders", "_all")
        .select("hr", "orders", percent("orders", "_all").alias("volume_of_pizzas"))
        .orderBy("hr")
    )


def streaming_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hourly_volume(spark, data_dir, output_dir(spark, "streaming_hourly_volume", data_dir))


# Runner success rate.
_RUNNER_COUNTS = StructType(
    [StructField("runner_id", LongType()), StructField("done", LongType()), StructField("total", LongType())]
)


def run_runner_success_rate(spark: SparkSession, data_dir: str, root: str, trigger=None, max_files=None) -> DataFrame:
    runs = cleaning.clean_deliveries(read_stream(spark, data_dir, "runner_orders", max_files))
    counts = runs.groupBy("runner_id").agg(
        F.count_if(is_completed("cancellation")).alias("done"), F.count(F.lit(1)).alias("total")
    )
    log = Changelog(spark, f"{root}/runner_counts", ["runner_id"], _RUNNER_COUNTS)
    run_to_end(_start(counts, log.write_batch, f"{root}/_checkpoint", trigger=trigger))
    return (
        log.latest()
        .select("runner_id", percent("done", "total").alias("percentage_success"))
        .orderBy(F.asc_nulls_last("runner_id"))
    )


def streaming_runner_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_runner_success_rate(spark, data_dir, output_dir(spark, "streaming_runner_success_rate", data_dir))


# Customer spend.
_CUSTOMER_SPEND = StructType([StructField("customer_id", StringType()), StructField("spent", LongType())])


def run_customer_spend(spark: SparkSession, data_dir: str, root: str, trigger=None, max_files=None) -> DataFrame:
    """Spend per customer from streamed sales joined to the menu read whole."""
    sales = read_stream(spark, data_dir, "diner_sales", max_files)
    menu = read_table(spark, data_dir, "menu")
    spend = sales.join(menu, "product_id").groupBy("customer_id").agg(F.sum("price").cast("long").alias("spent"))
    log = Changelog(spark, f"{root}/customer_spend", ["customer_id"], _CUSTOMER_SPEND)
    run_to_end(_start(spend, log.write_batch, f"{root}/_checkpoint", trigger=trigger))
    return (
        log.latest()
        .select("customer_id", money_text("spent").alias("total_spent"))
        .orderBy(F.asc_nulls_last("customer_id"))
    )


def streaming_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_customer_spend(spark, data_dir, output_dir(spark, "streaming_customer_spend", data_dir))


# Runner revenue from two streams.
_ORDER_AMOUNTS = StructType([StructField("order_id", LongType()), StructField("amount", LongType())])
_ORDER_RUNS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("runner_id", LongType()),
        StructField("cancellation", StringType()),
        StructField("copies", LongType()),
    ]
)


def run_runner_revenue(spark: SparkSession, data_dir: str, root: str, trigger=None, max_files=None) -> DataFrame:
    """Revenue per runner while lines and delivery rows stream in any interleaving.

    Two logs take in what each micro-batch adds to an order: the priced amount of its lines'
    modifier rows (over deduplicated lines), and the copies of its delivery rows. Only the lines
    seen so far are kept as state. The report joins both logs, so a line whose delivery row
    arrives later moves from the NULL runner to its runner, and orders that never get a delivery
    row stay under the NULL runner. An order may have several rows in each log: every amount
    times every number of copies adds up to the same as their totals would.
    """
    names = read_table(spark, data_dir, "pizza_names")
    lines = deduplicated_lines(read_stream(spark, data_dir, "customer_orders", max_files))
    price = F.when(F.col("pizza_name") == F.lit(PREMIUM_PIZZA), F.lit(PREMIUM_PRICE)).otherwise(F.lit(STANDARD_PRICE))
    amounts = lines.join(names, "pizza_id", "left").select("order_id", (price * cleaning.modifier_rows()).alias("amount"))
    runs = cleaning.clean_deliveries(read_stream(spark, data_dir, "runner_orders", max_files))
    order_runs = runs.select("order_id", "runner_id", "cancellation", F.lit(1).cast("long").alias("copies"))
    amount_log = RunningSums(spark, f"{root}/line_amounts", ["order_id"], _ORDER_AMOUNTS)
    runs_log = RunningSums(spark, f"{root}/delivery_rows", ["order_id", "runner_id", "cancellation"], _ORDER_RUNS)
    q1 = _start(amounts, amount_log.write_batch, f"{root}/_checkpoint_line_amounts", mode="append", trigger=trigger)
    q2 = _start(order_runs, runs_log.write_batch, f"{root}/_checkpoint_delivery_rows", mode="append", trigger=trigger)
    run_to_end(q1)
    run_to_end(q2)
    joined = amount_log.latest().join(runs_log.latest(), "order_id", "left").where(is_completed("cancellation"))
    earned = F.col("amount") * F.coalesce(F.col("copies"), F.lit(1))
    return (
        joined.groupBy("runner_id")
        .agg(F.sum(earned).cast("long").alias("amount"))
        .select("runner_id", money_text("amount").alias("earnings"))
        .orderBy(F.asc_nulls_last("runner_id"))
    )


def streaming_runner_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_runner_revenue(spark, data_dir, output_dir(spark, "streaming_runner_revenue", data_dir))


# Late orders.
_PLACED = StructType(
    [StructField("order_id", LongType()), StructField("order_time", TimestampNTZType()), StructField("latest", TimestampNTZType())]
)
_PICKED = StructType([StructField("order_id", LongType()), StructField("pickup_time", StringType())])
# An order that waits longer for its pickup is late.
PICKUP_LIMIT = dt.timedelta(minutes=30)


def _order_logs(spark: SparkSession, root: str) -> tuple[Changelog, Changelog]:
    return Changelog(spark, f"{root}/placed", ["order_id"], _PLACED), Changelog(spark, f"{root}/picked", ["order_id"], _PICKED)


def start_late_orders(spark: SparkSession, data_dir: str, root: str, trigger=None, max_files=None) -> list[StreamingQuery]:
    """Follow order lines and deliveries as two streams, so that :func:`late_order_alerts` stays current."""
    placed_log, picked_log = _order_logs(spark, root)
    time = F.col("order_time")
    placed = read_stream(spark, data_dir, "customer_orders", max_files).groupBy("order_id").agg(F.min(time).alias("order_time"), F.max(time).alias("latest"))
    runs = cleaning.clean_deliveries(read_stream(spark, data_dir, "runner_orders", max_files))
    picked = runs.groupBy("order_id").agg(F.max("pickup_time").alias("pickup_time"))
    return [
        _start(placed, placed_log.write_batch, f"{root}/_checkpoint_lines", trigger=trigger),
        _start(picked, picked_log.write_batch, f"{root}/_checkpoint_runs", trigger=trigger),
    ]


def late_order_alerts(spark: SparkSession, root: str, limit: dt.timedelta = PICKUP_LIMIT) -> DataFrame:
    """The orders known to be late by now, also while the streams run.

    The alert of an order without a delivery is withdrawn when a delivery arrives that was in time.
    """
    placed, picked = _order_logs(spark, root)
    return late_orders(placed.latest(), picked.latest(), limit)


def run_late_orders(spark: SparkSession, data_dir: str, root: str, trigger=None, max_files=None) -> DataFrame:
    """Take in what has arrived, store the late orders as ``late_orders`` and return them."""
    for query in start_late_orders(spark, data_dir, root, trigger, max_files):
        run_to_end(query)
    store = StageStore(spark, f"{root}/alerts")
    run_id = store.new_run()
    store.write(run_id, "late_orders", late_order_alerts(spark, root))
    store.commit(run_id)
    return store.read("late_orders", run_id)


def streaming_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_late_orders(spark, data_dir, output_dir(spark, "streaming_late_orders", data_dir))


# Ratings.
def start_ratings_load(spark: SparkSession, data_dir: str, root: str, trigger=None, max_files=None) -> StreamingQuery:
    """Validate and store rating batches as submissions stream in.

    Every micro-batch stores the batches it changes, so a query that keeps running keeps
    ``StreamedRatings(spark, root)`` current.
    """
    table = StreamedRatings(spark, root)
    subs = read_stream(spark, data_dir, "rating_submissions", max_files)
    return _start(subs, table.store, f"{root}/_checkpoint", mode="append", trigger=trigger)


def run_ratings_load(spark: SparkSession, data_dir: str, root: str, trigger=None, max_files=None) -> DataFrame:
    """Load the submissions that have arrived; returns the ratings table."""
    run_to_end(start_ratings_load(spark, data_dir, root, trigger, max_files))
    return StreamedRatings(spark, root).read()


def streaming_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ratings_load(spark, data_dir, output_dir(spark, "streaming_ratings_load", data_dir))
