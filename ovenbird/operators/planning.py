"""Planning the delivery shifts: how many runners are needed, and how long a delivery will take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.functions.columns import is_completed, measured, wait_micros
from ovenbird.operators.cleaning import STAGES_CTE

_EPOCH = dt.datetime(1970, 1, 1)
_HOUR_MICROS = 3_600_000_000
# Deliveries picked up before this time are learned from.
LEARN_UNTIL = dt.datetime(2021, 10, 1)
# Estimate when there is nothing to learn from.
MINUTES_UNKNOWN = 30.0


def _moments(presence: DataFrame) -> DataFrame:
    """(hour, at, deliveries, runners): by how many each of the two grows or shrinks at each moment.

    ``presence`` has the ``start`` and ``end`` of deliveries, and ``alone``, from when on a delivery is
    the only reason to count its runner. That may be its start, or never if it is not before the end.
    """
    start, alone, end = F.col("start"), F.col("alone"), F.col("end")
    change = lambda at, deliveries, runners: F.struct(at.alias("at"), deliveries.alias("deliveries"), runners.alias("runners"))
    counts = lambda when: F.when(when, 1).otherwise(0)
    changes = F.array(
        change(start, F.lit(1), counts(alone == start)),
        change(end, F.lit(-1), -counts(alone < end)),
        F.when((alone > start) & (alone < end), change(alone, F.lit(0), F.lit(1))),
    )
    moments = presence.select("hour", F.inline(F.array_compact(changes)))
    return moments.groupBy("hour", "at").agg(F.sum("deliveries").alias("deliveries"), F.sum("runners").alias("runners"))


def hourly_runner_demand(runs: DataFrame) -> DataFrame:
    """Per clock hour, the most deliveries and the most different runners under way at one moment.

    A delivery is under way from its pickup for its duration, the end excluded; repeated rows are one,
    and cancellations play no part. Hours without any delivery are left out.

    Deliveries are cut at full hours, so each hour is counted by itself. What happens at the same
    moment is added up before an hour is put in order, which leaves no more rows than it has different
    moments. Of a runner's overlapping deliveries, each counts the runner only after the earlier ones end.
    """
    start = wait_micros("pickup_time", _time(_EPOCH))
    lasts = F.call_function("div", F.col("duration_units") * F.lit(60_000_000), measured(1))
    trips = (
        runs.where(F.col("pickup_time").isNotNull() & F.col("duration_units").isNotNull())
        .select("order_id", "runner_id", start.alias("start"), lasts.alias("lasts"))
        .distinct()
        .select("runner_id", "start", (F.col("start") + F.col("lasts")).alias("end"))
        .where(F.col("end") > F.col("start"))
    )
    hour = lambda at: F.floor(at / F.lit(_HOUR_MICROS))
    hours = F.explode(F.sequence(hour(F.col("start")), hour(F.col("end") - 1))).alias("hour")
    since_full_hour = lambda at: F.col(at) - F.col("hour") * _HOUR_MICROS
    within = trips.select("runner_id", "start", "end", hours).select(
        "hour",
        "runner_id",
        F.greatest(since_full_hour("start"), F.lit(0)).alias("start"),
        F.least(since_full_hour("end"), F.lit(_HOUR_MICROS)).alias("end"),
    )
    earlier = Window.partitionBy("hour", "runner_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    moments = _moments(within.withColumn("alone", F.greatest("start", F.max("end").over(earlier))))
    in_time = Window.partitionBy("hour").orderBy("at")
    counted = moments.select("hour", *[F.sum(c).over(in_time).alias(c) for c in ("deliveries", "runners")])
    peaks = counted.groupBy("hour").agg(*[F.max(c).alias(f"peak_{c}") for c in ("deliveries", "runners")])
    return peaks.select(F.timestamp_add("HOUR", "hour", _time(_EPOCH)).alias("hour_start"), "peak_deliveries", "peak_runners")


def timed_deliveries(runs: DataFrame) -> DataFrame:
    """Completed deliveries with a pickup time, distance and duration, repeated rows once."""
    known = [F.col(c).isNotNull() for c in ("pickup_time", "distance", "duration")]
    done = runs.where(is_completed("cancellation") & known[0] & known[1] & known[2])
    return done.select("order_id", "runner_id", F.col("pickup_time").cast("timestamp_ntz").alias("at"), "distance", "duration").distinct()


def learn_delivery_minutes(deliveries: DataFrame, until: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """One row: how many minutes a delivery takes before it starts to drive, and per km.

    The line of least squares through all :func:`timed_deliveries` picked up before ``until``.
    ``median_minutes`` is kept to compare with. All are sums over the deliveries, merged from every task.
    """
    return deliveries.where(F.col("at") < _time(until)).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.regr_intercept("duration", "distance").alias("minutes"),
        F.regr_slope("duration", "distance").alias("minutes_per_km"),
        F.avg("duration").alias("mean_minutes"),
        F.percentile_approx("duration", 0.5).alias("median_minutes"),
    )


def estimated_minutes(deliveries: DataFrame, learned: DataFrame, start: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """``order_id``, ``runner_id``, ``duration`` and ``estimated_minutes`` of deliveries from ``start`` on.

    An estimate uses the distance and what was learned. If all past distances were the same, it is
    the mean of the past, and without a past it is ``MINUTES_UNKNOWN``.
    """
    known = lambda c: learned.select(c).scalar()
    line = known("minutes") + known("minutes_per_km") * F.col("distance")
    estimate = F.coalesce(F.when(line < 0, 0.0).otherwise(line), known("mean_minutes"), F.lit(MINUTES_UNKNOWN))
    later = deliveries.where(F.col("at") >= _time(start))
    return later.select("order_id", "runner_id", "duration", estimate.alias("estimated_minutes"))


def estimate_errors(estimates: DataFrame, learned: DataFrame) -> DataFrame:
    """One row: the mean absolute error of the estimates, and that of always saying the past median."""
    error = lambda guess: F.avg(F.abs(F.col("duration") - F.col(guess))).alias(f"error_of_{guess}")
    compared = estimates.withColumn("median", learned.select("median_minutes").scalar())
    return compared.agg(F.count(F.lit(1)).alias("deliveries"), error("estimated_minutes"), error("median"))


def _time(at: dt.datetime) -> Column:
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


# Check SQL (DuckDB) over the raw tables: the same result, for the tests.
HOURLY_RUNNER_DEMAND_SQL = STAGES_CTE + """
, t AS (SELECT DISTINCT order_id, runner_id, epoch_us(CAST(pickup_time AS TIMESTAMP)) AS s,
               epoch_us(CAST(pickup_time AS TIMESTAMP)) + CAST(round(duration * 60000000) AS BIGINT) AS e
        FROM runs WHERE pickup_time IS NOT NULL AND duration > 0),
h AS (SELECT t.*, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS hr FROM t),
m AS (SELECT DISTINCT hr, greatest(s, hr * 3600000000) AS at FROM h),
n AS (SELECT m.hr, m.at, COUNT(*) AS d, COUNT(DISTINCT runner_id) AS r
      FROM m JOIN h ON h.hr = m.hr AND h.s <= m.at AND h.e > m.at GROUP BY ALL)
SELECT make_timestamp(hr * 3600000000) AS hour_start, MAX(d) AS peak_deliveries, MAX(r) AS peak_runners FROM n GROUP BY hr
"""


def late_orders(placed: DataFrame, picked: DataFrame, limit: dt.timedelta) -> DataFrame:
    """Orders that waited, or are still waiting, for their pickup longer than ``limit``.

    ``placed`` has one row per order with its ``order_time`` and the ``latest`` time of its lines,
    ``picked`` one per order with a delivery and its ``pickup_time``. An order without a delivery is
    still waiting: it is late once another order was placed more than ``limit`` after it. One whose
    delivery was never picked up was called off. ``wait_minutes`` is NULL while an order is waiting.
    """
    waited = wait_micros("pickup_time", "order_time")
    now = placed.agg(F.max("latest")).scalar()
    still = F.col("_delivery").isNull() & (F.col("order_time") + F.lit(limit) < now)
    orders = placed.join(picked.withColumn("_delivery", F.lit(True)), "order_id", "left")
    late = orders.where(still | (waited > F.lit(limit // dt.timedelta(microseconds=1))))
    return late.select("order_id", "order_time", "pickup_time", (waited / F.lit(60_000_000.0)).alias("wait_minutes"))


LATE_ORDERS_SQL = STAGES_CTE + """
, o AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id),
p AS (SELECT DISTINCT order_id, pickup_time, CAST(pickup_time AS TIMESTAMP) AS picked FROM runs)
SELECT o.order_id, order_time, pickup_time, (epoch_us(picked) - epoch_us(order_time)) / 60000000.0 AS wait_minutes
FROM o LEFT JOIN p ON p.order_id = o.order_id
WHERE picked - order_time > INTERVAL 30 MINUTE
   OR (p.order_id IS NULL AND (SELECT MAX(order_time) FROM customer_orders) - order_time > INTERVAL 30 MINUTE)
"""
