"""Delivery performance questions: sign-ups, waits, durations, speeds and success rates.

A delivery is *completed* only when its cancellation note is NULL; ``Delayed`` is not
completed here although the order questions count it as not cancelled.

Waits and speeds are averaged and rounded exactly: sums are kept as integers (microseconds, and
the exact units of distances and durations) and divided with integer arithmetic, so results such as
1.005 round to 1.01 as a decimal engine would, never through a binary double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.columns import (
    day_offset_in_month,
    is_completed,
    is_not_cancelled,
    measured,
    percent,
    rounded_ratio,
    rounded_ratio_half_even,
    rounded_units,
    wait_micros,
)
from ovenbird.operators.cleaning import STAGES_CTE, round2_sql, run_copies, units2_sql

# Week buckets of runner sign-ups are counted from this first-of-month anchor.
SIGNUP_ANCHOR = dt.date(2021, 1, 1)

_MINUTE_MICROS = 60_000_000


def speed() -> Column:
    """km per hour of a run, exactly rounded half away from zero to 2 places."""
    return rounded_ratio(F.col("distance_units") * F.lit(60), "duration_units")


def _completed(runs: DataFrame) -> DataFrame:
    return runs.where(is_completed("cancellation"))


def _completed_waits(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Each line joined to each distinct completed run of its order, with the wait in
    microseconds and ``copies``, the number of identical delivery rows it stands for."""
    return (
        lines.select("order_id", "order_time")
        .join(run_copies(_completed(runs), "runner_id", "pickup_time"), "order_id")
        .withColumn("wait_us", wait_micros("pickup_time", "order_time").cast("decimal(38,0)"))
    )


def runner_signups(runners: DataFrame, anchor: dt.date = SIGNUP_ANCHOR) -> DataFrame:
    """Runners per 7-day bucket from ``anchor``; the bucket restarts every month because
    whole months of the calendar difference are discarded (2 February is week 0)."""
    week = F.floor(day_offset_in_month("registration_date", anchor) / F.lit(7)).cast("long")
    return (
        runners.groupBy(week.alias("week_period"))
        .agg(F.count(F.lit(1)).alias("registered_count"))
        .orderBy(F.asc_nulls_last("week_period"))
    )


def runner_pickup_minutes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per runner over completed deliveries, weighted by
    lines (an order counts once per line), rounded half away from zero to 2 places."""
    agg = _completed_waits(lines, runs).groupBy("runner_id").agg(
        F.sum(F.col("wait_us") * F.col("copies")).alias("s"),
        F.sum(F.when(F.col("wait_us").isNotNull(), F.col("copies"))).alias("c"),
    )
    return agg.select(
        "runner_id",
        F.when(F.col("c") > 0, rounded_ratio("s", F.col("c") * F.lit(_MINUTE_MICROS))).alias("avg_runner_pickup_time"),
    )


def prep_time_by_size(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean preparation minutes of completed orders by line count.

    Each order's mean wait is rounded to 2 places first, then the rounded values are
    averaged per line count and rounded again.
    """
    per_order = (
        _completed_waits(lines, runs)
        .groupBy("order_id")
        .agg(
            F.sum("copies").cast("long").alias("pizza_count"),
            F.sum(F.col("wait_us") * F.col("copies")).alias("s"),
            F.sum(F.when(F.col("wait_us").isNotNull(), F.col("copies"))).alias("c"),
        )
        .withColumn("prep", F.when(F.col("c") > 0, rounded_units("s", F.col("c") * F.lit(_MINUTE_MICROS))))
    )
    agg = per_order.groupBy("pizza_count").agg(F.sum("prep").alias("s"), F.count("prep").alias("c"))
    return agg.select(
        "pizza_count",
        F.when(F.col("c") > 0, rounded_ratio("s", F.col("c") * F.lit(100))).alias("avg_prep_time"),
    )


def customer_avg_duration(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer, the mean *duration* (the column is named ``avg_dist``) over every line
    joined to its runs, no cancellation filter, rounded to a whole number, ties to even."""
    per_order = runs.groupBy("order_id").agg(
        F.sum("duration_units").alias("s"), F.count("duration").alias("c")
    )
    agg = (
        lines.select("order_id", "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    )
    return agg.select(
        "customer_id",
        F.when(F.col("c") > 0, rounded_ratio_half_even("s", F.col("c") * measured(1))).alias("avg_dist"),
    ).orderBy(F.asc_nulls_last("customer_id"))


def delivery_duration_range(runs: DataFrame) -> DataFrame:
    """Longest minus shortest duration over all runs, no filter."""
    return runs.agg((F.max("duration") - F.min("duration")).alias("diff_delivery_time"))


def delivery_speeds(runs: DataFrame) -> DataFrame:
    """km/h of each completed run, one row per run (not averaged), sorted by runner."""
    # Sorting runs its input twice, so speeds are computed after it. The order id is a second sort
    # key that spreads a runner with a large share of all deliveries over several sort tasks.
    return _completed(runs).orderBy(F.asc_nulls_last("runner_id"), "order_id").select("runner_id", speed().alias("avg_speed"))


def runner_success_rate(runs: DataFrame) -> DataFrame:
    """Percent of each runner's runs that are completed; ``Delayed`` is not completed."""
    return (
        runs.groupBy("runner_id")
        .agg(F.count_if(is_completed("cancellation")).alias("done"), F.count(F.lit(1)).alias("total"))
        .select("runner_id", percent("done", "total").alias("percentage_success"))
        .orderBy(F.asc_nulls_last("runner_id"))
    )


def cancellation_breakdown(runs: DataFrame) -> DataFrame:
    """Rows and runners per exact cancellation note, with how each success test reads it."""
    return runs.groupBy("cancellation").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("runner_id").alias("runners")
    ).select(
        "cancellation",
        "runs",
        "runners",
        is_not_cancelled("cancellation").alias("not_cancelled"),
        is_completed("cancellation").alias("completed"),
    )


def delivered_line_facts(lines: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    """Each line with its pizza name and each matching run (or NULLs), wait and flags."""
    present = F.col("_run").isNotNull()
    return (
        lines.join(runs.withColumn("_run", F.lit(True)), "order_id", "left")
        .join(names, "pizza_id", "left")
        .select(
            "order_id",
            "customer_id",
            "pizza_id",
            "pizza_name",
            "exclusions",
            "extras",
            "order_time",
            "runner_id",
            "pickup_time",
            (wait_micros("pickup_time", "order_time") / F.lit(float(_MINUTE_MICROS))).alias("wait_minutes"),
            "distance",
            "duration",
            "cancellation",
            (present & is_completed("cancellation")).alias("completed"),
            (present & is_not_cancelled("cancellation")).alias("not_cancelled"),
        )
    )


# Check SQL (DuckDB) over the raw tables: the same result, for the tests.
_WAIT = "(epoch_us(CAST(r.pickup_time AS TIMESTAMP)) - epoch_us(l.order_time))"
_COMPLETED_WAITS = f"""(SELECT l.order_id, r.runner_id, {_WAIT} AS w
  FROM lines l JOIN runs r ON l.order_id = r.order_id WHERE r.cancellation IS NULL)"""

RUNNER_SIGNUPS_SQL = """
SELECT CAST(floor((CASE WHEN registration_date >= DATE '2021-01-01' THEN day(registration_date) - 1
                        WHEN day(registration_date) = 1 THEN 0
                        ELSE -date_diff('day', registration_date,
                                        CAST(date_trunc('month', registration_date) + INTERVAL 1 MONTH AS DATE))
                   END) / 7.0) AS BIGINT) AS week_period,
       COUNT(*) AS registered_count
FROM runners GROUP BY week_period ORDER BY week_period
"""

RUNNER_PICKUP_MINUTES_SQL = STAGES_CTE + f"""
SELECT runner_id, {round2_sql("SUM(w)", "NULLIF(COUNT(w), 0) * 60000000")} AS avg_runner_pickup_time
FROM {_COMPLETED_WAITS} GROUP BY runner_id
"""

PREP_TIME_BY_SIZE_SQL = STAGES_CTE + f"""
, o AS (SELECT order_id, COUNT(*) AS pizza_count,
               {units2_sql("SUM(w)", "NULLIF(COUNT(w), 0) * 60000000")} AS prep
        FROM {_COMPLETED_WAITS} GROUP BY order_id)
SELECT pizza_count, {round2_sql("SUM(prep)", "NULLIF(COUNT(prep), 0) * 100")} AS avg_prep_time
FROM o GROUP BY pizza_count
"""

_AVG_DURATION_BODY = """
SELECT l.customer_id, SUM(CAST(round(r.duration * 1000000) AS HUGEINT)) AS s,
       NULLIF(COUNT(r.duration), 0) * 1000000 AS d
FROM lines l JOIN runs r ON l.order_id = r.order_id GROUP BY l.customer_id
"""

CUSTOMER_AVG_DURATION_SQL = STAGES_CTE + f"""
, a AS ({_AVG_DURATION_BODY}), q AS (SELECT customer_id, s, d, s // d AS f FROM a)
SELECT customer_id,
       CAST(f + CASE WHEN 2 * (s - f * d) > d OR (2 * (s - f * d) = d AND f % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE)
         AS avg_dist
FROM q ORDER BY customer_id
"""

DELIVERY_DURATION_RANGE_SQL = STAGES_CTE + "SELECT MAX(duration) - MIN(duration) AS diff_delivery_time FROM runs"

DELIVERY_SPEEDS_SQL = STAGES_CTE + f"""
SELECT runner_id, {round2_sql("CAST(round(distance * 1000000) AS HUGEINT) * 60",
                             "CAST(round(duration * 1000000) AS HUGEINT)")} AS avg_speed
FROM runs WHERE cancellation IS NULL ORDER BY runner_id
"""

RUNNER_SUCCESS_RATE_SQL = STAGES_CTE + f"""
SELECT runner_id, {round2_sql("100 * COUNT(CASE WHEN cancellation IS NULL THEN 1 END)", "COUNT(*)")}
         AS percentage_success
FROM runs GROUP BY runner_id ORDER BY runner_id
"""

CANCELLATION_BREAKDOWN_SQL = STAGES_CTE + """
SELECT cancellation, COUNT(*) AS runs, COUNT(DISTINCT runner_id) AS runners,
       (cancellation IS NULL OR cancellation NOT LIKE '%Cancellation') AS not_cancelled,
       cancellation IS NULL AS completed
FROM runs GROUP BY cancellation
"""

DELIVERED_LINE_FACTS_SQL = STAGES_CTE + f"""
SELECT l.order_id, l.customer_id, l.pizza_id, n.pizza_name, l.exclusions, l.extras, l.order_time,
       r.runner_id, r.pickup_time, {_WAIT} / 60000000.0 AS wait_minutes, r.distance, r.duration,
       r.cancellation,
       r.order_id IS NOT NULL AND r.cancellation IS NULL AS completed,
       r.order_id IS NOT NULL AND (r.cancellation IS NULL OR r.cancellation NOT LIKE '%Cancellation')
         AS not_cancelled
FROM lines l LEFT JOIN runs r ON l.order_id = r.order_id LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
"""


def runner_weekly_deliveries(runs: DataFrame) -> DataFrame:
    """Per runner and week of pickup (weeks start on Monday): delivery rows, completed rows,
    km of completed rows and their average speed, to follow runner performance over time.

    Rows without a pickup time (cancelled before pickup) have no week and are left out.
    ``avg_speed`` is total distance x 60 / total duration over completed rows with both
    measurements, exact and rounded half away from zero to 2 places.
    """
    week = F.to_date(F.date_trunc("week", F.col("pickup_time").cast("timestamp_ntz"))).alias("week_start")
    done = is_completed("cancellation")
    both = done & F.col("distance_units").isNotNull() & F.col("duration_units").isNotNull()
    agg = (
        runs.where(F.col("pickup_time").isNotNull())
        .groupBy("runner_id", week)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(done).alias("completed"),
            F.sum(F.when(done, F.col("distance_units"))).alias("km"),
            F.sum(F.when(both, F.col("distance_units"))).alias("d"),
            F.sum(F.when(both, F.col("duration_units"))).alias("t"),
        )
    )
    return agg.select(
        "runner_id",
        "week_start",
        "runs",
        "completed",
        rounded_ratio("km", measured(1)).alias("completed_km"),
        F.when(F.col("t") > 0, rounded_ratio(F.col("d") * F.lit(60), "t")).alias("avg_speed"),
    )


RUNNER_WEEKLY_DELIVERIES_SQL = STAGES_CTE + f"""
, w AS (SELECT runner_id, CAST(date_trunc('week', CAST(pickup_time AS TIMESTAMP)) AS DATE) AS week_start,
               cancellation IS NULL AS done,
               CAST(round(distance * 1000000) AS HUGEINT) AS dm, CAST(round(duration * 1000000) AS HUGEINT) AS tm
        FROM runs WHERE pickup_time IS NOT NULL)
SELECT runner_id, week_start, COUNT(*) AS runs, COUNT(CASE WHEN done THEN 1 END) AS completed,
       {round2_sql("SUM(CASE WHEN done THEN dm END)", "1000000")} AS completed_km,
       {round2_sql("SUM(CASE WHEN done AND dm IS NOT NULL AND tm IS NOT NULL THEN dm END) * 60",
                   "NULLIF(SUM(CASE WHEN done AND dm IS NOT NULL AND tm IS NOT NULL THEN tm END), 0)")} AS avg_speed
FROM w GROUP BY runner_id, week_start
"""


# Rank accuracy of the lead-time percentiles: the returned value's rank is within
# 1 / PERCENTILE_ACCURACY of the requested fraction of deliveries.
PERCENTILE_ACCURACY = 10_000


def order_lead_time_percentiles(lines: DataFrame, runs: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per hour of day the order was placed: completed deliveries, and the median and 90th
    percentile of minutes from order to pickup, rounded to 2 places.

    Each completed delivery of an order counts once (repeated delivery rows are copies).
    Percentiles come from ``percentile_approx`` - a fixed-size sketch per hour, merged
    map-side - so an hour holding a large share of all orders never gathers its values in
    one task; each result is an observed wait.
    """
    orders_placed = lines.select("order_id", "order_time").distinct()
    deliveries = (
        orders_placed.join(_completed(runs).select("order_id", "runner_id", "pickup_time").distinct(), "order_id")
        .withColumn("wait_us", wait_micros("pickup_time", "order_time"))
        .where(F.col("wait_us").isNotNull())
    )
    agg = deliveries.groupBy(F.hour("order_time").cast("long").alias("hr")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("wait_us", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "hr",
        "deliveries",
        rounded_ratio(F.col("q")[0], F.lit(_MINUTE_MICROS)).alias("p50_minutes"),
        rounded_ratio(F.col("q")[1], F.lit(_MINUTE_MICROS)).alias("p90_minutes"),
    ).orderBy("hr")
