"""Order volume and modification questions over the ``lines`` and ``runs`` stages.

``lines`` is the output of ``dedupe_order_lines``, ``runs`` of ``clean_deliveries`` and
``names`` is ``pizza_names``. A run is *not cancelled* when its note is NULL or does not end
in ``Cancellation`` (so ``Delayed`` passes); that is a looser test than *completed*, which
the delivery questions use.

Joins of lines to runs go through ``runs`` pre-aggregated to one row per order (a count
of qualifying run rows), so repeated delivery rows weigh a line without multiplying rows,
and the join needs one exchange per side on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.functions.columns import (
    is_cancelled,
    is_completed,
    is_not_cancelled,
    measured,
    padded_weekday,
    percent,
    rounded_ratio,
    rounded_ratio_half_even,
)
from ovenbird.operators.cleaning import STAGES_CTE, round2_sql
from ovenbird.operators.relational import parts_for, sort_rows, top_one, with_total


def _by_order(runs: DataFrame) -> DataFrame:
    """Delivery rows to be grouped by order. There are nearly as many orders as rows, so those of a
    large table are dealt by order first, and no task holds more orders when the table grows."""
    parts = parts_for(runs)
    return runs.repartition(parts, "order_id") if parts else runs


def not_cancelled_runs_per_order(runs: DataFrame) -> DataFrame:
    """(order_id, runs): number of not-cancelled delivery rows of each order."""
    return _by_order(runs).where(is_not_cancelled("cancellation")).groupBy("order_id").agg(F.count(F.lit(1)).alias("runs"))


def _delivered_lines(lines: DataFrame, names: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines of known pizzas with the count of their order's not-cancelled runs."""
    return lines.join(names, "pizza_id").join(not_cancelled_runs_per_order(runs), "order_id")


def items_ordered(lines: DataFrame) -> DataFrame:
    """Number of lines with a pizza, cancelled orders included."""
    return lines.agg(F.count("pizza_id").alias("total_pizzas_ordered"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Number of distinct orders."""
    return lines.agg(F.count_distinct("order_id").alias("number_of_unique_orders"))


def runner_deliveries(runs: DataFrame) -> DataFrame:
    """Not-cancelled delivery rows per runner (repeats count), sorted by runner."""
    return (
        runs.where(is_not_cancelled("cancellation"))
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("successful_orders"))
        .orderBy(F.asc_nulls_last("runner_id"))
    )


def delivered_by_item(lines: DataFrame, names: DataFrame, runs: DataFrame) -> DataFrame:
    """Not-cancelled lines per pizza type; a repeated run counts its lines again."""
    return (
        _delivered_lines(lines, names, runs)
        .groupBy("pizza_id", "pizza_name")
        .agg(F.sum("runs").cast("long").alias("count"))
    )


def customer_item_counts(lines: DataFrame, names: DataFrame, parts: int | None = None) -> DataFrame:
    """Lines per customer and exact pizza name, cancelled orders included, sorted by customer.

    With ``parts``, lines are dealt into so many before they are counted, and sorted in so many ranges.
    """
    named = lines.join(names, "pizza_id").select("customer_id", "pizza_name")
    if parts:
        named = named.repartition(parts, "customer_id", "pizza_name")
    counts = named.groupBy("customer_id", "pizza_name").agg(F.count(F.lit(1)).alias("orders_count"))
    return sort_rows(counts, parts, F.asc_nulls_last("customer_id"))


def largest_delivery(lines: DataFrame, names: DataFrame, runs: DataFrame) -> DataFrame:
    """The not-cancelled order with the most lines; ties go to the smallest order, then customer."""
    per_order = (
        _delivered_lines(lines, names, runs)
        .groupBy("customer_id", "order_id")
        .agg(F.sum("runs").cast("long").alias("pizza_count"))
    )
    return top_one(per_order, "pizza_count", "order_id", "customer_id").select("customer_id", "order_id", "pizza_count")


def customer_change_counts(lines: DataFrame, names: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer, not-cancelled lines with a change and with none."""
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    return _delivered_lines(lines, names, runs).groupBy("customer_id").agg(
        F.sum(F.when(changed, F.col("runs")).otherwise(0)).cast("long").alias("change_in_pizza"),
        F.sum(F.when(~changed, F.col("runs")).otherwise(0)).cast("long").alias("no_change_in_pizza"),
    )


def delivered_with_both_changes(lines: DataFrame, names: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer, not-cancelled lines carrying both exclusions and extras."""
    both = lines.where(F.col("exclusions").isNotNull() & F.col("extras").isNotNull())
    return (
        _delivered_lines(both, names, runs)
        .groupBy("customer_id")
        .agg(F.sum("runs").cast("long").alias("pizzas_delivered"))
    )


def _volume(lines: DataFrame, key) -> DataFrame:
    counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("orders"))
    return with_total(counts, "orders", "_all").withColumn("volume_of_pizzas", percent("orders", "_all")).drop("_all")


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Lines per hour of day and their exact share of all lines; sorted by hour."""
    return _volume(lines, F.hour("order_time").cast("long").alias("hr")).orderBy("hr")


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Lines per padded weekday name and their share; sorted by line count, descending."""
    return _volume(lines, padded_weekday("order_time").alias("day_name")).orderBy(F.desc("orders"), "day_name")


def daily_order_volume(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per calendar day: lines, orders, and orders completed, cancelled or never handed over.

    Each order is reduced to one row with its run flags before the join, so the join and
    the day aggregation see one row per (day, order).
    """
    per_order = lines.groupBy(F.to_date("order_time").alias("order_date"), "order_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    flags = _by_order(runs).groupBy("order_id").agg(
        F.max(is_completed("cancellation").cast("int")).alias("done"),
        F.max(is_cancelled("cancellation").cast("int")).alias("cancelled"),
    )
    return (
        per_order.join(flags, "order_id", "left")
        .groupBy("order_date")
        .agg(
            F.sum("n").cast("long").alias("lines"),
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("done") == 1).alias("completed_orders"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled_orders"),
            F.count_if(F.col("done").isNull()).alias("undelivered_orders"),
        )
    )


def pizza_hour_volume(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Lines per (pizza name, hour) and the name's share of that hour's lines."""
    counts = (
        lines.join(names, "pizza_id")
        .groupBy("pizza_name", F.hour("order_time").cast("long").alias("hr"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return with_total(counts, "lines", "_hour", ["hr"]).select(
        "pizza_name", "hr", "lines", percent("lines", "_hour").alias("share")
    )


def customer_order_summary(lines: DataFrame, names: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per customer: orders, lines, delivered and changed lines, mean duration.

    Computed in one pass: deduplicated lines meet per-order delivery statistics (not
    cancelled run count, duration sum and count) and the pizza names once. They are added up per
    order first, where they lie, so a customer's orders are counted without telling them apart
    again. The change counts follow
    ``customer_change_counts`` (known pizzas, not-cancelled runs) and ``avg_dist`` follows
    ``customer_avg_duration`` (every line, every run, ties to even).
    """
    per_order = _by_order(runs).groupBy("order_id").agg(
        F.count_if(is_not_cancelled("cancellation")).alias("k"),
        F.sum("duration_units").alias("dur_sum"),
        F.count("duration").alias("dur_n"),
    )
    known = names.select("pizza_id", F.lit(True).alias("_known"))
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    delivered = F.when(F.col("_known").isNotNull(), F.coalesce("k", F.lit(0))).otherwise(F.lit(0))
    customer_orders = (
        lines.join(per_order, "order_id", "left")
        .join(known, "pizza_id", "left")
        .groupBy("order_id", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(changed, delivered).otherwise(0)).alias("change"),
            F.sum(F.when(~changed, delivered).otherwise(0)).alias("no_change"),
            F.sum("dur_sum").alias("s"),
            F.sum("dur_n").alias("c"),
        )
    )
    agg = customer_orders.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("change").cast("long").alias("change_in_pizza"),
        F.sum("no_change").cast("long").alias("no_change_in_pizza"),
        F.sum("s").alias("s"),
        F.sum("c").alias("c"),
    )
    return agg.select(
        "customer_id",
        "orders",
        "lines",
        (F.col("change_in_pizza") + F.col("no_change_in_pizza")).alias("delivered_lines"),
        "change_in_pizza",
        "no_change_in_pizza",
        F.when(F.col("c") > 0, rounded_ratio_half_even("s", F.col("c") * measured(1))).alias("avg_dist"),
    )


# Check SQL (DuckDB) over the raw tables: the same result, for the tests.
_NOT_CANCELLED = "(r.cancellation IS NULL OR r.cancellation NOT LIKE '%Cancellation')"
_DELIVERED = f"""lines l JOIN pizza_names n ON l.pizza_id = n.pizza_id
  JOIN runs r ON l.order_id = r.order_id WHERE {_NOT_CANCELLED}"""

ITEMS_ORDERED_SQL = STAGES_CTE + "SELECT COUNT(pizza_id) AS total_pizzas_ordered FROM lines"
UNIQUE_ORDERS_SQL = STAGES_CTE + "SELECT COUNT(DISTINCT order_id) AS number_of_unique_orders FROM lines"

RUNNER_DELIVERIES_SQL = STAGES_CTE + f"""
SELECT runner_id, COUNT(*) AS successful_orders FROM runs r WHERE {_NOT_CANCELLED}
GROUP BY runner_id ORDER BY runner_id
"""

DELIVERED_BY_ITEM_SQL = STAGES_CTE + f"""
SELECT l.pizza_id, n.pizza_name, COUNT(*) AS count FROM {_DELIVERED} GROUP BY l.pizza_id, n.pizza_name
"""

CUSTOMER_ITEM_COUNTS_SQL = STAGES_CTE + """
SELECT l.customer_id, n.pizza_name, COUNT(*) AS orders_count
FROM lines l JOIN pizza_names n ON l.pizza_id = n.pizza_id
GROUP BY l.customer_id, n.pizza_name ORDER BY l.customer_id
"""

LARGEST_DELIVERY_SQL = STAGES_CTE + f"""
SELECT l.customer_id, l.order_id, COUNT(*) AS pizza_count FROM {_DELIVERED}
GROUP BY l.customer_id, l.order_id ORDER BY pizza_count DESC, l.order_id, l.customer_id LIMIT 1
"""

CUSTOMER_CHANGE_COUNTS_SQL = STAGES_CTE + f"""
SELECT l.customer_id,
       SUM(CASE WHEN l.exclusions IS NOT NULL OR l.extras IS NOT NULL THEN 1 ELSE 0 END) AS change_in_pizza,
       SUM(CASE WHEN l.exclusions IS NULL AND l.extras IS NULL THEN 1 ELSE 0 END) AS no_change_in_pizza
FROM {_DELIVERED} GROUP BY l.customer_id
"""

DELIVERED_WITH_BOTH_CHANGES_SQL = STAGES_CTE + f"""
SELECT l.customer_id, COUNT(*) AS pizzas_delivered FROM {_DELIVERED}
  AND l.exclusions IS NOT NULL AND l.extras IS NOT NULL
GROUP BY l.customer_id
"""

HOURLY_VOLUME_SQL = STAGES_CTE + f"""
SELECT CAST(hour(order_time) AS BIGINT) AS hr, COUNT(*) AS orders,
       {round2_sql("100 * COUNT(*)", "SUM(COUNT(*)) OVER ()")} AS volume_of_pizzas
FROM lines GROUP BY hr ORDER BY hr
"""

WEEKDAY_VOLUME_SQL = STAGES_CTE + f"""
SELECT rpad(dayname(order_time), 9, ' ') AS day_name, COUNT(*) AS orders,
       {round2_sql("100 * COUNT(*)", "SUM(COUNT(*)) OVER ()")} AS volume_of_pizzas
FROM lines GROUP BY day_name ORDER BY orders DESC
"""

DAILY_ORDER_VOLUME_SQL = STAGES_CTE + """
, f AS (SELECT order_id, MAX(CASE WHEN cancellation IS NULL THEN 1 ELSE 0 END) AS done,
               MAX(CASE WHEN cancellation LIKE '%Cancellation' THEN 1 ELSE 0 END) AS cancelled
        FROM runs GROUP BY order_id)
SELECT CAST(l.order_time AS DATE) AS order_date, COUNT(*) AS lines, COUNT(DISTINCT l.order_id) AS orders,
       COUNT(DISTINCT CASE WHEN f.done = 1 THEN l.order_id END) AS completed_orders,
       COUNT(DISTINCT CASE WHEN f.cancelled = 1 THEN l.order_id END) AS cancelled_orders,
       COUNT(DISTINCT CASE WHEN f.order_id IS NULL THEN l.order_id END) AS undelivered_orders
FROM lines l LEFT JOIN f ON l.order_id = f.order_id GROUP BY order_date
"""

PIZZA_HOUR_VOLUME_SQL = STAGES_CTE + f"""
SELECT n.pizza_name, CAST(hour(l.order_time) AS BIGINT) AS hr, COUNT(*) AS lines,
       {round2_sql("100 * COUNT(*)", "SUM(COUNT(*)) OVER (PARTITION BY CAST(hour(l.order_time) AS BIGINT))")} AS share
FROM lines l JOIN pizza_names n ON l.pizza_id = n.pizza_id GROUP BY n.pizza_name, hr
"""

CUSTOMER_ORDER_SUMMARY_SQL = STAGES_CTE + f"""
, base AS (SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines FROM lines GROUP BY customer_id),
ch AS ({CUSTOMER_CHANGE_COUNTS_SQL.replace(STAGES_CTE, "")}),
a AS (SELECT l.customer_id, SUM(CAST(round(r.duration * 1000000) AS HUGEINT)) AS s,
             NULLIF(COUNT(r.duration), 0) * 1000000 AS d
      FROM lines l JOIN runs r ON l.order_id = r.order_id GROUP BY l.customer_id),
q AS (SELECT customer_id, CAST(s // d + CASE WHEN 2 * (s - (s // d) * d) > d
                                              OR (2 * (s - (s // d) * d) = d AND (s // d) % 2 = 1)
                                         THEN 1 ELSE 0 END AS DOUBLE) AS avg_dist FROM a)
SELECT b.customer_id, b.orders, b.lines,
       COALESCE(ch.change_in_pizza, 0) + COALESCE(ch.no_change_in_pizza, 0) AS delivered_lines,
       COALESCE(ch.change_in_pizza, 0) AS change_in_pizza, COALESCE(ch.no_change_in_pizza, 0) AS no_change_in_pizza,
       q.avg_dist
FROM base b LEFT JOIN ch ON b.customer_id = ch.customer_id LEFT JOIN q ON b.customer_id = q.customer_id
"""


def customer_repeat_orders(lines: DataFrame) -> DataFrame:
    """Per delivery customer: days with orders, first and last order date, and the mean,
    shortest and longest gap in days between consecutive order days (NULL with one day).

    Lines are first reduced to distinct (customer, order day) pairs, so the per-customer
    window that measures gaps holds at most one row per calendar day, however many orders
    a house account places. The mean gap needs no window: (last - first) / (days - 1).
    """
    days = lines.select("customer_id", F.to_date("order_time").alias("order_date")).distinct()
    gaps = days.withColumn(
        "gap", F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    )
    agg = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.min("gap").cast("long").alias("min_gap_days"),
        F.max("gap").cast("long").alias("max_gap_days"),
    )
    span = F.datediff("last_order_date", "first_order_date")
    return agg.select(
        "customer_id",
        "order_days",
        "first_order_date",
        "last_order_date",
        F.when(F.col("order_days") > 1, rounded_ratio(span, F.col("order_days") - 1)).alias("avg_gap_days"),
        "min_gap_days",
        "max_gap_days",
    )


CUSTOMER_REPEAT_ORDERS_SQL = STAGES_CTE + f"""
, d AS (SELECT DISTINCT customer_id, CAST(order_time AS DATE) AS order_date FROM lines),
g AS (SELECT customer_id, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d)
SELECT customer_id, COUNT(*) AS order_days, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       CASE WHEN COUNT(*) > 1 THEN {round2_sql("MAX(order_date) - MIN(order_date)", "COUNT(*) - 1")} END AS avg_gap_days,
       CAST(MIN(gap) AS BIGINT) AS min_gap_days, CAST(MAX(gap) AS BIGINT) AS max_gap_days
FROM g GROUP BY customer_id
"""


def cancellation_rate_by_hour(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per hour of day an order was placed (its earliest line): orders, orders handed to a
    runner, orders with a note ending in ``Cancellation``, and that share of handed-over
    orders, rounded half away from zero to 2 places (NULL when none was handed over).

    Orders and their delivery flags are each reduced to one row per order before the join,
    so repeated delivery rows and large orders never multiply rows.
    """
    per_order = lines.groupBy("order_id").agg(F.hour(F.min("order_time")).cast("long").alias("hr"))
    flags = runs.groupBy("order_id").agg(F.max(is_cancelled("cancellation").cast("int")).alias("cancelled"))
    agg = (
        per_order.join(flags, "order_id", "left")
        .groupBy("hr")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("cancelled").alias("handed_over"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled_orders"),
        )
    )
    return agg.select(
        "hr",
        "orders",
        "handed_over",
        "cancelled_orders",
        F.when(F.col("handed_over") > 0, percent("cancelled_orders", "handed_over")).alias("cancelled_pct"),
    ).orderBy("hr")


CANCELLATION_RATE_BY_HOUR_SQL = STAGES_CTE + f"""
, o AS (SELECT order_id, CAST(hour(MIN(order_time)) AS BIGINT) AS hr FROM lines GROUP BY order_id),
f AS (SELECT order_id, MAX(CASE WHEN cancellation LIKE '%Cancellation' THEN 1 ELSE 0 END) AS cancelled
      FROM runs GROUP BY order_id)
SELECT o.hr, COUNT(*) AS orders, COUNT(f.cancelled) AS handed_over,
       COUNT(CASE WHEN f.cancelled = 1 THEN 1 END) AS cancelled_orders,
       {round2_sql("100 * COUNT(CASE WHEN f.cancelled = 1 THEN 1 END)", "NULLIF(COUNT(f.cancelled), 0)")} AS cancelled_pct
FROM o LEFT JOIN f ON o.order_id = f.order_id GROUP BY o.hr ORDER BY o.hr
"""
