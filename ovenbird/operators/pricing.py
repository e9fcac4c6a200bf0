"""Revenue per runner and the delivery report.

Revenue questions price each modifier row, so a line with several exclusions and extras earns
several times; that is how the questions are defined. A line's price is multiplied by its number
of modifier rows, without building them. Lines are priced and summed per order first, and only those per-order amounts meet ``runs`` (one exchange on
``order_id`` per side), then one small aggregation per runner.

Runner revenue keeps orders that never got a delivery row: their cancellation is NULL
after the left join, so they pass the completed test and earn under a NULL runner.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.columns import (
    is_completed,
    measured,
    money_text,
    money_text_2dp,
    rounded_ratio,
    rounded_units,
    wait_micros,
)
from ovenbird.operators.cleaning import STAGES_CTE, modifier_rows, round2_sql, run_copies, weighted_entries
from ovenbird.operators.delivery import speed

# Pizza prices: the named pizza earns the first price, every other pizza the second.
PREMIUM_PIZZA = "Meatlovers"
PREMIUM_PRICE = 12
STANDARD_PRICE = 10
# Price list of the extras variant: only these two pizzas earn, each one more with cheese.
EXTRAS_PRICES = {"Meatlovers": 12, "Vegetarian": 10}
EXTRA_SURCHARGE_TOPPING = "Cheese"
EXTRA_SURCHARGE = 1
# Amount per km of the delivery added to every priced row.
RATE_PER_KM = "0.3"


def _premium_price(pizza_name, premium: str, premium_price: int, standard_price: int):
    return F.when(pizza_name == F.lit(premium), F.lit(premium_price)).otherwise(F.lit(standard_price))


def _amount_by_runner(per_order: DataFrame, runs: DataFrame) -> DataFrame:
    """Per-order amounts joined to each delivery row of the order; completed or missing runs kept."""
    copies = F.coalesce(F.col("copies"), F.lit(1))
    return (
        per_order.join(run_copies(runs, "runner_id", "cancellation"), "order_id", "left")
        .where(is_completed("cancellation"))
        .groupBy("runner_id")
        .agg(F.sum(F.col("amount") * copies).cast("long").alias("amount"))
    )


def runner_revenue_amounts(
    lines: DataFrame,
    runs: DataFrame,
    names: DataFrame,
    premium: str = PREMIUM_PIZZA,
    premium_price: int = PREMIUM_PRICE,
    standard_price: int = STANDARD_PRICE,
) -> DataFrame:
    """(runner_id, amount): the integer revenue behind ``runner_revenue``."""
    price = _premium_price(F.col("pizza_name"), premium, premium_price, standard_price)
    per_order = lines.join(names, "pizza_id", "left").groupBy("order_id").agg(F.sum(price * modifier_rows()).alias("amount"))
    return _amount_by_runner(per_order, runs)


def runner_revenue(lines: DataFrame, runs: DataFrame, names: DataFrame, **prices) -> DataFrame:
    """Revenue per runner at fixed pizza prices, as ``'$n'``; sorted by runner, NULL last."""
    return (
        runner_revenue_amounts(lines, runs, names, **prices)
        .select("runner_id", money_text("amount").alias("earnings"))
        .orderBy(F.asc_nulls_last("runner_id"))
    )


def runner_revenue_with_extras(
    lines: DataFrame,
    runs: DataFrame,
    names: DataFrame,
    toppings: DataFrame,
    prices: dict[str, int] | None = None,
    surcharge_topping: str = EXTRA_SURCHARGE_TOPPING,
    surcharge: int = EXTRA_SURCHARGE,
) -> DataFrame:
    """Revenue where only the listed pizzas earn, each ``surcharge`` more when the row's
    extra is the surcharge topping; any other pizza earns 0. ``'$n'``, sorted by runner."""
    prices = EXTRAS_PRICES if prices is None else prices
    cheese = F.coalesce(F.col("extra_name") == F.lit(surcharge_topping), F.lit(False))
    price = F.lit(0)
    for name, value in reversed(list(prices.items())):
        price = F.when(F.col("pizza_name") == F.lit(name), F.lit(value) + F.when(cheese, surcharge).otherwise(0)).otherwise(price)
    extra_names = toppings.select(F.col("topping_id").alias("extra"), F.col("topping_name").alias("extra_name"))
    per_order = (
        weighted_entries(lines, "extras", "extra")
        .join(names, "pizza_id", "left")
        .join(extra_names, "extra", "left")
        .groupBy("order_id")
        .agg(F.sum(price * F.col("rows")).alias("amount"))
    )
    return (
        _amount_by_runner(per_order, runs)
        .select("runner_id", money_text("amount").alias("earnings"))
        .orderBy(F.asc_nulls_last("runner_id"))
    )


def runner_revenue_with_distance(
    lines: DataFrame,
    names: DataFrame,
    runs: DataFrame,
    rate_per_km: str = RATE_PER_KM,
    premium: str = PREMIUM_PIZZA,
    premium_price: int = PREMIUM_PRICE,
    standard_price: int = STANDARD_PRICE,
) -> DataFrame:
    """Revenue where each modifier row of a completed delivery earns its pizza price plus
    ``rate_per_km`` per km of that delivery, summed exactly in decimal, as ``'$x.yy'``.

    Known pizzas and existing runs only (inner joins). A NULL distance makes its rows'
    amounts NULL, and they are skipped.
    """
    price = _premium_price(F.col("pizza_name"), premium, premium_price, standard_price)
    per_order = (
        lines.join(names, "pizza_id")
        .groupBy("order_id")
        .agg(F.sum(price * modifier_rows()).alias("price"), F.sum(modifier_rows()).alias("rows"))
    )
    # Whole units are summed and divided once at the end, so nothing is rounded on the way.
    per_km, scale = Decimal(rate_per_km).as_integer_ratio()
    known, copies = F.col("distance_units").isNotNull(), F.col("copies").cast("decimal(20,0)")
    driven = F.col("distance_units") * (F.col("rows") * F.col("copies")).cast("decimal(20,0)")
    whole = measured(scale)
    cents = rounded_units(F.col("price").cast("decimal(20,0)") * whole + F.col("km") * F.lit(per_km), whole)
    return (
        per_order.join(run_copies(runs.where(is_completed("cancellation")), "runner_id", "distance_units"), "order_id")
        .groupBy("runner_id")
        .agg(F.sum(F.when(known, F.col("price") * copies)).alias("price"), F.sum(driven).alias("km"))
        .select("runner_id", money_text_2dp(cents.cast("decimal(20,0)") / F.lit(100)).alias("earnings"))
        .orderBy(F.asc_nulls_last("runner_id"))
    )


def delivery_report(mods: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per completed, rated order: wait, duration, speed, modifier-row count and rating.

    Modifier rows are counted per order, and equal delivery rows are collapsed, before the two
    meet, so the joined rows are already one per order and delivery; the ratings join keeps one row per matching rating
    (NULL ratings included) and drops unrated orders.
    """
    per_order = mods.groupBy("order_id", "customer_id", "order_time").agg(F.count(F.lit(1)).alias("n"))
    done = run_copies(runs.where(is_completed("cancellation")), "runner_id", "pickup_time", "duration", "duration_units", "distance_units")
    delivered = per_order.join(done, "order_id").withColumn("pizzas", F.col("n") * F.col("copies"))
    return delivered.join(ratings.select("order_id", "runner_id", "rating"), ["order_id", "runner_id"]).select(
        "order_id",
        "customer_id",
        "runner_id",
        "order_time",
        "pickup_time",
        rounded_ratio(wait_micros("pickup_time", "order_time"), F.lit(60_000_000)).alias("prep_time"),
        F.col("duration").alias("delivery_duration"),
        speed().alias("avg_speed"),
        "pizzas",
        "rating",
    )


# Check SQL (DuckDB) over the raw tables: the same result, for the tests.
_REVENUE_ROWS = """mods m LEFT JOIN runs r ON m.order_id = r.order_id LEFT JOIN pizza_names n ON m.pizza_id = n.pizza_id"""

RUNNER_REVENUE_SQL = STAGES_CTE + f"""
SELECT r.runner_id, '$' || CAST(SUM(CASE WHEN n.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END) AS BIGINT) AS earnings
FROM {_REVENUE_ROWS} WHERE r.cancellation IS NULL GROUP BY r.runner_id ORDER BY r.runner_id NULLS LAST
"""

RUNNER_REVENUE_WITH_EXTRAS_SQL = STAGES_CTE + f"""
SELECT r.runner_id, '$' || CAST(SUM(
         CASE WHEN n.pizza_name = 'Meatlovers' THEN 12 + CASE WHEN t.topping_name = 'Cheese' THEN 1 ELSE 0 END
              WHEN n.pizza_name = 'Vegetarian' THEN 10 + CASE WHEN t.topping_name = 'Cheese' THEN 1 ELSE 0 END
              ELSE 0 END) AS BIGINT) AS earnings
FROM {_REVENUE_ROWS} LEFT JOIN pizza_toppings t ON m.extra = t.topping_id
WHERE r.cancellation IS NULL GROUP BY r.runner_id ORDER BY r.runner_id NULLS LAST
"""

RUNNER_REVENUE_WITH_DISTANCE_SQL = STAGES_CTE + """
SELECT r.runner_id, '$' || CAST(CAST(SUM(CASE WHEN n.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END
                                       + 0.3 * CAST(r.distance AS DECIMAL(18,6))) AS DECIMAL(38,2)) AS VARCHAR)
       AS earnings
FROM mods m JOIN pizza_names n ON m.pizza_id = n.pizza_id JOIN runs r ON m.order_id = r.order_id
WHERE r.cancellation IS NULL GROUP BY r.runner_id ORDER BY r.runner_id
"""

DELIVERY_REPORT_BODY_SQL = f"""
, g AS (SELECT m.order_id, m.customer_id, m.order_time, r.runner_id, r.pickup_time, r.duration, r.distance,
               COUNT(*) AS pizzas
        FROM mods m JOIN runs r ON m.order_id = r.order_id WHERE r.cancellation IS NULL
        GROUP BY m.order_id, m.customer_id, m.order_time, r.runner_id, r.pickup_time, r.duration, r.distance)
SELECT g.order_id, g.customer_id, g.runner_id, g.order_time, g.pickup_time,
       {round2_sql("epoch_us(CAST(g.pickup_time AS TIMESTAMP)) - epoch_us(g.order_time)", "60000000")} AS prep_time,
       g.duration AS delivery_duration,
       {round2_sql("CAST(round(g.distance * 1000000) AS HUGEINT) * 60", "CAST(round(g.duration * 1000000) AS HUGEINT)")}
         AS avg_speed,
       g.pizzas, k.rating
FROM g JOIN ratings k ON g.order_id = k.order_id AND g.runner_id = k.runner_id
"""
