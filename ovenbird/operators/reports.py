"""Daily and monthly business reports over the delivery and restaurant feeds.

Every report first reduces the raw rows to a grain that bounds a hot key: a runner's pickups to
distinct moments, a customer's sales to days, and baskets to the distinct sets of products.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.functions.columns import is_completed, measured, rounded_ratio, wait_micros
from ovenbird.operators.cleaning import STAGES_CTE, round2_sql
from ovenbird.operators.pricing import PREMIUM_PIZZA, PREMIUM_PRICE, RATE_PER_KM, STANDARD_PRICE
from ovenbird.operators.relational import pairs_in_baskets

_MINUTE_MICROS = 60_000_000
# Length of a customer's first quarter, its first day included.
FIRST_QUARTER_DAYS = 90


def _month(day: str) -> Column:
    return F.trunc(F.col(day).cast("date"), "MM")


def runner_idle_time(runs: DataFrame) -> DataFrame:
    """Mean and longest minutes between a runner's pickups of one day, to see how busy they are.

    An order counts once, cancelled or not. Delivery time is not taken off. Both figures are
    NULL on a day with one pickup, and orders picked up together are 0 minutes apart.
    """
    picked = runs.where(F.col("pickup_time").isNotNull()).select(
        "order_id", "runner_id", F.col("pickup_time").cast("timestamp_ntz").alias("at")
    )
    moments = (
        picked.distinct()
        .groupBy("runner_id", "at")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("pickup_date", F.col("at").cast("date"))
    )
    before = F.lag("at").over(Window.partitionBy("runner_id", "pickup_date").orderBy("at"))
    days = (
        moments.withColumn("gap", wait_micros("at", before))
        .groupBy("runner_id", "pickup_date")
        .agg(
            F.sum("n").alias("pickups"),
            F.coalesce(F.sum("gap"), F.lit(0)).alias("total"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("longest"),
        )
    )
    gaps = F.greatest(F.col("pickups") - 1, F.lit(1))
    several = F.col("pickups") > 1
    return days.select(
        "runner_id",
        "pickup_date",
        "pickups",
        F.when(several, rounded_ratio("total", gaps * F.lit(_MINUTE_MICROS))).alias("avg_minutes_between"),
        F.when(several, rounded_ratio("longest", F.lit(_MINUTE_MICROS))).alias("longest_minutes_between"),
    )


def runner_rating_trend(accepted: DataFrame) -> DataFrame:
    """Number and mean of each runner's accepted scores per month in which they were submitted."""
    return (
        accepted.where(F.col("rating").isNotNull())
        .groupBy("runner_id", _month("submitted_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("stars"))
        .select("runner_id", "month", "ratings", rounded_ratio("stars", "ratings").alias("avg_rating"))
    )


def delivery_monthly_profit(lines: DataFrame, runs: DataFrame, names: DataFrame, rate_per_km: str = RATE_PER_KM) -> DataFrame:
    """Pizza revenue, runner pay by distance and what is left, per month of completed orders.

    Each order and line counts once, whatever its copies and toppings. An order belongs to the
    month of its earliest time. Pay is summed exactly and rounded at the end; an unknown
    distance earns the runner nothing.
    """
    price = F.when(F.col("pizza_name") == F.lit(PREMIUM_PIZZA), F.lit(PREMIUM_PRICE)).otherwise(F.lit(STANDARD_PRICE))
    ordered = (
        lines.join(names, "pizza_id", "left")
        .groupBy("order_id")
        .agg(F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("pizzas"), F.sum(price).alias("revenue"))
    )
    done = runs.where(is_completed("cancellation")).groupBy("order_id").agg(F.max("distance_units").alias("distance"))
    months = (
        ordered.join(done, "order_id")
        .groupBy(_month("order_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("pizzas").alias("pizzas"),
            F.sum("revenue").alias("revenue"),
            F.coalesce(F.sum("distance"), F.lit(0)).cast("decimal(38,0)").alias("km"),
        )
    )
    per_km, scale = Decimal(rate_per_km).as_integer_ratio()
    whole = measured(scale)
    pay = (F.col("km") * F.lit(per_km)).cast("decimal(38,0)")
    earned = (F.col("revenue").cast("decimal(18,0)") * whole).cast("decimal(38,0)")
    return months.select(
        "month",
        "orders",
        "pizzas",
        "revenue",
        rounded_ratio(pay, whole).alias("runner_pay"),
        rounded_ratio(earned - pay, whole).alias("profit"),
    )


def restaurant_monthly_report(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items, revenue, buyers, first-time buyers and revenue from members, per month.

    Only dated sales of products on the menu count. Walk-in sales count as items and revenue
    but not as buyers. Members' revenue starts with their earliest join date.
    """
    daily = (
        sales.where(F.col("order_date").isNotNull())
        .join(menu, "product_id")
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("spent"))
    )
    joined = members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    by_customer = (
        daily.withColumn("first", first)
        .join(joined, "customer_id", "left")
        .groupBy("customer_id", _month("order_date").alias("month"))
        .agg(
            F.sum("items").alias("items"),
            F.sum("spent").alias("spent"),
            F.min(_month("first")).alias("first_month"),
            F.sum(F.when(F.col("order_date") >= F.col("join_date"), F.col("spent"))).alias("member_spent"),
        )
    )
    is_new = F.col("customer_id").isNotNull() & (F.col("first_month") == F.col("month"))
    return by_customer.groupBy("month").agg(
        F.sum("items").alias("items"),
        F.sum("spent").alias("revenue"),
        F.count("customer_id").alias("buyers"),
        F.count_if(is_new).alias("new_buyers"),
        F.sum("member_spent").alias("member_revenue"),
    )


def customer_first_quarter_spend(sales: DataFrame, menu: DataFrame, days: int = FIRST_QUARTER_DAYS) -> DataFrame:
    """Spend and visit days of each customer in the ``days`` days from their first purchase.

    The first purchase is of a product on the menu; later visits count whatever was bought.
    Walk-in sales are one customer. Customers without a dated purchase have no row.
    """
    daily = (
        sales.where(F.col("order_date").isNotNull())
        .join(menu.select("product_id", "price", F.lit(1).alias("known")), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("spent"), F.max("known").alias("known"))
    )
    first = F.min(F.when(F.col("known") == 1, F.col("order_date"))).over(Window.partitionBy("customer_id"))
    return (
        daily.withColumn("first_date", first)
        .where(F.datediff("order_date", "first_date").between(0, days - 1))
        .groupBy("customer_id", "first_date")
        .agg(F.sum("spent").alias("total_spent"), F.count(F.lit(1)).alias("num_visits"))
    )


def products_bought_together(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of products in one customer's purchases of a day, with their lift over chance.

    A basket has no more names than the menu. Names of one spelling are one product.
    """
    baskets = (
        sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .join(menu.select("product_id", "product_name"), "product_id")
        .groupBy("customer_id", "order_date")
        .agg(F.array_sort(F.collect_set("product_name")).alias("names"))
        .groupBy("names")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs_in_baskets(baskets).toDF("product_a", "product_b", "baskets", "baskets_a", "baskets_b", "lift")


# Check SQL (DuckDB) over the raw tables: the same result, for the tests.
RUNNER_IDLE_TIME_SQL = STAGES_CTE + f"""
, p AS (SELECT DISTINCT order_id, runner_id, CAST(pickup_time AS TIMESTAMP) AS t FROM runs WHERE pickup_time IS NOT NULL),
g AS (SELECT runner_id, CAST(t AS DATE) AS pickup_date,
             epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY runner_id, CAST(t AS DATE) ORDER BY t)) AS gap FROM p)
SELECT runner_id, pickup_date, COUNT(*) AS pickups,
       CASE WHEN COUNT(gap) > 0 THEN {round2_sql("SUM(gap)", "COUNT(gap) * 60000000")} END AS avg_minutes_between,
       CASE WHEN COUNT(gap) > 0 THEN {round2_sql("MAX(gap)", "60000000")} END AS longest_minutes_between
FROM g GROUP BY runner_id, pickup_date
"""

RUNNER_RATING_TREND_SQL = f"""
WITH bad AS (SELECT batch_id FROM rating_submissions
             WHERE order_id IS NULL OR runner_id IS NULL OR rating NOT BETWEEN 1 AND 5)
SELECT runner_id, CAST(date_trunc('month', submitted_at) AS DATE) AS month, COUNT(*) AS ratings,
       {round2_sql("SUM(rating)", "COUNT(*)")} AS avg_rating
FROM rating_submissions WHERE rating IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM bad) GROUP BY ALL
"""

DELIVERY_MONTHLY_PROFIT_SQL = STAGES_CTE + f"""
, o AS (SELECT order_id, MIN(order_time) AS t, COUNT(*) AS pizzas,
               SUM(CASE WHEN (SELECT pizza_name FROM pizza_names n WHERE n.pizza_id = l.pizza_id) = 'Meatlovers'
                        THEN 12 ELSE 10 END) AS revenue
        FROM lines l GROUP BY order_id),
d AS (SELECT order_id, CAST(round(COALESCE(ANY_VALUE(distance), 0) * 1000000) AS HUGEINT) AS um
      FROM runs WHERE cancellation IS NULL GROUP BY order_id)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, COUNT(*) AS orders, SUM(pizzas) AS pizzas, SUM(revenue) AS revenue,
       {round2_sql("SUM(um) * 3", "10000000")} AS runner_pay,
       {round2_sql("SUM(revenue) * 10000000 - SUM(um) * 3", "10000000")} AS profit
FROM o JOIN d USING (order_id) GROUP BY 1
"""

RESTAURANT_MONTHLY_REPORT_SQL = """
WITH s AS (SELECT s.customer_id, s.order_date, m.price, CAST(date_trunc('month', s.order_date) AS DATE) AS month,
                  MIN(s.order_date) OVER (PARTITION BY s.customer_id) AS first_date,
                  (SELECT MIN(join_date) FROM members e WHERE e.customer_id = s.customer_id) AS join_date
           FROM diner_sales s JOIN menu m USING (product_id) WHERE s.order_date IS NOT NULL)
SELECT month, COUNT(*) AS items, SUM(price) AS revenue, COUNT(DISTINCT customer_id) AS buyers,
       COUNT(DISTINCT CASE WHEN date_trunc('month', first_date) = month THEN customer_id END) AS new_buyers,
       SUM(price) FILTER (order_date >= join_date) AS member_revenue
FROM s GROUP BY month
"""

CUSTOMER_FIRST_QUARTER_SPEND_SQL = """
WITH f AS (SELECT customer_id, MIN(order_date) AS first_date FROM diner_sales JOIN menu USING (product_id)
           GROUP BY customer_id HAVING MIN(order_date) IS NOT NULL)
SELECT f.customer_id, f.first_date, SUM(m.price) AS total_spent, COUNT(DISTINCT s.order_date) AS num_visits
FROM f JOIN diner_sales s ON s.customer_id IS NOT DISTINCT FROM f.customer_id
     AND s.order_date - f.first_date BETWEEN 0 AND 89
LEFT JOIN menu m ON m.product_id = s.product_id GROUP BY f.customer_id, f.first_date
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, order_date, product_name AS p FROM diner_sales JOIN menu USING (product_id)
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
j AS (SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_date = y.order_date AND x.p < y.p GROUP BY ALL)
SELECT product_a, product_b, baskets, ca.n AS baskets_a, cb.n AS baskets_b,
       baskets * CAST((SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, order_date FROM b)) AS DOUBLE) / (ca.n * cb.n) AS lift
FROM j JOIN c ca ON ca.p = product_a JOIN c cb ON cb.p = product_b
"""
