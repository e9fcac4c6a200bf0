"""Restaurant sales and loyalty-club questions.

Inputs are ``sales`` (diner_sales: customer_id text, order_date, product_id), ``menu``
(product_id, product_name, price) and ``members`` (customer_id, join_date). Customer ids
are compared as exact text, so ``'C1 '`` and ``'C1'`` are different customers, and the
NULL customer (walk-in sales) is one customer of its own where the question groups sales.

Scale notes: one catering account can own a large share of all sales. Every per-customer
window below runs over rows first aggregated to (customer, day, product), which bounds a
customer's rows by days x products no matter how many sales it has. Joins to ``members``
use those aggregates too, and duplicate rows are carried as a multiplicity column and only
expanded back into rows (a generator, no shuffle) where the question returns every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.functions.columns import money_text, percent
from ovenbird.operators.cleaning import round2_sql
from ovenbird.operators.relational import keep_extreme_per_group, repeat_rows, top_one

# Loyalty rules: the bonus product, the points per currency unit, the promotion length
# after joining, and the last day the promotion counts.
BONUS_PRODUCT = "sushi"
BASE_POINTS = 10
BONUS_POINTS = 20
PROMOTION_DAYS = 7
PROMOTION_CUTOFF = dt.date(2021, 1, 31)


def _sales_with_menu(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales joined to the menu; unknown or NULL products drop out."""
    return sales.join(menu, "product_id")


def _sales_by_day(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """(customer_id, order_date, product_name, price, n): joined sales counted per day."""
    return (
        _sales_with_menu(sales, menu)
        .groupBy("customer_id", "order_date", "product_id", "product_name", "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _member_rows(members: DataFrame) -> DataFrame:
    """(customer_id, join_date, m): each enrolment row, repeats counted in ``m``."""
    return members.groupBy("customer_id", "join_date").agg(F.count(F.lit(1)).alias("m"))


def _member_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Pre-aggregated sales of members, one row per (sales day group, enrolment row).

    ``weight`` is how many joined rows the pair stands for: each matching members row
    gives its own joined row, so repeated sales and repeated enrolments multiply.
    """
    return (
        _sales_by_day(sales, menu)
        .join(_member_rows(members), "customer_id")
        .withColumn("weight", F.col("n") * F.col("m"))
    )


def _points(price, product_name, bonus_product: str, base: int, bonus: int):
    return price * F.when(product_name == F.lit(bonus_product), F.lit(bonus)).otherwise(F.lit(base))


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total each customer spent, as ``'$n'`` text, sorted by customer (NULL last).

    Every sale counts, repeats included; NULL prices are skipped and a customer with only
    NULL prices gets NULL.
    """
    return (
        _sales_with_menu(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").alias("spent"))
        .select("customer_id", money_text("spent").alias("total_spent"))
        .orderBy(F.asc_nulls_last("customer_id"))
    )


def customer_visit_days(sales: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, over all sales (unknown products count)."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").alias("num_visits"))


def first_purchases(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct product names each customer bought on their earliest purchase date.

    If all of a customer's dates are NULL, those NULL-dated rows are the first ones.
    """
    days = _sales_with_menu(sales, menu).select("customer_id", "order_date", "product_name").distinct()
    return keep_extreme_per_group(days, ["customer_id"], "order_date", "min").select("customer_id", "product_name")


def top_product(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased product name and its count; ties go to the smallest name."""
    counts = _sales_with_menu(sales, menu).groupBy("product_name").agg(F.count(F.lit(1)).alias("times_purchased"))
    return top_one(counts, "times_purchased", "product_name").select(
        F.col("product_name").alias("most_purchased_item"), "times_purchased"
    )


def customer_product_rank(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's product names bought the *fewest* times, ties kept.

    The ranking is ascending on purpose, although the column is called ``most_popular``.
    """
    counts = _sales_with_menu(sales, menu).groupBy("customer_id", "product_name").agg(F.count(F.lit(1)).alias("order_count"))
    return keep_extreme_per_group(counts, ["customer_id"], "order_count", "min").select(
        "customer_id", F.col("product_name").alias("most_popular"), "order_count"
    )


def _sales_and_joins(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Named customers' sales by day and enrolments in one table, as events of the date ``at``.

    A sale has ``n`` and no ``m``; an enrolment has ``m`` and no ``n``. A running window over a
    customer's events compares each sale with the enrolments before or after it, without pairing them.
    """
    sold = _sales_by_day(sales, menu).select("customer_id", F.col("order_date").alias("at"), "product_name", "n")
    joined = _member_rows(members).select("customer_id", F.col("join_date").alias("at"), "m")
    return sold.unionByName(joined, allowMissingColumns=True).where(F.col("customer_id").isNotNull() & F.col("at").isNotNull())


def first_member_purchases(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every item a member bought on their first purchase date on or after joining.

    Repeated sales and repeated enrolment rows each give their own output row.
    """
    so_far = Window.partitionBy("customer_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = _sales_and_joins(sales, menu, members).withColumn("joins", F.sum("m").over(so_far))
    first = keep_extreme_per_group(events.where("n > 0 AND joins > 0"), ["customer_id"], "at", "min")
    return repeat_rows(first, F.col("n") * F.col("joins")).select(
        "customer_id", F.col("product_name").alias("first_purchased"), F.col("at").alias("order_date")
    )


def last_premember_purchases(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every item a member bought on their last purchase date strictly before joining."""
    from_now = Window.partitionBy("customer_id").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    joined_last = F.max(F.when(F.col("m") > 0, F.col("at"))).over(from_now)
    events = _sales_and_joins(sales, menu, members).withColumn("joined_last", joined_last)
    last = keep_extreme_per_group(events.where("n > 0 AND joined_last > at"), ["customer_id"], "at", "max")
    # Only the sales of that one date meet the enrolments after it.
    rows = last.drop("m").join(_member_rows(members), "customer_id").where(F.col("at") < F.col("join_date"))
    return repeat_rows(rows, F.col("n") * F.col("m")).select("customer_id", "product_name", F.col("at").alias("order_date"), "join_date")


def premember_totals(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and ``'$n'`` spent by each member before joining; sorted by customer."""
    kept = _member_sales(sales, menu, members).where(F.col("order_date") < F.col("join_date"))
    return (
        kept.groupBy("customer_id")
        .agg(F.sum("weight").alias("total_items"), F.sum(F.col("price") * F.col("weight")).alias("spent"))
        .select("customer_id", F.col("total_items").cast("long"), money_text("spent").alias("amount_spent"))
        .orderBy(F.asc_nulls_last("customer_id"))
    )


def loyalty_points(
    sales: DataFrame,
    menu: DataFrame,
    bonus_product: str = BONUS_PRODUCT,
    base: int = BASE_POINTS,
    bonus: int = BONUS_POINTS,
) -> DataFrame:
    """Points per customer, members or not: ``base`` per currency unit, ``bonus`` for the
    bonus product (exact, case-sensitive name). Sorted by customer, NULL last."""
    return (
        _sales_with_menu(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum(_points(F.col("price"), F.col("product_name"), bonus_product, base, bonus)).cast("long").alias("points"))
        .orderBy(F.asc_nulls_last("customer_id"))
    )


def member_promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    promotion_days: int = PROMOTION_DAYS,
    cutoff: dt.date = PROMOTION_CUTOFF,
    bonus_product: str = BONUS_PRODUCT,
    base: int = BASE_POINTS,
    bonus: int = BONUS_POINTS,
) -> DataFrame:
    """Member points from the join date to ``cutoff``: the first ``promotion_days`` days
    earn ``bonus`` on everything, later days follow the usual rule; bonuses do not stack."""
    kept = _member_sales(sales, menu, members).where(
        (F.col("order_date") >= F.col("join_date")) & (F.col("order_date") <= F.lit(cutoff))
    )
    in_promo = F.datediff("order_date", "join_date") < promotion_days
    earned = F.when(in_promo, F.col("price") * F.lit(bonus)).otherwise(
        _points(F.col("price"), F.col("product_name"), bonus_product, base, bonus)
    )
    return kept.groupBy("customer_id").agg(F.sum(earned * F.col("weight")).cast("long").alias("points"))


def customer_loyalty_summary(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_product: str = BONUS_PRODUCT,
    base: int = BASE_POINTS,
    bonus: int = BONUS_POINTS,
    promotion_days: int = PROMOTION_DAYS,
    cutoff: dt.date = PROMOTION_CUTOFF,
) -> DataFrame:
    """One row per customer of the sales feed: visit days, spend, points, membership and
    promotion points together (NULL where a part has nothing to sum)."""
    priced = sales.join(menu, "product_id", "left")
    base_rows = priced.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("num_visits"),
        F.sum("price").cast("long").alias("total_spent"),
        F.sum(_points(F.col("price"), F.col("product_name"), bonus_product, base, bonus)).cast("long").alias("points"),
    )
    member_ids = members.select("customer_id").distinct().withColumn("is_member", F.lit(True))
    promo = member_promo_points(sales, menu, members, promotion_days, cutoff, bonus_product, base, bonus)
    return (
        base_rows.join(member_ids, "customer_id", "left")
        .join(promo.withColumnRenamed("points", "promo_points"), "customer_id", "left")
        .select(
            "customer_id",
            "num_visits",
            "total_spent",
            "points",
            F.coalesce("is_member", F.lit(False)).alias("is_member"),
            "promo_points",
        )
    )


def member_purchase_split(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member, items and spend before and on-or-after their earliest join date.

    Re-enrolment rows do not move the split: the earliest non-NULL join date is used.
    Members without sales get zero items and NULL sums.
    """
    joined = members.where(F.col("join_date").isNotNull()).groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    daily = (
        _sales_with_menu(sales, menu)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"))
    )
    before = F.col("order_date") < F.col("join_date")
    after = F.col("order_date") >= F.col("join_date")
    return (
        joined.join(daily, "customer_id", "left")
        .groupBy("customer_id", "join_date")
        .agg(
            F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).cast("long").alias("items_before"),
            F.sum(F.when(before, F.col("spent"))).cast("long").alias("spent_before"),
            F.coalesce(F.sum(F.when(after, F.col("n"))), F.lit(0)).cast("long").alias("items_after"),
            F.sum(F.when(after, F.col("spent"))).cast("long").alias("spent_after"),
        )
    )


# Check SQL (DuckDB) over the raw tables registered as views: the same result, for the tests.
_SALES_MENU = "diner_sales s JOIN menu m ON s.product_id = m.product_id"
_MEMBER_SALES = f"{_SALES_MENU} JOIN members mem ON s.customer_id = mem.customer_id"

CUSTOMER_SPEND_SQL = f"""
SELECT s.customer_id, '$' || CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM {_SALES_MENU} GROUP BY s.customer_id ORDER BY s.customer_id NULLS LAST
"""

CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS num_visits FROM diner_sales GROUP BY customer_id
"""

FIRST_PURCHASES_SQL = f"""
WITH j AS (SELECT s.customer_id, s.order_date, m.product_name FROM {_SALES_MENU}),
f AS (SELECT customer_id, MIN(order_date) AS d FROM j GROUP BY customer_id)
SELECT DISTINCT j.customer_id, j.product_name FROM j JOIN f
  ON j.customer_id IS NOT DISTINCT FROM f.customer_id AND j.order_date IS NOT DISTINCT FROM f.d
"""

TOP_PRODUCT_SQL = f"""
SELECT m.product_name AS most_purchased_item, COUNT(*) AS times_purchased
FROM {_SALES_MENU} GROUP BY m.product_name ORDER BY times_purchased DESC, most_purchased_item LIMIT 1
"""

CUSTOMER_PRODUCT_RANK_SQL = f"""
WITH c AS (SELECT s.customer_id, m.product_name, COUNT(*) AS order_count FROM {_SALES_MENU}
           GROUP BY s.customer_id, m.product_name)
SELECT customer_id, product_name AS most_popular, order_count FROM c
QUALIFY order_count = MIN(order_count) OVER (PARTITION BY customer_id)
"""

FIRST_MEMBER_PURCHASES_SQL = f"""
SELECT s.customer_id, m.product_name AS first_purchased, s.order_date FROM {_MEMBER_SALES}
WHERE s.order_date >= mem.join_date
QUALIFY s.order_date = MIN(s.order_date) OVER (PARTITION BY s.customer_id)
"""

LAST_PREMEMBER_PURCHASES_SQL = f"""
SELECT s.customer_id, m.product_name, s.order_date, mem.join_date FROM {_MEMBER_SALES}
WHERE s.order_date < mem.join_date
QUALIFY s.order_date = MAX(s.order_date) OVER (PARTITION BY s.customer_id)
"""

PREMEMBER_TOTALS_SQL = f"""
SELECT s.customer_id, COUNT(*) AS total_items, '$' || CAST(SUM(m.price) AS BIGINT) AS amount_spent
FROM {_MEMBER_SALES} WHERE s.order_date < mem.join_date GROUP BY s.customer_id ORDER BY s.customer_id
"""

LOYALTY_POINTS_SQL = f"""
SELECT s.customer_id, CAST(SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM {_SALES_MENU} GROUP BY s.customer_id ORDER BY s.customer_id NULLS LAST
"""

MEMBER_PROMO_POINTS_SQL = f"""
SELECT s.customer_id, CAST(SUM(CASE WHEN s.order_date - mem.join_date < 7 THEN m.price * 20
                                   WHEN m.product_name = 'sushi' THEN m.price * 20
                                   ELSE m.price * 10 END) AS BIGINT) AS points
FROM {_MEMBER_SALES} WHERE s.order_date >= mem.join_date AND s.order_date <= DATE '2021-01-31'
GROUP BY s.customer_id
"""

CUSTOMER_LOYALTY_SUMMARY_SQL = f"""
WITH base AS (
  SELECT s.customer_id, COUNT(DISTINCT s.order_date) AS num_visits,
         CAST(SUM(m.price) AS BIGINT) AS total_spent,
         CAST(SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS points
  FROM diner_sales s LEFT JOIN menu m ON s.product_id = m.product_id GROUP BY s.customer_id),
promo AS ({MEMBER_PROMO_POINTS_SQL})
SELECT b.customer_id, b.num_visits, b.total_spent, b.points,
       b.customer_id IN (SELECT customer_id FROM members) IS TRUE AS is_member,
       p.points AS promo_points
FROM base b LEFT JOIN promo p ON b.customer_id = p.customer_id
"""

MEMBER_PURCHASE_SPLIT_SQL = f"""
WITH j AS (SELECT customer_id, MIN(join_date) AS join_date FROM members WHERE join_date IS NOT NULL GROUP BY customer_id),
s AS (SELECT s.customer_id, s.order_date, m.price FROM {_SALES_MENU} WHERE s.order_date IS NOT NULL)
SELECT j.customer_id, j.join_date,
       COUNT(CASE WHEN s.order_date < j.join_date THEN 1 END) AS items_before,
       CAST(SUM(CASE WHEN s.order_date < j.join_date THEN s.price END) AS BIGINT) AS spent_before,
       COUNT(CASE WHEN s.order_date >= j.join_date THEN 1 END) AS items_after,
       CAST(SUM(CASE WHEN s.order_date >= j.join_date THEN s.price END) AS BIGINT) AS spent_after
FROM j LEFT JOIN s ON j.customer_id = s.customer_id GROUP BY j.customer_id, j.join_date
"""


# Windows, in days after joining, in which a member counts as having bought again.
RETENTION_DAYS = (30, 60, 90)


def member_retention(sales: DataFrame, members: DataFrame, windows: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """Per join month: members, and the percent of them who bought anything 1 to N days after
    their earliest join date, for each N in ``windows``.

    Sales are reduced to distinct (customer, day) pairs before they meet the members, so a
    catering account with a large share of all sales reaches the join as at most one row
    per day; each member then keeps only its first purchase day after joining.
    """
    joined = members.where(F.col("join_date").isNotNull()).groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    days = sales.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    first_after = (
        days.join(joined, "customer_id")
        .where(F.col("order_date") > F.col("join_date"))
        .groupBy("customer_id")
        .agg(F.min(F.datediff("order_date", "join_date")).alias("gap"))
    )
    per_member = joined.join(first_after, "customer_id", "left").withColumn(
        "join_month", F.trunc("join_date", "month")
    )
    counts = [F.count_if(F.col("gap") <= n).alias(f"_within_{n}") for n in windows]
    agg = per_member.groupBy("join_month").agg(F.count(F.lit(1)).alias("members"), *counts)
    return agg.select(
        "join_month",
        "members",
        *[percent(f"_within_{n}", "members").alias(f"bought_within_{n}_days_pct") for n in windows],
    ).orderBy("join_month")


MEMBER_RETENTION_SQL = f"""
WITH j AS (SELECT customer_id, MIN(join_date) AS join_date FROM members WHERE join_date IS NOT NULL GROUP BY customer_id),
f AS (SELECT j.customer_id, MIN(s.order_date - j.join_date) AS gap
      FROM j JOIN diner_sales s ON s.customer_id = j.customer_id
      WHERE s.order_date > j.join_date GROUP BY j.customer_id),
m AS (SELECT CAST(date_trunc('month', j.join_date) AS DATE) AS join_month, f.gap FROM j LEFT JOIN f ON j.customer_id = f.customer_id)
SELECT join_month, COUNT(*) AS members,
       {round2_sql("100 * COUNT(CASE WHEN gap <= 30 THEN 1 END)", "COUNT(*)")} AS bought_within_30_days_pct,
       {round2_sql("100 * COUNT(CASE WHEN gap <= 60 THEN 1 END)", "COUNT(*)")} AS bought_within_60_days_pct,
       {round2_sql("100 * COUNT(CASE WHEN gap <= 90 THEN 1 END)", "COUNT(*)")} AS bought_within_90_days_pct
FROM m GROUP BY join_month ORDER BY join_month
"""


def sales_history(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale with its product, whether the buyer was a member that day, and the number of the visit.

    A customer is a member from their earliest join date on. Visits are the different days a named
    customer bought anything on, from 1; ``member_visit`` counts those as a member only. Repeated sales
    are kept, and a sale without a customer or date has no visit.

    Visits are numbered over one row per customer and day, so a customer's sales may be any number.
    """
    joined = members.groupBy("customer_id").agg(F.min("join_date").alias("joined"))
    days = sales.select("customer_id", "order_date").where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).distinct()
    is_member = F.coalesce(F.col("order_date") >= F.col("joined"), F.lit(False))
    so_far = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    visits = days.join(joined, "customer_id", "left").withColumn("is_member", is_member).select(
        "customer_id",
        "order_date",
        "is_member",
        F.count(F.lit(1)).over(so_far).alias("visit"),
        F.when(F.col("is_member"), F.count_if("is_member").over(so_far)).alias("member_visit"),
    )
    return (
        sales.join(menu.select("product_id", "product_name", "price"), "product_id", "left")
        .join(visits, ["customer_id", "order_date"], "left")
        .select(
            "customer_id", "order_date", "product_id", "product_name", "price",
            F.coalesce("is_member", F.lit(False)).alias("is_member"), "visit", "member_visit",
        )
    )


SALES_HISTORY_SQL = """
WITH j AS (SELECT customer_id, MIN(join_date) AS joined FROM members GROUP BY customer_id),
d AS (SELECT DISTINCT customer_id, order_date, COALESCE(order_date >= joined, FALSE) AS is_member
      FROM diner_sales LEFT JOIN j USING (customer_id) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
v AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS visit,
             row_number() OVER (PARTITION BY customer_id, is_member ORDER BY order_date) AS own FROM d)
SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price, COALESCE(v.is_member, FALSE) AS is_member,
       v.visit, CASE WHEN v.is_member THEN v.own END AS member_visit
FROM diner_sales s LEFT JOIN menu m USING (product_id)
LEFT JOIN v ON v.customer_id = s.customer_id AND v.order_date = s.order_date
"""
