"""One row per runner combining counts, success rate, pickup wait, revenue and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.columns import is_completed, percent, rounded_ratio, wait_micros
from ovenbird.operators.cleaning import STAGES_CTE, modifier_rows, round2_sql, run_copies
from ovenbird.operators.pricing import PREMIUM_PIZZA, PREMIUM_PRICE, STANDARD_PRICE
from ovenbird.operators.ratings import ACCEPTED_RATINGS_SQL, runner_rating_stats


def runner_scorecard(
    runners: DataFrame,
    runs: DataFrame,
    lines: DataFrame,
    names: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Every runner with deliveries, completed runs, success percent, mean pickup wait,
    revenue (as in ``runner_revenue``) and the count and mean of their scored ratings.

    The order lines are read and deduplicated once. Each line is priced as its pizza price
    times its modifier-row count, max(1, exclusions) x max(1, extras), which is what
    ``runner_revenue`` sums over the expanded rows, and lines are reduced to one row per
    (order, order time) before meeting the delivery rows. Every part is aggregated to one
    row per runner before the final joins.
    """
    price = F.when(F.col("pizza_name") == F.lit(PREMIUM_PIZZA), F.lit(PREMIUM_PRICE)).otherwise(F.lit(STANDARD_PRICE))
    per_order = (
        lines.join(names, "pizza_id", "left")
        .groupBy("order_id", "order_time")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(price * modifier_rows()).alias("amount"))
    )
    joined = per_order.join(run_copies(runs, "runner_id", "pickup_time", "cancellation"), "order_id", "left")
    wait = wait_micros("pickup_time", "order_time").cast("decimal(38,0)")
    completed_run = F.col("runner_id").isNotNull() & is_completed("cancellation")
    copies = F.coalesce(F.col("copies"), F.lit(1))
    per_runner = (
        joined.where(is_completed("cancellation"))
        .groupBy("runner_id")
        .agg(
            F.sum(F.col("amount") * copies).cast("long").alias("revenue"),
            F.sum(F.when(completed_run, wait * F.col("n") * copies)).alias("wait_sum"),
            F.sum(F.when(completed_run & wait.isNotNull(), F.col("n") * copies)).alias("wait_n"),
        )
        .where(F.col("runner_id").isNotNull())
    )
    stats = runs.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(is_completed("cancellation")).alias("completed")
    )
    rated = runner_rating_stats(ratings)
    deliveries = F.coalesce("deliveries", F.lit(0)).cast("long")
    rating_count = F.coalesce("ratings", F.lit(0)).cast("long")
    return (
        runners.select("runner_id", "registration_date")
        .join(stats, "runner_id", "left")
        .join(per_runner, "runner_id", "left")
        .join(rated, "runner_id", "left")
        .select(
            "runner_id",
            "registration_date",
            deliveries.alias("deliveries"),
            F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
            F.when(F.col("deliveries") > 0, percent("completed", "deliveries")).alias("percentage_success"),
            F.when(F.col("wait_n") > 0, rounded_ratio("wait_sum", F.col("wait_n") * F.lit(60_000_000))).alias(
                "avg_runner_pickup_time"
            ),
            "revenue",
            rating_count.alias("ratings"),
            F.when(F.col("ratings") > 0, rounded_ratio("rating_sum", "ratings")).alias("avg_rating"),
        )
    )


RUNNER_SCORECARD_SQL = STAGES_CTE + f"""
, ratings AS ({ACCEPTED_RATINGS_SQL}),
rs AS (SELECT runner_id, COUNT(*) AS deliveries, COUNT(CASE WHEN cancellation IS NULL THEN 1 END) AS completed
       FROM runs GROUP BY runner_id),
pk AS (SELECT r.runner_id,
              {round2_sql("SUM(epoch_us(CAST(r.pickup_time AS TIMESTAMP)) - epoch_us(l.order_time))",
                          "NULLIF(COUNT(epoch_us(CAST(r.pickup_time AS TIMESTAMP)) - epoch_us(l.order_time)), 0) * 60000000")}
                AS avg_runner_pickup_time
       FROM lines l JOIN runs r ON l.order_id = r.order_id WHERE r.cancellation IS NULL GROUP BY r.runner_id),
rev AS (SELECT r.runner_id, CAST(SUM(CASE WHEN n.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END) AS BIGINT) AS revenue
        FROM mods m LEFT JOIN runs r ON m.order_id = r.order_id LEFT JOIN pizza_names n ON m.pizza_id = n.pizza_id
        WHERE r.cancellation IS NULL GROUP BY r.runner_id),
rt AS (SELECT runner_id, COUNT(*) AS c, SUM(rating) AS s FROM ratings WHERE rating IS NOT NULL GROUP BY runner_id)
SELECT u.runner_id, u.registration_date, COALESCE(rs.deliveries, 0) AS deliveries,
       COALESCE(rs.completed, 0) AS completed,
       {round2_sql("100 * rs.completed", "rs.deliveries")} AS percentage_success,
       pk.avg_runner_pickup_time, rev.revenue, COALESCE(rt.c, 0) AS ratings,
       {round2_sql("rt.s", "rt.c")} AS avg_rating
FROM runners u LEFT JOIN rs ON u.runner_id = rs.runner_id LEFT JOIN pk ON u.runner_id = pk.runner_id
LEFT JOIN rev ON u.runner_id = rev.runner_id LEFT JOIN rt ON u.runner_id = rt.runner_id
"""
