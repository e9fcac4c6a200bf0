"""Pizza delivery jobs: read the raw feeds whole, build the stages, answer one question.

The stages are built lazily here (``lines``, ``runs``, ``recipe``, ``mods``), so each job is
one Spark plan and Catalyst prunes the columns a question does not read. The staging jobs
in ``ovenbird.plans.staging`` store the same stages as tables for reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenbird.operators import activity, approx, cleaning, delivery, ingredients, orders, planning, pricing
from ovenbird.operators import ratings as rating_ops
from ovenbird.operators.relational import parts_for
from ovenbird.operators.scorecard import runner_scorecard as scorecard
from ovenbird.plans import ratings as rating_jobs
from ovenbird.plans import staging
from ovenbird.sources.stages import StageStore
from ovenbird.sources.tables import output_dir, read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_order_lines(read_table(spark, data_dir, "customer_orders"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_order_lines(raw_lines(spark, data_dir))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_deliveries(read_table(spark, data_dir, "runner_orders"))


def recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.recipe_toppings(read_table(spark, data_dir, "pizza_recipes"))


def mods(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.order_modifiers(lines(spark, data_dir))


def names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_names")


def toppings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_toppings")


# Cleaning stages.
def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_lines(spark, data_dir)


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines(spark, data_dir)


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs(spark, data_dir).select(*cleaning.RUN_COLUMNS)


def recipe_toppings(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe(spark, data_dir)


def recipe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.recipe_tokens(read_table(spark, data_dir, "pizza_recipes"))


def order_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mods(spark, data_dir)


def order_modifiers_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.order_modifiers_all(raw_lines(spark, data_dir))


# Order metrics.
def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.items_ordered(lines(spark, data_dir))


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.unique_orders(lines(spark, data_dir))


def runner_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.runner_deliveries(runs(spark, data_dir))


def delivered_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.delivered_by_item(lines(spark, data_dir), names(spark, data_dir), runs(spark, data_dir))


def customer_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = parts_for(raw_lines(spark, data_dir))
    return orders.customer_item_counts(lines(spark, data_dir), names(spark, data_dir), parts)


def largest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.largest_delivery(lines(spark, data_dir), names(spark, data_dir), runs(spark, data_dir))


def customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_change_counts(lines(spark, data_dir), names(spark, data_dir), runs(spark, data_dir))


def delivered_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.delivered_with_both_changes(lines(spark, data_dir), names(spark, data_dir), runs(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.hourly_volume(lines(spark, data_dir))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.weekday_volume(lines(spark, data_dir))


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.daily_order_volume(lines(spark, data_dir), runs(spark, data_dir))


def pizza_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.pizza_hour_volume(lines(spark, data_dir), names(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_order_summary(lines(spark, data_dir), names(spark, data_dir), runs(spark, data_dir))


def approx_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_orders(read_table(spark, data_dir, "customer_orders"))


# Delivery performance.
def runner_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.runner_signups(read_table(spark, data_dir, "runners"))


def runner_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.runner_pickup_minutes(lines(spark, data_dir), runs(spark, data_dir))


def prep_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.prep_time_by_size(lines(spark, data_dir), runs(spark, data_dir))


def customer_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.customer_avg_duration(lines(spark, data_dir), runs(spark, data_dir))


def delivery_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_duration_range(runs(spark, data_dir))


def delivery_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_speeds(runs(spark, data_dir))


def runner_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.runner_success_rate(runs(spark, data_dir))


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.cancellation_breakdown(runs(spark, data_dir))


def delivered_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivered_line_facts(lines(spark, data_dir), runs(spark, data_dir), names(spark, data_dir))


# Ingredients.
def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.standard_ingredients(names(spark, data_dir), recipe(spark, data_dir), toppings(spark, data_dir))


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.top_extra(lines(spark, data_dir), toppings(spark, data_dir))


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.top_exclusion(lines(spark, data_dir), toppings(spark, data_dir))


def order_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.order_item_labels(lines(spark, data_dir), toppings(spark, data_dir), names(spark, data_dir))


def order_extra_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.order_extra_labels(
        lines(spark, data_dir), recipe(spark, data_dir), toppings(spark, data_dir), names(spark, data_dir)
    )


def order_extra_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = parts_for(raw_lines(spark, data_dir))
    return ingredients.order_extra_counts(lines(spark, data_dir), toppings(spark, data_dir), names(spark, data_dir), parts)


def ingredient_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.ingredient_usage_totals(
        lines(spark, data_dir), runs(spark, data_dir), recipe(spark, data_dir), toppings(spark, data_dir)
    )


# Pricing.
def runner_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.runner_revenue(lines(spark, data_dir), runs(spark, data_dir), names(spark, data_dir))


def runner_revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.runner_revenue_with_extras(
        lines(spark, data_dir), runs(spark, data_dir), names(spark, data_dir), toppings(spark, data_dir)
    )


def runner_revenue_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.runner_revenue_with_distance(lines(spark, data_dir), names(spark, data_dir), runs(spark, data_dir))


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = rating_ops.accepted_ratings(read_table(spark, data_dir, "rating_submissions"))
    return scorecard(
        read_table(spark, data_dir, "runners"),
        runs(spark, data_dir),
        lines(spark, data_dir),
        names(spark, data_dir),
        accepted,
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delivery staging and the ratings load, then report from the stored tables."""
    store = staging.run_delivery_staging(spark, data_dir)
    stored_ratings = rating_jobs.load_ratings(spark, data_dir)
    run_id = store.current_run()
    return pricing.delivery_report(store.read("mods", run_id), store.read("runs", run_id), stored_ratings)


def topping_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.topping_demand_by_hour(lines(spark, data_dir), toppings(spark, data_dir))


def runner_weekly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.runner_weekly_deliveries(runs(spark, data_dir))


def order_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.order_lead_time_percentiles(lines(spark, data_dir), runs(spark, data_dir))


def customer_repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_repeat_orders(lines(spark, data_dir))


def cancellation_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.cancellation_rate_by_hour(lines(spark, data_dir), runs(spark, data_dir))


def topping_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredients.topping_pairs(lines(spark, data_dir), toppings(spark, data_dir))


def order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store which orders and customers each day has, and count them per day, week and month.

    The stored ``days`` serve any other period later, without the order lines.
    """
    store = StageStore(spark, output_dir(spark, "order_activity", data_dir))
    run_id = store.new_run()
    days = store.write(run_id, "days", activity.daily_ids(raw_lines(spark, data_dir), "order_id", "customer_id"))
    store.commit(run_id)
    return activity.order_activity(days)


def hourly_runner_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.hourly_runner_demand(runs(spark, data_dir))


def delivery_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn how long deliveries take, store that as ``learned``, and estimate the later ones.

    ``errors`` is stored beside it: the mean absolute error of the estimates.
    """
    store = StageStore(spark, output_dir(spark, "delivery_time_estimates", data_dir))
    run_id = store.new_run()
    deliveries = planning.timed_deliveries(runs(spark, data_dir))
    learned = store.write(run_id, "learned", planning.learn_delivery_minutes(deliveries))
    estimates = planning.estimated_minutes(deliveries, learned)
    store.write(run_id, "errors", planning.estimate_errors(estimates, learned))
    store.commit(run_id)
    return estimates
