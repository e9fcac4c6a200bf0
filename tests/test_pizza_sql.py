"""Pizza delivery questions against their DuckDB check SQL, on the shared tables and odd rows."""

import pytest

from compare import assert_same_rows
from conftest import duck_for
from ovenbird.operators import cleaning, delivery, orders
from ovenbird.plans import pizza

CASES = [
    ("clean_order_lines", pizza.clean_order_lines, cleaning.CLEAN_ORDER_LINES_SQL),
    ("dedupe_order_lines", pizza.dedupe_order_lines, cleaning.DEDUPE_ORDER_LINES_SQL),
    ("clean_deliveries", pizza.clean_deliveries, cleaning.CLEAN_DELIVERIES_SQL),
    ("recipe_toppings", pizza.recipe_toppings, cleaning.RECIPE_TOPPINGS_SQL),
    ("recipe_tokens", pizza.recipe_tokens, cleaning.RECIPE_TOKENS_SQL),
    ("order_modifiers", pizza.order_modifiers, cleaning.ORDER_MODIFIERS_SQL),
    ("order_modifiers_all", pizza.order_modifiers_all, cleaning.ORDER_MODIFIERS_ALL_SQL),
    ("items_ordered", pizza.items_ordered, orders.ITEMS_ORDERED_SQL),
    ("unique_orders", pizza.unique_orders, orders.UNIQUE_ORDERS_SQL),
    ("runner_deliveries", pizza.runner_deliveries, orders.RUNNER_DELIVERIES_SQL),
    ("delivered_by_item", pizza.delivered_by_item, orders.DELIVERED_BY_ITEM_SQL),
    ("customer_item_counts", pizza.customer_item_counts, orders.CUSTOMER_ITEM_COUNTS_SQL),
    ("largest_delivery", pizza.largest_delivery, orders.LARGEST_DELIVERY_SQL),
    ("customer_change_counts", pizza.customer_change_counts, orders.CUSTOMER_CHANGE_COUNTS_SQL),
    ("delivered_with_both_changes", pizza.delivered_with_both_changes, orders.DELIVERED_WITH_BOTH_CHANGES_SQL),
    ("hourly_volume", pizza.hourly_volume, orders.HOURLY_VOLUME_SQL),
    ("weekday_volume", pizza.weekday_volume, orders.WEEKDAY_VOLUME_SQL),
    ("daily_order_volume", pizza.daily_order_volume, orders.DAILY_ORDER_VOLUME_SQL),
    ("pizza_hour_volume", pizza.pizza_hour_volume, orders.PIZZA_HOUR_VOLUME_SQL),
    ("customer_order_summary", pizza.customer_order_summary, orders.CUSTOMER_ORDER_SUMMARY_SQL),
    ("runner_signups", pizza.runner_signups, delivery.RUNNER_SIGNUPS_SQL),
    ("runner_pickup_minutes", pizza.runner_pickup_minutes, delivery.RUNNER_PICKUP_MINUTES_SQL),
    ("prep_time_by_size", pizza.prep_time_by_size, delivery.PREP_TIME_BY_SIZE_SQL),
    ("customer_avg_duration", pizza.customer_avg_duration, delivery.CUSTOMER_AVG_DURATION_SQL),
    ("delivery_duration_range", pizza.delivery_duration_range, delivery.DELIVERY_DURATION_RANGE_SQL),
    ("delivery_speeds", pizza.delivery_speeds, delivery.DELIVERY_SPEEDS_SQL),
    ("runner_success_rate", pizza.runner_success_rate, delivery.RUNNER_SUCCESS_RATE_SQL),
    ("cancellation_breakdown", pizza.cancellation_breakdown, delivery.CANCELLATION_BREAKDOWN_SQL),
    ("delivered_line_facts", pizza.delivered_line_facts, delivery.DELIVERED_LINE_FACTS_SQL),
    ("runner_weekly_deliveries", pizza.runner_weekly_deliveries, delivery.RUNNER_WEEKLY_DELIVERIES_SQL),
    ("customer_repeat_orders", pizza.customer_repeat_orders, orders.CUSTOMER_REPEAT_ORDERS_SQL),
    ("cancellation_rate_by_hour", pizza.cancellation_rate_by_hour, orders.CANCELLATION_RATE_BY_HOUR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_shared_tables(spark, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), sql)
