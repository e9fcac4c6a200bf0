"""Business reports and the audit of the raw feeds, as jobs of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenbird.operators import audit, reports
from ovenbird.operators.ratings import accepted_ratings
from ovenbird.operators.relational import deal, parts_for
from ovenbird.plans import pizza
from ovenbird.sources.stages import StageStore
from ovenbird.sources.tables import output_dir, read_table, read_tables


def runner_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.runner_idle_time(pizza.runs(spark, data_dir))


def runner_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.runner_rating_trend(accepted_ratings(read_table(spark, data_dir, "rating_submissions")))


def delivery_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_monthly_profit(pizza.lines(spark, data_dir), pizza.runs(spark, data_dir), pizza.names(spark, data_dir))


def restaurant_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.restaurant_monthly_report(*read_tables(spark, data_dir, "diner_sales", "menu", "members"))


def customer_first_quarter_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_first_quarter_spend(*read_tables(spark, data_dir, "diner_sales", "menu"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.products_bought_together(*read_tables(spark, data_dir, "diner_sales", "menu"))


def audit_store(spark: SparkSession, data_dir: str) -> StageStore:
    return StageStore(spark, output_dir(spark, "reference_audit", data_dir))


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each unknown key with its source and entries as ``unknown_keys``, and report their numbers.

    The report comes from the stored ``keys``, which hold every key and its entries."""
    orders, deliveries, recipes, submissions, sales = read_tables(
        spark, data_dir, "customer_orders", "runner_orders", "pizza_recipes", "rating_submissions", "diner_sales"
    )
    entries = audit.reference_entries(orders, deliveries, recipes, submissions, sales)
    known = audit.known_keys(*read_tables(spark, data_dir, "runners", "pizza_names", "pizza_toppings", "menu"))
    order_keys = [audit.order_entries(deliveries, submissions), audit.known_orders(orders, deliveries)]
    parts = parts_for(order_keys[1])
    checked_orders = audit.checked_keys(*[deal(keys, parts, "target", "key") for keys in order_keys])
    store = audit_store(spark, data_dir)
    run_id = store.new_run()
    checked = store.write(run_id, "keys", audit.checked_keys(entries, known).union(checked_orders))
    store.write(run_id, "unknown_keys", audit.unknown_keys(checked))
    store.commit(run_id)
    return audit.reference_report(checked)
