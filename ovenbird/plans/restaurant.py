"""Restaurant sales and loyalty jobs over ``diner_sales``, ``menu`` and ``members``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenbird.operators import approx, loyalty
from ovenbird.sources.stages import StageStore
from ovenbird.sources.tables import output_dir, read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "diner_sales")


def _menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "menu")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.customer_spend(_sales(spark, data_dir), _menu(spark, data_dir))


def customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.customer_visit_days(_sales(spark, data_dir))


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.first_purchases(_sales(spark, data_dir), _menu(spark, data_dir))


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.top_product(_sales(spark, data_dir), _menu(spark, data_dir))


def customer_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.customer_product_rank(_sales(spark, data_dir), _menu(spark, data_dir))


def first_member_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.first_member_purchases(_sales(spark, data_dir), _menu(spark, data_dir), _members(spark, data_dir))


def last_premember_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.last_premember_purchases(_sales(spark, data_dir), _menu(spark, data_dir), _members(spark, data_dir))


def premember_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.premember_totals(_sales(spark, data_dir), _menu(spark, data_dir), _members(spark, data_dir))


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.loyalty_points(_sales(spark, data_dir), _menu(spark, data_dir))


def member_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.member_promo_points(_sales(spark, data_dir), _menu(spark, data_dir), _members(spark, data_dir))


def customer_loyalty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.customer_loyalty_summary(_sales(spark, data_dir), _menu(spark, data_dir), _members(spark, data_dir))


def member_purchase_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.member_purchase_split(_sales(spark, data_dir), _menu(spark, data_dir), _members(spark, data_dir))


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.member_retention(_sales(spark, data_dir), _members(spark, data_dir))


def approx_customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customer_visit_days(_sales(spark, data_dir))


def approx_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_product(_sales(spark, data_dir), _menu(spark, data_dir))


def restaurant_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every sale with its product, membership and visit number as ``sales``, in place of the last run's."""
    store = StageStore(spark, output_dir(spark, "restaurant_sales_history", data_dir))
    run_id = store.new_run()
    history = loyalty.sales_history(_sales(spark, data_dir), _menu(spark, data_dir), _members(spark, data_dir))
    store.write(run_id, "sales", history)
    store.commit(run_id)
    return store.read("sales", run_id)
