"""Declared schemas of the raw feeds and of the tables this library stores."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("pizza_id", LongType()),
    ("exclusions", StringType()),
    ("extras", StringType()),
    ("order_time", TimestampNTZType()),
)

RUNNER_ORDERS = _schema(
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("pickup_time", StringType()),
    ("distance", StringType()),
    ("duration", StringType()),
    ("cancellation", StringType()),
)

RUNNERS = _schema(("runner_id", LongType()), ("registration_date", DateType()))
PIZZA_NAMES = _schema(("pizza_id", LongType()), ("pizza_name", StringType()))
PIZZA_RECIPES = _schema(("pizza_id", LongType()), ("toppings", StringType()))
PIZZA_TOPPINGS = _schema(("topping_id", LongType()), ("topping_name", StringType()))

RATING_SUBMISSIONS = _schema(
    ("batch_id", LongType()),
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("rating", IntegerType()),
    ("submitted_at", TimestampNTZType()),
)

DINER_SALES = _schema(("customer_id", StringType()), ("order_date", DateType()), ("product_id", LongType()))
MENU = _schema(("product_id", LongType()), ("product_name", StringType()), ("price", IntegerType()))
MEMBERS = _schema(("customer_id", StringType()), ("join_date", DateType()))

RAW_TABLES = {
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
    "rating_submissions": RATING_SUBMISSIONS,
    "diner_sales": DINER_SALES,
    "menu": MENU,
    "members": MEMBERS,
}

# The stored ratings table; ``batch_id`` records which submission batch a row came from,
# so reruns and resumed loads can skip batches that are already stored.
RATINGS = _schema(
    ("rating_id", LongType()),
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("rating", IntegerType()),
    ("rating_time", TimestampNTZType()),
    ("batch_id", LongType()),
)

