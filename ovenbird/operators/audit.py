"""Audit of the raw feeds: keys that point to nothing in the table they refer to.

Entries are counted per key before they meet the other table, so a key that a third of all
rows share reaches the join as one row. Runners, products and toppings have few keys, which each
task counts in its own rows first. Orders have nearly as many keys as rows, so those are dealt by
key instead, and no task holds more of them when the feeds grow.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.columns import id_list, nullify

# Key columns of the feeds and the tables they refer to.
REFERENCES = {
    "customer_orders.pizza_id": "pizza_names",
    "customer_orders.exclusions": "pizza_toppings",
    "customer_orders.extras": "pizza_toppings",
    "pizza_recipes.toppings": "pizza_toppings",
    "runner_orders.order_id": "customer_orders",
    "runner_orders.runner_id": "runners",
    "rating_submissions.runner_id": "runners",
    "rating_submissions.order_id": "runner_orders",
    "rating_submissions.order_id+runner_id": "runner_orders",
    "diner_sales.product_id": "menu",
}


def _both(*columns: str) -> Column:
    """Several columns as one key, NULL when one of them is."""
    first, *rest = [F.col(c).cast("string") for c in columns]
    return reduce(lambda key, part: F.concat(key, F.lit("+"), part), rest, first)


def _tagged(tag: list[Column]) -> Callable[[Column], Column]:
    return lambda key: F.struct(*tag, key.alias("key"))


def _keys(table: DataFrame, name: str, **lists: Column) -> DataFrame:
    """(source, target, key) for every non-NULL key of a table, read in one pass."""
    found = []
    for column, keys in lists.items():
        source = f"{name}.{column.replace('__', '+')}"
        tag = [F.lit(source).alias("source"), F.lit(REFERENCES[source]).alias("target")]
        listed = F.coalesce(keys.cast("array<string>"), F.array().cast("array<string>"))
        found.append(F.transform(listed, _tagged(tag)))
    return table.select(F.explode(F.concat(*found)).alias("e")).select("e.*").where("key IS NOT NULL")


def _one(column: str) -> Column:
    return F.array(F.col(column))


def reference_entries(
    customer_orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame, submissions: DataFrame, sales: DataFrame
) -> DataFrame:
    """(source, target, key): every key that the feeds hold but those of orders, repeated rows and
    list entries included. There are few different ones."""
    lists = {c: id_list(nullify(c)) for c in ("exclusions", "extras")}
    tables = [
        _keys(customer_orders, "customer_orders", pizza_id=_one("pizza_id"), **lists),
        _keys(runner_orders, "runner_orders", runner_id=_one("runner_id")),
        _keys(pizza_recipes, "pizza_recipes", toppings=id_list("toppings")),
        _keys(submissions, "rating_submissions", runner_id=_one("runner_id")),
        _keys(sales, "diner_sales", product_id=_one("product_id")),
    ]
    return reduce(DataFrame.union, tables)


def order_entries(runner_orders: DataFrame, submissions: DataFrame) -> DataFrame:
    """(source, target, key): every key of an order that the feeds hold, repeated rows included."""
    both = F.array(_both("order_id", "runner_id"))
    rated = _keys(submissions, "rating_submissions", order_id=_one("order_id"), order_id__runner_id=both)
    return _keys(runner_orders, "runner_orders", order_id=_one("order_id")).union(rated)


def _target_keys(*tables: tuple[str, DataFrame, list[str]]) -> DataFrame:
    return reduce(DataFrame.union, [t.select(F.lit(n).alias("target"), _both(*c).alias("key")) for n, t, c in tables])


def known_keys(runners: DataFrame, names: DataFrame, toppings: DataFrame, menu: DataFrame) -> DataFrame:
    """(target, key): the keys that can be referred to, but those of orders."""
    return _target_keys(
        ("runners", runners, ["runner_id"]),
        ("pizza_names", names, ["pizza_id"]),
        ("pizza_toppings", toppings, ["topping_id"]),
        ("menu", menu, ["product_id"]),
    )


def known_orders(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """(target, key): the keys of orders that can be referred to, repeated rows included."""
    return _target_keys(
        ("customer_orders", customer_orders, ["order_id"]),
        ("runner_orders", runner_orders, ["order_id"]),
        ("runner_orders", runner_orders, ["order_id", "runner_id"]),
    )


def checked_keys(entries: DataFrame, known: DataFrame) -> DataFrame:
    """(source, target, key, entries, known): each key once, and whether its target has it.

    If both are dealt by target and key, they are counted and joined as they lie.
    """
    counted = entries.groupBy("source", "target", "key").agg(F.count(F.lit(1)).alias("entries"))
    found = counted.join(known.distinct().withColumn("known", F.lit(True)), ["target", "key"], "left")
    return found.select("source", "target", "key", "entries", F.coalesce("known", F.lit(False)).alias("known"))


def unknown_keys(checked: DataFrame) -> DataFrame:
    """(source, target, key, entries): each key that its target lacks."""
    return checked.where("NOT known").drop("known")


def reference_report(checked: DataFrame) -> DataFrame:
    """One row per key column with its entries, unknown entries and unknown keys, also without any."""
    columns = checked.sparkSession.createDataFrame(list(REFERENCES.items()), "source string, target string")
    unknown = F.when(~F.col("known"), F.col("entries"))
    counts = checked.groupBy("source").agg(
        F.sum("entries").alias("entries"), F.sum(unknown).alias("unknown_entries"), F.count(unknown).alias("unknown_keys")
    )
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("entries", "unknown_entries", "unknown_keys")]
    return columns.join(counts, "source", "left").select("source", "target", *numbers)


def _listed(table: str, column: str) -> str:
    ids = f"unnest(string_split({column}, ','))"
    return f"SELECT '{table}.{column}', CAST(CAST(trim(i) AS INT) AS VARCHAR) FROM (SELECT {ids} AS i FROM {table} WHERE {column} NOT IN ('', 'null'))"


# Check SQL (DuckDB) over the raw tables: the same result, for the tests.
REFERENCE_AUDIT_SQL = f"""
WITH refs(source, target) AS (VALUES {", ".join(str(pair) for pair in REFERENCES.items())}),
e(source, key) AS (
  SELECT 'customer_orders.pizza_id', CAST(pizza_id AS VARCHAR) FROM customer_orders
  UNION ALL {_listed("customer_orders", "exclusions")}
  UNION ALL {_listed("customer_orders", "extras")}
  UNION ALL {_listed("pizza_recipes", "toppings")}
  UNION ALL SELECT 'runner_orders.order_id', CAST(order_id AS VARCHAR) FROM runner_orders
  UNION ALL SELECT 'runner_orders.runner_id', CAST(runner_id AS VARCHAR) FROM runner_orders
  UNION ALL SELECT 'rating_submissions.runner_id', CAST(runner_id AS VARCHAR) FROM rating_submissions
  UNION ALL SELECT 'rating_submissions.order_id', CAST(order_id AS VARCHAR) FROM rating_submissions
  UNION ALL SELECT 'rating_submissions.order_id+runner_id', order_id || '+' || runner_id FROM rating_submissions
  UNION ALL SELECT 'diner_sales.product_id', CAST(product_id AS VARCHAR) FROM diner_sales),
k(target, key) AS (
  SELECT 'customer_orders', CAST(order_id AS VARCHAR) FROM customer_orders
  UNION SELECT 'runner_orders', CAST(order_id AS VARCHAR) FROM runner_orders
  UNION SELECT 'runner_orders', order_id || '+' || runner_id FROM runner_orders
  UNION SELECT 'runners', CAST(runner_id AS VARCHAR) FROM runners
  UNION SELECT 'pizza_names', CAST(pizza_id AS VARCHAR) FROM pizza_names
  UNION SELECT 'pizza_toppings', CAST(topping_id AS VARCHAR) FROM pizza_toppings
  UNION SELECT 'menu', CAST(product_id AS VARCHAR) FROM menu)
SELECT refs.source, refs.target, COUNT(e.key) AS entries,
       COUNT(e.key) FILTER (k.key IS NULL) AS unknown_entries, COUNT(DISTINCT e.key) FILTER (k.key IS NULL) AS unknown_keys
FROM refs LEFT JOIN e ON e.source = refs.source LEFT JOIN k ON k.target = refs.target AND k.key = e.key
GROUP BY refs.source, refs.target
"""
