"""Cleaning of the raw delivery feeds into the stages most questions read.

* ``clean_order_lines``  - placeholder list text (``''``, ``'null'``) becomes NULL.
* ``dedupe_order_lines`` - the ``lines`` stage: cleaned lines with whole-row repeats removed.
  Cleaning comes first, so lines that differ only in how an empty list is spelled merge,
  and two identical pizzas in one order also merge into one line.
* ``clean_deliveries``   - the ``runs`` stage: placeholders to NULL, unit text stripped
  from distance and duration, which become doubles (no unit conversion).
* ``recipe_toppings`` / ``recipe_tokens`` - recipe lists expanded to one row per entry.
* ``order_modifiers`` / ``order_modifiers_all`` - the ``mods`` stage: one row per
  (exclusion, extra) pair of a line, so a line with m exclusions and n extras becomes
  max(1, m) x max(1, n) rows, and later questions count or price those rows.

Questions that only count or price modifier rows take the number of rows from the lengths of
the two lists (``modifier_rows``, ``weighted_entries``) and never build the pairs.

All steps are narrow (no shuffle) except the whole-row distinct, which deals the lines by order
once. Unparsable numbers and list tokens fail the job with a message naming them, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.columns import id_list, measurement, measurement_units, nullify, token_list
from ovenbird.operators.relational import deal, parts_for

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
RUN_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"]
MOD_COLUMNS = ["order_id", "customer_id", "pizza_id", "order_time", "exclusions", "extras", "exclusion", "extra"]


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Exclusion and extra lists written as ``''`` or ``'null'`` become NULL; every row kept."""
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        nullify("exclusions").alias("exclusions"),
        nullify("extras").alias("extras"),
        "order_time",
    )


def dedupe_order_lines(clean_lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Whole-row distinct of cleaned lines (NULL equals NULL): the ``lines`` stage.

    Equal lines are of one order, so lines are dealt by order, and later joins and groupings
    by order need no further shuffle. An order has few lines. ``partitions`` fixes the number of
    parts; otherwise a part has a bounded number of lines, however many there are in all.
    """
    lines = clean_lines.select(*LINE_COLUMNS)
    return deal(lines, partitions or parts_for(lines), "order_id").distinct()


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """The ``runs`` stage: one row per delivery row, repeats kept.

    ``pickup_time`` stays text with ``'null'`` as NULL; distance and duration lose their
    first run of lower-case letters and become doubles; a cancellation note of ``''`` or
    ``'null'`` becomes NULL and any other note is kept exactly as written.

    Besides ``RUN_COLUMNS`` there are ``distance_units`` and ``duration_units``, the same
    measurements as exact whole numbers, for sums and ratios.
    """
    return runner_orders.select(
        "order_id",
        "runner_id",
        nullify("pickup_time", ("null",)).alias("pickup_time"),
        measurement("distance", "distance").alias("distance"),
        measurement("duration", "duration").alias("duration"),
        nullify("cancellation").alias("cancellation"),
        measurement_units("distance").alias("distance_units"),
        measurement_units("duration").alias("duration_units"),
    )


def run_copies(runs: DataFrame, *columns: str) -> DataFrame:
    """Delivery rows collapsed to one row per distinct (order_id, *columns) with a
    ``copies`` count. Repeated delivery rows weigh their order's lines without being
    joined row by row, so even an order delivered in a huge number of copies reaches a
    join as one row; the count is combined map-side before any shuffle."""
    return runs.groupBy("order_id", *columns).agg(F.count(F.lit(1)).alias("copies"))


def recipe_toppings(pizza_recipes: DataFrame) -> DataFrame:
    """The ``recipe`` stage: one integer topping row per recipe entry, repeats kept."""
    return pizza_recipes.where(F.col("toppings").isNotNull()).select(
        "pizza_id", F.explode(id_list("toppings")).alias("topping")
    )


def recipe_tokens(pizza_recipes: DataFrame) -> DataFrame:
    """One text row per recipe entry, exactly as written between commas (spaces kept)."""
    return pizza_recipes.where(F.col("toppings").isNotNull()).select(
        "pizza_id", F.explode(token_list("toppings")).alias("topping")
    )


def order_modifiers(lines: DataFrame) -> DataFrame:
    """One row per (exclusion, extra) pair of each line; a missing list gives one NULL.

    Two outer explodes in a row form the per-line product; both are generators inside one
    stage, so the expansion never shuffles.
    """
    return (
        lines.select(*LINE_COLUMNS, F.explode_outer(id_list("exclusions")).alias("exclusion"))
        .select(*LINE_COLUMNS, "exclusion", F.explode_outer(id_list("extras")).alias("extra"))
        .select(*MOD_COLUMNS)
    )


def list_rows(ids: str) -> Column:
    """Rows that a list gives when it is expanded: one per entry, or one if it is missing."""
    return F.when(F.col(ids).isNull(), 1).otherwise(F.size(id_list(ids))).cast("long")


def modifier_rows() -> Column:
    """How many rows a line has in ``order_modifiers``."""
    return list_rows("exclusions") * list_rows("extras")


def weighted_entries(lines: DataFrame, ids: str, entry: str) -> DataFrame:
    """One row per ``entry`` of the list ``ids`` of each line, NULL for a missing list.

    ``rows`` says how many rows of ``order_modifiers`` carry the entry: one for each row that
    the line's other list gives.
    """
    other = "exclusions" if ids == "extras" else "extras"
    return lines.select("order_id", "customer_id", "pizza_id", list_rows(other).alias("rows"), F.explode_outer(id_list(ids)).alias(entry))


def order_modifiers_all(clean_lines: DataFrame) -> DataFrame:
    """``order_modifiers`` over cleaned lines that were not deduplicated."""
    return order_modifiers(clean_lines)


# Check SQL (DuckDB) for the stages, stating the same rows for the tests; also the
# building blocks of the other questions' check SQL.
CLEAN_ORDER_LINES_SQL = """
SELECT order_id, customer_id, pizza_id,
       CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
       CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
       order_time
FROM customer_orders
"""

DEDUPE_ORDER_LINES_SQL = f"SELECT DISTINCT * FROM ({CLEAN_ORDER_LINES_SQL})"

CLEAN_DELIVERIES_SQL = """
SELECT order_id, runner_id,
       CASE WHEN pickup_time = 'null' THEN NULL ELSE pickup_time END AS pickup_time,
       CAST(regexp_replace(NULLIF(distance, 'null'), '[a-z]+', '') AS DOUBLE) AS distance,
       CAST(regexp_replace(NULLIF(duration, 'null'), '[a-z]+', '') AS DOUBLE) AS duration,
       CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
FROM runner_orders
"""

RECIPE_TOPPINGS_SQL = """
SELECT pizza_id, CAST(unnest(string_split(toppings, ',')) AS INTEGER) AS topping
FROM pizza_recipes WHERE toppings IS NOT NULL
"""

RECIPE_TOKENS_SQL = """
SELECT pizza_id, unnest(string_split(toppings, ',')) AS topping
FROM pizza_recipes WHERE toppings IS NOT NULL
"""


def _modifiers_sql(lines_sql: str) -> str:
    return f"""
WITH l AS ({lines_sql}),
e AS (SELECT l.*, unnest(CASE WHEN exclusions IS NULL THEN [NULL::VARCHAR]
                              ELSE string_split(exclusions, ',') END) AS ex FROM l),
x AS (SELECT e.*, unnest(CASE WHEN extras IS NULL THEN [NULL::VARCHAR]
                              ELSE string_split(extras, ',') END) AS xt FROM e)
SELECT order_id, customer_id, pizza_id, order_time, exclusions, extras,
       CAST(ex AS INTEGER) AS exclusion, CAST(xt AS INTEGER) AS extra
FROM x
"""


ORDER_MODIFIERS_SQL = _modifiers_sql(DEDUPE_ORDER_LINES_SQL)
ORDER_MODIFIERS_ALL_SQL = _modifiers_sql(CLEAN_ORDER_LINES_SQL)

# CTE prefix giving the three stages the questions read, for composing check SQL.
STAGES_CTE = f"""
WITH lines AS ({DEDUPE_ORDER_LINES_SQL}),
runs AS ({CLEAN_DELIVERIES_SQL}),
recipe AS ({RECIPE_TOPPINGS_SQL}),
mods AS ({ORDER_MODIFIERS_SQL})
"""


def round2_sql(num: str, den: str) -> str:
    """Check SQL for ``num / den`` rounded half away from zero to 2 places, exactly."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return f"(sign({n}) * ((200 * abs({n}) + {d}) // (2 * {d})) / 100.0)"


def units2_sql(num: str, den: str) -> str:
    """Check SQL for ``num / den`` in hundredths, rounded half away from zero."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return f"(sign({n}) * ((200 * abs({n}) + {d}) // (2 * {d})))"
