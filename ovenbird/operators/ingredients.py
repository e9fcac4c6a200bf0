"""Ingredient questions over order lines, their modifier rows (``mods``) and recipes.

``mods`` has one row per (exclusion, extra) pair of a line, so an extra is counted once per
exclusion of its line and vice versa. Questions that need one of the two lists expand only that
one and weigh its entries by the other's length. Topping
names are joined through ``pizza_toppings`` (30 rows, a fixed dimension that Spark's size
check broadcasts), and name lists are joined with ',' in binary ascending order, so
upper-case names sort before lower-case ones and ``2x...`` entries before letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.columns import id_list, is_completed
from ovenbird.operators.cleaning import STAGES_CTE, list_rows, weighted_entries
from ovenbird.operators.relational import pairs_in_baskets, sort_rows, top_one


def sorted_list(column: str, alias: str) -> Column:
    """Non-NULL values joined with ',' in binary ascending order, repeats kept; NULL if none."""
    return F.expr(f"listagg({column}, ',') WITHIN GROUP (ORDER BY {column})").alias(alias)


def _names_of(toppings: DataFrame, id_alias: str, name_alias: str) -> DataFrame:
    return toppings.select(F.col("topping_id").alias(id_alias), F.col("topping_name").alias(name_alias))


def standard_ingredients(names: DataFrame, recipe: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each recipe's topping names joined by ','; unknown ids left out; sorted by pizza."""
    return (
        names.join(recipe, "pizza_id")
        .join(_names_of(toppings, "topping", "topping_name"), "topping")
        .groupBy("pizza_id", "pizza_name")
        .agg(sorted_list("topping_name", "standard_ingredients"))
        .orderBy("pizza_id")
    )


def _top_modifier(lines: DataFrame, toppings: DataFrame, ids: str) -> DataFrame:
    counts = (
        weighted_entries(lines, ids, "topping_id")
        .join(toppings, "topping_id")
        .groupBy("topping_name")
        .agg(F.sum("rows").alias("purchase_count"))
    )
    return top_one(counts, "purchase_count", "topping_name")


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The topping name added as an extra on the most modifier rows; ties to the smallest name."""
    return _top_modifier(lines, toppings, "extras")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The topping name excluded on the most modifier rows; ties to the smallest name."""
    return _top_modifier(lines, toppings, "exclusions")


def names_by_id(toppings: DataFrame) -> Column:
    """The topping names as one map from their id, for lines to look their lists up in.

    ``pizza_toppings`` is a fixed table of 30 unique ids, so the map is read once and stays small.
    """
    entries = F.collect_list(F.struct(F.col("topping_id").cast("int"), "topping_name"))
    return toppings.agg(F.map_from_entries(entries)).scalar()


def order_item_labels(lines: DataFrame, toppings: DataFrame, names: DataFrame) -> DataFrame:
    """One label per (order, pizza name, customer): ``Name - Exclude a,b - Include c,d``.

    A part is left out when its list is NULL; lines of one pizza name in an order share a
    label, and names repeat once per modifier row that carries them: as often as the line's
    other list is long. The lists are named and repeated within their line, so lines are
    neither expanded nor joined to the toppings.
    """

    def named(ids: str, other: str) -> Column:
        known = F.transform(id_list(ids), lambda t: F.try_element_at("_names", t))
        return F.flatten(F.array_repeat(F.array_compact(known), list_rows(other).cast("int")))

    def joined(lists: str, alias: str) -> Column:
        all_names = F.flatten(F.collect_list(lists))
        return F.when(F.size(all_names) > 0, F.array_join(F.sort_array(all_names), ",")).alias(alias)

    labelled = (
        lines.withColumn("_names", names_by_id(toppings))
        .select(
            "order_id", "customer_id", "pizza_id",
            named("exclusions", "extras").alias("out"), named("extras", "exclusions").alias("in"),
        )
        .join(names, "pizza_id", "left")
        .groupBy("order_id", "pizza_name", "customer_id")
        .agg(joined("out", "excluded"), joined("in", "included"))
    )
    parts = [
        F.col("pizza_name"),
        F.when(F.col("excluded").isNotNull(), F.concat(F.lit(" - Exclude "), "excluded")),
        F.when(F.col("included").isNotNull(), F.concat(F.lit(" - Include "), "included")),
    ]
    empty = F.col("pizza_name").isNull() & F.col("excluded").isNull() & F.col("included").isNull()
    return labelled.select(
        "order_id", "customer_id", F.when(~empty, F.concat_ws("", *parts)).alias("order_item")
    )


def order_extra_labels(lines: DataFrame, recipe: DataFrame, toppings: DataFrame, names: DataFrame) -> DataFrame:
    """Per (order, pizza name): ``Name : list`` of its distinct extras, each written
    ``2xName`` when the recipe already holds it. Base toppings and exclusions are ignored,
    and no extras gives ``'Name : '``."""
    doubled = recipe.join(_names_of(toppings, "topping", "topping_name"), "topping").select(
        "pizza_id", F.col("topping").alias("extra"), F.concat(F.lit("2x"), "topping_name").alias("rel")
    )
    rows = (
        weighted_entries(lines, "extras", "extra")
        .join(_names_of(toppings, "extra", "ext_name"), "extra", "left")
        .join(names, "pizza_id", "left")
        .join(doubled, ["pizza_id", "extra"], "left")
        .select("order_id", "pizza_name", "extra", "ext_name", "rel")
        .distinct()
        .withColumn("label", F.coalesce("rel", "ext_name"))
    )
    return (
        rows.groupBy("order_id", "pizza_name")
        .agg(sorted_list("label", "ing"))
        .select("order_id", F.concat_ws("", "pizza_name", F.lit(" : "), "ing").alias("ingredients"))
    )


def order_extra_counts(lines: DataFrame, toppings: DataFrame, names: DataFrame, parts: int | None = None) -> DataFrame:
    """Distinct extra ids per (order, pizza name, extra name); a line without extras gives
    ``qty`` 0 under a NULL name. Sorted by ``qty`` descending, in ``parts`` ranges if given."""
    rows = (
        weighted_entries(lines, "extras", "extra")
        .join(_names_of(toppings, "extra", "ext_name"), "extra", "left")
        .join(names, "pizza_id", "left")
        .select("order_id", "pizza_name", "extra", "ext_name")
        .distinct()
    )
    counts = (
        rows.groupBy("order_id", "pizza_name", "ext_name")
        .agg(F.count("extra").alias("qty"))
        .select("order_id", "pizza_name", "qty", "ext_name")
    )
    # qty takes very few values; the group columns as further sort keys let the range
    # partitioning of the sort split each qty value over many tasks.
    return sort_rows(counts, parts, F.desc("qty"), "order_id", F.asc_nulls_last("pizza_name"), F.asc_nulls_last("ext_name"))


def ingredient_usage_totals(lines: DataFrame, runs: DataFrame, recipe: DataFrame, toppings: DataFrame) -> DataFrame:
    """Use of each topping on completed pizzas: recipe toppings not excluded, plus extras.

    A line counts once when its order has any completed run (a semi join, so repeated runs
    do not multiply it). The recipe arrives as one small array per pizza type; each line's
    used toppings are computed as array expressions and exploded map-side, so the only
    shuffles are the semi join and a partial aggregation keyed by topping id.
    """
    empty = F.array().cast("array<int>")
    counted = lines.join(runs.where(is_completed("cancellation")).select("order_id"), "order_id", "left_semi")
    base = recipe.groupBy("pizza_id").agg(F.collect_list("topping").alias("base"))
    excluded = F.coalesce(id_list("exclusions"), empty)
    used = F.concat(
        F.filter(F.coalesce("base", empty), lambda t: ~F.array_contains(excluded, t)),
        F.coalesce(id_list("extras"), empty),
    )
    totals = (
        counted.join(base, "pizza_id", "left")
        .select(F.explode(used).alias("topping"))
        .groupBy(F.col("topping").cast("long").alias("topping_id"))
        .agg(F.count(F.lit(1)).alias("qty"))
    )
    return (
        totals.join(toppings, "topping_id", "left")
        .select("topping_id", "topping_name", "qty")
        .orderBy(F.desc("qty"), "topping_id")
    )


# Check SQL (DuckDB) over the raw tables: the same result, for the tests.
STANDARD_INGREDIENTS_SQL = STAGES_CTE + """
SELECT n.pizza_id, n.pizza_name, string_agg(t.topping_name, ',' ORDER BY t.topping_name) AS standard_ingredients
FROM pizza_names n JOIN recipe r ON n.pizza_id = r.pizza_id JOIN pizza_toppings t ON r.topping = t.topping_id
GROUP BY n.pizza_id, n.pizza_name ORDER BY n.pizza_id
"""


def _top_modifier_sql(column: str) -> str:
    return STAGES_CTE + f"""
SELECT t.topping_name, COUNT(*) AS purchase_count FROM mods m JOIN pizza_toppings t ON m.{column} = t.topping_id
GROUP BY t.topping_name ORDER BY purchase_count DESC, t.topping_name LIMIT 1
"""


TOP_EXTRA_SQL = _top_modifier_sql("extra")
TOP_EXCLUSION_SQL = _top_modifier_sql("exclusion")

ORDER_ITEM_LABELS_SQL = STAGES_CTE + """
, g AS (SELECT m.order_id, n.pizza_name, m.customer_id,
               string_agg(e.topping_name, ',' ORDER BY e.topping_name) AS ex,
               string_agg(x.topping_name, ',' ORDER BY x.topping_name) AS inc
        FROM mods m LEFT JOIN pizza_toppings e ON m.exclusion = e.topping_id
        LEFT JOIN pizza_toppings x ON m.extra = x.topping_id
        LEFT JOIN pizza_names n ON m.pizza_id = n.pizza_id
        GROUP BY m.order_id, n.pizza_name, m.customer_id)
SELECT order_id, customer_id,
       CASE WHEN pizza_name IS NULL AND ex IS NULL AND inc IS NULL THEN NULL
            ELSE concat(pizza_name, CASE WHEN ex IS NOT NULL THEN ' - Exclude ' || ex END,
                        CASE WHEN inc IS NOT NULL THEN ' - Include ' || inc END) END AS order_item
FROM g
"""

ORDER_EXTRA_LABELS_SQL = STAGES_CTE + """
, rel AS (SELECT r.pizza_id, t.topping_id, '2x' || t.topping_name AS rel
          FROM recipe r JOIN pizza_toppings t ON r.topping = t.topping_id),
d AS (SELECT DISTINCT m.order_id, n.pizza_name, m.extra, t.topping_name AS ext_name, rel.rel
      FROM mods m LEFT JOIN pizza_toppings t ON m.extra = t.topping_id
      LEFT JOIN pizza_names n ON m.pizza_id = n.pizza_id
      LEFT JOIN rel ON m.pizza_id = rel.pizza_id AND m.extra = rel.topping_id)
SELECT order_id, concat(pizza_name, ' : ', string_agg(COALESCE(rel, ext_name), ',' ORDER BY COALESCE(rel, ext_name)))
       AS ingredients
FROM d GROUP BY order_id, pizza_name
"""

ORDER_EXTRA_COUNTS_SQL = STAGES_CTE + """
, d AS (SELECT DISTINCT m.order_id, n.pizza_name, m.extra, t.topping_name AS ext_name
        FROM mods m LEFT JOIN pizza_toppings t ON m.extra = t.topping_id
        LEFT JOIN pizza_names n ON m.pizza_id = n.pizza_id)
SELECT order_id, pizza_name, COUNT(extra) AS qty, ext_name FROM d
GROUP BY order_id, pizza_name, ext_name ORDER BY qty DESC
"""

INGREDIENT_USAGE_TOTALS_SQL = STAGES_CTE + """
, counted AS (SELECT * FROM lines WHERE order_id IN (SELECT order_id FROM runs WHERE cancellation IS NULL)),
numbered AS (SELECT row_number() OVER () AS line_no, * FROM counted),
excl AS (SELECT line_no, CAST(unnest(string_split(exclusions, ',')) AS INTEGER) AS id FROM numbered
         WHERE exclusions IS NOT NULL),
base AS (SELECT r.topping AS id FROM numbered l JOIN recipe r ON l.pizza_id = r.pizza_id
         WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.line_no = l.line_no AND e.id = r.topping)),
extra AS (SELECT CAST(unnest(string_split(extras, ',')) AS INTEGER) AS id FROM numbered WHERE extras IS NOT NULL),
used AS (SELECT id FROM base UNION ALL SELECT id FROM extra)
SELECT CAST(u.id AS BIGINT) AS topping_id, t.topping_name, COUNT(*) AS qty
FROM used u LEFT JOIN pizza_toppings t ON u.id = t.topping_id GROUP BY u.id, t.topping_name ORDER BY qty DESC
"""


def topping_demand_by_hour(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """How often each topping is excluded and added per hour of day, for kitchen planning.

    Unlike the modifier-row questions, each list entry of a deduplicated line counts once:
    a line excluding 3 and adding 5 and 7 adds one exclusion of 3 and one use each of 5
    and 7, whatever the list lengths. Entries are exploded map-side and combined by a
    partial aggregation keyed by (topping, hour).
    """
    hr = F.hour("order_time").cast("long").alias("hr")
    excluded = lines.select(hr, F.explode(id_list("exclusions")).alias("id"), F.lit(1).alias("ex"), F.lit(0).alias("ad"))
    added = lines.select(hr, F.explode(id_list("extras")).alias("id"), F.lit(0).alias("ex"), F.lit(1).alias("ad"))
    counts = (
        excluded.unionByName(added)
        .groupBy(F.col("id").cast("long").alias("topping_id"), "hr")
        .agg(F.sum("ex").cast("long").alias("excluded"), F.sum("ad").cast("long").alias("added"))
    )
    return counts.join(toppings, "topping_id", "left").select("topping_id", "topping_name", "hr", "excluded", "added")


TOPPING_DEMAND_BY_HOUR_SQL = STAGES_CTE + """
, e AS (SELECT CAST(hour(order_time) AS BIGINT) AS hr, CAST(unnest(string_split(exclusions, ',')) AS BIGINT) AS id,
               1 AS ex, 0 AS ad FROM lines WHERE exclusions IS NOT NULL
        UNION ALL
        SELECT CAST(hour(order_time) AS BIGINT), CAST(unnest(string_split(extras, ',')) AS BIGINT), 0, 1
        FROM lines WHERE extras IS NOT NULL)
SELECT e.id AS topping_id, t.topping_name, e.hr, SUM(e.ex) AS excluded, SUM(e.ad) AS added
FROM e LEFT JOIN pizza_toppings t ON e.id = t.topping_id GROUP BY e.id, t.topping_name, e.hr
"""


def topping_pairs(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Pairs of toppings added to the same pizza, and how much more often than by chance.

    Each deduplicated line is one pizza, cancelled orders included, and its added toppings are the
    different names of its extras; ids without a name are left out. ``pizzas`` have both toppings
    added, ``pizzas_a`` and ``pizzas_b`` the one or the other.
    """
    added = F.array_compact(F.transform(id_list("extras"), lambda t: F.try_element_at("_names", t)))
    pizzas = (
        lines.where(F.col("extras").isNotNull())
        .withColumn("_names", names_by_id(toppings))
        .groupBy(F.array_sort(F.array_distinct(added)).alias("names"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.size("names") > 0)
    )
    return pairs_in_baskets(pizzas).toDF("topping_a", "topping_b", "pizzas", "pizzas_a", "pizzas_b", "lift")


TOPPING_PAIRS_SQL = STAGES_CTE + """
, p AS (SELECT row_number() OVER () AS pizza, extras FROM lines WHERE extras IS NOT NULL),
e AS (SELECT pizza, CAST(unnest(string_split(extras, ',')) AS INTEGER) AS topping_id FROM p),
b AS (SELECT DISTINCT pizza, topping_name AS t FROM e JOIN pizza_toppings USING (topping_id)),
c AS (SELECT t, COUNT(*) AS n FROM b GROUP BY t),
j AS (SELECT x.t AS topping_a, y.t AS topping_b, COUNT(*) AS pizzas
      FROM b x JOIN b y ON x.pizza = y.pizza AND x.t < y.t GROUP BY ALL)
SELECT topping_a, topping_b, pizzas, ca.n AS pizzas_a, cb.n AS pizzas_b,
       pizzas * CAST((SELECT COUNT(DISTINCT pizza) FROM b) AS DOUBLE) / (ca.n * cb.n) AS lift
FROM j JOIN c ca ON ca.t = topping_a JOIN c cb ON cb.t = topping_b
"""
