"""Plan properties and data laws that hold for every job, whatever the data size."""

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from compare import normalise
from ovenbird.operators import cleaning, loyalty, orders
from ovenbird.plans import pizza, reports, restaurant
from ovenbird.sources.tables import read_table

HELPERS = {"raw_lines", "lines", "runs", "recipe", "mods", "names", "toppings", "delivery_report"}
ONE_LIST = [
    pizza.runner_revenue, pizza.runner_revenue_with_extras, pizza.runner_revenue_with_distance,
    pizza.top_extra, pizza.top_exclusion, pizza.order_item_labels, pizza.order_extra_labels, pizza.order_extra_counts,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _jobs():
    for module in (pizza, restaurant):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS:
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


JOBS = sorted(_jobs())


def _plan(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_has_no_cross_join_or_python(spark, sf_dir, name, job):
    plan = _plan(job(spark, sf_dir))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("job", ONE_LIST, ids=[j.__name__ for j in ONE_LIST])
def test_pairs_of_modifiers_are_not_built(spark, sf_dir, job):
    """Order lines expand one of their two lists at most; recipes expand theirs once."""
    expanded = [line for line in _plan(job(spark, sf_dir), "simple").splitlines() if "Generate explode" in line]
    assert sum("order_id" in line for line in expanded) <= 1


@pytest.mark.parametrize("job", [pizza.order_extra_counts, pizza.largest_delivery], ids=lambda job: job.__name__)
def test_order_lines_are_dealt_once(spark, sf_dir, job):
    """One exchange by order serves the removal of repeats, the join and the grouping."""
    plan = _plan(job(spark, sf_dir), "simple")
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION_BY_COL" in line for line in dealt) == 1
    assert len(dealt) == (1 if job is pizza.order_extra_counts else 2), plan


def test_modifier_rows_follow_list_lengths(spark, sf_dir):
    lines = pizza.lines(spark, sf_dir)
    def pieces(c):
        return F.coalesce(F.size(F.split(c, ",")), F.lit(1))

    expected = lines.agg(F.sum(F.greatest(pieces("exclusions"), F.lit(1)) * F.greatest(pieces("extras"), F.lit(1)))).first()[0]
    assert pizza.mods(spark, sf_dir).count() == expected


def test_volumes_add_up(spark, sf_dir):
    total = pizza.items_ordered(spark, sf_dir).first()[0]
    assert sum(r.orders for r in pizza.hourly_volume(spark, sf_dir).collect()) == total
    assert sum(r.orders for r in pizza.weekday_volume(spark, sf_dir).collect()) == total
    daily = pizza.daily_order_volume(spark, sf_dir).agg(F.sum("lines"), F.sum("orders")).first()
    assert daily[0] == total
    assert daily[1] == pizza.unique_orders(spark, sf_dir).first()[0]


def test_results_do_not_depend_on_input_partitioning(spark, odd_dir):
    sales, menu, members = (read_table(spark, odd_dir, t) for t in ("diner_sales", "menu", "members"))
    co, ro, names = (read_table(spark, odd_dir, t) for t in ("customer_orders", "runner_orders", "pizza_names"))
    def shuffled(df):
        return df.repartition(7, F.rand(seed=3))

    pairs = [
        (loyalty.first_member_purchases(sales, menu, members),
         loyalty.first_member_purchases(shuffled(sales), shuffled(menu), shuffled(members))),
        (orders.customer_change_counts(cleaning.dedupe_order_lines(cleaning.clean_order_lines(co)), names,
                                       cleaning.clean_deliveries(ro)),
         orders.customer_change_counts(cleaning.dedupe_order_lines(cleaning.clean_order_lines(shuffled(co))), names,
                                       cleaning.clean_deliveries(shuffled(ro)))),
    ]
    for a, b in pairs:
        assert normalise(tuple(r) for r in a.collect()) == normalise(tuple(r) for r in b.collect())


WINDOWED = [
    restaurant.first_purchases,
    restaurant.customer_product_rank,
    restaurant.first_member_purchases,
    restaurant.last_premember_purchases,
    pizza.customer_repeat_orders,
]


@pytest.mark.parametrize("job", WINDOWED, ids=[j.__name__ for j in WINDOWED])
def test_per_customer_windows_only_see_aggregated_rows(spark, sf_dir, job):
    """A hot customer must reach a window as pre-aggregated rows, never as raw rows."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, sf_dir).explain(mode="simple")
    plan = buf.getvalue().split("== Physical Plan ==")[-1]
    lines = plan.splitlines()
    window_at = [i for i, line in enumerate(lines) if "Window [" in line or line.strip().startswith("+- Window")]
    assert window_at, "expected a window in the plan"
    below = "\n".join(lines[window_at[0] + 1 :])
    first_aggregate = below.find("HashAggregate")
    first_scan = below.find("FileScan")
    assert 0 <= first_aggregate < first_scan


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    """Parsing failures and exact rounding are explicit, so a session without ANSI casts
    gives the same rows."""
    from compare import assert_same_rows
    from conftest import duck_for
    from ovenbird.operators import delivery, ingredients, pricing

    checks = [
        (pizza.delivery_speeds, delivery.DELIVERY_SPEEDS_SQL),
        (pizza.runner_pickup_minutes, delivery.RUNNER_PICKUP_MINUTES_SQL),
        (pizza.order_modifiers, cleaning.ORDER_MODIFIERS_SQL),
        (pizza.runner_revenue_with_distance, pricing.RUNNER_REVENUE_WITH_DISTANCE_SQL),
        (pizza.ingredient_usage_totals, ingredients.INGREDIENT_USAGE_TOTALS_SQL),
    ]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for job, sql in checks:
            assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("job", [pizza.topping_pairs, reports.products_bought_together], ids=lambda job: job.__name__)
def test_pairs_never_meet_in_one_task(spark, sf_dir, job):
    """Windows over pairs have a key, so pairs are spread over tasks."""
    plan = _plan(job(spark, sf_dir), "simple")
    assert "windowspecdefinition(a#" in plan and "windowspecdefinition(specifiedwindowframe" not in plan
