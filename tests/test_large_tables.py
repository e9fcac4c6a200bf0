"""Jobs over tables that are large for one task: dealt into many parts, with the same rows."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck_for
from ovenbird.operators import activity, audit, ingredients, orders, relational
from ovenbird.plans import pizza, reports

CASES = [
    (pizza.order_extra_counts, ingredients.ORDER_EXTRA_COUNTS_SQL),
    (pizza.ingredient_usage_totals, ingredients.INGREDIENT_USAGE_TOTALS_SQL),
    (pizza.order_extra_labels, ingredients.ORDER_EXTRA_LABELS_SQL),
    (pizza.customer_order_summary, orders.CUSTOMER_ORDER_SUMMARY_SQL),
    (pizza.order_activity, activity.ORDER_ACTIVITY_SQL),
    (pizza.customer_item_counts, orders.CUSTOMER_ITEM_COUNTS_SQL),
    (pizza.daily_order_volume, orders.DAILY_ORDER_VOLUME_SQL),
    (pizza.delivered_by_item, orders.DELIVERED_BY_ITEM_SQL),
]


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(activity, "BITMAPS_PER_TASK", 20)


def test_order_lines_lie_in_parts_of_bounded_size(spark, sf_dir, small_parts):
    sizes = pizza.lines(spark, sf_dir).groupBy(F.spark_partition_id()).count()
    assert sizes.agg(F.max("count")).first()[0] < 2500


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_parts_are_fixed_and_rows_the_same(spark, sf_dir, small_parts, job, sql):
    rows = job(spark, sf_dir)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    assert "REPARTITION_BY_NUM" in plan.getvalue()
    assert_same_rows(rows, duck_for(sf_dir), sql)


def test_audit_keeps_order_keys_in_small_parts(spark, sf_dir, small_parts):
    report = reports.reference_audit(spark, sf_dir)
    assert len(reports.audit_store(spark, sf_dir).read("keys").inputFiles()) > 50
    assert_same_rows(report, duck_for(sf_dir), audit.REFERENCE_AUDIT_SQL)


def test_sorted_parts_are_in_order(spark, sf_dir, small_parts):
    counts = [r["qty"] for r in pizza.order_extra_counts(spark, sf_dir).collect()]
    assert counts == sorted(counts, reverse=True)
    customers = [r["customer_id"] for r in pizza.customer_item_counts(spark, sf_dir).collect()]
    assert customers == sorted(customers)
