"""Ingredient, pricing, ratings and scorecard questions against their DuckDB check SQL."""

import datetime as dt

import pytest

from compare import assert_same_rows
from conftest import duck_for
from ovenbird.operators import activity, ingredients, planning, pricing, ratings, scorecard
from ovenbird.operators.cleaning import STAGES_CTE
from ovenbird.plans import pizza
from ovenbird.plans import ratings as rating_jobs

CASES = [
    ("standard_ingredients", pizza.standard_ingredients, ingredients.STANDARD_INGREDIENTS_SQL),
    ("top_extra", pizza.top_extra, ingredients.TOP_EXTRA_SQL),
    ("top_exclusion", pizza.top_exclusion, ingredients.TOP_EXCLUSION_SQL),
    ("order_item_labels", pizza.order_item_labels, ingredients.ORDER_ITEM_LABELS_SQL),
    ("order_activity", pizza.order_activity, activity.ORDER_ACTIVITY_SQL),
    ("hourly_runner_demand", pizza.hourly_runner_demand, planning.HOURLY_RUNNER_DEMAND_SQL),
    ("topping_pairs", pizza.topping_pairs, ingredients.TOPPING_PAIRS_SQL),
    ("order_extra_labels", pizza.order_extra_labels, ingredients.ORDER_EXTRA_LABELS_SQL),
    ("order_extra_counts", pizza.order_extra_counts, ingredients.ORDER_EXTRA_COUNTS_SQL),
    ("ingredient_usage_totals", pizza.ingredient_usage_totals, ingredients.INGREDIENT_USAGE_TOTALS_SQL),
    ("topping_demand_by_hour", pizza.topping_demand_by_hour, ingredients.TOPPING_DEMAND_BY_HOUR_SQL),
    ("runner_revenue", pizza.runner_revenue, pricing.RUNNER_REVENUE_SQL),
    ("runner_revenue_with_extras", pizza.runner_revenue_with_extras, pricing.RUNNER_REVENUE_WITH_EXTRAS_SQL),
    ("runner_revenue_with_distance", pizza.runner_revenue_with_distance, pricing.RUNNER_REVENUE_WITH_DISTANCE_SQL),
    ("rating_batch_violations", rating_jobs.rating_batch_violations, ratings.RATING_BATCH_VIOLATIONS_SQL),
    ("runner_scorecard", pizza.runner_scorecard, scorecard.RUNNER_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_shared_tables(spark, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), sql)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_delivery_report_matches_sql(spark, sf_dir, odd_dir, which):
    path = sf_dir if which == "sf" else odd_dir
    sql = STAGES_CTE + f", ratings AS ({ratings.ACCEPTED_RATINGS_SQL})" + pricing.DELIVERY_REPORT_BODY_SQL
    assert_same_rows(pizza.delivery_report(spark, path), duck_for(path), sql)


def test_load_ratings_numbers_accepted_rows_in_order(spark, odd_dir, tmp_path):
    from ovenbird.sources.stages import RatingsTable

    load_time = dt.datetime(2021, 12, 31, 23, 0, 0)
    subs = spark.read.parquet(f"{odd_dir}/rating_submissions.parquet")
    table = RatingsTable(spark, str(tmp_path / "store"))
    stored = rating_jobs.load_submissions(spark, subs, table, load_time)
    assert_same_rows(
        stored.select("rating_id", "order_id", "runner_id", "rating"), duck_for(odd_dir), ratings.ACCEPTED_RATINGS_SQL
    )
    assert {r[0] for r in stored.select("rating_time").distinct().collect()} == {load_time}
    again = rating_jobs.load_submissions(spark, subs, table, dt.datetime(2022, 1, 1))
    assert again.count() == stored.count()
