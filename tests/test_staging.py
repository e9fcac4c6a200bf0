"""Stored stages and the ratings load: reruns replace, failures publish nothing, resumed
loads give the same ids as one load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import normalise
from ovenbird.plans import pizza, staging
from ovenbird.plans import ratings as rating_jobs
from ovenbird.sources.stages import RatingsTable, StageStore


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_delivery_staging_stores_all_stages_and_reruns_replace(spark, odd_dir, tmp_path):
    store = StageStore(spark, str(tmp_path / "stages"))
    staging.run_delivery_staging(spark, odd_dir, store)
    first = store.current_run()
    expected = {
        "lines": pizza.lines(spark, odd_dir),
        "runs": pizza.runs(spark, odd_dir),
        "recipe": pizza.recipe(spark, odd_dir),
        "mods": pizza.mods(spark, odd_dir),
    }
    for name, df in expected.items():
        assert _rows(store.read(name)) == _rows(df), name
    staging.run_delivery_staging(spark, odd_dir, store)
    assert store.current_run() != first
    assert store.read("mods").count() == expected["mods"].count()


def test_stored_stages_join_by_order_without_a_shuffle(spark, sf_dir, tmp_path):
    store = StageStore(spark, str(tmp_path / "it's stored"))
    staging.run_delivery_staging(spark, sf_dir, store)
    for forgotten in (False, True):
        if forgotten:  # as in a session that has not seen the stages yet
            for table in spark.catalog.listTables():
                spark.sql(f"DROP TABLE {table.name}")
        lines, runs = store.read("lines"), store.read("runs")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            joined = lines.join(runs, "order_id").groupBy("order_id").count()
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            assert joined.count() == pizza.lines(spark, sf_dir).join(pizza.runs(spark, sf_dir), "order_id").select("order_id").distinct().count()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_failed_staging_publishes_nothing(spark, odd_dir, tmp_path):
    feeds = tmp_path / "feeds"
    for name in ["customer_orders", "pizza_recipes"]:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(str(feeds / f"{name}.parquet"))
    runs = spark.read.parquet(f"{odd_dir}/runner_orders.parquet")
    # One made-up delivery row whose distance does not parse.
    bad = runs.limit(1).withColumn("distance", F.lit("5KM")).withColumn("cancellation", F.lit(None).cast("string"))
    runs.unionByName(bad).write.parquet(str(feeds / "runner_orders.parquet"))
    store = StageStore(spark, str(tmp_path / "stages"))
    staging.run_delivery_staging(spark, odd_dir, store)
    good = store.current_run()
    with pytest.raises(Exception):
        staging.run_delivery_staging(spark, str(feeds), store)
    assert store.current_run() == good


def test_inspection_staging_keeps_repeats(spark, odd_dir, tmp_path):
    store = StageStore(spark, str(tmp_path / "inspect"))
    staging.run_inspection_staging(spark, odd_dir, store)
    assert _rows(store.read("order_modifiers_all")) == _rows(pizza.order_modifiers_all(spark, odd_dir))
    assert _rows(store.read("recipe_tokens")) == _rows(pizza.recipe_tokens(spark, odd_dir))


def test_resumed_ratings_load_matches_one_load(spark, odd_dir, tmp_path):
    subs = spark.read.parquet(f"{odd_dir}/rating_submissions.parquet")
    when = dt.datetime(2022, 1, 1)
    whole = rating_jobs.load_submissions(spark, subs, RatingsTable(spark, str(tmp_path / "whole")), when)
    split = RatingsTable(spark, str(tmp_path / "split"))
    cut = subs.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    rating_jobs.load_submissions(spark, subs.where(F.col("batch_id") <= cut), split, when)
    resumed = rating_jobs.load_submissions(spark, subs, split, when)
    assert _rows(resumed) == _rows(whole)
    rerun = rating_jobs.load_submissions(spark, subs, split, when)
    assert rerun.count() == whole.count()
    ids = sorted(r[0] for r in whole.select("rating_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_stages_can_be_queried_as_views(spark, odd_dir, tmp_path):
    store = StageStore(spark, str(tmp_path / "views"))
    staging.run_delivery_staging(spark, odd_dir, store)
    store.register_views("lines", "runs", "mods")
    n = spark.sql("SELECT COUNT(*) FROM lines").first()[0]
    assert n == pizza.lines(spark, odd_dir).count()
    staging.run_delivery_staging(spark, odd_dir, store)
    store.register_views("lines")
    assert spark.sql("SELECT COUNT(*) FROM lines").first()[0] == n


def test_rejected_batches_are_reported_once(spark, odd_dir, tmp_path):
    subs = spark.read.parquet(f"{odd_dir}/rating_submissions.parquet")
    table = RatingsTable(spark, str(tmp_path / "rejects"))
    rating_jobs.load_submissions(spark, subs, table, dt.datetime(2022, 1, 1))
    rating_jobs.load_submissions(spark, subs, table, dt.datetime(2022, 1, 2))
    violating = {r[0] for r in rating_jobs.rating_batch_violations(spark, odd_dir).select("batch_id").collect()}
    reported = [r[0] for r in table.rejected().collect()]
    assert sorted(reported) == sorted(violating)
    assert {r[0] for r in table.rejected().collect()} == violating
    stored = {r[0] for r in table.stored().select("batch_id").distinct().collect()}
    assert not stored & violating
