"""Staging jobs: clean the raw delivery feeds once and store every stage for reuse.

``delivery_staging`` stores the stages the questions read (deduplicated ``lines``,
``runs``, the integer ``recipe`` and ``mods`` computed from the stored lines).
``inspection_staging`` stores the standalone cleaning: lines without deduplication,
deliveries, recipe entries kept as text, and the modifiers of all lines.

Each stage is written to Parquet and read back before the next stage uses it, which cuts
the lineage at a durable table: a lost executor recomputes from the stored stage rather
than from the raw feeds. The set becomes visible only when every stage is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenbird.operators import cleaning
from ovenbird.sources.stages import StageStore
from ovenbird.sources.tables import output_dir, read_table


def delivery_stage_store(spark: SparkSession, data_dir: str) -> StageStore:
    return StageStore(spark, output_dir(spark, "delivery_staging", data_dir))


def run_delivery_staging(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> StageStore:
    """Build and store ``lines``, ``runs``, ``recipe`` and ``mods``; return the store.

    The three stages with orders are stored in as many buckets by order as the session has shuffle
    partitions, so questions over the stored stages join and group them by order without a shuffle.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_order = {"key": "order_id", "buckets": buckets}
    store = store or delivery_stage_store(spark, data_dir)
    run_id = store.new_run()
    raw_lines = cleaning.clean_order_lines(read_table(spark, data_dir, "customer_orders"))
    lines = store.write(run_id, "lines", cleaning.dedupe_order_lines(raw_lines, buckets), **by_order)
    runs = cleaning.clean_deliveries(read_table(spark, data_dir, "runner_orders").repartition(buckets, "order_id"))
    store.write(run_id, "runs", runs, **by_order)
    store.write(run_id, "recipe", cleaning.recipe_toppings(read_table(spark, data_dir, "pizza_recipes")))
    store.write(run_id, "mods", cleaning.order_modifiers(lines), **by_order)
    store.commit(run_id)
    return store


def delivery_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delivery staging job and return the stored ``mods`` stage."""
    return run_delivery_staging(spark, data_dir).read("mods")


def run_inspection_staging(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> StageStore:
    store = store or StageStore(spark, output_dir(spark, "inspection_staging", data_dir))
    run_id = store.new_run()
    raw_lines = store.write(
        run_id, "clean_order_lines", cleaning.clean_order_lines(read_table(spark, data_dir, "customer_orders"))
    )
    runs = cleaning.clean_deliveries(read_table(spark, data_dir, "runner_orders"))
    store.write(run_id, "clean_deliveries", runs.select(*cleaning.RUN_COLUMNS))
    store.write(run_id, "recipe_tokens", cleaning.recipe_tokens(read_table(spark, data_dir, "pizza_recipes")))
    store.write(run_id, "order_modifiers_all", cleaning.order_modifiers_all(raw_lines))
    store.commit(run_id)
    return store


def inspection_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standalone cleaning job and return the stored modifiers of all lines."""
    return run_inspection_staging(spark, data_dir).read("order_modifiers_all")
