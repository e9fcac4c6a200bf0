"""Approximate answers for very large tables, with stated error bounds.

Distinct counts use Spark's mergeable HLL sketches (``hll_sketch_agg`` /
``hll_union_agg``), not ``approx_count_distinct``:

* A global distinct count is merged as a two-level tree: each task builds one sketch,
  sketches are first unioned in up to ``MERGE_FAN_IN`` groups, and only those group
  sketches reach the single final task. With ``approx_count_distinct`` every task's
  dense buffer would land in that one final task.
* A per-group count keeps each group's sketch in list or set mode while it holds few
  values (a customer has at most a few hundred purchase days), so buffers stay a few
  hundred bytes per (task, group) instead of a dense register array, and small counts
  come out essentially exact.

The top product needs no sketch: counts per product name are combined map-side, so the
shuffle carries (tasks x distinct names) rows whatever the table size, and the exact
answer is already within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.operators import loyalty

# log2 of the sketch size: 2**16 buckets give about 0.4% relative standard error for a
# global count, so an error of 2% is five deviations away; 2**12 suffices per group, where counts are small.
GLOBAL_LG_K = 16
PER_GROUP_LG_K = 12
MERGE_FAN_IN = 1024


def approx_unique_orders(order_lines: DataFrame, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL order ids, merged as a two-level tree."""
    per_group = order_lines.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN)).alias("_group")).agg(
        F.hll_sketch_agg("order_id", lg_k).alias("_sketch")
    )
    return per_group.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_sketch")), F.lit(0)).cast("long").alias("number_of_unique_orders")
    )


def approx_customer_visit_days(sales: DataFrame, lg_k: int = PER_GROUP_LG_K) -> DataFrame:
    """Estimated distinct purchase days per customer (NULL customer is one row; 0 when
    every date is NULL)."""
    days = F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("order_date"), lg_k))
    return sales.groupBy("customer_id").agg(F.coalesce(days, F.lit(0)).cast("long").alias("num_visits"))


def approx_top_product(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased product name and its count, from map-side combined counts."""
    return loyalty.top_product(sales, menu)
