"""Exact distinct counts that can be put together later, for any period.

A count of distinct customers per day says nothing about a week, as customers come back. So each
day keeps the ids themselves, as bitmaps of 32,768 neighbouring ids. The bitmaps of several days
combine bit by bit, and the bits set are the distinct ids of the period. Ids that were given in
sequence lie close together, so a day with n new orders takes about n / 8 bytes for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.operators.cleaning import STAGES_CTE
from ovenbird.operators.relational import parts_for

PERIODS = ("day", "week", "month")
# Bitmaps that one task combines at a time, on average; each has 4 KB.
BITMAPS_PER_TASK = 4_000


def daily_ids(lines: DataFrame, *ids: str) -> DataFrame:
    """``order_date``, ``kind``, ``bucket``, ``bitmap``: which values of the columns ``ids`` each day has.

    ``kind`` names the column. NULL ids are left out. The ids of a large table are dealt by their
    bitmap first, as short rows, so that each bitmap is built once and by one task.
    """
    named = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).cast("long").alias("id")) for c in ids])
    found = (
        lines.select(F.to_date("order_time").alias("order_date"), F.inline(named))
        .where(F.col("id").isNotNull())
        .select("order_date", "kind", F.bitmap_bucket_number("id").alias("bucket"), F.bitmap_bit_position("id").alias("bit"))
    )
    if parts := parts_for(lines):
        found = found.repartition(parts, "order_date", "kind", "bucket")
    return found.groupBy("order_date", "kind", "bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def distinct_per_period(days: DataFrame, *ids: str, periods: Sequence[str] = PERIODS) -> DataFrame:
    """``period``, ``start`` and the number of distinct ``ids`` in it, from :func:`daily_ids` only.

    Weeks start on Monday. A period without any id is left out. Many bitmaps are dealt by the ids
    they stand for, so a task combines those of few ids over all days.
    """
    if parts := parts_for(days, BITMAPS_PER_TASK):
        days = days.repartition(parts, "kind", "bucket")
    start = lambda p: F.date_trunc(p, F.col("order_date").cast("timestamp_ntz")).cast("date")
    within = F.array(*[F.struct(F.lit(p).alias("period"), start(p).alias("start")) for p in periods])
    counts = (
        days.select("kind", "bucket", "bitmap", F.inline(within))
        .groupBy("period", "start", "kind", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))
    )
    own = [F.coalesce(F.sum(F.when(F.col("kind") == c, F.col("n"))), F.lit(0)).alias(c) for c in ids]
    return counts.groupBy("period", "start").agg(*own)


def order_activity(days: DataFrame) -> DataFrame:
    """Orders placed and different customers who placed them, per day, week and month."""
    return distinct_per_period(days, "order_id", "customer_id").toDF("period", "start", "orders", "customers")


# Check SQL (DuckDB) over the raw tables: the same result, for the tests.
ORDER_ACTIVITY_SQL = STAGES_CTE + " UNION ALL ".join(
    f"""SELECT '{p}' AS period, CAST(date_trunc('{p}', order_time) AS DATE) AS start,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers FROM lines GROUP BY ALL"""
    for p in PERIODS
)
