"""Validation and numbering of rating submissions, and per-runner rating statistics.

A submission batch is stored whole or not at all: one row that breaks a rule of the
ratings table (missing order or runner id, a rating outside 1-5) rejects its batch. A NULL
rating is allowed and an order may be rated many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.operators.relational import ROWS_PER_ID_PARTITION, assign_consecutive_ids

# Rules of the ratings table, in the order they are reported.
RULE_ORDER_ID_NULL = "order_id_null"
RULE_RUNNER_ID_NULL = "runner_id_null"
RULE_RATING_RANGE = "rating_range"
RATING_MIN, RATING_MAX = 1, 5


def _broken_rules():
    return F.filter(
        F.array(
            F.when(F.col("order_id").isNull(), F.lit(RULE_ORDER_ID_NULL)),
            F.when(F.col("runner_id").isNull(), F.lit(RULE_RUNNER_ID_NULL)),
            F.when(
                F.col("rating").isNotNull() & ~F.col("rating").between(RATING_MIN, RATING_MAX),
                F.lit(RULE_RATING_RANGE),
            ),
        ),
        lambda r: r.isNotNull(),
    )


def rating_batch_violations(submissions: DataFrame) -> DataFrame:
    """One row per (submission row, broken rule); rows breaking nothing are absent."""
    return submissions.select(
        "batch_id", "order_id", "runner_id", "rating", "submitted_at", F.explode(_broken_rules()).alias("rule")
    )


def rejected_batches(submissions: DataFrame) -> DataFrame:
    """Distinct ids of batches holding at least one row that breaks a rule."""
    return submissions.where(F.size(_broken_rules()) > 0).select("batch_id").distinct()


def accepted_ratings(submissions: DataFrame) -> DataFrame:
    """Rows of batches that break no rule (an anti join against the rejected batch ids)."""
    return submissions.join(rejected_batches(submissions), "batch_id", "left_anti")


def rating_order():
    """Numbering order of accepted rows: batch, order, runner, then rating with NULL last."""
    return [F.asc("batch_id"), F.asc("order_id"), F.asc("runner_id"), F.asc_nulls_last("rating")]


def number_ratings(accepted: DataFrame, after_id: int = 0, rows: int | None = None) -> DataFrame:
    """Give accepted rows consecutive ``rating_id`` after ``after_id``, in batch, order,
    runner and rating order (NULL ratings last). ``rows``, when known, sizes the
    partitioning without counting again."""
    partitions = None if rows is None else max(1, -(-rows // ROWS_PER_ID_PARTITION))
    return assign_consecutive_ids(accepted, rating_order(), "rating_id", start=after_id, num_partitions=partitions)


def runner_rating_stats(ratings: DataFrame) -> DataFrame:
    """(runner_id, ratings, rating_sum) over stored ratings with a score."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
    )


# Check SQL (DuckDB) for the tests: violations, and the accepted rows of a whole load.
RATING_BATCH_VIOLATIONS_SQL = """
SELECT batch_id, order_id, runner_id, rating, submitted_at, rule FROM (
  SELECT *, 'order_id_null' AS rule FROM rating_submissions WHERE order_id IS NULL
  UNION ALL SELECT *, 'runner_id_null' FROM rating_submissions WHERE runner_id IS NULL
  UNION ALL SELECT *, 'rating_range' FROM rating_submissions WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5)
"""

ACCEPTED_RATINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY batch_id, order_id, runner_id, rating NULLS LAST) AS rating_id,
       order_id, runner_id, rating
FROM rating_submissions WHERE batch_id NOT IN (SELECT batch_id FROM ({RATING_BATCH_VIOLATIONS_SQL}))
"""
