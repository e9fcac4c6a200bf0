"""The ratings load and the jobs that read the ratings table.

``load_ratings`` validates submission batches, numbers the accepted rows after the largest
stored id, stamps the load time and appends them. Batches already stored are skipped, so a
rerun stores nothing new and a load resumed after a stop stores only the remaining
batches, with the same ids an uninterrupted load would have given (batches are numbered in
batch order after the stored ones).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.operators import ratings as rating_ops
from ovenbird.sources.stages import RatingsTable
from ovenbird.sources.tables import output_dir, read_table, shared_dir


def ratings_table(spark: SparkSession, data_dir: str) -> RatingsTable:
    return RatingsTable(spark, output_dir(spark, "ratings", data_dir))


def load_submissions(
    spark: SparkSession, submissions: DataFrame, table: RatingsTable, load_time: dt.datetime | None = None
) -> DataFrame:
    """Validate and append ``submissions``; return the stored table read back."""
    stored = table.stored()
    accepted = rating_ops.accepted_ratings(submissions)
    rejected = rating_ops.rejected_batches(submissions).join(table.rejected(), "batch_id", "left_anti")
    after_id = 0
    if stored is not None:
        accepted = accepted.join(stored.select("batch_id").distinct(), "batch_id", "left_anti")
        after_id = stored.agg(F.max("rating_id")).first()[0] or 0
    if not accepted.isEmpty() or not rejected.isEmpty():
        table.publish(_numbered(spark, accepted, load_time, after_id), rejected)
    return table.read()


def _numbered(spark: SparkSession, accepted: DataFrame, load_time: dt.datetime | None, after_id: int = 0) -> DataFrame:
    shared_dir(spark)  # numbering checkpoints its partitions into the shared folder
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    return rating_ops.number_ratings(accepted, after_id).withColumn(
        # Written as text so the zoneless load time never passes through a time zone.
        "rating_time", F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")
    )


def load_ratings(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Load every submission batch of ``data_dir`` into its ratings table and read it back."""
    subs = read_table(spark, data_dir, "rating_submissions")
    return load_submissions(spark, subs, ratings_table(spark, data_dir), load_time)


def rating_batch_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.rating_batch_violations(read_table(spark, data_dir, "rating_submissions"))
