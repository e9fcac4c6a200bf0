"""The ratings table as submissions stream in: only batches with new rows are written again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from ovenbird.operators import ratings as rating_ops
from ovenbird.operators.relational import running_total
from ovenbird.sources.schemas import RATING_SUBMISSIONS, RATINGS
from ovenbird.sources.tables import shared_dir
from ovenbird.streaming.io import Changelog

_ROWS = StructType([StructField("number", LongType()), *[f for f in RATINGS.fields if f.name in ("order_id", "runner_id", "rating", "batch_id")]])
_BATCHES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("version", LongType()),
        StructField("first_number", LongType()),
        StructField("size", IntegerType()),
        StructField("rating_time", TimestampNTZType()),
    ]
)


class StreamedRatings:
    """Rating batches below ``root``, each judged on all its rows however late they come.

    A micro-batch lands its rows and then judges the batches they belong to, on all rows landed so
    far. Those batches are stored as a new version; all others stay as they are. Rows carry a number
    that is only consecutive within their version, and a batch's summary says where it starts. The
    rating ids follow on reading, from a running total over the sizes of all batches. So they are
    those of one whole load, and a late row moves the ids after it without any row being rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._landed = Changelog(spark, f"{root}/landing", [], RATING_SUBMISSIONS)
        self._rows = Changelog(spark, f"{root}/rows", [], _ROWS)
        self._batches = Changelog(spark, f"{root}/batches", ["batch_id"], _BATCHES)

    def store(self, submissions: DataFrame, epoch: int) -> None:
        """Store one micro-batch. Repeated after a stop, it completes what is missing."""
        shared_dir(self.spark)  # numbering checkpoints its partitions into the shared folder
        self._landed.write_batch(submissions, epoch)
        landed = self._landed.history().where(F.col("epoch") <= epoch)
        changed = landed.where(F.col("epoch") == epoch).select("batch_id").distinct()
        whole = landed.drop("epoch").join(changed, "batch_id", "left_semi")
        numbered = rating_ops.number_ratings(rating_ops.accepted_ratings(whole)).withColumnRenamed("rating_id", "number")
        self._rows.write_batch(numbered.select(*_ROWS.fieldNames()), epoch)
        sizes = self.changes(epoch).groupBy("batch_id").agg(F.min("number").alias("first_number"), F.count(F.lit(1)).alias("size"))
        summary = changed.join(sizes, "batch_id", "left").select(
            "batch_id",
            F.lit(epoch).cast("long").alias("version"),
            "first_number",
            F.coalesce("size", F.lit(0)).cast("int").alias("size"),
            F.localtimestamp().alias("rating_time"),
        )
        self._batches.write_batch(summary, epoch)

    def changes(self, epoch: int) -> DataFrame:
        """The rows that one micro-batch wrote."""
        return self._rows.history().where(F.col("epoch") == epoch).drop("epoch")

    def read(self) -> DataFrame:
        """The ratings of all accepted batches, numbered in batch order."""
        rows = self._rows.history()
        if rows is None:
            return self.spark.createDataFrame([], StructType(RATINGS.fields[:5]))
        shared_dir(self.spark)
        accepted = self._batches.latest().where("size > 0")
        placed = running_total(accepted, [F.col("batch_id")], "size", "before")
        current = rows.withColumnRenamed("epoch", "version").join(placed, ["batch_id", "version"])
        rating_id = F.col("before") + F.col("number") - F.col("first_number") + 1
        return current.select(rating_id.alias("rating_id"), "order_id", "runner_id", "rating", "rating_time")

    def rejected(self) -> DataFrame:
        """Ids of the batches that hold a row that breaks a rule."""
        return self._batches.latest().where("size = 0").select("batch_id")
