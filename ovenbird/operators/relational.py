"""Relational building blocks shared by the question operators.

Design rules that hold at any data size:

* aggregate before any shuffle keyed on a possibly hot key (a single customer may own a
  third of all rows), so windows and joins only ever see pre-aggregated rows;
* windows without a partition key only run over aggregates with a fixed bound (24 hours,
  7 weekdays, the partitions of one job);
* joins to small dimensions are left to Spark's size-checked broadcast planning and AQE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows that one task handles at a time when a large table is dealt out, on average.
ROWS_PER_TASK = 250_000


def parts_for(df: DataFrame, rows: int | None = None) -> int | None:
    """How many parts to deal ``df`` into, so that a part does not grow with the table.

    What a task keeps in memory to tell rows apart, join or sort them follows the size of its part.
    Spark merges small parts until there is one per core, or until their compressed size is large,
    which can be millions of short rows. So a table with more than ``rows`` (``ROWS_PER_TASK``) for
    each core gets a fixed number of parts; None leaves a smaller one to Spark. The rows are counted,
    which reads no data of a Parquet table.
    """
    spark = df.sparkSession
    parts = -(-df.count() // (rows or ROWS_PER_TASK))
    if parts <= spark.sparkContext.defaultParallelism:
        return None
    return max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))


def deal(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into ``parts``, or into as many as Spark finds fit."""
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


def sort_rows(df: DataFrame, parts: int | None, *order: str | Column) -> DataFrame:
    """``df`` in the order ``order``, sorted in ``parts`` ranges, or in as many as Spark finds fit."""
    return df.repartitionByRange(parts, *order).sortWithinPartitions(*order) if parts else df.orderBy(*order)


def top_one(df: DataFrame, by_desc: str, *tiebreak_asc: str) -> DataFrame:
    """The row with the largest ``by_desc``, ties broken by ascending ``tiebreak_asc``.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps one candidate.
    """
    order = [F.desc_nulls_last(by_desc)] + [F.asc_nulls_last(c) for c in tiebreak_asc]
    return df.orderBy(*order).limit(1)


def keep_extreme_per_group(df: DataFrame, group: Sequence[str], value: str, kind: str = "min") -> DataFrame:
    """Rows whose ``value`` equals the smallest (or largest) in their group, ties kept.

    A NULL ``value`` only survives when every value of its group is NULL. Callers pass
    pre-aggregated rows so a group holds a bounded number of rows.
    """
    w = Window.partitionBy(*group)
    extreme = F.min(value).over(w) if kind == "min" else F.max(value).over(w)
    return df.withColumn("_extreme", extreme).where(F.col(value).eqNullSafe(F.col("_extreme"))).drop("_extreme")


def with_total(df: DataFrame, count_col: str, total_col: str, partition: Sequence[str] = ()) -> DataFrame:
    """Add the sum of ``count_col`` over ``partition`` (all rows when empty).

    Only applied to aggregated rows of fixed size (hours, weekdays, names per hour).
    """
    return df.withColumn(total_col, F.sum(count_col).over(Window.partitionBy(*partition)))


def pairs_in_baskets(baskets: DataFrame) -> DataFrame:
    """``a``, ``b``, ``both``, ``n_a``, ``n_b`` and ``lift`` for each pair of names that share a basket.

    ``baskets`` has ``names``, the different names of a basket in ascending order, and ``n``, how
    many such baskets there are. ``a`` comes before ``b``. ``lift`` is how much more often the two
    share a basket than by chance; baskets with a single name count there too.

    Equal baskets are counted before their pairs are listed, so pairs grow with the different
    baskets. How many baskets there are in all is one number, looked up by every task.
    """
    not_before = F.filter("names", lambda name: name >= F.col("a"))
    # A name paired with itself counts its own baskets.
    pairs = (
        baskets.withColumn("a", F.explode("names"))
        .select("a", F.explode(not_before).alias("b"), "n")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("both"))
    )
    alone = F.max(F.when(F.col("a") == F.col("b"), F.col("both")))
    counted = pairs.select("*", *[alone.over(Window.partitionBy(c)).alias(f"n_{c}") for c in "ab"]).where("a < b")
    chance = F.col("n_a").cast("double") * F.col("n_b")
    total = baskets.agg(F.sum("n")).scalar()
    return counted.withColumn("lift", F.col("both").cast("double") * total / chance)


# Copies of a row that one array counts out.
COPIES_AT_ONCE = 2000


def repeat_rows(df: DataFrame, times: str | Column) -> DataFrame:
    """Emit each row ``times`` times (a generator: no shuffle).

    The copies are counted out in chunks, and those in larger chunks, so no array has more
    than ``COPIES_AT_ONCE`` entries for up to its cube of copies.
    """
    df = df.withColumn("_left", (F.col(times) if isinstance(times, str) else times).cast("long"))
    for chunk in (COPIES_AT_ONCE**2, COPIES_AT_ONCE, 1):
        size = F.lit(chunk).cast("long")
        starts = F.sequence(F.lit(0).cast("long"), F.col("_left") - 1, size)
        df = df.where("_left > 0").withColumn("_start", F.explode(starts))
        df = df.withColumn("_left", F.least(size, F.col("_left") - F.col("_start")))
    return df.drop("_left", "_start")


# Rows per range partition when numbering rows; sizes the partition count to the data.
ROWS_PER_ID_PARTITION = 2_000_000


def assign_consecutive_ids(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str,
    start: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in the order ``order``, without one task.

    The rows are range-partitioned on the full sort key, so even one hot key value spreads
    over many tasks; each task numbers its sorted rows, and a running total of the per-task
    counts (one row per partition, a proven bound) gives each task's offset. Rows equal in
    every sort column may take each other's numbers, which is harmless as they are equal.

    The partitioned rows are checkpointed to the session's checkpoint folder before they
    are counted and numbered, so both uses read the very same partitions even if a task
    is recomputed after an executor loss.
    """
    n = num_partitions or max(1, -(-df.count() // ROWS_PER_ID_PARTITION))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = ranged.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_mono", "_pos", "_offset")
    )


def running_total(
    df: DataFrame, order: Sequence[Column], value: str, total_col: str, num_partitions: int | None = None
) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows before each one in the order ``order``.

    Rows are dealt by range and summed within their task; a total over the tasks' sums (one row
    each) gives what lies before. ``order`` tells all rows apart. The dealt rows are checkpointed, so
    both sums see the same ones.
    """
    n = num_partitions or max(1, -(-df.count() // ROWS_PER_ID_PARTITION))
    dealt = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("_part").agg(F.sum(value).alias("_sum"))
    starts = sums.select("_part", F.coalesce(F.sum("_sum").over(before.orderBy("_part")), F.lit(0)).alias("_start"))
    within = F.coalesce(F.sum(value).over(before.partitionBy("_part").orderBy(*order)), F.lit(0))
    return dealt.withColumn(total_col, within).join(F.broadcast(starts), "_part").select(
        *df.columns, (F.col(total_col) + F.col("_start")).alias(total_col)
    )
