"""What the operators on embeddings share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has a direction: it is not NULL or zero and all its components are finite numbers."""
    v = F.col(vector)
    broken = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.isNotNull() & ~F.coalesce(broken, F.lit(True)) & F.exists(v, lambda x: x != 0)


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column of vectors of one length, one per row, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def map_key_groups(df: DataFrame, key: str, schema: str, compute: Callable[[pa.Table], pa.RecordBatch | None]) -> DataFrame:
    """``compute`` over the rows of each value of the long column ``key``.

    One shuffle brings a key's rows together; a task goes through its keys in order and holds
    the rows of one key, and those of the batch being read. Many small groups cost little.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if held and held[-1].column(key)[-1].as_py() != keys[0]:
                cuts = np.r_[0, cuts]
            for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(keys)], strict=True):
                if a in cuts and held:
                    if (done := compute(pa.Table.from_batches(held).combine_chunks())) is not None:
                        yield done
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held and (done := compute(pa.Table.from_batches(held).combine_chunks())) is not None:
            yield done

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def in_tiles(members: DataFrame, group: str, node: str, tile_rows: int = 2048) -> DataFrame:
    """``members`` of groups of two or more, dealt so that any two of a group meet in one tile.

    A group is cut into chunks of about ``tile_rows``; a tile joins two chunks, or is one chunk
    by itself. ``tile`` names it, ``side`` is 0 or 1 for its first or second chunk, and 2 in a
    tile of one chunk. So no task holds a large group, and each pair of rows meets once.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    chunks = F.ceil(F.col("_n") / tile_rows)
    own = F.pmod(F.xxhash64(node), chunks)
    dealt = members.join(sizes, group).select(*members.columns, own.alias("_own"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("_other"))
    side = F.when(F.col("_own") == F.col("_other"), 2).when(F.col("_own") < F.col("_other"), 0).otherwise(1)
    tile = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.select(*members.columns, tile.alias("tile"), side.alias("side"))
