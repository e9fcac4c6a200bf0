"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ovenbird.llm.storage import stored
from ovenbird.llm.vectors import as_matrix, usable

# Vectors of a cell, and those that are searched at a time, on average.
CELL_ROWS = 20_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row, whose length is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def rotated(vectors: np.ndarray, rotations: int) -> Iterator[np.ndarray]:
    """Unit vectors along both ends of every axis, after one pseudo-random rotation after another.

    A rotation flips signs at random and applies the Hadamard transform, three times over. Column
    2 i is the positive end of axis i, and 2 i + 1 the negative one.
    """
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    scaled = vectors / np.abs(vectors).max(axis=1, initial=1e-300, keepdims=True)
    unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    padded = np.pad(unit, ((0, 0), (0, width - vectors.shape[1])))
    random = np.random.default_rng(16)
    for _ in range(rotations):
        x = padded
        for _ in range(3):
            x = hadamard(x * random.choice([-1.0, 1.0], width))
        yield np.stack([x, -x], axis=2).reshape(len(x), -1)


def home_cells(vectors: np.ndarray, tables: int, depth: int) -> np.ndarray:
    """The cell of each vector in each table: its nearest signed axes in ``depth`` rotations."""
    cells, ends = np.repeat(np.arange(tables)[None], len(vectors), axis=0), rotated(vectors, tables * depth)
    for table in range(tables):
        for _ in range(depth):
            turned = next(ends)
            cells[:, table] = cells[:, table] * turned.shape[1] + turned.argmax(axis=1)
    return cells


def near_cells(vectors: np.ndarray, reach: np.ndarray, tables: int, depth: int, care: float) -> list[np.ndarray]:
    """The cells in which a vector within ``reach`` of each of ``vectors`` may well lie.

    A step of that length changes a rotated component by about reach / sqrt(width). So another axis
    can only be the nearest one there if it is not much further than the vector's own: at most
    ``care`` times the change that two components see together.
    """
    found: list[list[np.ndarray]] = [[] for _ in vectors]
    ends, lengths = rotated(vectors, tables * depth), np.linalg.norm(vectors, axis=1)
    for table in range(tables):
        own = [np.array([table]) for _ in vectors]
        for _ in range(depth):
            turned = next(ends)
            slack = care * reach / lengths * np.sqrt(4 / turned.shape[1])
            row, axis = np.nonzero(turned >= turned.max(axis=1, keepdims=True) - slack[:, None])
            axes = np.split(axis, np.flatnonzero(np.diff(row)) + 1)
            own = [np.add.outer(c * turned.shape[1], a).ravel() for c, a in zip(own, axes, strict=True)]
        for cells, more in zip(found, own, strict=True):
            cells.append(more)
    return [np.concatenate(cells) for cells in found]


def _in_cells(rows: DataFrame, cells: Callable[[np.ndarray, pa.RecordBatch], list]) -> DataFrame:
    """``id``, ``v``, ``table`` and ``cell``: each of ``rows`` in every cell that ``cells`` gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = pa.array(cells(as_matrix(batch.column("v")), batch), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), found], names=["id", "v", "cells"])

    schema = StructType([rows.schema["id"], rows.schema["v"], StructField("cells", ArrayType(LongType()))])
    return rows.mapInArrow(run, schema).select("id", "v", F.posexplode("cells").alias("table", "cell"))


def _searched(asked: DataFrame, index: DataFrame, parts: int, k: int) -> DataFrame:
    """``query_id``, ``id``, ``score``: the ``k`` nearest of each query in each part of its cells."""

    def search(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(there):
            there = there.sort_values("id")
            ids, held = there["id"].to_numpy(), np.stack(there["v"].to_numpy()).astype(np.float64)
            for query, v in zip(wanted["id"], wanted["v"], strict=True):
                distance = np.sqrt(((held - np.asarray(v, np.float64)) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                best = np.argsort(distance, kind="stable")[:k]
                best = best[ids[best] != query]
                found.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
    asked = asked.select("id", "v", "cell", every_part)
    index = index.select("id", "v", "cell", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("long").alias("part"))
    near = asked.groupBy("cell", "part").cogroup(index.groupBy("cell", "part"))
    return near.applyInPandas(search, "query_id long, id long, score double")


def _ranked(near: DataFrame, k: int) -> DataFrame:
    near = near.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    tables: int = 10,
    care: float = 0.6,
    cell_rows: int = CELL_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id_col`` and ``score``: the ``k`` nearest vectors found.

    Nearness is the Euclidean distance of the vectors as given, in double precision; ties go to
    the smaller id. A query is no neighbour of its own id. Vectors and queries that are NULL,
    zero or not finite throughout take no part; the rest have one length and distinct ids. With
    no more than ``k`` candidates in all, all are returned.

    In each table a vector lies in the cell of its nearest signed axes, one for each of several
    rotations: as many as bring cells down to about ``cell_rows`` vectors. A query looks into its own
    cells first. The distance of the ``k``-th vector found there then says which further cells could
    hold nearer ones, so a query with close neighbours reads little. More tables and ``care`` find
    more of the true neighbours and compare more vectors. Distances are exact. A query that finds
    fewer than ``k`` vectors in its own cells is compared with all, in blocks. Large cells are split
    over tasks, each of which returns its ``k`` best for each query.
    """
    named = [F.col(id_col).alias("id"), F.col(vector_col).alias("v")]
    rows, asked = (df.where(usable(vector_col)).select(*named) for df in (vectors, queries))
    total, first = rows.count(), rows.select(F.size("v")).first()
    ends = 2 << max(0, (first[0] if first else 1) - 1).bit_length()
    depth = 1
    while total > cell_rows * ends**depth:
        depth += 1
    home = lambda x, _: list(home_cells(x, tables, depth))
    index = stored(_in_cells(rows, home))
    largest = index.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    parts = max(1, -(-largest // cell_rows))
    found = stored(_ranked(_searched(_in_cells(asked, home), index, parts, k), k))

    reach = found.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("reach"))
    known = stored(asked.join(reach, "id", "left"))

    def further(x: np.ndarray, batch: pa.RecordBatch) -> list[np.ndarray]:
        cells = near_cells(x, batch.column("reach").to_numpy(), tables, depth, care)
        return [np.setdiff1d(own, searched) for own, searched in zip(cells, home_cells(x, tables, depth), strict=True)]

    wider = _searched(_in_cells(known.where(F.col("n") >= k), further), index, parts, k)
    everywhere = F.lit(0).cast("long").alias("cell")
    few = known.where(F.coalesce("n", F.lit(0)) < k).select("id", "v", everywhere)
    whole = _searched(few, index.where(F.col("table") == 0).select("id", "v", everywhere), max(1, -(-total // cell_rows)), k)
    ranked = _ranked(found.select("query_id", "id", "score").union(wider).union(whole), k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
