"""Near-duplicate embeddings by hashing to points of the E8 lattice."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ovenbird.llm.components import connected_components
from ovenbird.llm.simhash import join_groups
from ovenbird.llm.storage import stored
from ovenbird.llm.vectors import as_matrix, in_tiles, map_key_groups, usable


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a point of the E8 lattice to its nearest neighbours."""
    pairs = np.zeros((112, 8))
    for row, (axes, signs) in enumerate(product(combinations(range(8), 2), product((1, -1), repeat=2))):
        pairs[row, list(axes)] = signs
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if np.prod(np.sign(s)) > 0])
    return np.concatenate([pairs, halves])


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole points with an even sum (the lattice D8)."""
    whole = np.rint(x)
    error = x - whole
    rows = np.flatnonzero(whole.sum(axis=1) % 2)
    worst = np.abs(error[rows]).argmax(axis=1)
    whole[rows, worst] += np.where(error[rows, worst] >= 0, 1, -1)
    return whole


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points: E8 is D8 and D8 moved by one half in every direction."""
    a, b = nearest_even(x), nearest_even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def lattice_cells(unit: np.ndarray, tables: int, probes: int, cell: float) -> np.ndarray:
    """For each vector and table, its lattice point and the ``probes`` next ones, as hashes.

    A table projects the vectors to 8 random orthogonal directions, in units of ``cell``.
    """
    random, steps, found = np.random.default_rng(8), shortest_vectors(), []
    mix = random.integers(1, 1 << 62, (tables, 8), dtype=np.int64) | 1
    for table in range(tables):
        directions = np.linalg.qr(random.normal(size=(max(unit.shape[1], 8), 8)))[0][: unit.shape[1]]
        x = unit @ directions / cell
        home = nearest_point(x)
        closest = np.argsort(-((x - home) @ steps.T), axis=1, kind="stable")[:, :probes]
        for point in (home, *(home + steps[closest[:, i]] for i in range(probes))):
            found.append((np.rint(2 * point).astype(np.int64) * mix[table]).sum(axis=1) + table)
    return np.stack(found, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, initial=1e-300, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    tables: int = 4,
    probes: int = 2,
    cell: float = 0.2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept``, one row per vector.

    Vectors of one ``group_col`` are linked when their cosine, in double precision, is at least
    ``cosine``. ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the vector that has it. Rows with a NULL
    group, and vectors that are NULL, zero or not finite throughout, link with nothing. Vectors
    have one length. Repeated ids are vectors of their own; other columns are left out.

    Vectors near each other share a lattice cell, or a cell next to one's own, in some table;
    those that do are compared. Links are never listed in full: a cell gives enough of them to
    connect its vectors, and each vector's links are then counted against all vectors of its
    component. Equal vectors are compared as one. Large cells and components are compared in
    tiles, so no task holds one.
    """
    fit = vectors.where(usable(vector_col) & F.col(group_col).isNotNull())
    distinct = stored(
        fit.groupBy(F.col(group_col).alias("g"), F.col(vector_col).alias("v")).agg(
            F.min(id_col).alias("node"), F.count(F.lit(1)).alias("copies")
        )
    )

    def cells(batches):
        for batch in batches:
            if batch.num_rows:
                keys = lattice_cells(_unit(as_matrix(batch.column("v"))), tables, probes, cell)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("g"), pa.array(list(keys), pa.list_(pa.int64()))], names=["node", "g", "cells"]
                )

    schema = StructType([distinct.schema["node"], distinct.schema["g"], StructField("cells", ArrayType(LongType()))])
    hashed = distinct.select("node", "g", "v").mapInArrow(cells, schema)
    members = stored(hashed.select("node", F.explode("cells").alias("c"), "g").select("node", F.xxhash64("g", "c").alias("cell")))

    def link(tile: pa.Table) -> pa.RecordBatch | None:
        node, unit = tile["node"].to_numpy(), _unit(as_matrix(tile["v"].combine_chunks()))
        a, b = np.nonzero(unit @ unit.T >= cosine)
        root = np.arange(len(node))
        join_groups(root, a, b)
        moved = np.flatnonzero(root != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], names=["a", "b"]) if len(moved) else None

    tiles = in_tiles(members, "cell", "node").select("node", "tile").join(distinct.select("node", "v"), "node")
    found = stored(connected_components(map_key_groups(tiles, "tile", "a long, b long", link)))
    grouped = distinct.join(found, "node", "left").withColumn("component_id", F.coalesce("component", "node"))

    def count(tile: pa.Table) -> pa.RecordBatch:
        node, copies, side = (tile[c].to_numpy() for c in ("node", "copies", "side"))
        unit = _unit(as_matrix(tile["v"].combine_chunks()))
        near = unit @ unit.T >= cosine
        near &= (side[:, None] != side[None, :]) | (side == 2)[:, None]
        np.fill_diagonal(near, False)
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(near @ copies)], names=["node", "links"])

    grouped = stored(grouped.select("g", "v", "node", "copies", "component_id"))
    compared = in_tiles(grouped.select("component_id", "node", "v", "copies"), "component_id", "node")
    counted = map_key_groups(compared, "tile", "node long, links long", count).groupBy("node").agg(F.sum("links").alias("links"))
    known = grouped.join(counted, "node", "left").select(
        "g", "v", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = fit.select(id_col, F.col(group_col).alias("g"), F.col(vector_col).alias("v")).join(known, ["g", "v"])
    alone = vectors.where(~(usable(vector_col) & F.col(group_col).isNotNull()))
    rows = linked.select(id_col, "n_links", "component_id").union(
        alone.select(id_col, F.lit(0).cast("long"), F.col(id_col))
    )
    return rows.withColumn("kept", F.col(id_col) == F.col("component_id"))
