"""Clusters of vectors around centroids, in whole numbers and so the same on every run."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components beyond this could overflow the squared distance of two vectors.
LARGEST = 1 << 27
# Vectors that a task compares at a time.
ROWS_AT_ONCE = 4096


def whole_vectors(vectors: DataFrame, width: int = 64, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col`` and ``vector_col`` with each component x as the whole number floor(scale * x).

    Vectors that are NULL, of another width, or hold a NULL or non-finite component are left out.
    A component of more than ``LARGEST`` fails the job.
    """
    v = F.transform(vector_col, lambda x: x.cast("double"))
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    too_large = F.raise_error(F.lit(f"a component is larger than {LARGEST}"))
    whole = lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale)).otherwise(too_large.cast("long")).cast("int")
    return vectors.where((F.size(vector_col) == width) & finite).select(id_col, F.transform(v, whole).alias(vector_col))


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row of ``x`` and its squared distance; ties go to the smaller number.

    Threshold algorithm: every dimension lists the centroids by value. From a vector's own value, each
    list is walked outward, and a centroid met in any of them gets its exact distance. One not met yet
    is at least as far in every dimension as the walk has come, so the search ends once the squares of
    these frontiers add up to more than the best distance.
    """
    count, width = centroids.shape
    listed = np.argsort(centroids, axis=0, kind="stable")
    far, dims = np.full((1, width), 1 << 40), np.arange(width)
    values = np.concatenate([-far, np.take_along_axis(centroids, listed, axis=0), far])
    above = np.stack([np.searchsorted(values[:, j], x[:, j]) for j in dims], axis=1) if len(x) else np.zeros((0, width), int)
    below = above - 1
    distances = np.full((len(x), count), np.iinfo(np.int64).max)
    searching = np.arange(len(x))
    for _ in range(count):
        own = x[searching]
        down, up = own - values[below, dims], values[above, dims] - own
        met = listed[np.where(down <= up, below, above) - 1, dims]
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        below, above = below - (down <= up), above + (down > up)
        new = np.zeros((len(own), count), bool)
        new[np.arange(len(own))[:, None], met] = True
        row, centroid = np.nonzero(new & (distances[searching] == np.iinfo(np.int64).max))
        distances[searching[row], centroid] = ((own[row] - centroids[centroid]) ** 2).sum(axis=1)
        going = frontier <= distances[searching].min(axis=1)
        searching, below, above = searching[going], below[going], above[going]
        if not len(searching):
            break
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(x)), nearest]


def _chunks(batches: Iterator[pa.RecordBatch], vector_col: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            yield batch, batch.column(vector_col).flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _moved(points: DataFrame, centroids: np.ndarray, vector_col: str) -> np.ndarray:
    """The centroids after each has moved to the floored mean of the vectors nearest to it."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, x in _chunks(batches, vector_col):
            nearest = nearest_centroids(x, centroids)[0]
            counts += np.bincount(nearest, minlength=len(centroids))
            np.add.at(totals, nearest, x)
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "total"])

    parts = points.select(vector_col).mapInArrow(sums, "cluster long, n long, total array<long>")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    means = centroids.copy()
    for r in parts.select("cluster", "n", F.posexplode("total").alias("at", "total")).groupBy("cluster", "at").agg(exact("n"), exact("total")).collect():
        means[r.cluster, r["at"]] = int(r.total) // int(r.n)
    return means


def fit_centroids(
    points: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> np.ndarray:
    """Centroids of :func:`whole_vectors` after ``rounds`` rounds, one per row.

    They start as the vectors with the smallest SHA-256 of ``seed:id``, in that order; with fewer
    vectors there are fewer centroids. In each round every vector goes to its nearest centroid, and
    each centroid with any vectors moves to their mean, rounded down. Repeated rows are vectors of their own.

    A task sums up the vectors it reads, so only ``clusters`` rows per task are shuffled.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    chosen = points.orderBy(order.asc_nulls_last(), vector_col).limit(clusters).select(vector_col).collect()
    centroids = np.array([r[0] for r in chosen], np.int64)
    for _ in range(rounds if len(chosen) else 0):
        before, centroids = centroids, _moved(points, centroids, vector_col)
        if np.array_equal(before, centroids):
            break
    return centroids


def assign_clusters(points: DataFrame, centroids: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``cluster`` and the squared ``distance`` to its centroid, for each of :func:`whole_vectors`."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _chunks(batches, vector_col):
            nearest, distance = nearest_centroids(x, centroids)
            columns = [batch.column(id_col), pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "cluster", "distance"])

    kind = points.schema[id_col].dataType.simpleString()
    return points.select(id_col, vector_col).mapInArrow(assign, f"`{id_col}` {kind}, cluster int, distance long")
