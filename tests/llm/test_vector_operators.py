"""Operators on vectors against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenbird.llm import components, cross_polytope, lattice, vectors


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 160)}


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(2).normal(size=(200, 8)) * 2
    point, steps = lattice.nearest_point(x), lattice.shortest_vectors()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    others = ((x[:, None] - point[:, None] - steps) ** 2).sum(axis=2)
    assert (((x - point) ** 2).sum(axis=1)[:, None] <= others + 1e-9).all()


def test_links_equal_brute_force(spark, monkeypatch):
    whole = vectors.in_tiles
    monkeypatch.setattr(lattice, "in_tiles", lambda *a: whole(*a, tile_rows=20))
    random = np.random.default_rng(6)
    base = random.normal(size=(30, 16))
    x = np.concatenate([base[i % 30] + random.normal(size=(1, 16)) * 0.06 for i in range(300)] + [np.tile(base[0], (50, 1))])
    rows = [(i, v.tolist(), i % 2 if i < 300 else 0) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 1), (904, x[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in lattice.near_duplicate_vectors(table).collect()}
    unit, label = x / np.linalg.norm(x, axis=1)[:, None], np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [got[i].n_links for i in range(350)] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905)) and len(got) == 355
    assert lattice.near_duplicate_vectors(table.limit(0)).count() == 0


def test_most_nearest_neighbours_are_found(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = table.toPandas().sort_values("vec_id")
    ids, x = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    found = cross_polytope.nearest_neighbours(table, table.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((x - x[ids == query]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        hits += len(set(ids[np.argsort(distance)[:10]]) & set(own["vec_id"]))
        assert own.sort_values("rank")["score"].is_monotonic_increasing
        assert np.allclose(own["score"], distance[np.searchsorted(ids, own["vec_id"])])
    assert hits >= 0.9 * len(found) and len(found) == 10 * (ids % 100 == 0).sum()


@pytest.mark.parametrize("count", [2, 11, 40])
def test_small_tables_give_all_candidates(spark, count):
    random = np.random.default_rng(count)
    x = np.round(random.normal(size=(count, 64)), 1)
    x[1::2] = x[0]  # repeated vectors, and so ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in cross_polytope.nearest_neighbours(table, table).collect()}
    assert len(got) == count * min(10, count - 1)
    for i in range(0, count, 2) if count == 40 else range(count):
        distance = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = [j for j in np.argsort(distance, kind="stable") if j != i][:10]
        if count <= 11:
            assert [got[i, rank + 1][0] for rank in range(len(order))] == order


def read_share(spark, x, queries, monkeypatch, **options):
    """Recall, and the share of all vectors that queries are compared with."""
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(4)
    compared, search = [], cross_polytope._searched

    def counted(asked, index, parts, k):
        compared.append(asked.groupBy("cell").count().join(index.groupBy("cell").agg(F.count("id").alias("n")), "cell").agg(F.sum(F.col("count") * F.col("n"))).first()[0] or 0)
        return search(asked, index, parts, k)

    monkeypatch.setattr(cross_polytope, "_searched", counted)
    found = cross_polytope.nearest_neighbours(table, table.where(F.col("vec_id") < queries), **options).toPandas()
    monkeypatch.setattr(cross_polytope, "_searched", search)
    hits = 0
    for i in range(queries):
        distance = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        distance[i] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(found["vec_id"][found["query_id"] == i]))
    return hits / queries / 10, sum(compared) / queries / len(x)


def test_queries_with_close_neighbours_read_less_of_larger_tables(spark, monkeypatch):
    shares = []
    for clusters in (30, 300):
        random = np.random.default_rng(5)
        centres = random.normal(size=(clusters, 64))
        x = centres[np.arange(clusters * 20) % clusters] + 0.1 * random.normal(size=(clusters * 20, 64))
        recall, share = read_share(spark, x, 20, monkeypatch, cell_rows=20)
        assert recall >= 0.9
        shares.append(share)
    assert shares[1] < shares[0] / 3


def test_few_or_unusable_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, None), (4, [0.0, 0.0])], "vec_id long, embedding array<double>")
    got = cross_polytope.nearest_neighbours(table, table).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in sorted(got)] == [(1, 1, 2), (2, 1, 1)]
    assert cross_polytope.nearest_neighbours(table.limit(0), table).count() == 0
    assert pytest.approx(0.1) == got[0].score
