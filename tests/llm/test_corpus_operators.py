"""Clusters, the filter audit and repeated passages against plain versions, on small made-up rows."""

import hashlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenbird.llm import clustering, filter_audit, jobs, repeats

WORDS = [f"w{i}" for i in range(40)]


def words(text):
    return (text or "").encode().split()


# Clusters.
def plain_clusters(rows, k, rounds):
    """``rows`` of id and whole vector; cluster, squared distance and final centroids in plain Python."""
    start = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    centroids = [list(v) for _, v in start]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min(range(len(centroids)), key=lambda i: (far(v, centroids[i]), i))
    for _ in range(rounds):
        own = [nearest(v) for _, v in rows]
        for i in range(len(centroids)):
            members = [v for (_, v), c in zip(rows, own, strict=True) if c == i]
            if members:
                centroids[i] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return {i: (nearest(v), far(v, centroids[nearest(v)])) for i, v in rows}, centroids


def test_clusters_equal_a_plain_version(spark):
    random = np.random.default_rng(11)
    x = np.concatenate([random.normal(size=(200, 64)), np.repeat(random.normal(size=(4, 64)), 20, axis=0), np.zeros((5, 64))])
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("inf")] * 64), (904, [float("nan")] * 64)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    points = clustering.whole_vectors(table.withColumn("cluster", F.lit("taken")))
    centroids = clustering.fit_centroids(points)
    whole = [(i, [int(np.floor(1024 * c)) for c in v]) for i, v in rows]
    expected, means = plain_clusters(whole, 8, 10)
    assert centroids.tolist() == means
    got = {r.vec_id: (r.cluster, r.distance) for r in clustering.assign_clusters(points, centroids).collect()}
    assert got == expected


def test_the_threshold_search_finds_the_nearest_with_ties_to_the_smaller_number():
    random = np.random.default_rng(12)
    for width, count in [(1, 1), (2, 9), (5, 30)]:
        x, centroids = random.integers(-4, 5, (500, width)), random.integers(-4, 5, (count, width))
        all_distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest, distance = clustering.nearest_centroids(x, centroids)
        assert (nearest == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, -0.5]), (1, [1.0, -0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    points = clustering.whole_vectors(table, width=2)
    assert sorted(map(tuple, points.collect())) == [(1, [1024, -512]), (1, [1024, -512]), (2, [0, 0])]
    found = clustering.assign_clusters(points, clustering.fit_centroids(points)).collect()
    assert len(found) == 3 and all(r.distance == 0 for r in found)
    none = points.limit(0)
    assert clustering.assign_clusters(none, clustering.fit_centroids(none)).count() == 0
    with pytest.raises(Exception, match="a component is larger"):
        clustering.whole_vectors(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>"), width=1).collect()


# Filter audit.
def audit_texts():
    long = " ".join(f"w{i}" for i in range(300))
    texts = [None, "", "", long, long, long + " $", "A B C " * 100, "a " * 250, "é " * 30, long.upper(), "x\x1cy|", long + " é"]
    return [(i, t, ("en", "de", None, "")[i % 4], 7) for i, t in enumerate(texts * 2)]


def plain_failures(rows):
    failures = {}
    for i, text, *_ in rows:
        t, w = text or "", words(text)
        capitals = sum("A" <= c <= "Z" for c in t)
        failed = [len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * capitals > 3 * len(t), any(c in t for c in "#$%&*|")]
        failures[i] = {f for f, fails in zip("ABCD", failed, strict=True) if fails}
        failures[i] |= {"E"} if any(j < i and (u or "") == t for j, u, *_ in rows) else set()
    return failures


def plain_audit(rows, labels):
    failures, result = plain_failures(rows), {}
    for part in {r[2] or "" for r in rows}:
        own = [r[0] for r in rows if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = list(own)
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in failures[i]]
                left = [i for i in left if f not in failures[i]]
                failing = [i for i in own if f in failures[i]]
                only = sum(failures[i] == {f} for i in own)
                lost = [sum(labels.get(i, (0, 0))[m] == 1 for i in removed) for m in (0, 1)]
                result[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed), only, *lost]
                removed_by[f] += len(removed)
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in result.items()}


def test_the_filter_audit_equals_applying_every_order(spark, tmp_path):
    rows = audit_texts()
    labels = {i: (i % 3 % 2, int(i % 5 == 0)) for i in range(20)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(i, q, t) for i, (q, t) in labels.items()]
    spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.filter_interactions(spark, str(tmp_path))
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert found.columns == ["part", "filter_order", "step", *counts]
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in counts) for r in found.collect()}
    assert got == plain_audit(rows, labels) and len(got) == 3 * 600


def test_filter_failures_of_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (3, "a"), (4, "a")], "doc_id long, text string")
    failed = sorted((r.doc_id or 0, r.failed >> 4) for r in filter_audit.failed_filters(docs).collect())
    assert failed == [(0, 0), (0, 0), (3, 0), (3, 0), (4, 1)]
    assert filter_audit.audit_filters(filter_audit.failed_filters(docs.limit(0)), "ABCDE", F.lit("all")).count() == 0


def test_packed_counters_do_not_run_over():
    packed = filter_audit.PackedOutcomes(2, 0)
    n = 1 << 62
    assert packed.unpacked(n * packed.of(0, ()) + 5 * packed.of(3, ())).tolist() == [
        [[n, 5, 0, 0], [n, 0, 5, 0]],
        [[n, 5, 0, 0], [n, 0, 5, 0]],
    ]


# Repeated passages.
def plain_kept(rows, window):
    """Words left of each text when windows that a smaller id has are removed."""
    smallest = {}
    for i, text in rows:
        w = words(text)
        for a in range(len(w) - window + 1):
            key = tuple(w[a : a + window])
            smallest[key] = min(i, smallest.get(key, i))
    kept = []
    for i, text in rows:
        w = words(text)
        gone = {a + b for a in range(len(w) - window + 1) if smallest[tuple(w[a : a + window])] < i for b in range(window)}
        kept.append((i, len(w), len(gone), b" ".join(x for a, x in enumerate(w) if a not in gone).decode()))
    return sorted(kept)


def repeating_texts(random, count):
    """Made-up texts that share passages, lines and whole copies, with edits between."""
    passages = [" ".join(random.choice(WORDS, random.integers(5, 60))) for _ in range(12)]
    passages += ["same " * 40, "a b " * 30]
    texts = []
    for i in range(count):
        parts = [str(random.choice(passages)) for _ in range(random.integers(1, 5))]
        texts.append("\n".join(parts) if i % 7 else texts[random.integers(len(texts))] if texts else "")
    return texts


@pytest.mark.parametrize(("window", "seed"), [(12, 4), (20, 10), (50, 10)])
def test_repeats_equal_a_comparison_of_all_windows(spark, window, seed):
    rows = [(int(i), t) for i, t in enumerate(repeating_texts(np.random.default_rng(window), 150))]
    rows += [(500, None), (501, ""), (502, "one"), (503, " é\x0b\x1c é ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = repeats.drop_repeats(docs, window=window, seed=seed)
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect())
    assert got == plain_kept(rows, window)
    assert any(r[2] for r in got)


def test_repeats_of_odd_rows(spark):
    passage = " ".join(WORDS)
    rows = [(None, passage, 1), (None, passage, 1), (5, passage, 2), (5, passage, 2), (5, "x " + passage, 3), (6, "y " + passage, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    found = repeats.drop_repeats(docs.withColumn("id", F.lit("kept")).withColumn("seed", F.lit(9)), window=30)
    assert found.columns == ["doc_id", "text", "id", "seed", "n_words", "n_removed"]
    assert all(r.id == "kept" and r.seed == 9 for r in found.collect())
    assert sorted((r.doc_id or 0, r.text[:4], r.n_removed) for r in found.collect()) == [
        (0, "w0 w", 0), (0, "w0 w", 0), (5, "w0 w", 0), (5, "w0 w", 0), (5, "x w0", 0), (6, "y", 40),
    ]
    assert repeats.drop_repeats(docs.limit(0)).count() == 0
