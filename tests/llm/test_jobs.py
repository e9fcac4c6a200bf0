"""Jobs over stored tables and the corpus pipeline, against plain versions of what they return."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ovenbird.llm import jobs, packing, pii
from test_corpus_operators import plain_clusters, plain_kept, repeating_texts
from test_text_operators import plain_fingerprint

# Made-up texts with made-up personal data, odd white space, copies and near copies.
PROSE = " ".join(f"word{i % 70} and{i % 13}" for i in range(150))
TEXTS = [
    None, "", " \t ", "one", "Two Words", "two words", PROSE, PROSE, PROSE + " end", PROSE.upper(),
    "mail a.b@c.de or +49 170 1234567 now", "é 4111 1111 1111 1111 and 10.0.0.255", "x " * 3000, "<|endoftext|> é",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A small corpus with odd rows, as stored tables."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, ("en", "de", None)[i % 3], ("web", "book", None, "news")[i % 4], 3) for i, t in enumerate(TEXTS * 3)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(len(docs))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    random = np.random.default_rng(4)
    x = np.repeat(random.normal(size=(20, 64)), 3, axis=0) + 0.01 * random.normal(size=(60, 64))
    vectors = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(97, None, 1), (98, [0.0] * 64, 1), (99, [1.0, None] * 32, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def rows_of(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicate_texts_are_grouped_over_all_pairs(spark, corpus):
    texts = dict(enumerate(TEXTS * 3))
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = dict.fromkeys(texts)
    for i in texts:  # smallest id reachable over links of 2 bits at most
        if group[i] is None:
            reached = [i]
            for j in reached:
                group[j] = i
                reached += [k for k in texts if group[k] is None and k not in reached and (prints[j] ^ prints[k]).bit_count() <= 2]
    got = rows_of(jobs.near_duplicate_texts(spark, corpus))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_packed_sequences_have_every_token_with_its_checksum(spark, corpus):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = jobs.packed_sequences(spark, corpus).toPandas()
    for doc_id, rows in packed.groupby("doc_id"):
        ids = np.array([*plain.encode((TEXTS * 3)[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        rows = rows.sort_values("piece")
        assert rows["length"].sum() == len(ids) and rows["piece"].tolist() == list(range(len(rows)))
        for r in rows.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    assert packed["doc_id"].nunique() == 3 * len(TEXTS)
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["length"].sum() <= 1024 and (rows["offset"] == rows["length"].cumsum() - rows["length"]).all()


def test_no_packing_needs_fewer_bins_than_the_best_one():
    """The bound against the true optimum, found by trying every packing."""

    def optimum(lengths, room, used):
        if not lengths:
            return used
        first, *rest = lengths
        best = optimum(rest, [*room, 12 - first], used + 1)
        for i in {r: i for i, r in enumerate(room) if r >= first}.values():
            best = min(best, optimum(rest, [r - first * (i == j) for j, r in enumerate(room)], used))
        return best

    random = np.random.default_rng(2)
    for _ in range(40):
        lengths = random.integers(1, 13, 7)
        assert packing.fewest_bins(lengths, 12) <= optimum(sorted(lengths.tolist(), reverse=True), [], 0)


def test_personal_data_is_digested_by_kind_and_place(spark, corpus):
    for doc_id, r in rows_of(jobs.personal_data(spark, corpus)).items():
        spans = pii.base_spans((TEXTS * 3)[doc_id] or "")
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        counts = Counter(kind for kind, *_ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)


def test_quality_holds_out_a_quarter_of_the_ids(spark, corpus):
    for doc_id, r in rows_of(jobs.text_quality(spark, corpus)).items():
        assert r.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_clusters_are_reported_with_their_digests(spark, corpus):
    stored = spark.read.parquet(f"{corpus}/embeddings.parquet").where("vec_id < 99 AND embedding IS NOT NULL").collect()
    whole = [(r.vec_id, [int(np.floor(1024 * float(c))) for c in r.embedding]) for r in stored]
    expected, centroids = plain_clusters(whole, 8, 10)
    inertia = Counter()
    for cluster, distance in expected.values():
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = {r.vec_id: tuple(r)[1:] for r in jobs.embedding_clusters(spark, corpus).collect()}
    assert got == {i: (c, d, inertia[c], sum(inertia.values()), digests[c]) for i, (c, d) in expected.items()}


def test_texts_without_repeats_are_digested(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(repeating_texts(np.random.default_rng(1), 60))] + [(99, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, jobs.texts_without_repeats(spark, str(tmp_path)).collect()))
    assert got == [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain_kept(rows, 50)]


def test_the_pipeline_ends_in_full_sequences(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_pipeline_stages_take_odd_tables(spark, corpus, name, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clashing = {c: F.lit(f"own {c}") for c in ("row", "size", "spans", "fingerprint", "toxic", "key", "told", "number", "copies", "_source")}
    docs = docs.union(docs.where("doc_id = 6")).withColumns(clashing)  # one row is repeated
    done = stage(spark, docs, corpus)
    assert done.columns == docs.columns and done.schema.simpleString() == docs.schema.simpleString()
    rows = done.collect()
    assert rows and all(r[c] == f"own {c}" for r in rows for c in clashing)
    assert stage(spark, docs.limit(0), corpus).count() == 0
