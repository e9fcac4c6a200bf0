"""Jobs over stored tables, called as ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id,
quality, toxic) and ``embeddings.parquet`` (vec_id, embedding, label).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.llm import clustering, cross_polytope, filter_audit, lattice, mixing, packing, pii, quality, repeats, simhash, toxicity
from ovenbird.llm.samples import labelled_sample
from ovenbird.llm.storage import read, stored


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A quarter of the documents, chosen by id, whose labels no model is fitted on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def toxic_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity, likeliest grade and a toxic mark for every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out())
    model = toxicity.fit_severity(labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_ROWS, balanced=True))
    return toxicity.score_severity(docs, model)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2, 1 over the sources takes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix = mixing.mix_sources(docs, weights=(5, 2, 1))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "finish_time")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    groups = simhash.simhash_groups(read(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_sequences(docs: DataFrame) -> DataFrame:
    """The tokens of all ``docs``, placed in sequences of 1024."""
    ranks, vocabulary = (tokenizer_file(f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json"))
    return packing.pack_pieces(packing.cut_documents(docs, ranks, vocabulary_path=vocabulary))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of every document's tokens in sequences of 1024, with a CRC-32 of each piece's ids."""
    packed = token_sequences(read(spark, data_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``spans`` lists kind:start:end, and ``base_sha256`` digests those found by patterns.
    """
    found = pii.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from a model that did not see the held-out labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out())
    model = quality.fit_quality(labelled_sample(docs, labels, "quality", quality.SAMPLE_ROWS))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return lattice.near_duplicate_vectors(read(spark, data_dir, "embeddings"), cosine=0.98)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return cross_polytope.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every 64-dimensional embedding, with how tight the clusters are and digests of their centroids."""
    points = stored(clustering.whole_vectors(read(spark, data_dir, "embeddings")))
    centroids = clustering.fit_centroids(points)
    found = stored(clustering.assign_clusters(points, centroids))
    sums = {r.cluster: int(r.s) for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = [(i, sums.get(i, 0), sum(sums.values()), digest(c)) for i, c in enumerate(centroids)]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    clusters = spark.createDataFrame(about, columns)  # one row per centroid
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order they could be applied."""
    failed = filter_audit.failed_filters(read(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    marks = [F.max(F.col(c) == 1).alias(c) for c in ("quality", "toxic")]
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(*marks)
    known = failed.join(labels, "doc_id", "left")
    return filter_audit.audit_filters(known, "ABCDE", "lang", good_lost=F.col("quality"), toxic_lost=F.col("toxic"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has too."""
    kept = repeats.drop_repeats(read(spark, data_dir, "documents").select("doc_id", "text"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
