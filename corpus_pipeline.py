"""Prepare a corpus for training: filter, deduplicate, clean, mix and pack its documents.

    from corpus_pipeline import run
    run(spark, "/data/corpus")          # the packed sequences

Each stage takes all documents that the one before kept and returns those it keeps, with the
columns of ``documents``; the last returns the token ids of all pieces of documents and their
places in training sequences. Stages are stored as Parquet, so a lost executor repeats part of one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.llm import mixing, pii, simhash, toxicity
from ovenbird.llm.jobs import token_sequences
from ovenbird.llm.samples import labelled_sample
from ovenbird.llm.storage import read, stored


def _marked(docs: DataFrame) -> DataFrame:
    """One struct column ``row`` with the document, beside its text, so that no column clashes."""
    return docs.select("text", F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model, fitted on the labelled ones, calls toxic."""
    sample = labelled_sample(docs, read(spark, sf_dir, "labels"), "toxic", toxicity.SAMPLE_ROWS, balanced=True)
    model = toxicity.fit_severity(sample)
    kept = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), "text")
    scored = toxicity.score_severity(kept, model)
    return scored.where(~F.col("toxic")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Generalises personal data in the texts to its kind, and counts the characters anew."""
    cleaned = pii.find_personal_data(_marked(docs), sanitised=True)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes sources by weight; a document that is taken more than once comes as often."""
    return mixing.mixed(docs, weights=(5, 2, 1))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences of 1024."""
    return token_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
