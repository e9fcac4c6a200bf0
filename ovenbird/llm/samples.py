"""Bounded samples of labelled texts for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows: int, balanced: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``text_col`` and ``label`` (0 or 1) of documents with one of at most ``rows`` labels.

    Labels are chosen by a hash of their id, before they meet the texts; with ``balanced``, half
    of them are 1 if there are as many. Equal texts are used once, with label 1 if any has it. Rows
    with a NULL label are left out, and NULL texts count as empty. As ``rows`` bounds the chosen
    labels, every task gets them all and the other texts are not shuffled.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(
        id_col, (F.col(label_col) > 0).cast("int").alias("label"), F.xxhash64(id_col).alias("_order")
    )
    parts = [(known.where("label = 0"), rows - rows // 2), (known.where("label = 1"), rows // 2)] if balanced else [(known, rows)]
    chosen = None
    for part, n in parts:
        part = part.orderBy("_order", id_col).limit(n)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias(text_col)).join(F.broadcast(chosen), id_col)
    return texts.groupBy(text_col).agg(F.max("label").alias("label"))
