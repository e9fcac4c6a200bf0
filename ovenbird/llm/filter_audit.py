"""What each of several text filters removes, in every order they could be applied."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from ovenbird.llm.storage import map_texts, replacing, stored

OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_WITHIN_CHARACTERS = bytes(range(0x80, 0xC0))  # every byte of a UTF-8 character but its first


def failed_filters(
    docs: DataFrame,
    min_words: int = 200,
    distinct_percent: int = 50,
    capital_percent: int = 3,
    symbols: str = "#$%&*|",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without its text, with ``failed``: bit i is set if the document fails filter i.

    The filters: 0, fewer than ``min_words`` words; 1, fewer than ``distinct_percent`` % of them
    distinct; 2, more than ``capital_percent`` % of the characters are A to Z; 3, any of ``symbols``;
    4, the same text as a document with a smaller id. NULL texts count as empty, and are the same text.
    Rows with a NULL id don't fail filter 4, and nor do others because of them.
    """
    docs = replacing(docs, "failed", "_text", "_first")
    symbol = re.compile(b"[" + re.escape(symbols.encode()) + b"]")

    def start():
        def judge(text: str | None) -> tuple[int, bytes]:
            raw = (text or "").encode("utf-8", "surrogatepass")
            words = raw.split()
            capitals = len(raw) - len(raw.translate(None, _CAPITALS))
            fails = (
                len(words) < min_words,
                100 * len(set(words)) < distinct_percent * len(words),
                100 * capitals > capital_percent * len(raw.translate(None, _WITHIN_CHARACTERS)),
                symbol.search(raw) is not None,
            )
            return sum(fail << i for i, fail in enumerate(fails)), hashlib.sha256(raw).digest()[:16]

        return lambda texts: [judge(t) for t in texts]

    kept = [f for f in docs.schema.fields if f.name != text_col]
    new = [StructField("failed", IntegerType()), StructField("_text", BinaryType())]
    judged = stored(map_texts(docs, text_col, StructType([*kept, *new]), start))
    # Only the first of equal texts is looked up again, so many copies never meet in one task.
    firsts = judged.groupBy("_text").agg(F.min(id_col).alias(id_col)).where(F.col(id_col).isNotNull())
    marked = judged.join(firsts.withColumn("_first", F.lit(True)), [id_col, "_text"], "left")
    copy = F.when(F.col("_first").isNull() & F.col(id_col).isNotNull(), 16).otherwise(0)
    return marked.select(*[f.name for f in kept], F.col("failed").bitwiseOR(copy).alias("failed"))


class PackedOutcomes:
    """Every outcome of a document in one whole number, with a 64-bit field for each counter.

    Such numbers add up like the documents themselves: no field runs over into the next one before
    it has counted 2**64 documents.
    """

    def __init__(self, filters: int, marks: int):
        self.orders = list(permutations(range(filters)))
        self.shape = (len(self.orders), filters, len(OUTCOMES) + marks)
        self._known: dict[tuple, int] = {}

    def of(self, failed: int, marks: tuple[bool, ...]) -> int:
        """The number for a document that fails the filters in ``failed`` and carries ``marks``."""
        if (failed, marks) not in self._known:
            fields = np.zeros(self.shape, "<u8")
            for i, order in enumerate(self.orders):
                gone = False
                for step, own in enumerate(order):
                    fails = bool(failed >> own & 1)
                    removed, gone = fails and not gone, gone or fails
                    outcome = (not gone, removed, fails and not removed, failed == 1 << own)
                    fields[i, step] = (*outcome, *(removed and m for m in marks))
            self._known[failed, marks] = int.from_bytes(fields.tobytes(), "little")
        return self._known[failed, marks]

    def unpacked(self, total: int) -> np.ndarray:
        """The counters of a sum, by order, step and outcome."""
        size = 8 * int(np.prod(self.shape))
        return np.frombuffer(total.to_bytes(size, "little"), "<u8").reshape(self.shape).astype(np.int64)


def audit_filters(marked: DataFrame, filters: Sequence[str], part: str | Column, **lost: Column) -> DataFrame:
    """Per part, order of the filters and step: what becomes of the documents there.

    ``marked`` has the filters that a document fails as bits of ``failed``, and ``filters`` names
    them by one letter each. ``part``, ``filter_order`` and ``step`` (from 1) name a row, zeros
    included. ``kept`` counts documents left after the step, ``removed`` those that it removes,
    ``redundant`` those that fail its filter but are gone already, and ``unique_fails`` those that
    fail this filter only. Each of ``lost`` is a condition, and its column counts the removed
    documents that meet it. ``shapley`` is what the step's filter removes over all orders.
    A NULL part is the empty one. An empty table has no parts.

    Equal documents are counted before they are shuffled; a part's packed outcomes are then added
    up, at most one number for each combination of failed filters and conditions.
    """
    part = F.coalesce(F.col(part) if isinstance(part, str) else part, F.lit("")).alias("part")
    conditions = [F.coalesce(c, F.lit(False)).alias(f"mark{i}") for i, c in enumerate(lost.values())]
    counts = marked.select(part, "failed", *conditions).groupBy("part", "failed", *[f"mark{i}" for i in range(len(lost))]).count()
    names = [*OUTCOMES, *lost]
    packed = PackedOutcomes(len(filters), len(lost))

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(int(n) * packed.of(failed, tuple(marks)) for _, failed, *marks, n in rows.itertuples(index=False))
        fields = packed.unpacked(total)
        by_filter = np.zeros(len(filters), np.int64)
        np.add.at(by_filter, np.array(packed.orders), fields[:, :, names.index("removed")])
        found = pd.DataFrame(fields.reshape(-1, len(names)), columns=names)
        found.insert(0, "part", rows["part"].iloc[0])
        found.insert(1, "filter_order", np.repeat(["".join(filters[i] for i in order) for order in packed.orders], len(filters)))
        found.insert(2, "step", np.tile(np.arange(1, len(filters) + 1), len(packed.orders)))
        found["shapley"] = by_filter[np.array(packed.orders)].ravel()
        return found

    schema = "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in [*names, "shapley"])
    return counts.groupBy("part").applyInPandas(add_up, schema)
