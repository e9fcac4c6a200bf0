"""Passages that repeat across documents, found by seeds that are extended both ways."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ovenbird.llm.storage import map_texts, replacing, stored

# Odd factors of the rolling hashes, for seeds and for what lies around them.
SEED_FACTOR, CONTEXT_FACTOR = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
# A seed that very many documents hold is looked up in this many parts.
SEED_PARTS = 16


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


class SequenceHashes:
    """64-bit hashes of any stretches of a list of words, equal wherever the words are."""

    def __init__(self, words: list[bytes], factor: int):
        from xxhash import xxh64_intdigest

        values = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        steps = lambda by: np.cumprod(np.r_[np.uint64(1), np.full(len(words), by, np.uint64)])
        self._back = steps(pow(factor, -1, 1 << 64))
        self._sums = np.r_[np.uint64(0), np.cumsum(values * steps(factor)[:-1])]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._back[starts]


def winnowed_seeds(words: list[bytes], window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``seeds``, ``contexts``, ``first``, ``last``: a text's seeds and the windows each one serves.

    The seed of a window is its stretch of ``seed`` words with the smallest hash, the leftmost if
    several are equal. So windows of the same words have the same seed, wherever they stand. A seed
    serves the windows that start at ``first`` to ``last``; ``contexts`` hashes all their words.
    """
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    hashes = SequenceHashes(words, SEED_FACTOR)
    at = np.arange(len(words) - seed + 1)
    stretches = hashes.of(at, at + seed)
    within = np.lib.stride_tricks.sliding_window_view(stretches, window - seed + 1)
    chosen = within.argmin(axis=1) + np.arange(len(within))
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], len(chosen)] - 1
    contexts = SequenceHashes(words, CONTEXT_FACTOR).of(first, last + window)
    return stretches[chosen[first]].view(np.int64), contexts.view(np.int64), first, last


def _seeds(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """One row per seed of each of ``docs`` (id, copy, text)."""

    def start():
        return lambda texts: [winnowed_seeds(words_of(t), window, seed) for t in texts]

    new = [StructField("seed", ArrayType(LongType())), StructField("context", ArrayType(LongType()))]
    new += [StructField(c, ArrayType(IntegerType())) for c in ("first", "last")]
    lists = map_texts(docs, "text", StructType([docs.schema["id"], docs.schema["copy"], *new]), start)
    return lists.select("id", "copy", F.inline(F.arrays_zip("seed", "context", "first", "last")))


def _extended(docs: DataFrame, open_seeds: DataFrame, window: int) -> DataFrame:
    """``id``, ``copy``, ``at`` and ``words`` (a hash) of every window that the seeds serve."""
    wanted = open_seeds.groupBy("id", "copy").agg(F.collect_list(F.struct("first", "last")).alias("served"))
    texts = docs.join(stored(wanted), ["id", "copy"]).select("id", "copy", F.struct("text", "served").alias("text"))

    def start():
        def windows(row: dict) -> tuple:
            at = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in row["served"]]))
            return at, SequenceHashes(words_of(row["text"]), CONTEXT_FACTOR).of(at, at + window).view(np.int64)

        return lambda rows: [windows(r) for r in rows]

    new = [StructField("at", ArrayType(IntegerType())), StructField("words", ArrayType(LongType()))]
    lists = map_texts(texts, "text", StructType([docs.schema["id"], docs.schema["copy"], *new]), start)
    return lists.select("id", "copy", F.inline(F.arrays_zip("at", "words")))


def _but_the_first(rows: DataFrame, *same: str) -> DataFrame:
    """``rows`` with ``again``: whether a smaller id has a row with the same ``same`` columns.

    The smallest ids are found with partial sums and go back to their own rows only, so a value
    that very many ids share is nowhere brought together.
    """
    firsts = rows.groupBy(*same).agg(F.min("id").alias("id")).withColumn("_own", F.lit(True))
    return rows.join(firsts, ["id", *same], "left").withColumn("again", F.col("_own").isNull()).drop("_own")


def repeated_words(docs: DataFrame, window: int = 50, seed: int = 10) -> DataFrame:
    """``id``, ``copy`` and ``spans`` (start, end) of words in windows that a smaller id has too.

    ``docs`` has ``id``, ``copy`` (tells rows of one id apart) and ``text``; documents without such
    words are left out.

    Documents meet on their winnowed seeds. First a seed is extended both ways as far as any of its
    windows goes: if a smaller id has all the same words there, they repeat as a whole. Where
    documents share a seed but not all around it, the seed is extended to every single window of the
    smallest id that has these words, and the windows are compared. Windows that repeat and overlap
    together make up the longest repeats.
    """
    marked = stored(_but_the_first(stored(_seeds(docs, window, seed)), "seed", "context"))
    firsts = marked.where("not again")
    shared = firsts.select("seed", "context").distinct().groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = shared.select("seed", F.explode(F.sequence(F.lit(0), F.lit(SEED_PARTS - 1))).alias("part"))
    part = F.pmod(F.hash("id", "first"), F.lit(SEED_PARTS)).alias("part")
    open_seeds = firsts.select("id", "copy", "seed", "first", "last", part).join(shared, ["seed", "part"], "left_semi")
    windows = _but_the_first(stored(_extended(docs, open_seeds, window)), "words")
    found = marked.where("again").select("id", "copy", F.col("first").alias("start"), (F.col("last") + window).alias("end"))
    found = found.union(windows.where("again").select("id", "copy", "at", F.col("at") + window))
    return found.groupBy("id", "copy").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def drop_repeats(docs: DataFrame, window: int = 50, seed: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages of ``window`` words or more that a document with a smaller id
    has too, and with ``n_words`` and ``n_removed``.

    Words are runs of characters other than ASCII white space, and count as they are written. The
    words kept are joined by single spaces, in every text. All passages are judged on the texts as
    given, not on what is left of them. A document is not compared with itself, nor with others of
    the same id. NULL texts have no words and become empty. Rows with a NULL id are kept whole, and
    nothing is removed because of them. Columns named like the new ones are replaced.

    Words are compared by 64-bit hashes, of passages that also share a seed.
    """
    docs = replacing(docs, "n_words", "n_removed")
    copy = F.hash(text_col)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), copy.alias("copy"), F.col(text_col).alias("text"))
    spans = stored(repeated_words(texts, window, seed))
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != text_col]).alias("row")
    keyed = docs.select(F.col(id_col).alias("id"), copy.alias("copy"), row, F.col(text_col).alias("text"))
    joined = keyed.join(spans, ["id", "copy"], "left").select("row", F.struct("text", "spans").alias("text"))

    def start():
        def kept(row: dict) -> tuple:
            words = words_of(row["text"])
            if not row["spans"]:
                return b" ".join(words).decode("utf-8", "surrogatepass"), len(words), 0
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, [s["start"] for s in row["spans"]], 1)
            np.add.at(edges, [s["end"] for s in row["spans"]], -1)
            left = np.flatnonzero(edges.cumsum()[:-1] == 0)
            return b" ".join([words[i] for i in left]).decode("utf-8", "surrogatepass"), len(words), len(words) - len(left)

        return lambda rows: [kept(r) for r in rows]

    new = [StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    done = map_texts(joined, "text", StructType([joined.schema["row"], *new]), start)
    columns = [F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return done.select(*columns, "n_words", "n_removed")
