"""Personal data in texts: patterns, and terms that give protected values away."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ovenbird.llm.storage import map_texts, replacing, stored

KINDS = ("email", "ip", "card", "phone")

# An address is found from its "@", so that long runs without one are read only once.
_LOCAL = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Two letters or more, with the digits after them.
_TERM = re.compile(r"[^\W\d_]{2,}[0-9]*")

Span = tuple[str, int, int]


def _emails(text: str) -> list[Span]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        name = _LOCAL.match(text, done, at)
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            found.append(("email", name.start(), domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """(kind, start, end) of e-mail addresses, IP addresses, card and phone numbers, in this
    order of kinds and then by start. Offsets count characters; ``end`` is exclusive."""
    found = _emails(text)
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def distinct_words(text: str | None) -> list[str]:
    """The words of a text in lower case."""
    return list({w.lower() for w in _TERM.findall(text or "")})


def hashes(strings: Iterable[str]) -> np.ndarray:
    """64-bit hashes."""
    return np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in strings], np.uint64).view(np.int64)


def words_of_texts(texts: DataFrame) -> DataFrame:
    """``key`` and ``term``: a hash of each different word of each of ``texts`` (key, text)."""
    start = lambda: lambda batch: [(hashes(distinct_words(text)),) for text in batch]
    schema = StructType([texts.schema["key"], StructField("terms", ArrayType(LongType()))])
    return map_texts(texts, "text", schema, start).select("key", F.explode("terms").alias("term"))


def texts_with_values(docs: DataFrame, near: int) -> DataFrame:
    """Those of ``docs`` (.., text) with protected values, and ``values``, ``terms`` and ``close``.

    ``values`` and ``terms`` are hashes of these values and of all words; ``close`` are those of the
    words within ``near`` characters of a value.
    """

    def start():
        def find(text: str | None) -> tuple:
            if not (spans := base_spans(text or "")):
                return None, [], [], []
            words = set(distinct_words(text))
            close = {w for _, a, b in spans for w in distinct_words(text[max(0, a - near) : b + near])}
            values = sorted({f"{kind}:{text[a:b]}" for kind, a, b in spans})
            return text, hashes(values), hashes(words), hashes(close & words)  # words may be cut off at the edges

        return lambda batch: [find(text) for text in batch]

    kept = [f for f in docs.schema.fields if f.name != "text"]
    new = [docs.schema["text"], *[StructField(c, ArrayType(LongType())) for c in ("values", "terms", "close")]]
    return map_texts(docs, "text", StructType([*kept, *new]), start).where(F.col("text").isNotNull())


def revealing_terms(beside: DataFrame, texts: DataFrame, share: float = 0.65, gain: float = 1.0) -> DataFrame:
    """``term``, ``texts`` and ``known``: hashes of words that tell a protected value, and how many of
    ``texts`` (key, text) have them, in all and ``beside`` a value (:func:`texts_with_values`, with a ``number``).

    A word discloses a value if it leaves little doubt about it and says more than was known before:
    the value stands in at least ``share`` of the word's texts, and the word adds at least ``gain``
    bits, log2 of that share over the value's share of all texts. Every value counts, also one in a
    single text. As few texts say little about a word, unseen texts with the word and without the value
    are added to those counted: half a text for a word that was seen close to a value, and one for
    others. So a single text is enough for a word beside a value, others need two, and each further
    text without the value takes more of them. None of that depends on the size of the corpus.

    All words of a text with a value are looked at, however far apart they are. Values that stand
    in the same texts are judged as one, so a long list of addresses costs no more than one.
    """
    mentions = beside.select("number", F.explode("values").alias("value"))
    # Values with the same texts get the same "held_in".
    held = mentions.groupBy("value").agg(F.count(F.lit(1)).alias("holding"), F.bit_xor(F.xxhash64("number")).alias("held_in"))
    values = mentions.join(held, "value").select("number", "held_in", "holding").distinct()
    words = beside.select("number", F.explode("terms").alias("term"), F.lit(0).alias("close"))
    words = words.union(beside.select("number", F.explode("close"), F.lit(1))).groupBy("number", "term").agg(F.max("close").alias("close"))
    both = (
        words.join(values, "number")
        .groupBy("term", "held_in", "holding")
        .agg(F.count(F.lit(1)).alias("both"), F.max("close").alias("close"))
    )
    # The word discloses a value if it stands in no more texts than this.
    surprising = F.col("both") * F.lit(float(texts.count())) / (F.col("holding") * 2.0**gain)
    most = F.least(F.col("both") / share, surprising) - F.when(F.col("close") == 1, 0.5).otherwise(1.0)
    limits = both.groupBy("term").agg(F.max(most).alias("most")).where("most >= 1")
    known = words.groupBy("term").agg(F.count(F.lit(1)).alias("known"))
    counts = words_of_texts(texts).groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
    return counts.join(limits, "term").where(F.col("texts") <= F.col("most")).join(known, "term").select("term", "texts", "known")


def _outside(spans: list[Span], words: Iterable[tuple[int, int]]) -> list[Span]:
    """The places among ``words``, in ascending order, that overlap none of ``spans``."""
    taken, at, reach, free = sorted((a, b) for _, a, b in spans), 0, 0, []
    for start, end in words:
        while at < len(taken) and taken[at][0] < end:
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= start:
            free.append(("term", start, end))
    return free


def _with_spans(rows: DataFrame, sanitised: bool, values: bool) -> DataFrame:
    """``row``, ``spans`` and the ``text`` of ``rows`` (row, text, told), which either all have protected
    values or are returned if they have none. ``told`` are hashes of the revealing words of a text."""
    rows = rows.select("row", F.struct("text", "told").alias("text"))

    def start():
        def find(text: str, told: list[int] | None) -> list[Span] | None:
            spans = base_spans(text)
            if spans and not values:
                return None
            if told:
                words = distinct_words(text)
                wanted = {w for w, revealing in zip(words, np.isin(hashes(words), told), strict=True) if revealing}
                spans += _outside(spans, (m.span() for m in _TERM.finditer(text) if m[0].lower() in wanted))
            return spans

        def result(text: str | None, spans: list[Span] | None) -> tuple:
            if spans is None:
                return None, None
            listed = [{"kind": k, "start": a, "end": b} for k, a, b in spans]
            return listed, sanitise(text, spans) if sanitised and text is not None else None

        return lambda batch: [result(r["text"], find(r["text"] or "", r["told"])) for r in batch]

    span = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
    new = [StructField("spans", ArrayType(span)), StructField("text", StringType())]
    return map_texts(rows, "text", StructType([rows.schema["row"], *new]), start).where(F.col("spans").isNotNull())


def find_personal_data(docs: DataFrame, text_col: str = "text", sanitised: bool = False, near: int = 100, **options) -> DataFrame:
    """``docs`` with ``spans``: (kind, start, end) of all personal data in each whole text.

    Spans of the patterns (:func:`base_spans`) come first, then those of kind ``term``: words
    that give away a protected value (:func:`revealing_terms`, which takes ``options``) and lie
    outside the others; ``near`` is as in :func:`texts_with_values`. With ``sanitised`` the text is
    returned with every span generalised to its kind, such as ``[email]``; otherwise it is left out. A
    NULL text has no spans and stays NULL. A column called ``spans`` is replaced; repeated rows are
    treated alike, and an empty table gives an empty table.

    Only texts with values are stored again, with their words. Their revealing words go back to them in
    a join, so no task holds those of all texts. The other texts are looked through for the few
    revealing words that were also counted there. Words of a language written without spaces are
    only told apart where other characters do.
    """
    docs = replacing(docs, "spans")
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != text_col]).alias("row")
    rows = docs.select(row, F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    texts = rows.select("key", "text")
    beside = stored(texts_with_values(rows.drop("key"), near).withColumn("number", F.monotonically_increasing_id()))
    terms = stored(revealing_terms(beside, texts, **options))
    told = beside.select("number", F.explode("terms").alias("term")).join(terms, "term")
    told = told.groupBy("number").agg(F.collect_list("term").alias("told"))
    found = _with_spans(beside.join(told, "number", "left"), sanitised, values=True)
    elsewhere = terms.where("texts > known").select("term")
    if elsewhere.isEmpty():
        others = rows.withColumn("told", F.lit(None).cast("array<long>"))
    else:
        told = words_of_texts(texts).join(elsewhere, "term").groupBy("key").agg(F.collect_set("term").alias("told"))
        others = rows.join(stored(told), "key", "left")
    found = found.union(_with_spans(others, sanitised, values=False))
    columns = [F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != text_col or sanitised]
    return found.select(*columns, "spans")


def sanitise(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            parts += [text[done:a], f"[{kind}]"]
        done = max(done, b)
    return "".join([*parts, text[done:]])
