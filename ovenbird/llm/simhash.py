"""Near-duplicate texts by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ovenbird.llm.components import connected_components
from ovenbird.llm.storage import map_texts, replacing, stored

# Fingerprint bits are cut into this many blocks; see `_block_masks`.
BLOCKS = 6
# Larger groups of fingerprints are split further before they are compared.
LARGE_GROUP = 4096
# Pairs of a fingerprint and a 64-lane word of others that are compared at a time.
PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of the text's word shingles, repeats included.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    A bit is 1 if it is set in over half of the shingles' XXH64 hashes (seed 42). A text of
    fewer words is one shingle; NULL and texts without words give 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8", count)
    # How often each value occurs in each of the eight bytes gives how often each bit is set.
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256, dtype=np.int64)
    values = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256).astype(np.float64)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)
    return int.from_bytes(np.packbits((values @ bits).ravel() * 2 > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` as a signed long."""
    docs = replacing(docs, "fingerprint")
    kept = [f for f in docs.schema.fields if f.name != text_col]

    def start():
        def compute(texts: list) -> list[tuple]:
            return [((v := fingerprint(t, shingle_words)) - ((v >> 63) << 64),) for t in texts]

        return compute

    return map_texts(docs, text_col, StructType([*kept, StructField("fingerprint", LongType())]), start)


def _block_masks(blocks: int, free: int) -> list[int]:
    """Masks over all blocks but ``free``: fingerprints that differ in ``free`` bits at most
    are equal under at least one of them."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(kept) for kept in combinations(parts, blocks - free)]


def _signed(mask: int) -> int:
    return mask - ((mask >> 63) << 64)


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same, smallest ``root``, and so all that share theirs."""
    while True:
        x, y = root[a], root[b]
        differ = x != y
        if not differ.any():
            return
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def _compare(prints: np.ndarray, sizes: np.ndarray, radius: int, root: np.ndarray, at: np.ndarray) -> None:
    """Join in ``root`` the positions ``at`` of fingerprints of one group within ``radius``.

    ``prints`` holds the groups one after another, of the given ``sizes``. Bit plane b keeps
    bit b of 64 fingerprints in one word. A fingerprint meets a word of its group in 64 steps:
    each adds the lanes that differ in one bit to counters held as bit planes themselves
    (a carry-save adder), so one step counts for 64 fingerprints. A word is given up as soon
    as all its lanes have passed the radius.
    """
    words = (sizes + 63) // 64
    first_word, first = np.cumsum(words) - words, np.cumsum(sizes) - sizes
    group = np.repeat(np.arange(len(sizes)), sizes)
    lane = np.arange(len(prints)) - first[group] + 64 * first_word[group]
    laid = np.zeros(64 * int(words.sum()), "<u8")
    laid[lane] = prints
    back = np.full(len(laid), -1)
    back[lane] = np.arange(len(prints))
    bits = np.unpackbits(laid.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    empty = np.packbits(back < 0, bitorder="little").view("<u8")
    ends = np.cumsum(words[group])
    for low in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
        pair = np.arange(low, min(low + PAIRS_AT_ONCE, int(ends[-1])))
        query = np.searchsorted(ends, pair, side="right")
        word = first_word[group[query]] + pair - (ends[query] - words[group[query]])
        over, counters = empty[word], [np.zeros(len(pair), "<u8") for _ in range(radius.bit_length())]
        for b in range(64):
            carry = planes[b][word] ^ (np.uint64(0) - ((prints[query] >> np.uint64(b)) & np.uint64(1)))
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
            if b % 8 == 7:
                past, equal = np.zeros(len(word), "<u8"), ~np.zeros(len(word), "<u8")
                for i in reversed(range(len(counters))):  # lanes whose count is above the radius
                    if radius >> i & 1:
                        equal &= counters[i]
                    else:
                        past |= equal & counters[i]
                        equal &= ~counters[i]
                open_ = (over | past) != ~np.uint64(0)
                query, word, over = query[open_], word[open_], (over | past)[open_]
                counters = [c[open_] for c in counters]
                if not len(word):
                    break
        if len(word):
            near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, column = np.nonzero(near)
            join_groups(root, at[query[row]], at[back[64 * word[row] + column]])


def link_groups(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by key, the first row each is linked to, over links within its key.

    A group of over ``LARGE_GROUP`` fingerprints is first split by finer blocks, which keeps
    every link and leaves groups of at most 2 to the power of the free bits.
    """
    root = np.arange(len(keys))
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat((sizes > 1) & (sizes <= LARGE_GROUP), sizes)
    _compare(prints[small], sizes[(sizes > 1) & (sizes <= LARGE_GROUP)], radius, root, np.flatnonzero(small))
    for start, size in zip(starts[sizes > LARGE_GROUP], sizes[sizes > LARGE_GROUP], strict=True):
        own = prints[start : start + size]
        for mask in _block_masks(4 * radius + 4, radius):
            key = own & np.uint64(mask)
            order = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
            finer = np.diff(np.r_[cuts, size])
            several = np.repeat(finer > 1, finer)
            _compare(own[order][several], finer[finer > 1], radius, root, start + order[several])
    return root


def _link_batches(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a key's rows are kept together across batches."""
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            root = link_groups(rows[0], rows[1].view(np.uint64), radius)
            moved = np.flatnonzero(root != np.arange(len(root)))
            nodes = np.stack([rows[2][moved], rows[2][root[moved]]])
            nodes = np.unique(np.sort(nodes, axis=0), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(nodes[0]), pa.array(nodes[1])], names=["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            if sum(h.shape[1] for h in held) >= 1 << 18 and held[-1][0, -1] != held[0][0, 0]:
                rows = np.concatenate(held, axis=1)
                cut = int(np.flatnonzero(rows[0] != rows[0, -1])[-1]) + 1
                held = [rows[:, cut:]]
                yield links(rows[:, :cut])
        if held:
            yield links(np.concatenate(held, axis=1))

    return run


def near_fingerprints(prints: DataFrame, radius: int = 2, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that join all ``node`` whose distinct ``fingerprint`` differ in
    ``radius`` bits at most, directly or over others.

    Fingerprints within the radius agree in all but ``radius`` of ``blocks`` blocks of bits,
    so each is compared only with those that share such a set of blocks. Per shared set the
    links found are reduced to one per fingerprint.
    """
    masks = _block_masks(blocks, radius)
    keys = F.array(
        *[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks)]
    )
    keyed = prints.select(F.explode(keys).alias("key"), "fingerprint", "node")
    return (
        keyed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_link_batches(radius), "a long, b long")
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fingerprint`` (signed long) and ``component_id`` for each document.

    Documents are linked when their fingerprints differ in ``radius`` bits at most;
    ``component_id`` is the smallest id reachable over links, its own included. Documents
    with equal fingerprints, such as copies and all texts without words, meet as one.
    Ids are longs; repeated rows are returned as often as they come. An empty table gives an
    empty table; other columns are not read.
    """
    marked = stored(fingerprints(docs.select(id_col, text_col), shingle_words, text_col))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("node")))
    found = connected_components(near_fingerprints(distinct, radius))
    groups = distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Of rows repeated with the same id, one is kept; rows with a NULL id are all kept.
    """
    known = docs.where(F.col(id_col).isNotNull())
    groups = stored(simhash_groups(known, id_col=id_col, **options))
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    repeated = groups.groupBy(id_col).count().where("count > 1").select(id_col)
    kept = known.join(copies, id_col, "left_anti").select(*docs.columns)
    once = kept.join(repeated, id_col, "left_anti").select(*docs.columns)
    several = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col]).select(*docs.columns)
    return once.union(several).union(docs.where(F.col(id_col).isNull()))
