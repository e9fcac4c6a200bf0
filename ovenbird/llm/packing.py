"""Packing tokenised documents into few sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from ovenbird.llm.storage import map_texts, replacing, stored
from ovenbird.llm.tokens import TokenEncoder

# Pieces that one task packs at a time, on average.
PIECES_PER_GROUP = 100_000


def cut_documents(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary_path: str | None = None,
) -> DataFrame:
    """One row per piece of a document: ``piece``, ``start``, ``length``, ``ids``.

    A document is its token ids and ``end_id``; NULL is an empty text. Only a longer one than
    ``capacity`` is cut, into whole pieces of ``capacity`` after a first piece with the rest.
    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers. The two paths are
    those of :class:`TokenEncoder`.
    """

    def start():
        encoder, end = TokenEncoder(ranks_path, vocabulary_path=vocabulary_path), int(end_id).to_bytes(4, "little")

        def cut(text: str | None) -> tuple[list, list, list]:
            ids = encoder.encode(text or "") + end
            n = len(ids) // 4
            edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
            parts = [ids[4 * a : 4 * b] for a, b in zip(edges, edges[1:], strict=False)]
            return edges[:-1], [len(part) // 4 for part in parts], parts

        return lambda texts: [cut(t) for t in texts]

    kinds = {"start": LongType(), "length": LongType(), "ids": BinaryType()}
    lists = [StructField(n, ArrayType(kind)) for n, kind in kinds.items()]
    schema = StructType([docs.schema[id_col], *lists])
    pieces = map_texts(docs.select(id_col, text_col), text_col, schema, start)
    return pieces.select(id_col, F.posexplode(F.arrays_zip("start", "length", "ids")).alias("piece", "_p")).select(
        id_col, "piece", "_p.start", "_p.length", "_p.ids"
    )


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can go below.

    Dual feasible functions turn lengths into others whose total over ``capacity`` is a valid
    bound: for each threshold, lengths that leave less than it count as whole bins and shorter
    ones than it as nothing; and lengths rounded down to parts of 1/k, but exact parts of
    1/(k+1) as they are.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    total = np.cumsum(count * np.arange(capacity + 1))
    many = np.cumsum(count)
    short = np.arange(1, capacity // 2 + 1)
    inner = total[capacity - short] - total[short - 1]
    best = max(-(-int(total[-1]) // capacity), int((many[-1] - many[capacity - short] - (-inner // capacity)).max()))
    sizes = np.arange(capacity + 1)
    for k in range(1, 20):
        exact = sizes * (k + 1) % capacity == 0
        parts = np.where(exact, sizes * k, sizes * (k + 1) // capacity * capacity)  # in 1 / (k * capacity)
        best = max(best, -(-int((parts * count).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: longest first, each into the fullest bin that still has room."""
    bins = np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_, made = 0, 0  # bit r of open_ is set when a bin has room for exactly r more
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fitting := open_ >> length:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_ &= ~(1 << left)
        else:
            left, chosen, made = capacity, made, made + 1
        bins[i] = chosen
        if left := left - length:
            room[left].append(chosen)
            open_ |= 1 << left
    return bins


def _pack_group(capacity: int) -> Callable:
    def pack(rows):
        """Sequences of one group. ``released`` marks sequences with room, if the group has more
        sequences than its bound says it must."""
        lengths = rows["length"].to_numpy()
        bins = best_fit_decreasing(lengths, capacity)
        if rows["sequence_id"].notna().all():  # packed before: keep that if it took no more
            old, number = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
            if len(old) <= bins.max() + 1:
                bins = number
        used = np.bincount(bins, lengths).astype(np.int64)
        rows = rows.assign(_bin=bins).sort_values(["_bin", "row"])
        rows["sequence_id"] = rows.groupby("_bin")["row"].transform("min").astype("int64")
        rows["offset"] = rows.groupby("_bin")["length"].cumsum() - rows["length"]
        gap = len(used) > fewest_bins(lengths, capacity)
        rows["released"] = (gap & (used[rows["_bin"].to_numpy()] < capacity)).astype("int32")
        return rows.drop(columns=["_bin", "_group"])

    return pack


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, rounds: int = 4, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of ``capacity`` at most.

    Pieces are dealt to groups of bounded size, and each group is packed by best-fit
    decreasing. A lower bound from dual feasible functions certifies groups that need no
    fewer sequences. The others release the sequences that have room; these are dealt anew,
    so that groups exchange documents, and packed again, for ``rounds`` rounds at most or
    until all are certified. A group keeps its former sequences when the new ones are no
    fewer, so no round makes the result worse. Sequence ids are unique but not consecutive.
    Lengths are from 1 to ``capacity``; an empty table gives an empty table. Only lengths are
    dealt and packed; the other columns, such as the token ids, join their places at the end.
    """
    pieces = replacing(pieces, "sequence_id", "offset", "released", "row")
    numbered = stored(pieces.withColumn("row", F.monotonically_increasing_id()))
    nothing = F.lit(None).cast("long")
    full = numbered.where(F.col("length") == capacity).withColumns({"sequence_id": F.col("row"), "offset": F.lit(0).cast("long")})
    short = numbered.where(F.col("length") < capacity)
    done = []
    rest = short.select("row", "length").withColumns({"sequence_id": nothing, "offset": nothing})
    schema = StructType([*rest.schema.fields, StructField("released", IntegerType())])
    groups_before = None
    for turn in range(rounds):
        waiting = rest.count()
        groups = max(1, -(-waiting // pieces_per_group))
        if not waiting or groups_before == 1:
            break
        dealt = F.pmod(F.xxhash64(F.coalesce("sequence_id", "row"), F.lit(turn)), F.lit(groups))
        packed = stored(rest.withColumn("_group", dealt).groupBy("_group").applyInPandas(_pack_group(capacity), schema))
        done.append(packed.where("released = 0").drop("released"))
        rest, groups_before = packed.where("released = 1").drop("released"), groups
    placed = rest
    for part in done:
        placed = placed.unionByName(part)
    return full.unionByName(short.join(placed.drop("length"), "row")).drop("row")
