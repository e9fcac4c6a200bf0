"""Lengths of the documents in flat files of token ids without an index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbird.llm.storage import stored

# Bytes that are looked through at once, on average.
BLOCK_BYTES = 1 << 20
# A mark that Hadoop's reader leaves out where a file starts with it.
_BYTE_ORDER_MARK = 3


def _byte_ranges(spark: SparkSession, path: str, cut: bytes) -> DataFrame:
    """The bytes of the files under ``path``, cut after each ``cut``, which is left out.

    The text source splits files between tasks wherever they are stored, whatever their size.
    """
    options = {"lineSep": cut.decode("latin-1"), "encoding": "ISO-8859-1"}
    where = [F.col(f"_metadata.{c}").alias(name) for c, name in {"file_path": "path", "file_size": "size", "file_block_start": "range"}.items()]
    return spark.read.options(**options).text(path).select(*where, F.col("value").cast("binary").alias("bytes"))


def document_lengths(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path``, ``start`` and ``tokens`` of each document in files of little-endian token ids.

    ``end_id`` ends a document and counts as its last token; ``start`` counts the tokens
    before the document in its file. Ids after the last ``end_id`` are a document that was not
    ended. Empty files hold no documents; a file that is not a whole number of ids fails. ``path``
    is a file or a folder, and files may be of any size.

    Every task reads ranges of files and searches each block of bytes for the id at once, as an array.
    The bytes of the id may also stand across two others, which only shows once it is known where a
    block starts. So blocks report all places, and for each way that ids could lie in them the last
    one. Running totals over one row per block then tell where each starts, whether an id across its
    edge ends a document, and where the document that runs into it began.
    """
    mark = int(end_id).to_bytes(id_bytes, "little")
    # Ranges can't be cut at a mark that may overlap itself, such as two zeros.
    cut = mark[:1] if any(mark[i:] == mark[:-i] for i in range(1, id_bytes)) else mark

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for (file, size, start), own in groupby(rows, key=lambda r: r[:3]):
                for block in _blocks([r[3] for r in own]):
                    data = np.frombuffer(block, np.uint8)
                    there = np.ones(max(0, len(data) - id_bytes + 1), bool)
                    for i, byte in enumerate(mark):
                        there &= data[i : len(there) + i] == byte
                    ends = np.flatnonzero(there) + id_bytes
                    last = [int(own[-1]) if len(own := ends[ends % id_bytes == r]) else None for r in range(id_bytes)]
                    columns = [[file], [size], [start], [number], [len(block)], [ends], [last], [block[: id_bytes - 1]], [block[1 - id_bytes :]]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
                    number += 1

    def _blocks(pieces: list[bytes]) -> Iterator[bytes]:
        held, size = [], 0
        for piece in pieces:
            held.append(piece)
            size += len(piece) + len(cut)
            if size >= block_bytes:
                yield cut.join([*held, b""])
                held, size = [], 0
        if held:
            yield cut.join([*held, b""])

    names = ["path", "size", "range", "block", "length", "ends", "last", "head", "tail"]
    types = [pa.string(), *[pa.int64()] * 4, *[pa.list_(pa.int64())] * 2, *[pa.binary()] * 2]
    kinds = ["string", *["long"] * 4, *["array<long>"] * 2, *["binary"] * 2]
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True))
    found = stored(_byte_ranges(spark, path, cut).mapInArrow(search, schema))

    file, in_order = Window.partitionBy("path"), Window.partitionBy("path").orderBy("range", "block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    beyond = F.sum("length").over(file) - F.col("size")  # the last piece need not have been cut off
    skipped = F.when(beyond.isin(-_BYTE_ORDER_MARK, len(cut) - _BYTE_ORDER_MARK), _BYTE_ORDER_MARK).otherwise(0)
    at = F.coalesce(F.sum("length").over(earlier), F.lit(0)) + skipped
    whole = F.when(F.col("size") % id_bytes != 0, F.raise_error(F.concat(F.lit("cut off within an id: "), "path")).cast("long"))
    bytes_before = F.concat(*[F.coalesce(F.lag("tail", i).over(in_order), F.lit(b"")) for i in range(id_bytes - 1, 0, -1)])
    final = F.lead("block").over(in_order).isNull()
    blocks = found.select(
        "path", "range", "block", "last", "head", "size", F.coalesce(whole, at).alias("at"), final.alias("final"), bytes_before.alias("bytes_before")
    )
    # Where the id that runs into the block ends in it, which is also how ids lie in the block.
    shift = F.pmod(-F.col("at"), F.lit(id_bytes)).cast("int")
    across = F.concat(F.substring("bytes_before", shift - id_bytes, id_bytes - shift), F.substring("head", F.lit(1), shift))
    across = F.when((shift > 0) & (across == F.lit(mark)), F.col("at") + shift)
    inside = F.col("at") + F.get("last", shift)
    own_last = F.coalesce(F.when(inside <= F.col("size"), inside), across)
    blocks = blocks.select("path", "range", "block", "size", "at", "final", across.alias("across"), own_last.alias("own_last"))
    blocks = blocks.withColumn("before", F.coalesce(F.max("own_last").over(earlier), F.lit(0))).drop("own_last")

    placed = found.select("path", "range", "block", "ends").join(blocks, ["path", "range", "block"])
    inside = F.filter(F.transform("ends", lambda e: e + F.col("at")), lambda e: (e % id_bytes == 0) & (e <= F.col("size")))
    ends = F.concat(F.array_compact(F.array("across")), inside)
    placed = placed.select("path", "before", "size", "final", ends.alias("ends"))
    unended = F.col("final") & (F.coalesce(F.get("ends", F.size("ends") - 1), "before") < F.col("size"))
    ends = F.when(unended, F.concat("ends", F.array("size"))).otherwise(F.col("ends"))
    placed = placed.select("path", "before", ends.alias("ends")).where(F.size("ends") > 0)
    starts = F.concat(F.array("before"), F.slice("ends", F.lit(1), F.size("ends") - 1))
    documents = placed.select("path", F.explode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("d"))
    tokens = lambda size: (size / id_bytes).cast("long")
    return documents.select("path", tokens(F.col("d.start")).alias("start"), tokens(F.col("d.end") - F.col("d.start")).alias("tokens"))
