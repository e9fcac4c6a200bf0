"""Mixing the documents of many sources to target shares by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.llm.storage import stored
from ovenbird.operators.relational import assign_consecutive_ids, running_total

# Documents of a source are shuffled into this many slices by hash, each ordered by one task.
SLICES = 4096


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each row of ``sizes`` (source, source_size).

    Sources in ascending order, NULL last, take ``weights`` in turn. Together they get
    ``share`` of all sizes; a target stops at ``max_repeats`` times its source's size and the
    excess goes to the other sources by weight, until none is above its limit.
    """
    numbered = assign_consecutive_ids(sizes, [F.col("source").asc_nulls_last()], "place")
    turn = ((F.col("place") - 1) % len(weights) + 1).cast("int")
    weighted = stored(
        numbered.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
            "limit", F.col("source_size").cast("double") * max_repeats
        )
    )
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # the level only rises, and each pass but the last fills a source
        capped = F.col("weight") * level >= F.col("limit")
        n, taken, open_weight = weighted.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("limit"))), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if n == full or not open_weight:
            break
        full, level = n, (budget - (taken or 0.0)) / open_weight
    target = F.least(F.col("weight") * level, F.col("limit"))
    return weighted.select("source", "source_size", target.alias("target"))


def _finish_times(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """``sized`` (number, id, source, size) with ``source_size``, ``target`` and ``finish_time``.

    A source is ordered in hash slices, with a running total over the slices' sums, so no task
    holds a whole source.
    """
    mixed_in = F.xxhash64("id", F.lit("shuffle"))
    # A key that tells NULL from every text, to join on.
    known = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    keyed = sized.withColumns({"order": mixed_in, "slice": F.pmod(F.shiftright(mixed_in, 40), F.lit(SLICES)), "known": known})
    slices = stored(keyed.groupBy("source", "known", "slice").agg(F.sum("size").alias("slice_size")))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sources, weights, share, max_repeats).withColumn("known", known).drop("source")
    before = F.sum("slice_size").over(Window.partitionBy("known").orderBy("slice")) - F.col("slice_size")
    starts = slices.select("known", "slice", before.alias("before")).join(targets, "known")
    in_slice = Window.partitionBy("known", "slice").orderBy("order", "id", "number")
    upto = F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) + F.col("before")
    finish = F.when(F.col("target") > 0, upto / F.col("target")).otherwise(0.0)
    return keyed.join(starts, ["known", "slice"]).select(*sized.columns, "source_size", "target", finish.alias("finish_time"))


def _numbered(docs: DataFrame, id_col: str, size: Column | None, *kept: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` as stored rows with a ``number``, and their number, id, source and size alone."""
    row = F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row")
    size = (size if size is not None else word_count()).alias("size")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.col(id_col).alias("id"), "source", size, row))
    return rows.select("number", "row"), rows.select("number", "id", "source", "size")


def _cut_queue(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """``number``, ``size``, ``source_size``, ``target``, ``finish_time`` and ``copies`` taken of each of ``sized``."""
    timed = stored(_finish_times(sized, weights, share, max_repeats))
    budget = timed.groupBy("source").agg(F.first("target").alias("target")).agg(F.sum("target")).first()[0] or 0.0
    again = F.when(F.col("target") > 0, F.col("turn") * F.col("source_size") / F.col("target")).otherwise(F.col("turn"))
    turns = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("turn")
    queue = timed.select("number", "id", "size", "finish_time", "source_size", "target", turns)
    queue = queue.select("number", "id", "size", "turn", (F.col("finish_time") + again).alias("at"))
    order = [F.col("at"), F.xxhash64("id", F.lit("shuffle")), F.col("number"), F.col("turn")]
    taken = running_total(queue, order, "size", "before").where(F.col("before") + F.col("size") / 2 <= budget)
    # Texts without words take none of the budget, so they come once, in their first turn.
    taken = taken.where("size > 0 OR turn = 0").groupBy("number").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    found = timed.join(taken, "number", "left")
    return found.select("number", "size", "source_size", "target", "finish_time", F.coalesce("copies", F.lit(0)).alias("copies"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without its text, with ``size``, ``source_size``, ``target``, ``copies``, ``taken`` and ``finish_time``.

    The documents of a source queue in a shuffled order. A document's finish time is the running
    size of its source up to it, divided by the source's target; a source that is used up queues
    again, in the same order, up to ``max_repeats`` times. The queues of all sources are sorted by
    finish time into one, which is cut where its running size comes nearest to the total of all
    targets. So every source is served in proportion to its target until the budget is spent.
    ``copies`` says how often a document is taken whole, and ``taken`` is ``copies * size``.
    ``finish_time`` is that of the first copy. :func:`mixed` returns the documents themselves.

    NULL sources are one source. NULL and empty texts have size 0 and are taken once, if they queue
    before the cut. Equal rows are rows of their own. An empty table gives an empty table. Columns
    of ``docs`` named like the new ones are replaced; :func:`mixed` keeps them all.
    """
    new = ["size", "source_size", "target", "copies", "taken", "finish_time"]
    kept = [c for c in docs.columns if c.lower() not in {*new, text_col.lower()}]
    rows, sized = _numbered(docs, id_col, size if size is not None else word_count(text_col), *kept)
    queue = _cut_queue(sized, weights, share, max_repeats).withColumn("taken", F.col("copies") * F.col("size"))
    return rows.join(queue, "number").select(*[F.col("row")[c].alias(c) for c in kept], *new)


def mixed(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3, size: Column | None = None, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with each row as often as :func:`mix_sources` takes it, all columns as they are.

    The queue is sorted and cut without the texts, which only join what was taken. Rows come in no
    particular order.
    """
    rows, sized = _numbered(docs, id_col, size, *docs.columns)
    taken = _cut_queue(sized, weights, share, max_repeats).where("copies > 0").select("number", "copies")
    turns = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return rows.join(taken, "number").select("row", turns).select(*[F.col("row")[c].alias(c) for c in docs.columns])
