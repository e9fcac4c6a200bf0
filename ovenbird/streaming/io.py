"""Streaming sources and an idempotent changelog sink.

Sources read a feed folder as a file stream with the feed's declared schema. Sinks are
append-only: each micro-batch lands in a new folder and counts once its commit row is stored.
A batch replayed after a restart is skipped if it was committed and written anew if not, so
nothing is stored twice, lost, or ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ovenbird.sources.schemas import RAW_TABLES
from ovenbird.sources.stages import read_parquet_or_none


_COMMIT = StructType([StructField("epoch", LongType()), StructField("attempt", StringType())])


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed as a stream. ``<data_dir>/<name>.parquet`` may be a single file or a
    folder of part files: the path is given as a one-character glob (``...parque[t]``),
    which the file source resolves to the file itself or to the folder's files on any
    file system, with no local check."""
    table = f"{name}.parquet"
    pattern = f"{data_dir.rstrip('/')}/{table[:-1]}[{table[-1]}]"
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


_STATE_STORE = "spark.sql.streaming.stateStore"
# State on the executors' disks; each micro-batch saves its changes only. Counting the stored rows for
# the progress reports would look up every key once more as it is saved.
_DISK_STATE = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started within keep their state in RocksDB, so it may outgrow memory.

    A query takes the session's settings over when it starts, and the session gets its own back
    afterwards. A state store that the session names itself is left as it is, and so is the one
    that a query's checkpoint was made with. Progress reports give no total of the state's rows
    (``numRowsTotal``) unless the session names RocksDB itself.
    """
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = {key: spark.conf.get(key, None) for key in _DISK_STATE}
    named = before[f"{_STATE_STORE}.providerClass"]
    ours = _DISK_STATE if named is None or named.endswith(default.rsplit(".", 1)[1]) else {}
    try:
        for key, value in ours.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in ours:
            spark.conf.unset(key) if before[key] is None else spark.conf.set(key, before[key])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its sources, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class Changelog:
    """Per-key results of a streaming aggregation, appended once per micro-batch.

    Changes land in ``changes/epoch=N``. Every ``compact_every`` micro-batches the current
    value of every key is written once as ``snapshots/epoch=N``, so ``latest()`` reads the
    newest snapshot plus only the later changes (pruned by the epoch folder) instead of
    the whole history. Snapshots are new folders too: nothing is overwritten or deleted.

    ``latest()`` returns, for each key, its row from the latest micro-batch that updated
    it: the current value of an ``update``-mode aggregation.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType, compact_every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.values = [c for c in schema.fieldNames() if c not in keys]
        self.schema = schema
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        self._write_once("changes", epoch_id, lambda: batch)
        if self.keys and self.compact_every and epoch_id > 0 and epoch_id % self.compact_every == 0:
            self.compact(epoch_id)

    def _write_once(self, kind: str, epoch: int, rows: Callable[[], DataFrame]) -> None:
        """Store ``rows`` unless that was done before. Each attempt has a folder of its own and
        counts once its commit row is there, so a stop at any point leaves nothing half visible."""
        commits = self._commits(kind)
        if commits is not None and not commits.where(F.col("epoch") == epoch).isEmpty():
            return
        attempt = f"try-{uuid.uuid4().hex}"
        rows().write.parquet(f"{self.path}/{kind}/epoch={epoch}/attempt={attempt}")
        commit = self.spark.createDataFrame([(int(epoch), attempt)], _COMMIT)
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits-{kind}")

    def _commits(self, kind: str) -> DataFrame | None:
        """One committed attempt per epoch."""
        commits = read_parquet_or_none(self.spark, f"{self.path}/commits-{kind}", _COMMIT)
        return None if commits is None else commits.groupBy("epoch").agg(F.min("attempt").alias("attempt"))

    def _committed(self, kind: str) -> DataFrame | None:
        commits = self._commits(kind)
        if commits is None:
            return None
        columns = [*self.schema.fields, *_COMMIT.fields]
        stored = self.spark.read.schema(StructType(columns)).parquet(f"{self.path}/{kind}")
        return stored.join(commits, ["epoch", "attempt"], "left_semi").select(*self.schema.fieldNames(), "epoch")

    def history(self) -> DataFrame | None:
        """Every change row with its ``epoch``."""
        return self._committed("changes")

    def compact(self, upto: int) -> None:
        self._write_once("snapshots", upto, lambda: self._merged(self._rows(upto)))

    def _rows(self, upto: int | None = None) -> DataFrame | None:
        """The newest snapshot and the changes after it, with their ``epoch``."""
        changes = self.history()
        if changes is None:
            return None
        if upto is not None:
            changes = changes.where(F.col("epoch") <= upto)
        snapshots = self._commits("snapshots")
        base = None if snapshots is None else snapshots.agg(F.max("epoch")).first()[0]
        if base is not None and (upto is None or base <= upto):
            snapshot = self._committed("snapshots").where(F.col("epoch") == base)
            changes = snapshot.unionByName(changes.where(F.col("epoch") > base))
        return changes

    def _merged(self, rows: DataFrame) -> DataFrame:
        """One row per key."""
        newest = F.max_by(F.struct(*self.values, "epoch"), "epoch").alias("_v")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in self.values])

    def latest(self) -> DataFrame:
        rows = self._rows()
        return self.spark.createDataFrame([], self.schema) if rows is None else self._merged(rows)


class RunningSums(Changelog):
    """Sums per key over all rows of a stream, which keeps no state for them.

    Each micro-batch stores its own sums. ``latest()`` returns rows that add up to the sums so far: a
    key has one for each micro-batch with rows of it since the newest snapshot, and one from there.
    """

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        super().write_batch(self._merged(batch), epoch_id)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.values])

    def latest(self) -> DataFrame:
        rows = self._rows()
        return self.spark.createDataFrame([], self.schema) if rows is None else rows.drop("epoch")
