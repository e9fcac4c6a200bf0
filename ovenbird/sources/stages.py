"""Stored stages and the ratings table, below the shared folder.

Stage sets are append-only. Each run writes its stages into a folder of its own and then
appends one row to the ``_commits`` table; readers take the latest committed run. So:

* a rerun replaces the stages readers see, rather than adding rows to them;
* a run that fails part-way (an unparsable value, a lost driver) commits nothing, and
  readers keep seeing the previous complete set;
* nothing is ever deleted or overwritten, which is safe on object stores and shared
  folders alike. Old runs can be expired by the operators of the storage.

Stages can be stored in buckets of a key, so that joins and groupings on it need no shuffle. Spark
only knows the buckets of tables in its catalog, so a bucketed stage is declared there, over its
folder, whenever a session reads it first. The folder says how to; the catalog may forget it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from ovenbird.sources.schemas import RATINGS

_BUCKETS = StructType([StructField("key", StringType()), StructField("buckets", IntegerType())])
_COMMITS = StructType(
    [StructField("run_id", StringType(), False), StructField("committed_at", TimestampNTZType(), False)]
)


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been stored there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the file listing now, so a missing path fails here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class StageStore:
    """Named stage tables of one job under ``root``, published as a set."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_run(self) -> str:
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{now}-{uuid.uuid4().hex[:8]}"

    def path(self, run_id: str, name: str) -> str:
        return f"{self.root}/runs/{run_id}/{name}"

    def write(self, run_id: str, name: str, df: DataFrame, key: str | None = None, buckets: int = 0) -> DataFrame:
        """Write one stage of ``run_id`` and return it read back (lineage cut at the table).

        With a ``key`` the stage is stored in so many ``buckets`` of it. Every task writes a file
        for each bucket it has rows of, so ``df`` should be dealt by the key already.
        """
        path = self.path(run_id, name)
        writer = df.write.mode("errorifexists")
        if key is None:
            writer.parquet(path)
        else:
            writer = writer.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path)
            writer.saveAsTable(self._table(path))
            note = self.spark.createDataFrame([(key, buckets)], _BUCKETS)
            note.coalesce(1).write.parquet(self._note(run_id, name))
        return self.read(name, run_id)

    def _table(self, path: str) -> str:
        return f"stage_{hashlib.sha1(path.encode()).hexdigest()[:20]}"

    def _note(self, run_id: str, name: str) -> str:
        return f"{self.root}/buckets/{run_id}/{name}"

    def commit(self, run_id: str) -> None:
        row = [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def current_run(self) -> str | None:
        commits = read_parquet_or_none(self.spark, f"{self.root}/_commits", _COMMITS)
        if commits is None:
            return None
        latest = commits.orderBy(F.desc("committed_at"), F.desc("run_id")).select("run_id").first()
        return None if latest is None else latest[0]

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        """One stage of ``run_id``, by default of the current set. Stages that are used together
        are read with one run id, as another run may publish its set in between."""
        run_id = run_id or self.current_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed stages under {self.root}")
        path = self.path(run_id, name)
        stored = self.spark.read.parquet(path)
        note = read_parquet_or_none(self.spark, self._note(run_id, name), _BUCKETS)
        if note is None:
            return stored
        key, buckets = note.first()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
        dealt = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS"
        where = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._table(path)} ({columns}) USING parquet {dealt} LOCATION '{where}'")
        return self.spark.table(self._table(path))

    def register_views(self, *names: str) -> None:
        """Name stages of the current set as temporary views, replacing older views of the
        same name, so SQL users can query them (``SELECT ... FROM lines``)."""
        run_id = self.current_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed stages under {self.root}")
        for name in names:
            self.read(name, run_id).createOrReplaceTempView(name)


class RatingsTable:
    """The ratings table with its rejected-batch report beside it.

    Each load writes its ratings and the batches it rejected to folders of their own, and one
    row in ``_loads`` publishes both. Readers see only published loads, so a load that is
    stopped at any point is not visible at all, and the next run repeats it in full.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _published(self, name: str) -> list[str]:
        # One row per load run (not per rating), so listing the folders stays small.
        loads = read_parquet_or_none(self.spark, f"{self.root}/_loads", _COMMITS)
        if loads is None:
            return []
        runs = loads.distinct().orderBy("committed_at", "run_id").collect()
        return [f"{self.root}/loads/{run.run_id}/{name}" for run in runs]

    def stored(self) -> DataFrame | None:
        paths = self._published("ratings")
        return self.spark.read.schema(RATINGS).parquet(*paths) if paths else None

    def publish(self, rows: DataFrame, rejected: DataFrame) -> None:
        load_id = StageStore(self.spark, self.root).new_run()
        folder = f"{self.root}/loads/{load_id}"
        rows.select(*RATINGS.fieldNames()).write.parquet(f"{folder}/ratings")
        rejected.select("batch_id").write.parquet(f"{folder}/rejected")
        row = [(load_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/_loads")

    def rejected(self) -> DataFrame:
        """Distinct ids of the submission batches rejected so far."""
        paths = self._published("rejected")
        if not paths:
            return self.spark.createDataFrame([], "batch_id bigint")
        return self.spark.read.schema("batch_id bigint").parquet(*paths).distinct()

    def read(self) -> DataFrame:
        stored = self.stored()
        if stored is None:
            return self.spark.createDataFrame([], RATINGS).select(*RATINGS.fieldNames()[:5])
        return stored.select(*RATINGS.fieldNames()[:5])
