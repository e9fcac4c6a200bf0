"""Reading the raw feeds, and finding the shared folder for stored outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from ovenbird.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table as Parquet with its declared schema (no inference)."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Stages, the ratings table and streaming checkpoints live below it. When the session
    names none and Spark runs in local mode, a fresh folder is made and registered as the
    checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ovenbird-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder for ``job``'s stored tables, one per input folder, under the shared folder."""
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(where.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/ovenbird/{job}/{tag}"
