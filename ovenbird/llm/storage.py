"""Intermediate tables, and columns added without clashing with the caller's."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ovenbird.sources.tables import shared_dir, table_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: later steps reread the files, also after an executor is lost,
    and see the same rows each time. Each call writes to a new folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/ovenbird/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def replacing(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns called like ``names`` in any letter case: an operator's own
    result columns take the place of columns that the input happens to have."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def map_texts(
    df: DataFrame, text_col: str, schema: StructType, start: Callable[[], Callable[[list], Iterable[tuple]]]
) -> DataFrame:
    """One row of ``schema`` per row of ``df``, its new columns computed from the text in Python.

    ``start`` is called once per task and returns a function from a list of texts (None for
    NULL) to one tuple per text, holding the last columns of ``schema``. The first columns of
    ``schema`` are those of ``df`` without the text. Texts are handled a few at a time, so a
    task holds a bounded number of them.
    """
    keep = [c for c in df.columns if c != text_col]
    added = schema.fields[len(keep) :]
    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                columns = list(zip(*compute(batch.column(text_col).to_pylist()), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in keep] + [pa.array(v, t) for v, t in zip(columns, types, strict=True)],
                    names=schema.fieldNames(),
                )

    return df.mapInArrow(run, schema)
