"""Shared helpers: reading tables, storing intermediate tables, mapping texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from partflow.session import work_dir

#: Bytes that a function gets at once, unless a single row takes more.
PART_BYTES = 2 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The rows are computed a single time, survive lost executors, and their size
    is known when Spark plans the joins that follow.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) < 2 or batch.nbytes <= PART_BYTES:
        yield batch
    else:
        half = len(batch) // 2
        yield from _in_parts(batch.slice(0, half))
        yield from _in_parts(batch.slice(half))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` in parts of few bytes, as texts can be long."""
    return df.mapInArrow(lambda batches: function(part for batch in batches for part in _in_parts(batch)), schema)


def texts_of(column: pa.Array) -> list[str]:
    """Python strings of a text column; null counts as empty."""
    return [text or "" for text in column.to_pylist()]
