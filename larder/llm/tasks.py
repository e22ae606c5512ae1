"""Helpers for running this package's functions in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    make_valid_utf8,
    octet_length,
    zeroifnull,
)

from larder.session import new_work_dir
from larder.sources.files import Folder

BATCH_BYTES = 4 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64

Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)


def to_valid_utf8(column: Column | str) -> Column:
    """Cast a column to an Arrow-compatible string, converting invalid UTF-8 bytes to replacement characters."""
    return make_valid_utf8(
        (col(column) if isinstance(column, str) else column).cast("string")
    )


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, *extra_cols: Column
) -> DataFrame:
    """Select only the given columns, aliasing the first two as `id` and `text`, to avoid name collisions."""
    return docs.select(
        col(id_column).cast("long").alias("id"),
        to_valid_utf8(text_column).alias("text"),
        *extra_cols,
    )


def estimate_row_bytes(text_column: str) -> Column:
    """Estimate a row's in-memory size in bytes from its text column."""
    return zeroifnull(octet_length(text_column)) + _ROW_OVERHEAD_BYTES


def split_batch(batch: Sliceable, max_bytes: int = BATCH_BYTES) -> Iterator[Sliceable]:
    """Split a batch into chunks of at most `max_bytes`. An oversized row is yielded intact as its own chunk."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of size-bounded batches."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(
        lambda batches: func(
            chunk for batch in batches for chunk in split_batch(batch, max_bytes)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller must choose grouping keys that bound the group size."""
    ship_package(df.sparkSession.sparkContext)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_column(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to a column as an Arrow UDF, passing its values in size-bounded chunks."""
    ship_package(SparkSession.active().sparkContext)

    def compute(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in split_batch(values, max_bytes)]
        )

    return arrow_udf(compute, return_type)(column)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a vocabulary, from any Spark-supported file system, to ship in task closures."""
    folder, name = posixpath.split(path)
    return Folder(spark, folder or ".").read_bytes(name)


@cache
def ship_package(sc: SparkContext) -> None:
    """Make Larder importable on the executors, once per application, whether or not it is installed there."""
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as package:
        for name, source in _iter_source_files(resources.files("larder"), "larder"):
            package.writestr(name, source)
    spark = SparkSession.active()
    folder = Folder(spark, new_work_dir(spark, "code"))
    folder.write_bytes("larder-tasks.zip", archive.getvalue())
    sc.addPyFile(folder / "larder-tasks.zip")


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
