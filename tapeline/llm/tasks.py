"""Run NumPy and Arrow code in Spark tasks, on slices of bounded size.

Slice sizes are measured on the first column, which must hold a string, a list, or an integer giving the row's size.
"""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tapeline
from tapeline.operators.rows import repartition_by_keys
from tapeline.scratch import create_scratch_dir
from tapeline.sources.files import FileSystemClient

# Intermediate arrays use roughly a dozen times a slice's size. A single oversized value gets its own slice.
SLICE_LENGTH = 4 << 20

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def map_values(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    slice_length: int = SLICE_LENGTH,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes one array per column and returns one value per row."""
    _ship_package(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(*arrays)
            for arrays in _iter_slices(
                (batch.flatten() for batch in batches), slice_length
            )
        )

    # Mark the UDF nondeterministic, or Spark may re-evaluate it for each reference to its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(F.struct(*columns))


def map_slices(
    df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice. It takes one array per column and returns any number of rows."""
    return map_tasks(df, lambda slices: (func(*arrays) for arrays in slices), schema)


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[list[pa.Array]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_slices`, but ``func`` receives an iterator over all of a partition's slices, in order."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_iter_slices(batch.columns for batch in batches)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _ship_package(df.sparkSession)
    return (
        repartition_by_keys(df, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: func(group), schema)
    )


def _iter_slices(
    batches: Iterable[list[pa.Array]], slice_length: int = SLICE_LENGTH
) -> Iterator[list[pa.Array]]:
    for arrays in batches:
        end_offsets = np.cumsum(
            _lengths(arrays[0]).fill_null(0).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // slice_length, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(end_offsets)]):
            yield [array[start:stop] for array in arrays]
    pa.default_memory_pool().release_unused()


def _lengths(values: pa.Array) -> pa.Array:
    if pa.types.is_integer(values.type):
        return values
    return (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. If it was loaded from an archive, it is already available there."""
    package_dir = Path(tapeline.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = create_scratch_dir(spark, "code")
    zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    fs = FileSystemClient(spark, zip_path)
    fs.write(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.absolute(zip_path))
    _contexts_with_package.add(spark.sparkContext)
