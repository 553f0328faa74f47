"""Helpers for caching intermediate results or materializing them in the cluster's shared scratch space."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapeline.sources.files import FileSystemClient


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    FileSystemClient(spark, path).make_temporary_folder(path)
    return path


def materialize(
    rows: DataFrame, prefix: str, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to scratch space, partitioned by the given columns, and read it back.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate size
    statistics, so it chooses a broadcast join exactly when the result is small enough.
    """
    path = f"{create_scratch_dir(rows.sparkSession, prefix)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Queries built in the block remain valid."""
    name = f"default.scratch_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapeline-"))
    return sc.getCheckpointDir()
