"""The streaming source interface and micro-batch sizing helpers."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tapeline.session import get_shuffle_partitions

ROWS_PER_TASK = 10_000_000
BLOCKS_PER_TASK = 1_000
INITIAL_GENERATION = "first"


class Source(Protocol):
    """A source that can be streamed from the beginning. Its generation ID, ``life``, changes on every rewrite."""

    spark: SparkSession
    life: str

    def stream(self, block_size: int | None = None) -> DataFrame: ...


def rows_per_batch(spark: SparkSession, block_size: int | None) -> int:
    """Return the micro-batch row limit: one block per task, so a large backlog is processed incrementally."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)) * (
        block_size or ROWS_PER_TASK
    )


def read_multi_block_stream(source: Source, block_size: int | None) -> DataFrame:
    """Stream multiple blocks per task in each micro-batch, for jobs that split rows into blocks on write.

    One small block per task is less than one input file, so a single task would process a backlog file by file.
    Capping the block count bounds the files committed per micro-batch and the work repeated after a crash.
    """
    if not block_size or block_size >= ROWS_PER_TASK:
        return source.stream(block_size)
    return source.stream(min(block_size * BLOCKS_PER_TASK, ROWS_PER_TASK))


def create_file_stream_reader(
    spark: SparkSession, block_size: int | None, bytes_per_row: int
) -> DataStreamReader:
    """Create a stream reader for whole files of any age. By default, Spark skips files more than a week old."""
    max_bytes_per_trigger = rows_per_batch(spark, block_size) * bytes_per_row
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge="10000000d"
    )
