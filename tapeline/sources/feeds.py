"""Sources for the exchange feed captured by a socket client: a Parquet frames table, or text with one frame per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import from_epoch_ms
from tapeline.sources import layouts
from tapeline.sources.streams import INITIAL_GENERATION, create_file_stream_reader
from tapeline.sources.tables import Table

_BYTES_PER_LINE = 140


class TextFrameSource:
    """A directory of text files, read with the ``layouts.FRAMES`` schema. Files must be added atomically.

    Lines have no frame ID or collector ID, and ``received_at`` is the file's modification time.
    """

    life = INITIAL_GENERATION

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return _lines_to_frames(self.spark.read.text(self.path))

    def stream(self, block_size: int | None = None) -> DataFrame:
        return _lines_to_frames(
            create_file_stream_reader(self.spark, block_size, _BYTES_PER_LINE).text(
                self.path
            )
        )


def open_feed(spark: SparkSession, address: str) -> TextFrameSource | Table:
    """Return a text source for a ``lines:<directory>`` address, or a Parquet frames table for any other address."""
    if address.startswith("lines:"):
        return TextFrameSource(spark, address.removeprefix("lines:"))
    return Table(spark, address, layouts.FRAMES)


def _lines_to_frames(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        F.lit(None).cast("bigint").alias("frame_id"),
        F.lit(None).cast("bigint").alias("collector_id"),
        from_epoch_ms(F.unix_millis("_metadata.file_modification_time")).alias(
            "received_at"
        ),
        F.col("value").alias("payload"),
    )
