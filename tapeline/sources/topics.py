"""The unkeyed topic of normalised trades, backed by Kafka or a directory. Both return ``layouts.MESSAGES`` rows."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import as_utc, from_epoch_ms, timestamp_literal
from tapeline.sources import layouts
from tapeline.sources.streams import INITIAL_GENERATION, ROWS_PER_TASK, rows_per_batch
from tapeline.sources.tables import Table

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


class FolderTopic(Table):
    """A topic backed by a directory of Parquet files, with exactly-once publishing."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, layouts.MESSAGES)

    def publish(self, payloads_df: DataFrame, batch_id: int, label: str) -> None:
        """Append payloads, one topic partition per task. Offsets increase with the batch ID but have gaps."""
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        messages_df = payloads_df.select(
            F.spark_partition_id().cast("long").alias("topic_partition"),
            (row_index + (batch_id << _ROW_BITS)).alias("topic_offset"),
            timestamp_literal(as_utc(None)).alias("appended_at"),
            "payload",
        )
        self.append(messages_df, label)


class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package, whose writer provides at-least-once delivery."""

    life = INITIAL_GENERATION

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark = spark
        self.servers = bootstrap_servers
        self.name = name

    def create(self) -> "KafkaTopic":
        """No-op: the broker auto-creates the topic on first use."""
        return self

    def read(self) -> DataFrame:
        return parse_kafka_records(
            self.spark.read.format("kafka").options(**self._read_options()).load()
        )

    def stream(self, block_size: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self._read_options())
        return parse_kafka_records(
            reader.option(
                "maxOffsetsPerTrigger", rows_per_batch(self.spark, block_size)
            ).load()
        )

    def publish(self, payloads_df: DataFrame, batch_id: int, label: str) -> None:
        """Publish payloads. Kafka assigns the partitions and offsets."""
        writer = payloads_df.select(F.col("payload").alias("value")).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def _read_options(self) -> dict[str, str]:
        """Return options that read from the earliest offsets and split large partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(ROWS_PER_TASK),
        }


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the Kafka topic at ``kafka://host:port[,host:port]/name``. Any other address is treated as a directory."""
    parsed_url = urlsplit(address)
    if parsed_url.scheme == "kafka":
        return KafkaTopic(spark, parsed_url.netloc, parsed_url.path.strip("/"))
    return FolderTopic(spark, address)


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``layouts.MESSAGES`` schema."""
    return records_df.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        from_epoch_ms(F.unix_millis("timestamp")).alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
    )
