"""A per-minute price rollup, seeded from the serving table and updated incrementally from topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.bars import sum_by_key, price_totals, with_avg_price
from tapeline.operators.decode import decode_messages
from tapeline.operators.verdicts import filter_accepted
from tapeline.scratch import cached
from tapeline.sources.daily import DailyTable
from tapeline.sources.layouts import MINUTE_TOTALS, Layout
from tapeline.sources.tables import Table
from tapeline.sources.versions import generate_write_label

TOTALS = Layout(f"{MINUTE_TOTALS.fields}, message_count bigint")

# Bitmap of merged offsets: bit b of a word represents offset 64 * word + b.
MERGED_OFFSETS = Layout(
    "topic_partition bigint, word bigint, bits bigint",
    order_by=("topic_partition", "word"),
)


class MinuteRollup:
    """Trade count and mean price per symbol and minute.

    The table stores sums, so aggregates stay exact when trades arrive late. Each merge commits
    its offsets together with its rows, so no message is counted twice, even if batches
    overlap or arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._totals = DailyTable(spark, path, TOTALS, "minute")
        self._offsets = Table(spark, f"{path}/merged_offsets", MERGED_OFFSETS)

    def seed(self, trades_df: DataFrame) -> None:
        """Initialise the table from stored trades. This is a no-op if the table has already been written to."""
        if not self._totals.versions():
            totals_df = price_totals(trades_df).withColumn("message_count", F.lit(0))
            self._totals.upsert(totals_df, _aggregate_by_minute, "seed")

    def merge(self, messages_df: DataFrame) -> None:
        """Upsert the valid messages whose offsets have not been merged yet.

        Offsets are staged before the rows are committed and published afterwards. If a
        merge is interrupted in between, the next one completes it first.
        """
        for last_label in self._totals.labels()[-1:]:
            self._offsets.release(last_label)
        label = generate_write_label("merge")
        with cached(self._unseen_trades(messages_df)) as trades_df:
            offset_bitmap_df = trades_df.groupBy("topic_partition", "word").agg(
                F.bit_or("bit").alias("bits")
            )
            self._offsets.stage(offset_bitmap_df, label)
            updates_df = price_totals(trades_df).withColumn(
                "message_count", F.col("trade_count")
            )
            self._totals.upsert(updates_df, _aggregate_by_minute, label)
        self._offsets.release(label)

    def read(self) -> DataFrame:
        """Return the current rows. ``merge_action`` marks each as inserted, updated or unchanged since seeding."""
        message_count = F.col("message_count")
        action = (
            F.when(message_count == 0, "unchanged")
            .when(message_count == F.col("trade_count"), "inserted")
            .otherwise("updated")
        )
        return with_avg_price(self._totals.read()).select(
            "symbol", "minute", "trade_count", "avg_price", action.alias("merge_action")
        )

    def _unseen_trades(self, messages_df: DataFrame) -> DataFrame:
        trades_df = filter_accepted(decode_messages(messages_df)).selectExpr(
            "symbol",
            "price",
            "trade_time",
            "topic_partition",
            "shiftright(topic_offset, 6) AS word",
            "shiftleft(1L, int(topic_offset & 63)) AS bit",
        )
        offsets_df = self._offsets.create().read()
        key_conditions = [
            trades_df[key] == offsets_df[key] for key in ("topic_partition", "word")
        ]
        return trades_df.join(
            offsets_df,
            [*key_conditions, trades_df["bit"].bitwiseAND(offsets_df["bits"]) != 0],
            "left_anti",
        )


def _aggregate_by_minute(totals: DataFrame) -> DataFrame:
    return sum_by_key(totals, "symbol", "minute")
