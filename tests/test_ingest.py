"""Test that ingestion is exactly-once across stops and crashes. Invalid payloads are synthetic."""

import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tapeline.operators.decode import decode_messages
from tapeline.plans.stores import serving
from tapeline.plans.stores.counts import summarise_files_by_day
from tapeline.sources import layouts
from tapeline.sources.catalog import CatalogTable
from tapeline.sources.feeds import TextFrameSource
from tapeline.sources.tables import Table
from tapeline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    parse_kafka_records,
    open_topic,
)
from tapeline.streaming import expected_sql, ingest, jobs, queries
from tapeline.streaming.extractor import extract_to_table
from tapeline.streaming.flows import MainVariant, StandVariant
from tapeline.streaming.jobs import Flow, StreamJob
from tests.build import (
    BTC,
    ETH,
    XRP,
    at,
    write_source_file,
    make_frame,
    make_message,
    millis,
    make_payload_rows,
)
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.faults import crash_before_checkpoint_commit, crash_before_batch_commit


@pytest.fixture
def feed(spark, tmp_path):
    return Table(spark, f"{tmp_path}/feed", layouts.FRAMES).create()


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic").create()


@pytest.fixture
def folders(tmp_path):
    """Return the rejects and checkpoint directories for a job."""
    return f"{tmp_path}/rejects", f"{tmp_path}/checkpoint"


def write_payloads(source, *payloads):
    write_source_file(source.path, source.layout, make_payload_rows(payloads))


def test_producer_resumes_after_crash(spark, feed, topic, folders):
    write_payloads(feed, make_frame(BTC), make_frame(BTC), "{cut")
    crash_before_checkpoint_commit(ingest.publish_trades(feed, topic, *folders))
    write_payloads(feed, make_frame(ETH), None)
    ingest.publish_trades(feed, topic, *folders).drain()

    assert collect_sorted_tuples(decode_messages(topic.read()), "symbol") == [
        (BTC,),
        (BTC,),
        (ETH,),
    ]
    assert (
        len(set(collect_sorted_tuples(topic.read(), "topic_partition", "topic_offset")))
        == 3
    )
    rejected_df = Table(spark, folders[0], layouts.REJECTED_FRAMES).read()
    assert collect_sorted_tuples(rejected_df, "frame_id", "payload", "reason") == [
        (1, None, "malformed"),
        (2, "{cut", "malformed"),
    ]


def test_lake_keeps_objects_with_invalid_fields_and_writes_retried_batch_once(
    spark, topic, folders, tmp_path
):
    lake = Table(spark, f"{tmp_path}/lake", layouts.LAKE)
    write_payloads(
        topic, make_message(), make_message(price="1", time=at(-5000)), "{}", "[]"
    )
    with crash_before_batch_commit(), pytest.raises(StreamingQueryException):
        ingest.archive_to_lake(topic, lake.path, *folders).drain()
    ingest.archive_to_lake(topic, lake.path, *folders).drain()

    assert collect_sorted_tuples(
        lake.read(), "lake_year", "lake_month", "symbol", "price"
    ) == [
        ("2024", "12", BTC, None),
        ("2025", "01", BTC, 100.5),
        ("unknown_year", "unknown_month", None, None),
    ]
    assert collect_sorted_tuples(
        Table(spark, folders[0], layouts.REJECTED_MESSAGES).read()
    ) == [(3, 3, at(0), "[]", "malformed")]


def test_batch_retry_is_idempotent_after_compaction(spark, topic, folders, tmp_path):
    table = Table(spark, f"{tmp_path}/serving", layouts.SERVING)
    write_payloads(topic, make_message(BTC))
    crash_before_checkpoint_commit(
        ingest.fill_serving_table(topic, table.path, *folders)
    )
    serving.compact(table)
    ingest.fill_serving_table(topic, table.path, *folders).drain()
    assert collect_sorted_tuples(table.read(), "symbol") == [(BTC,)]


def test_strict_consumer_fails_on_block_with_invalid_message(
    spark, topic, folders, tmp_path
):
    table = Table(spark, f"{tmp_path}/serving", layouts.SERVING)
    write_payloads(topic, make_message(BTC))
    write_payloads(topic, make_message(ETH), make_message(price=None))
    with pytest.raises(StreamingQueryException, match="bad_number"):
        ingest.fill_serving_table(
            topic, table.path, *folders, block_size=1, strict=True
        ).drain()
    assert collect_sorted_tuples(table.read(), "symbol") == [(BTC,)]
    ingest.fill_serving_table(topic, table.path, *folders).drain()
    assert collect_sorted_tuples(table.read(), "symbol") == [(BTC,), (ETH,)]


def test_running_job_consumes_source_and_flushes_on_shutdown(
    spark, topic, folders, tmp_path
):
    table = Table(spark, f"{tmp_path}/serving", layouts.SERVING)
    job = ingest.fill_serving_table(topic, table.path, *folders, interval_seconds=3600)
    stop_event = Event()
    write_payloads(topic, make_message(BTC))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run_until, stop_event)
        deadline = time.monotonic() + 120
        while (
            table.read().isEmpty() and not future.done() and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        rows_before_stop = collect_sorted_tuples(table.read(), "symbol")
        write_payloads(topic, make_message(ETH))
        stop_event.set()
        future.result()
    assert rows_before_stop == [(BTC,)]
    assert collect_sorted_tuples(table.read(), "symbol") == [(BTC,), (ETH,)]


def test_job_failure_stops_pipeline(spark, topic, tmp_path):
    write_payloads(topic, make_message())
    healthy_job = StreamJob(
        topic.stream(), lambda batch: None, f"{tmp_path}/healthy", 1
    )
    failing_job = StreamJob(
        topic.stream(), lambda batch: 1 / 0, f"{tmp_path}/failing", 1
    )
    with pytest.raises(StreamingQueryException, match="division by zero"):
        Flow([[healthy_job, failing_job]]).run_until(Event())
    assert not spark.streams.active


def test_job_restarts_after_transient_failure(topic, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "RESTART_PAUSE_SECONDS", 0)
    stop_event, batch_labels = Event(), []

    def fail_once(batch):
        batch_labels.append(batch.label)
        if len(batch_labels) == 1:
            raise ConnectionError
        stop_event.set()

    write_payloads(topic, make_message())
    StreamJob(topic.stream(), fail_once, f"{tmp_path}/checkpoint", 1).run_until(
        stop_event, restarts=1
    )
    assert len(batch_labels) > 1
    assert len(set(batch_labels)) == 1


def test_extractor_resumes_from_checkpoint_unless_fresh_start(
    spark, feed, folders, tmp_path, caplog
):
    table = CatalogTable(spark, "extractor.trades", f"{tmp_path}/table", layouts.STAND)
    expected = [("", ""), (BTC, "n/a"), (ETH, "100.5"), ("TEST", "1234.56780000")]
    caplog.set_level(logging.INFO, "tapeline")

    write_payloads(feed, make_frame(BTC, "n/a", e="other"), "{}", make_frame(price=5))
    crash_before_checkpoint_commit(
        extract_to_table(feed, table, *folders, fresh_start=True)
    )
    write_payloads(feed, make_frame(ETH))
    for fresh_start in (False, True):
        extract_to_table(feed, table, *folders, fresh_start=fresh_start).drain()
        assert (
            collect_sorted_tuples(spark.table(table.name), "symbol", "price")
            == expected
        )
        assert Table(spark, folders[0], layouts.REJECTED_FRAMES).read().count() == 1
    assert "extractor.trades holds 3 rows" in caplog.messages
    assert (
        "extractor.trades, batch 0: 4 received, 3 stored, 1 failed" in caplog.messages
    )


def test_extractor_recovers_running_totals_after_crash(
    spark, feed, folders, tmp_path, caplog
):
    table = CatalogTable(spark, "totals.trades", f"{tmp_path}/table", layouts.STAND)
    caplog.set_level(logging.INFO, "tapeline")
    for payloads in ([make_frame(), "{cut"], [make_frame(), make_frame()], [None]):
        write_payloads(feed, *payloads)
    crash_before_checkpoint_commit(
        extract_to_table(feed, table, *folders, block_size=1)
    )
    extract_to_table(feed, table, *folders, block_size=1).drain()
    assert [
        line.partition(" so far: ")[2]
        for line in caplog.messages
        if " so far: " in line
    ] == [
        "2 received, 1 stored, 1 failed",
        "2 received, 1 stored, 1 failed",
        "4 received, 3 stored, 1 failed",
        "5 received, 3 stored, 2 failed",
    ]


@pytest.mark.parametrize("as_lines", [False, True], ids=["parquet", "lines"])
def test_ingests_restored_file_with_old_modification_time(
    spark, feed, topic, folders, as_lines
):
    for symbol, days_old in ((BTC, 0), (ETH, 30)):
        existing_files = set(Path(feed.path).iterdir())
        if as_lines:
            Path(feed.path, symbol).write_text(make_frame(symbol))
        else:
            write_payloads(feed, make_frame(symbol))
        (new_file,) = set(Path(feed.path).iterdir()) - existing_files
        os.utime(new_file, (time.time() - days_old * 86400,) * 2)
        ingest.publish_trades(
            TextFrameSource(spark, feed.path) if as_lines else feed, topic, *folders
        ).drain()
    assert collect_sorted_tuples(decode_messages(topic.read()), "symbol") == [
        (BTC,),
        (ETH,),
    ]


def test_both_variants_split_large_file_into_blocks(spark, feed, tmp_path):
    write_payloads(feed, *[make_frame()] * 2500)
    main = MainVariant(spark, f"{tmp_path}/main", block_size=1000)
    stand = StandVariant(spark, f"{tmp_path}/stand", "blocks.trades", block_size=1000)
    write_payloads(main.topic, *[make_message()] * 2500)
    Flow([[*main.consumers(), stand.extractor(feed, at(0))]]).drain()
    block_stats = [
        summarise_files_by_day(table.read()).first()[1:]
        for table in (main.serving, stand.table)
    ]
    # The probe row is written as a separate block.
    assert block_stats == [(2500, 3, 1000), (2501, 4, 1000)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_backlog_is_fully_written_within_block_size_limit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    block_stats_df = queries.topic_block_flush(spark, data_dir, block_size=300)
    assert_same_rows(
        block_stats_df.select("trade_date", "row_count"),
        run_sql(expected_sql.SERVED_ROWS_BY_DAY, data_dir),
    )
    assert block_stats_df.filter(
        "largest_block > 300 OR block_count * largest_block < row_count"
    ).isEmpty()


@pytest.mark.parametrize(
    ("consumer", "layout"),
    [
        (ingest.fill_serving_table, layouts.SERVING),
        (ingest.archive_to_lake, layouts.LAKE),
    ],
    ids=["serving", "lake"],
)
def test_small_file_backlog_is_coalesced_into_full_blocks_in_one_batch(
    spark, topic, folders, tmp_path, consumer, layout
):
    table = Table(spark, f"{tmp_path}/table", layout)
    for start_price in range(0, 18, 3):
        write_payloads(
            topic,
            *(
                make_message(price=price)
                for price in range(start_price, start_price + 3)
            ),
            "{cut",
        )
    consumer(topic, table.path, *folders, block_size=4).drain()

    assert len(list(Path(table.path).glob("batch=*"))) == 1
    assert collect_sorted_tuples(
        table.read().groupBy("_metadata.file_path").count(), "count"
    ) == [(2,), (4,), (4,), (4,), (4,)]
    assert sorted(row.price for row in table.read().collect()) == list(range(18))
    assert (
        collect_sorted_tuples(
            Table(spark, folders[0], layouts.REJECTED_MESSAGES).read(), "payload"
        )
        == [("{cut",)] * 6
    )


def test_snapshot_query_leaves_catalog_unchanged(spark, empty_dir):
    catalog_before = spark.catalog.listDatabases(), spark.catalog.listTables()
    assert queries.feed_to_monthly_table(spark, empty_dir).count() == 1
    assert (spark.catalog.listDatabases(), spark.catalog.listTables()) == catalog_before


def test_late_frame_reaches_all_main_variant_sinks_after_compaction(
    spark, feed, tmp_path
):
    MainVariant(spark, f"{tmp_path}/main").flow(feed, at(60)).drain()
    write_payloads(
        feed,
        *(
            make_frame(symbol, "10.0", at(minute))
            for symbol in (BTC, ETH, XRP)
            for minute in (0, 1)
        ),
    )
    MainVariant(spark, f"{tmp_path}/main").flow(feed, at(60)).drain()
    write_payloads(feed, make_frame(BTC, "30.0", at(0)))
    main = MainVariant(spark, f"{tmp_path}/main", table_name="main.trades")
    serving.compact(main.serving)
    main.flow(feed, at(60)).drain()

    assert [sink.read().count() for sink in (main.topic, main.lake, main.serving)] == [
        7,
        7,
        7,
    ]
    assert spark.table("main.trades").count() == 7
    assert collect_sorted_tuples(main.mart.read(), "minute", "btc_price", "btc_ma") == [
        (at(0), 20, 20),
        (at(1), 10, 15),
    ]


def test_stand_variant_fresh_start_is_idempotent(spark, feed, tmp_path):
    write_payloads(feed, make_frame(BTC, "10.0"), make_frame(BTC, "junk"))
    for _ in range(2):
        stand = StandVariant(spark, f"{tmp_path}/stand", "flow.trades")
        stand.flow(feed, at(5), fresh_start=True).drain()
        assert collect_sorted_tuples(
            stand.mart.read(), "minute", "btc_price", "btc_count"
        ) == [(at(180), 10, 2), (at(185), None, 2)]


def test_parses_kafka_records_into_topic_messages(spark):
    kafka_topic = open_topic(spark, "kafka://first:9092,second:9092/trades")
    assert (type(kafka_topic), kafka_topic.servers, kafka_topic.name) == (
        KafkaTopic,
        "first:9092,second:9092",
        "trades",
    )
    records_df = spark.range(1).selectExpr(
        "3 AS partition",
        "9L AS offset",
        f"timestamp_millis({millis(at(0))}) AS timestamp",
        "binary('星') AS value",
    )
    assert parse_kafka_records(records_df).columns == layouts.MESSAGES.columns
    assert collect_sorted_tuples(parse_kafka_records(records_df)) == [
        (3, 9, at(0), "星")
    ]
