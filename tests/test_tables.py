"""Check that tables tolerate failed and retried writes and never delete data written by another run."""

import os
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapeline.operators.bars import sum_by_key
from tapeline.operators.filters import filter_since
from tapeline.scratch import create_scratch_dir
from tapeline.sources import layouts, versions
from tapeline.sources.catalog import CatalogTable
from tapeline.sources.daily import DailyTable
from tapeline.sources.files import FileSystemClient
from tapeline.sources.tables import Table
from tests.build import (
    BTC,
    ETH,
    at,
    write_source_file,
    rows,
    make_stand_trades,
    make_trades,
)
from tests.compare import collect_sorted_tuples
from tests.faults import crash_before_batch_commit

MINUTES_PER_DAY = 1440


def make_daily_trades(spark, *prices):
    """Create one trade per price, using the price as its day offset."""
    return make_trades(
        spark, [(BTC, price, at(MINUTES_PER_DAY * price)) for price in prices]
    )


def read_prices(table):
    return [price for (price,) in collect_sorted_tuples(table.read(), "price")]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), layouts.SERVING).create()


def test_append_is_idempotent_per_label(spark, table):
    assert read_prices(table) == []
    for label in ("first", "first", "second", "first"):
        table.append(make_daily_trades(spark, 1, 2), label)
    assert read_prices(table) == [1, 1, 2, 2]


def test_append_is_atomic(spark, table):
    with crash_before_batch_commit(), pytest.raises(OSError):
        table.append(make_daily_trades(spark, 1, 2, 3), "batch")
    assert read_prices(table) == []
    table.append(make_daily_trades(spark, 1, 2, 3), "batch")
    assert read_prices(table) == [1, 2, 3]


def make_unclustered_trades(spark):
    """Create 6,400 trades over four days in 64 partitions, each containing rows from every day."""
    trade_time_expr = (
        "timestamp_ntz '2025-01-01 00:00:00' + make_dt_interval(int(id % 4))"
    )
    return spark.range(6400, numPartitions=64).selectExpr(
        "'A' symbol", "1d price", "1d quantity", f"{trade_time_expr} trade_time"
    )


def test_append_from_many_tasks_writes_one_file_per_day_and_cleans_up_staging(
    spark, table
):
    table.append(make_unclustered_trades(spark), "batch")
    assert len(table.read().inputFiles()) == 4
    assert list(Path(table.path, "_staging").iterdir()) == []


def test_append_filesystem_calls_do_not_grow_with_file_count(spark, table):
    calls = []
    filesystem = table._files._system
    for label, block_size in (("few", None), ("many", 100)):
        table._files._system = Mock(wraps=filesystem)
        table.append(make_unclustered_trades(spark), label, block_size)
        calls.append([name for name, _, _ in table._files._system.method_calls])
    assert len(table.read().inputFiles()) == 4 + 64
    assert calls[0] == calls[1]


def test_blocks_of_skewed_day_partition_are_written_by_multiple_tasks(spark, table):
    trade_exprs = (
        "'A' symbol",
        "1d price",
        "1d quantity",
        "timestamp_ntz '2025-01-01 00:00:00' trade_time",
    )
    table.append(
        spark.range(40_000, numPartitions=8).selectExpr(*trade_exprs),
        "batch",
        block_size=1000,
    )
    rows_per_file = [
        count
        for (count,) in collect_sorted_tuples(
            table.read().groupBy("_metadata.file_path").count(), "count"
        )
    ]
    task_ids = {Path(file).name.split("-")[1] for file in table.read().inputFiles()}
    assert rows_per_file == [1000] * 40
    assert len(task_ids) == min(2, spark.sparkContext.defaultParallelism)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_daily_trades(spark, 1))
    failing_df = spark.range(8).selectExpr(
        "'A' AS symbol",
        "1d / (id - 7) AS price",
        "1d AS quantity",
        "localtimestamp() AS trade_time",
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df, "batch")
        assert read_prices(table) == [1]
    table.replace(make_daily_trades(spark, 2), "batch")
    table.replace(make_daily_trades(spark, 3), "batch")
    assert read_prices(table) == [2]


def test_replace_fails_when_concurrent_writer_commits_first(spark, table):
    concurrent_writer = Table(spark, table.path, table.layout)
    with pytest.raises(RuntimeError, match="Another writer"):
        table.replace(
            make_daily_trades(spark, 1),
            check=lambda written: concurrent_writer.replace(
                make_daily_trades(spark, 2)
            ),
        )
    assert read_prices(table) == [2]


def test_run_deletes_only_its_own_superseded_versions(spark, table):
    Table(spark, table.path, table.layout).replace(make_daily_trades(spark, 1))
    table.clear()
    table.clear()
    other_run_version, own_version, _ = table.versions()
    for _ in range(versions.GRACE_VERSIONS):
        table.clear()
    assert os.path.exists(own_version)
    table.clear()
    assert not os.path.exists(own_version)
    assert table.superseded_versions()[0] == other_run_version
    assert spark.read.parquet(other_run_version).count() == 1


def test_unpartitioned_export_supports_time_filter_but_rejects_append(spark, table):
    write_source_file(
        table.path,
        layouts.TRADES,
        [(BTC, 1.0, 1.0, at(0)), (BTC, 2.0, 1.0, at(MINUTES_PER_DAY))],
    )
    assert collect_sorted_tuples(filter_since(table.read(), at(1)), "price") == [(2,)]
    with pytest.raises(ValueError, match="Rewrite it first"):
        table.append(make_daily_trades(spark, 3), "batch")


def test_externally_written_day_partitions_can_be_read_and_rewritten(spark, table):
    table.layout.with_folders(make_daily_trades(spark, 1, 2)).write.mode(
        "append"
    ).partitionBy("trade_date").parquet(table.path)
    with pytest.raises(ValueError, match="Rewrite it first"):
        table.append(make_daily_trades(spark, 3), "batch")
    table.replace(table.read())
    table.append(make_daily_trades(spark, 3), "batch")
    assert read_prices(table) == [1, 2, 3]


def test_upsert_rewrites_only_affected_day_partitions(spark, tmp_path):
    daily = DailyTable(spark, str(tmp_path), layouts.MINUTE_TOTALS, "minute")
    assert daily.read().collect() == []
    for label, days in (
        ("first", [0, 1, 2]),
        ("late", [1]),
        ("late", [1]),
        ("nothing", []),
    ):
        updates_df = rows(
            spark,
            layouts.MINUTE_TOTALS.fields,
            [(BTC, at(MINUTES_PER_DAY * day), 5.0, 1) for day in days],
        )
        daily.upsert(
            updates_df,
            lambda combined_df: sum_by_key(combined_df, "symbol", "minute"),
            label,
        )
    assert collect_sorted_tuples(daily.read(), "minute", "trade_count") == [
        (at(0), 1),
        (at(MINUTES_PER_DAY), 2),
        (at(2 * MINUTES_PER_DAY), 1),
    ]
    assert [
        name for name in os.listdir(daily.versions()[1]) if name.startswith("day=")
    ] == ["day=2025-01-03"]
    assert len(daily.read_since(at(2 * MINUTES_PER_DAY)).inputFiles()) == 1


def test_upsert_rewrites_only_affected_hour_partitions(spark, tmp_path):
    hourly = DailyTable(
        spark, str(tmp_path), layouts.MINUTE_TOTALS, "minute", by_hour=True
    )
    for label, minutes in (("first", [-1, 0, 59, 60]), ("late", [59])):
        updates_df = rows(
            spark,
            layouts.MINUTE_TOTALS.fields,
            [(BTC, at(minute), 5.0, 1) for minute in minutes],
        )
        hourly.upsert(
            updates_df,
            lambda combined_df: sum_by_key(combined_df, "symbol", "minute"),
            label,
        )
    assert collect_sorted_tuples(hourly.read(), "minute", "trade_count") == [
        (at(-1), 1),
        (at(0), 1),
        (at(59), 2),
        (at(60), 1),
    ]
    assert [
        partition_dir.name for partition_dir in Path(hourly.versions()[1]).glob("*=*")
    ] == ["hour=2025-01-02T10"]
    assert collect_sorted_tuples(hourly.read_since(at(59)), "minute") == [
        (at(59),),
        (at(60),),
    ]
    with pytest.raises(ValueError, match="isn't stored by day"):
        DailyTable(spark, str(tmp_path), layouts.MINUTE_TOTALS, "minute").read()


def test_find_handles_special_characters_and_no_matches(spark, tmp_path):
    names = ["a\nb", "a b", "a, b", "ж"]
    for name in names:
        (tmp_path / name).mkdir()
    fs_client = FileSystemClient(spark, str(tmp_path))
    assert fs_client.find(str(tmp_path), "*") == names
    assert (
        fs_client.find(str(tmp_path), "*/*")
        == fs_client.find(str(tmp_path), "absent")
        == []
    )


def test_version_is_retained_while_it_has_latest_copy_of_any_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "GRACE_VERSIONS", 1)
    daily = DailyTable(spark, str(tmp_path), layouts.MINUTE_TOTALS, "minute")
    for batch_id, day in enumerate([0, 1, 1, 1, 1, 1]):
        updates_df = rows(
            spark,
            layouts.MINUTE_TOTALS.fields,
            [(BTC, at(MINUTES_PER_DAY * day), 5.0, 1)],
        )
        daily.upsert(
            updates_df,
            lambda combined_df: sum_by_key(combined_df, "symbol", "minute"),
            str(batch_id),
        )
    assert daily.labels() == ["0", "3", "4", "5"]
    assert collect_sorted_tuples(daily.read(), "minute", "trade_count") == [
        (at(0), 1),
        (at(MINUTES_PER_DAY), 5),
    ]


def test_monthly_table_is_registered_in_catalog_and_recreate_keeps_old_files(
    spark, tmp_path
):
    monthly = CatalogTable(
        spark, "lifecycle.trades", str(tmp_path / "it's a table"), layouts.STAND
    ).create()
    monthly.append(
        make_stand_trades(
            spark, [(BTC, "1", datetime(2024, 12, 31)), (ETH, "x", at(0))]
        ),
        "batch",
    )
    files = [
        file.removeprefix("file://").replace("%20", " ")
        for file in monthly.read().inputFiles()
    ]
    assert collect_sorted_tuples(
        spark.table(monthly.create().name), "yyyymm", "price"
    ) == [(202412, "1"), (202501, "x")]

    monthly.recreate()
    monthly.append(make_stand_trades(spark, [(BTC, "2", at(0))]), "batch")
    assert collect_sorted_tuples(spark.table(monthly.name), "yyyymm", "price") == [
        (202501, "2")
    ]
    assert all(map(os.path.exists, files))


def test_managed_table_with_same_name_is_never_dropped(spark, tmp_path):
    spark.range(1).select(F.lit(1).alias("precious")).write.saveAsTable(
        "default.managed"
    )
    with pytest.raises(ValueError, match="not an external table"):
        CatalogTable(spark, "default.managed", str(tmp_path), layouts.STAND).recreate()
    with pytest.raises(ValueError, match="database.table"):
        CatalogTable(spark, "default.managed PURGE", str(tmp_path), layouts.STAND)
    assert spark.table("default.managed").count() == 1


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark, "test")
    second = create_scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert first.startswith(checkpoint_dir)
