"""Tests for jobs that rewrite or repair a store: on-disk output, idempotency and failure recovery."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapeline.functions.times import epoch_ns
from tapeline.operators.verdicts import InvalidRowError
from tapeline.plans.quality.feed import split_frames
from tapeline.plans.stores import lake, serving
from tapeline.plans.stores.curation import CuratedTrades
from tapeline.plans.stores.rollup import MinuteRollup
from tapeline.sources import layouts, snapshot
from tapeline.sources.daily import DailyTable
from tapeline.sources.files import FileSystemClient
from tapeline.sources.lake import read_lake, read_legacy_files
from tapeline.sources.tables import Table
from tests.build import (
    BTC,
    ETH,
    NAN,
    XRP,
    at,
    make_frame,
    make_message,
    make_payload_rows,
    rows,
    make_stand_trades,
    make_trades,
)
from tests.compare import collect_sorted_tuples
from tests.faults import crash_before_batch_commit

NEW_YEAR = datetime(2025, 1, 1)
YEAR_END = datetime(2024, 12, 31, 23, 59, 59, 999_000)


@pytest.fixture
def legacy_rows(spark, tmp_path):
    """A legacy lake with nanosecond timestamps: one file spans the year boundary, and one lacks most columns."""
    times = pa.array([epoch_ns(NEW_YEAR), epoch_ns(NEW_YEAR) - 1], pa.timestamp("ns"))
    files = {
        "2025/01/a.parquet": {
            "symbol": [BTC, ETH],
            "price": [1.0, 2.0],
            "quantity": [1.0, 1.0],
            "trade_time": times,
        },
        "unknown_year/unknown_month/b.parquet": {"symbol": [XRP], "note": ["no time"]},
    }
    for name, columns in files.items():
        path = tmp_path / "legacy" / name
        path.parent.mkdir(parents=True)
        pq.write_table(pa.table(columns), path)
    return read_lake(spark, str(tmp_path / "legacy"), legacy=True)


def test_replay_finds_rows_in_wrong_month_partition(legacy_rows):
    assert collect_sorted_tuples(lake.replay_month(legacy_rows, 2024, 12)) == [
        (ETH, 2.0, 1.0, YEAR_END, True)
    ]
    assert collect_sorted_tuples(lake.replay_month(legacy_rows, 2025, 1)) == [
        (BTC, 1.0, 1.0, NEW_YEAR, False)
    ]


def test_manifest_prunes_files_for_replay(spark, legacy_rows, tmp_path):
    manifest = lake.write_manifest(legacy_rows, f"{tmp_path}/manifest").read()
    for month, names in {
        (2024, 11): [],
        (2024, 12): ["2025/01/a.parquet"],
        (2025, 1): ["2025/01/"],
    }.items():
        assert lake.list_objects_for_month(manifest, *month) == names
        pruned_df = read_legacy_files(
            spark, [f"{tmp_path}/legacy/{name}" for name in names]
        )
        assert collect_sorted_tuples(
            lake.replay_month(pruned_df, *month)
        ) == collect_sorted_tuples(lake.replay_month(legacy_rows, *month))
    assert lake.list_objects_for_month(manifest, 2024, 12, max_strays=0) == ["2025/01/"]


def test_compaction_repartitions_rows_idempotently(spark, legacy_rows, tmp_path):
    for _ in range(2):
        summary = lake.compact(legacy_rows, f"{tmp_path}/lake")
    assert collect_sorted_tuples(
        summary, "lake_year", "lake_month", "row_count", "moved_rows"
    ) == [
        ("2024", "12", 1, 1),
        ("2025", "01", 1, 0),
        ("unknown_year", "unknown_month", 1, 0),
    ]
    compacted_df = read_lake(spark, f"{tmp_path}/lake")
    assert collect_sorted_tuples(
        compacted_df, *layouts.TRADES.columns
    ) == collect_sorted_tuples(legacy_rows, *layouts.TRADES.columns)
    assert collect_sorted_tuples(lake.replay_month(compacted_df, 2024, 12)) == [
        (ETH, 2.0, 1.0, YEAR_END, False)
    ]
    assert (
        collect_sorted_tuples(
            lake.write_manifest(compacted_df, f"{tmp_path}/manifest").read(),
            "misfiled_rows",
        )
        == [(0,)] * 3
    )


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, legacy_rows, tmp_path
):
    with patch.object(
        Table, "clustered", lambda _, df, count: df.limit(2)
    ), pytest.raises(lake.RowCountMismatchError):
        lake.compact(legacy_rows, f"{tmp_path}/lake")
    assert read_lake(spark, f"{tmp_path}/lake").count() == 0


def test_mart_rebuild_is_idempotent(spark, tmp_path):
    trades_df = make_trades(spark, [(symbol, 3, at(0)) for symbol in (BTC, ETH, XRP)])
    for _ in range(2):
        assert collect_sorted_tuples(
            lake.rebuild_minute_mart(trades_df, str(tmp_path)).read(),
            "minute",
            "btc_ma",
        ) == [(at(0), 3)]


def test_bulk_load_writes_sorted_files_per_day_partition(spark, sample_dir, tmp_path):
    table = serving.bulk_load(
        snapshot.read(spark, sample_dir, "crypto_trades"), str(tmp_path)
    )
    partition_dirs = list(Path(table.folder).glob("*/trade_date=*"))
    assert len(partition_dirs) > 10
    for partition_dir in partition_dirs:
        stored_rows = [
            row
            for file in sorted(partition_dir.glob("part-*"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [(row["symbol"], row["trade_time"]) for row in stored_rows]
        assert sort_keys == sorted(sort_keys)
        assert {f"trade_date={time.date()}" for _, time in sort_keys} == {
            partition_dir.name
        }


def test_backfill_is_idempotent_after_crash_or_rerun(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/serving", layouts.SERVING)
    table.replace(make_trades(spark, [(BTC, NAN, at(0))]))
    lake_trades = [(BTC, NAN, 1.0, at(0))] * 2 + [(ETH, 2.0, 1.0, at(0))] * 2
    lake_trades += [(XRP, 3.0, 1.0, NEW_YEAR), (XRP, None, 1.0, at(0))]
    lake_df = rows(
        spark,
        serving.INCOMPLETE_LAKE_ROWS.fields,
        [("file", *trade) for trade in lake_trades],
    )
    with crash_before_batch_commit(), pytest.raises(OSError):
        serving.backfill(lake_df, table.path, f"{tmp_path}/rejects")
    for _ in range(2):
        serving.backfill(lake_df, table.path, f"{tmp_path}/rejects")
        assert collect_sorted_tuples(table.read(), "symbol") == [
            (BTC,),
            (ETH,),
            (ETH,),
            (XRP,),
        ]
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/rejects", serving.INCOMPLETE_LAKE_ROWS).read()
    ) == [("file", *lake_trades[-1])]


def test_compaction_aborts_on_concurrent_append(spark, tmp_path):
    table = Table(spark, str(tmp_path), layouts.SERVING)
    original_clustered = Table.clustered
    table.append(make_trades(spark, [(BTC, 1, at(0))]), "first")

    def cluster_with_concurrent_append(_, df):
        table.append(make_trades(spark, [(ETH, 1, at(0))]), "second")
        return original_clustered(table, df)

    with patch.object(
        Table, "clustered", cluster_with_concurrent_append
    ), pytest.raises(RuntimeError, match="Another writer"):
        serving.compact(table)
    assert collect_sorted_tuples(table.read(), "symbol") == [(BTC,), (ETH,)]


def test_expiry_is_lossless_and_idempotent_after_crash_or_rerun(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", layouts.SERVING)
    archive = Table(spark, f"{tmp_path}/lake", layouts.LAKE)
    table.append(
        make_trades(
            spark, [*[(BTC, NAN, at(-1))] * 3, (ETH, 1, at(0, -0.001)), (XRP, 1, at(0))]
        ),
        "load",
    )
    archive.append(
        make_trades(spark, [(BTC, NAN, at(-1)), *[(ETH, 1, at(0, -0.001))] * 2]), "load"
    )
    for crash in (
        crash_before_batch_commit(),
        patch.object(Table, "replace", side_effect=OSError),
    ):
        with crash, pytest.raises(OSError):
            serving.expire(table, archive, at(60), keep_hours=1)
        assert table.read().count() == 5
    for _ in range(2):
        serving.expire(table, archive, at(60), keep_hours=1)
        assert collect_sorted_tuples(table.read(), "symbol") == [(XRP,)]
        assert (
            collect_sorted_tuples(archive.read(), "symbol")
            == [(BTC,)] * 3 + [(ETH,)] * 2
        )
    assert len(table.versions()) == 1


def test_curation_is_idempotent_and_quarantines_original_values(spark, tmp_path):
    valid_rows = [
        ("a", symbol, price, 1.0, at(0))
        for symbol, price in [(BTC, 100.0)] * 3 + [("btcusdt\t", 105.0)]
    ]
    reason_by_invalid_row = {
        ("b", " btcUSDT", 106.0, 1.0, at(9)): "wild_price",
        ("c", "eth", None, 1.0, None): "incomplete",
    }
    curated = CuratedTrades(spark, f"{tmp_path}/clean", f"{tmp_path}/quarantine")
    for _ in range(2):
        curated.rebuild(
            rows(
                spark,
                serving.INCOMPLETE_LAKE_ROWS.fields,
                [*valid_rows, *reason_by_invalid_row],
            )
        )
    assert collect_sorted_tuples(curated.clean.read(), "symbol", "price") == [
        (BTC, 100)
    ] * 3 + [(BTC, 105)]
    assert collect_sorted_tuples(curated.quarantine.read()) == [
        (*row, reason) for row, reason in reason_by_invalid_row.items()
    ]


def test_migration_quarantines_invalid_rows_unchanged_or_fails_when_strict(
    spark, tmp_path
):
    output_paths = f"{tmp_path}/serving", f"{tmp_path}/rejects"
    parseable_rows = [(BTC, " -1e1 ", at(0)), ("TEST", "1", at(0)), ("", "2", at(0))]
    stand_df = make_stand_trades(spark, [*parseable_rows, (ETH, "1,000", at(0))])
    table = serving.migrate_stand(
        make_stand_trades(spark, parseable_rows), *output_paths, strict=True
    )
    with pytest.raises(InvalidRowError, match="1,000"):
        serving.migrate_stand(stand_df, *output_paths, strict=True)
    assert Table(spark, output_paths[1], serving.MIGRATION_REJECTS).read().count() == 2
    serving.migrate_stand(stand_df, *output_paths)
    assert collect_sorted_tuples(table.read(), "symbol", "price") == [(BTC, -10)]
    assert collect_sorted_tuples(
        Table(spark, output_paths[1], serving.MIGRATION_REJECTS).read(),
        "symbol",
        "price",
        "reason",
    ) == [
        ("", "2", "bad_symbol"),
        (ETH, "1,000", "bad_number"),
        ("TEST", "1", "bad_symbol"),
    ]


def test_strict_split_tolerates_non_trade_events_but_fails_on_invalid_trades(
    spark, tmp_path
):
    def split_strict(*payloads):
        frames_df = rows(spark, layouts.FRAMES.fields, make_payload_rows(payloads))
        return split_frames(
            frames_df, f"{tmp_path}/trades", f"{tmp_path}/rejects", strict=True
        )

    accepted, rejects = split_strict(make_frame(), make_frame(e="aggTrade"))
    with pytest.raises(InvalidRowError, match="bad_time"):
        split_strict(make_frame(ETH), make_frame(T=None))
    assert (
        collect_sorted_tuples(accepted.read(), "symbol"),
        collect_sorted_tuples(rejects.read(), "reason"),
    ) == ([(BTC,)], [("not_trade",)])


@pytest.mark.parametrize(
    "broken_step",
    [(DailyTable, "upsert"), (FileSystemClient, "move")],
    ids=["before", "after"],
)
def test_rollup_counts_each_offset_once_on_failure_before_or_after_commit(
    spark, tmp_path, broken_step
):
    def make_messages(*offsets):
        return rows(
            spark,
            layouts.MESSAGES.fields,
            [(0, offset, at(0), make_message(price=4.0)) for offset in offsets],
        )

    rollup = MinuteRollup(spark, str(tmp_path))
    for _ in range(2):
        rollup.seed(make_trades(spark, [(BTC, 9, at(0)), (ETH, 1, at(0))]))
    with patch.object(*broken_step, side_effect=OSError), pytest.raises(OSError):
        rollup.merge(make_messages(63, 64))
    rollup.merge(make_messages(0, 63, 64))
    rollup.merge(make_messages(0, 1, 63))
    assert collect_sorted_tuples(rollup.read()) == [
        (BTC, at(0), 5, 5.0, "updated"),
        (ETH, at(0), 1, 1.0, "unchanged"),
    ]
