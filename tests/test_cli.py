"""End-to-end tests that chain CLI commands into typical operator workflows."""

import pytest

from tapeline.cli import reports, streams, upkeep
from tapeline.cli.main import build_parser, main
from tapeline.sources import layouts
from tapeline.sources.tables import Table
from tests.build import BTC, ETH, XRP, make_frame
from tests.compare import collect_sorted_tuples

AS_OF = "--as-of 2025-01-02T14:00+03:00"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ~ to a temporary directory with captured frames in ~/feed."""
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "frames.txt").write_text(
        "\n".join(
            [make_frame(BTC, "9.0"), make_frame(ETH, "4.0"), make_frame(XRP), "ping"]
        )
    )
    return lambda command_line: main(
        [arg.replace("~", str(tmp_path)) for arg in command_line.split()]
    )


@pytest.mark.parametrize(
    "command", [*streams.COMMANDS, *upkeep.COMMANDS, *reports.COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_compact_backfill_and_reconcile_after_main_flow(spark, run, tmp_path):
    run(f"main-flow --feed lines:~/feed --root ~/main {AS_OF} --once")
    run("compact-lake --lake ~/main/lake --target ~/compacted")
    run("backfill --lake ~/compacted --table ~/restored --rejects ~/rejects")
    run("reconcile --lake ~/main/lake --table ~/restored --output ~/comparison")
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/comparison"), "matched_rows", "lake_only"
        )
        == [(1, 0)] * 3
    )


def test_maintenance_commands_on_named_serving_table(spark, run, tmp_path):
    run("split-feed --feed lines:~/feed --target ~/serving --rejects ~/rejects")
    run("compact-serving --table ~/serving --name commands.serving")
    assert spark.table("commands.serving").count() == 3
    run(
        "expire --table ~/serving --lake ~/lake --name commands.serving --as-of 2025-02-01"
    )
    assert spark.table("commands.serving").count() == 0
    run("curate --lake ~/lake --target ~/clean --rejects ~/quarantine")
    assert Table(spark, f"{tmp_path}/clean", layouts.SERVING).read().count() == 3


def test_stand_jobs_run_as_separate_commands(spark, run, tmp_path, capsys):
    (tmp_path / "count.sql").write_text(
        "SELECT count(*) * 111 FROM IDENTIFIER(:table) WHERE trade_time <= :as_of"
    )
    run(
        "extractor --feed lines:~/feed --table ~/stand --name commands.trades --rejects ~/r1 --checkpoint ~/c1 --once"
    )
    run(
        f"refresh-10s-mart --table ~/stand --target ~/mart --checkpoint ~/c2 {AS_OF} --once"
    )
    run("migrate-stand --table ~/stand --target ~/serving --rejects ~/r2")
    run(f"sql --file ~/count.sql --table ~/stand --stand {AS_OF}")
    run("dashboard spread-lines --mart ~/mart --stand --output ~/lines")

    assert ("BTC-ETH", 5.0, "13:00") in collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/lines"), "pair", "spread", "tick_label"
    )
    assert Table(spark, f"{tmp_path}/serving", layouts.SERVING).read().count() == 3
    assert "333" in capsys.readouterr().out


def test_report_commands_print_rows(run, sample_dir, capsys):
    run("split-feed --feed lines:~/feed --target ~/serving --rejects ~/rejects")
    run(
        "live activity-sessions --source ~/serving --target ~/sessions --checkpoint ~/checkpoint --once"
    )
    for command_line in (
        "read-live activity-sessions --target ~/sessions",
        "analyse top-movers --table ~/serving",
        f"query record_count_histogram --snapshot {sample_dir}",
    ):
        run(command_line)
        assert "|XRP" in capsys.readouterr().out
