"""Test physical plan properties that affect scalability but are not visible in results on small inputs."""

import re

import pytest

from tapeline.plans.analytics import queries as analytics
from tapeline.plans.analytics.orders import aggregate_market_orders
from tapeline.plans.marts import queries as marts
from tapeline.plans.marts import templates
from tapeline.plans.marts.requests import aggregate_trade_events
from tapeline.plans.marts.ten_second import ten_second_mart
from tapeline.plans.models.load_forecast import forecast_hourly_load
from tapeline.plans.quality import queries as quality
from tapeline.plans.quality.feed import split_frames
from tapeline.plans.stores.serving import migrate_stand
from tapeline.sources import layouts
from tapeline.sources.tables import Table
from tests.build import (
    BTC,
    at,
    make_frame,
    make_payload_rows,
    rows,
    make_stand_trades,
    make_trades,
)
from tests.compare import collect_sorted_tuples


@pytest.fixture
def final_plan(capsys):
    """Provide a function that runs a query and returns its final AQE plan, including subqueries, and full explain output."""

    def run_and_explain(df):
        df.collect()
        df.explain("formatted")
        explain_output = capsys.readouterr().out
        return (
            "".join(
                re.findall(
                    r"== Final Plan ==(.*?)== Initial Plan ==",
                    explain_output,
                    re.DOTALL,
                )
            ),
            explain_output,
        )

    return run_and_explain


@pytest.mark.parametrize(
    "query",
    [
        marts.mart_10s,
        marts.spread_chart_series,
        marts.stand_price_chart,
        marts.moving_avg_60,
        analytics.ohlcv_candles,
        analytics.taker_order_flow,
        analytics.value_at_risk_backtest,
        quality.trade_number_gaps,
        quality.feed_outages,
    ],
)
def test_plan_has_single_scan_and_no_cross_join_or_python_udf(
    spark, sample_dir, final_plan, query
):
    plan, _ = final_plan(query(spark, sample_dir))
    assert plan.count("Scan parquet") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_filter_on_decoded_fields_does_not_reparse_json(spark, sample_dir, final_plan):
    _, explain_output = final_plan(
        quality.parse_trade_events(spark, sample_dir).filter(
            "price > 1 AND symbol != ''"
        )
    )
    assert explain_output.count("from_json(") == 1


def test_order_flow_shuffles_fills_once_then_only_hourly_aggregates(
    spark, sample_dir, final_plan
):
    plan, _ = final_plan(analytics.taker_order_flow(spark, sample_dir))
    assert plan.count(" Exchange") == 3


@pytest.mark.parametrize(
    "numbers", [range(200), [7] * 200], ids=["huge order", "repeated fill"]
)
def test_skewed_order_uses_partial_aggregation(spark, final_plan, numbers):
    frames_df = rows(
        spark,
        layouts.FRAMES.fields,
        make_payload_rows(make_frame(t=number) for number in numbers),
    )
    plan, _ = final_plan(aggregate_market_orders(frames_df))
    assert plan.count(" Exchange") == 2
    assert "Window" not in plan


def run_period_summary(serving_df):
    with templates.as_view(serving_df) as view:
        return templates.run_template(
            serving_df.sparkSession, templates.PERIOD_SUMMARY, view, at(60), 6
        )


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_strict_split_reads_each_frame_once(spark, tmp_path):
    frames_df, rows_read = with_read_counter(
        rows(
            spark,
            layouts.FRAMES.fields,
            make_payload_rows([make_frame(), make_frame(e="other")]),
        )
    )
    split_frames(frames_df, f"{tmp_path}/trades", f"{tmp_path}/rejects", strict=True)
    assert rows_read.value == 2


def test_strict_migration_has_no_extra_scan_for_counts_or_validation(spark, tmp_path):
    stand_df, rows_read = with_read_counter(
        make_stand_trades(spark, [(BTC, "1", at(0))])
    )
    migrate_stand(stand_df, f"{tmp_path}/serving", f"{tmp_path}/rejects", strict=True)
    assert rows_read.value == 2


def test_trades_are_preaggregated_except_in_period_boundary_blocks(spark):
    boundaries_df = make_trades(spark, [(BTC, 1, at(25))]).selectExpr(
        "false AS on_stand", "trade_time AS moment"
    )
    serving_df = make_trades(spark, [(BTC, 1, at(minute)) for minute in range(60)])
    assert (
        collect_sorted_tuples(
            aggregate_trade_events(boundaries_df, serving_df, serving_df.limit(0)),
            "trades",
        )
        == [(1,)] * 10 + [(10,)] * 5
    )
