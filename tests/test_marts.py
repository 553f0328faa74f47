"""Test the business rules of both marts on small inputs with hand-computed results."""

import math

import pytest
from pyspark.errors import PySparkException

from tapeline.plans.marts import queries, templates
from tapeline.plans.marts.ten_second import ten_second_mart
from tests.build import BTC, ETH, XRP, at, make_stand_trades, make_trades
from tests.compare import collect_sorted_tuples

MOSCOW_OFFSET_MINUTES = 180


def make_trades_for_all_symbols(trade_time, price=10):
    return [(symbol, price, trade_time) for symbol in (BTC, ETH, XRP)]


@pytest.mark.parametrize("query", [queries.mart_10s])
def test_rows_are_sorted_by_time(spark, sample_dir, query):
    minutes = [row.minute for row in query(spark, sample_dir).collect()]
    assert minutes and minutes == sorted(minutes)


def test_buckets_from_any_symbol_count_towards_moving_average_window(spark):
    trades = [
        (BTC, "5", at(0)),
        (BTC, "junk", at(0)),
        *(("TEST", "1", at(0, 10 * step)) for step in range(1, 121)),
    ]
    mart_rows = ten_second_mart(make_stand_trades(spark, trades), at(60), 1).collect()
    assert mart_rows[0].minute == at(MOSCOW_OFFSET_MINUTES)
    assert [row.btc_price for row in mart_rows] == [5] + [None] * 120
    assert [row.btc_ma for row in mart_rows] == [5] * 120 + [None]
    assert {
        (row.btc_count, row.eth_count, row.btc_eth_spread) for row in mart_rows
    } == {(2, 0, None)}


def test_last_hour_window_can_start_mid_bucket(spark):
    trades = [
        (BTC, "1", at(-30)),
        (BTC, "1", at(0, 4.999)),
        (BTC, "1", at(0, 5)),
        (BTC, "", at(90)),
    ]
    assert (
        collect_sorted_tuples(
            ten_second_mart(make_stand_trades(spark, trades), at(60, 5), 6), "btc_count"
        )
        == [(2,)] * 3
    )


def test_template_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(PySparkException, match="PARSE_SYNTAX_ERROR"):
        templates.run_template(
            spark, templates.PERIOD_SUMMARY, "trades WHERE false", at(0)
        )
