"""Check each query with an exact result against its reference SQL on sample, edge-case and empty tables."""

import pytest

from tapeline.plans.analytics import expected_sql as analytics_sql
from tapeline.plans.analytics import queries as analytics
from tapeline.plans.marts import expected_sql as marts_sql
from tapeline.plans.marts import queries as marts
from tapeline.plans.models import expected_sql as models_sql
from tapeline.plans.models import queries as models
from tapeline.plans.quality import expected_sql as quality_sql
from tapeline.plans.quality import queries as quality
from tapeline.plans.stores import expected_sql as stores_sql
from tapeline.plans.stores import queries as stores
from tapeline.streaming import expected_sql as streaming_sql
from tapeline.streaming import queries as streaming
from tests.ahead import prefetch_results
from tests.compare import assert_same_rows, run_sql

EXPECTED_SQL = {
    marts.mart_10s: marts_sql.TEN_SECOND_MART,
    marts.mart_10s_nan_filled: marts_sql.NAN_FILLED_TEN_SECOND_MART,
    marts.stand_price_chart: marts_sql.STAND_PRICE_LINES,
    marts.spread_chart_series: marts_sql.SPREAD_LINES,
    marts.kpi_snapshot_10s: marts_sql.STAND_KPIS,
    marts.record_count_histogram: marts_sql.COUNT_BARS,
    marts.mart_debug: marts_sql.DEBUG_ROWS,
    marts.mart_profile: marts_sql.MART_PROFILE,
    marts.dashboard_request_periods: marts_sql.REQUEST_PERIODS,
    marts.bucket_avg_price: marts_sql.MINUTE_MEAN_PRICES,
    marts.bucket_avg_price_wide: marts_sql.WIDE_BUCKET_PRICES,
    marts.moving_avg_60: marts_sql.TRADED_MINUTE_AVERAGES,
    marts.moving_avg_120: marts_sql.SHARED_GRID_AVERAGES,
    marts.format_trade_display: marts_sql.DISPLAYED_TRADES,
    marts.parameterised_query: marts_sql.WEEK_SUMMARY,
    stores.scan_raw_lake: stores_sql.DECEMBER_REPLAY,
    stores.lake_compaction: stores_sql.COMPACTED_FOLDERS,
    stores.lake_object_manifest: stores_sql.OBJECT_MANIFEST,
    stores.mart_rebuild_from_lake: stores_sql.REBUILT_MINUTE_MART,
    stores.lake_serving_reconciliation: stores_sql.RECONCILIATION,
    stores.serving_backfill_from_lake: stores_sql.BACKFILLED_TRADES,
    stores.serving_retention: stores_sql.RETENTION_REPORT,
    stores.lake_to_curated_table: stores_sql.CURATED_ROWS,
    stores.stand_to_serving_table: stores_sql.MIGRATED_TRADES,
    stores.write_serving_table: stores_sql.SERVING_ROWS,
    stores.write_serving_table_monthly: stores_sql.STAND_ROWS_BY_MONTH,
    stores.minute_rollup_upsert: stores_sql.MERGED_MINUTE_PRICES,
    stores.monthly_row_counts: stores_sql.ROWS_BY_MONTH,
    quality.parse_trade_events: quality_sql.PARSED_TRADES,
    quality.split_rejects: quality_sql.REJECTED_FRAMES,
    quality.recover_rejected_trades: quality_sql.RECOVERED_TRADES,
    quality.trade_number_gaps: quality_sql.MISSING_TRADE_NUMBERS,
    quality.normalize_symbols: quality_sql.STREAM_NAMES,
    quality.filter_symbols: quality_sql.SUBSCRIBED_TRADES,
    quality.subscription_coverage: quality_sql.SUBSCRIPTION_COVERAGE,
    quality.topic_partition_audit: quality_sql.PARTITION_AUDIT,
    quality.late_arrival_profile: quality_sql.LATENESS_PROFILE,
    quality.payload_key_census: quality_sql.JSON_KEY_PROFILE,
    quality.trade_quality_report: quality_sql.DAILY_QUALITY_REPORT,
    quality.feed_outages: quality_sql.OUTAGES,
    quality.price_spike_trades: quality_sql.PRICE_SPIKES,
    quality.variant_price_comparison: quality_sql.VARIANT_COMPARISON,
    analytics.ohlcv_candles: analytics_sql.CANDLES,
    analytics.filled_price_grid: analytics_sql.FILLED_GRID,
    analytics.daily_top_movers: analytics_sql.TOP_MOVERS,
    analytics.clipped_mean_price: analytics_sql.CLIPPED_HOURLY_MEANS,
    analytics.taker_order_flow: analytics_sql.ORDER_FLOW,
    analytics.value_at_risk_backtest: analytics_sql.VALUE_AT_RISK,
    analytics.realized_volatility: analytics_sql.DAILY_VOLATILITY,
    analytics.max_drawdown: analytics_sql.MAX_DRAWDOWNS,
    analytics.trade_level_spread: analytics_sql.SPREAD_AT_EACH_TRADE,
    analytics.pair_spread_stats: analytics_sql.DAILY_PAIR_SPREADS,
    analytics.cross_rate_spread: analytics_sql.CROSS_RATES,
    analytics.spread_band_alerts: analytics_sql.BAND_ALERTS,
    analytics.return_correlation: analytics_sql.RETURN_CORRELATIONS,
    analytics.correlation_clusters: analytics_sql.CORRELATION_CLUSTERS,
    models.hedge_ratio_fit: models_sql.HEDGE_RATIOS,
    models.spread_mean_reversion_fit: models_sql.MEAN_REVERSION,
    streaming.feed_to_topic: streaming_sql.PUBLISHED_MESSAGES,
    streaming.topic_to_raw_lake: streaming_sql.ARCHIVED_MESSAGES,
    streaming.topic_to_serving_table: streaming_sql.SERVED_TRADES,
    streaming.feed_to_monthly_table: streaming_sql.MONTHLY_TABLE,
    streaming.extractor_running_totals: streaming_sql.RUNNING_FRAME_TOTALS,
    streaming.ingest_counters: streaming_sql.EXTRACTOR_COUNTS,
    streaming.mart_10s_refresh: marts_sql.TEN_SECOND_MART,
    streaming.dashboard_clock_refresh: streaming_sql.MARTS_AT_EACH_TICK,
    streaming.serving_table_lifecycle: streaming_sql.ROWS_AT_EACH_STAGE,
    streaming.feed_to_mart_minute: streaming_sql.FEED_MINUTE_MART,
    streaming.feed_to_mart_10s: streaming_sql.FEED_TEN_SECOND_MART,
    streaming.ingest_resume_after_stop: streaming_sql.ROWS_AFTER_EACH_RUN,
    streaming.stream_minute_avg_price: streaming_sql.TOPIC_MINUTE_PRICES,
    streaming.stream_ingest_counters: streaming_sql.COLLECTOR_COUNTERS,
    streaming.stream_dedup_trades: streaming_sql.DISTINCT_TRADES,
    streaming.stream_latest_prices: streaming_sql.LATEST_PRICES,
    streaming.stream_last_hour_counts: streaming_sql.SLIDING_HOUR_COUNTS,
    streaming.stream_closed_candles: streaming_sql.CLOSED_CANDLES,
    streaming.stream_live_spreads: streaming_sql.LIVE_SPREADS,
    streaming.stream_activity_sessions: streaming_sql.ACTIVITY_SESSIONS,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from prefetch_results(
        request, "query", lambda query: query(spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_same_rows(results[query].result(), run_sql(EXPECTED_SQL[query], data_dir))
