"""Test invariance under input transformations and special cases with known results."""

import pytest
from pyspark.sql import functions as F

from tapeline.plans.analytics import prices, risk
from tapeline.plans.marts.series import traded_minute_averages
from tapeline.sources import snapshot
from tests.compare import assert_same_rows


@pytest.fixture
def given(spark, awkward_dir):
    return snapshot.read(spark, awkward_dir, "crypto_trades")


@pytest.mark.parametrize("job", [prices.candles, prices.top_movers])
def test_result_is_invariant_to_row_order_and_partitioning(given, job):
    assert_same_rows(
        job(given.repartition(5).sortWithinPartitions(F.hash(*given.columns))),
        job(given),
    )


@pytest.mark.parametrize(
    ("job", "average"),
    [(traded_minute_averages, "ma")],
)
def test_average_of_constant_price_equals_that_price(given, job, average):
    min_max = (
        job(given.withColumn("price", F.lit(0.1)))
        .agg(F.min(average), F.max(average))
        .first()
    )
    assert tuple(min_max) == pytest.approx((0.1, 0.1), rel=1e-12)


def test_volatility_is_invariant_to_price_scale(given):
    scaled_df = given.withColumn("price", F.col("price") * 1000)
    assert_same_rows(risk.daily_volatility(scaled_df), risk.daily_volatility(given))
