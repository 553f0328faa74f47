"""Forecast evaluation against a simple baseline on a held-out period."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """Predictions with model and baseline mean absolute errors, which are None if the held-out set is empty."""

    predictions: DataFrame
    cases: int
    error: float | None
    baseline_error: float | None


def evaluate(
    name: str,
    scored: DataFrame,
    columns: list[str],
    miss: Column,
    baseline_miss: Column,
) -> Forecast:
    """Compute and log the model and baseline MAE on the held-out rows, and select ``columns`` as the predictions."""
    sample_count, mae, baseline_mae = scored.agg(
        F.count("*"), F.avg(F.abs(miss)), F.avg(F.abs(baseline_miss))
    ).first()
    log.info(
        "%s: mean absolute error %s on %d held-out cases; baseline %s",
        name,
        mae,
        sample_count,
        baseline_mae,
    )
    return Forecast(scored.select(columns), sample_count, mae, baseline_mae)
