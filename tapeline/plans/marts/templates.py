"""Analyst-maintained Spark SQL templates for dashboard queries, parameterised by table and period."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import as_utc
from tapeline.operators.filters import period_start

PERIOD_SUMMARY = """
SELECT symbol,
       count(*) AS trade_count,
       avg(price) AS avg_price,
       min(trade_time) AS first_time,
       max(trade_time) AS last_time
FROM IDENTIFIER(:table)
WHERE trade_time >= :period_start AND (trade_date IS NULL OR trade_date >= date(:period_start))
GROUP BY symbol
"""


def run_template(
    spark: SparkSession,
    template: str,
    table: str,
    as_of: datetime | None = None,
    period_hours: int = 24,
) -> DataFrame:
    """Run SQL that may use ``IDENTIFIER(:table)``, ``:as_of``, ``:period_start`` and ``:period_hours``.

    Spark binds the parameters as values, which prevents SQL injection through the table name or period.
    Templates should filter on ``trade_date`` as :data:`PERIOD_SUMMARY` does, to enable partition pruning.
    """
    as_of = as_utc(as_of)
    timestamps = {"as_of": as_of, "period_start": period_start(as_of, period_hours)}
    literals = {
        name: F.expr(f"TIMESTAMP_NTZ '{ts.isoformat()}'")
        for name, ts in timestamps.items()
    }
    return spark.sql(
        template, args={"table": table, "period_hours": period_hours, **literals}
    )


@contextmanager
def as_view(rows: DataFrame) -> Iterator[str]:
    """Register trades as a temporary view and yield its name.

    Queries built inside the ``with`` block remain valid after the view is dropped. Trades that are
    not in a date partition have a null ``trade_date``.
    """
    view_name = f"rows_{uuid.uuid4().hex}"
    if "trade_date" not in rows.columns:
        rows = rows.withColumn("trade_date", F.lit(None).cast("date"))
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)
