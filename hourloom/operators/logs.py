"""Time-log operators: latest versions, hour breakdowns and log totals.

Minutes are summed as exact decimals and divided by 60 once, so totals do
not depend on partitioning or row order.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.operators.cleaning import minute_decimals
from hourloom.schemas import ACTIVITY_HOUR_COLUMNS, MINUTE_COLUMNS, TIME_LOG_SCHEMA
from hourloom.sources.tables import ROW_ORDER

CORE_MINUTES = ["annotation_min", "qa_min"]


def total_minutes() -> Column:
    return reduce(add, [F.col(c) for c in MINUTE_COLUMNS])


def core_minutes() -> Column:
    return reduce(add, [F.col(c) for c in CORE_MINUTES])


def hours(minutes: Column) -> Column:
    """Exact minutes as hours (double), unrounded."""
    return minutes.cast("double") / F.lit(60)


def time_log_latest(time_log: DataFrame) -> DataFrame:
    """Each form response once, at the version with the greatest ``submitted_at``.

    Ties on ``submitted_at`` go to the version stored last.  This is one
    aggregation keyed by ``response_id`` with map-side partial
    aggregation, so repeated deliveries collapse before the shuffle.
    """
    columns = [c for c in TIME_LOG_SCHEMA.fieldNames() if c in time_log.columns]
    order_parts = [F.col("submitted_at")]
    if ROW_ORDER in time_log.columns:
        order_parts.append(F.col(ROW_ORDER))
    latest = time_log.groupBy("response_id").agg(
        F.max_by(F.struct(*columns), F.struct(*order_parts)).alias("_v")
    )
    return latest.select("_v.*")


def with_minute_totals(time_log: DataFrame) -> DataFrame:
    """Typed minutes plus exact ``_total_min`` and ``_core_min``."""
    df = minute_decimals(time_log)
    return df.withColumns({"_total_min": total_minutes(), "_core_min": core_minutes()})


def log_breakdown(time_log: DataFrame) -> DataFrame:
    """Per response: total logged hours, core annotation+QA hours and the rest."""
    df = with_minute_totals(time_log)
    return df.select(
        "response_id",
        "project_batch",
        "worker_id",
        hours(F.col("_total_min")).alias("total_hours"),
        hours(F.col("_core_min")).alias("core_hours"),
        hours(F.col("_total_min") - F.col("_core_min")).alias("other_hours"),
    )


def log_by_batch(time_log: DataFrame) -> DataFrame:
    """Logged, core and other hours per batch named on the form (all rows)."""
    df = with_minute_totals(time_log)
    agg = df.groupBy("project_batch").agg(
        F.sum("_total_min").alias("t"), F.sum("_core_min").alias("c")
    )
    return agg.select(
        "project_batch",
        hours(F.col("t")).alias("logged_hours"),
        hours(F.col("c")).alias("core_hours"),
        hours(F.col("t") - F.col("c")).alias("other_hours"),
    )


def log_by_worker(time_log: DataFrame) -> DataFrame:
    """Hours per batch and worker for each of the twelve activities and in total."""
    df = with_minute_totals(time_log)
    agg = df.groupBy("project_batch", "worker_id").agg(
        *[F.sum(c).alias(c) for c in MINUTE_COLUMNS], F.sum("_total_min").alias("_total")
    )
    return agg.select(
        "project_batch",
        "worker_id",
        *[hours(F.col(c)).alias(h) for c, h in zip(MINUTE_COLUMNS, ACTIVITY_HOUR_COLUMNS)],
        hours(F.col("_total")).alias("total_logged_hours"),
    )
