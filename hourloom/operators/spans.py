"""Assignment spans and their proration over calendar months.

A span is valid when its start parses and its completion (defaulting to the
start) is on or after it.  A valid span is split into one row per calendar
month it touches; worked hours are prorated by the share of its days that
fall in the month, while bonus, penalty and billing are copied whole.

The split is a ``Generate`` (explode of a month sequence) evaluated inside
the scan stage, so it adds no shuffle; callers that aggregate afterwards get
map-side partial aggregation of the exploded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.dates import days_in_month_overlap, inclusive_days, month_label, months_touched
from hourloom.operators.cleaning import typed_assignments

START, END = "_start", "_completion"


def is_valid_span(start: Column | None = None, end: Column | None = None) -> Column:
    start = F.col(START) if start is None else start
    end = F.col(END) if end is None else end
    return start.isNotNull() & (end >= start)


def valid_spans(project_rows: DataFrame) -> DataFrame:
    """Assignments whose span can be prorated, with the span length in days."""
    df = typed_assignments(project_rows).filter(is_valid_span())
    return df.select(
        "project_batch",
        "worker_id",
        F.col(START).alias("start_date"),
        F.col(END).alias("completion_date"),
        inclusive_days(F.col(START), F.col(END)).alias("total_days"),
    )


def invalid_span_rows(project_rows: DataFrame) -> DataFrame:
    """Assignments the merged report drops: no parseable start, or a reversed span."""
    df = typed_assignments(project_rows).filter(~is_valid_span())
    return df.select(
        "project_batch",
        "worker_id",
        F.col("start_date").alias("start_cell"),
        F.col("completion_date").alias("completion_cell"),
        F.when(F.col(START).isNull(), F.lit("no_start")).otherwise(F.lit("reversed")).alias("reason"),
        F.col("_final_hours").cast("double").alias("final_hours"),
    )


def explode_months(df: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """One row per input row and calendar month its valid span touches.

    Adds ``_month`` (first day of the month), ``report_month`` (yyyy-MM),
    ``days`` (span days inside the month) and ``total_days``.  Rows must
    already have a valid span.
    """
    s, e = F.col(start), F.col(end)
    guarded = F.when(is_valid_span(s, e), months_touched(s, e))
    out = df.withColumn("_month", F.explode(guarded))
    return out.withColumns(
        {
            "report_month": month_label(F.col("_month")),
            "days": days_in_month_overlap(F.col("_month"), s, e),
            "total_days": inclusive_days(s, e),
        }
    )


def prorate(amount: Column) -> Column:
    """An exact amount times days / total_days, as a double."""
    return (amount * F.col("days")).cast("double") / F.col("total_days")


def prorated_assignments(project_rows: DataFrame, prorate_all: bool = False) -> DataFrame:
    """Typed valid assignments split by month, with prorated measures.

    ``effective_hours`` and ``final_hours`` are prorated; ``bonus``,
    ``penalty`` and ``billing_hours`` are copied whole into each month
    unless ``prorate_all`` is set.  The exact decimal inputs stay available
    as ``_<measure>`` columns.
    """
    df = typed_assignments(project_rows).filter(is_valid_span())
    df = explode_months(df)
    copied = ["bonus", "penalty", "billing_hours"]
    return df.withColumns(
        {
            "effective_hours": prorate(F.col("_effective_hours")),
            "final_hours": prorate(F.col("_final_hours")),
            **{
                m: prorate(F.col(f"_{m}")) if prorate_all else F.col(f"_{m}").cast("double")
                for m in copied
            },
        }
    )


def month_proration(project_rows: DataFrame) -> DataFrame:
    """Each valid assignment split over the calendar months its span touches."""
    df = prorated_assignments(project_rows)
    return df.select(
        "project_batch",
        "worker_id",
        "report_month",
        F.col(START).alias("start_date"),
        F.col(END).alias("completion_date"),
        F.col("days").cast("int").alias("days"),
        F.col("total_days").cast("int").alias("total_days"),
        "effective_hours",
        "final_hours",
        "bonus",
        "penalty",
        "billing_hours",
    )
