"""Cleaning operators: conform, type and normalise the landing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.accuracy import with_accuracy_ratios
from hourloom.functions.dates import lenient_date
from hourloom.functions.numbers import with_lenient_decimals
from hourloom.functions.text import key_text, strip_unicode
from hourloom.schemas import MEASURE_COLUMNS, MINUTE_COLUMNS, PROJECT_COLUMNS

# Exact type of a four-decimal accuracy ratio, so means can be summed exactly.
RATIO_TYPE = "decimal(5,4)"


def conform_columns(df: DataFrame, columns: list[str], fill: Column) -> DataFrame:
    """Add every column of ``columns`` the frame lacks, filled with ``fill``."""
    missing = [c for c in columns if c not in df.columns]
    return df.withColumns({c: fill for c in missing}) if missing else df


def conform_project_rows(df: DataFrame) -> DataFrame:
    """The sheet with all 21 known columns as text, null and absent as ''.

    Other columns pass through untouched.
    """
    df = conform_columns(df, PROJECT_COLUMNS, F.lit(""))
    return df.withColumns({c: key_text(c) for c in PROJECT_COLUMNS})


def lenient_numbers(df: DataFrame) -> DataFrame:
    """Batch, worker and the five hour measures read as lenient numbers."""
    df = conform_columns(df, PROJECT_COLUMNS, F.lit(""))
    df = with_lenient_decimals(df, {f"_{c}": c for c in MEASURE_COLUMNS})
    return df.select(
        key_text("project_batch").alias("project_batch"),
        key_text("worker_id").alias("worker_id"),
        *[F.col(f"_{c}").cast("double").alias(c) for c in MEASURE_COLUMNS],
    )


def accuracy_ratio(df: DataFrame) -> DataFrame:
    """Each accuracy cell as a ratio, both as the merged and the project report read it."""
    df = conform_columns(df, PROJECT_COLUMNS, F.lit(""))
    df = with_accuracy_ratios(df.withColumn("accuracy", key_text("accuracy")), "accuracy", "_merged", "_project")
    return df.select(
        key_text("project_batch").alias("project_batch"),
        F.col("accuracy").alias("accuracy_cell"),
        F.col("_merged").alias("merged_ratio"),
        F.col("_project").alias("project_ratio"),
    )


def with_span(df: DataFrame) -> DataFrame:
    """Add parsed ``start``/``completion`` dates; a missing completion takes the start."""
    start = lenient_date(key_text("start_date"))
    return df.withColumn("_start", start).withColumn(
        "_completion", F.coalesce(lenient_date(key_text("completion_date")), F.col("_start"))
    )


def lenient_dates(df: DataFrame) -> DataFrame:
    """Start and completion cells parsed into dates."""
    df = with_span(conform_columns(df, PROJECT_COLUMNS, F.lit("")))
    return df.select(
        key_text("project_batch").alias("project_batch"),
        key_text("start_date").alias("start_cell"),
        key_text("completion_date").alias("completion_cell"),
        F.col("_start").alias("start_date"),
        F.col("_completion").alias("completion_date"),
    )


def resource_type_project(c: Column | str) -> Column:
    """Resource type as the project report reads it: stripped and upper-cased."""
    return F.upper(strip_unicode(key_text(c)))


def resource_type_merged(c: Column | str) -> Column:
    """Resource type as the merged report reads it: upper-cased, not stripped."""
    return F.upper(key_text(c))


def is_remote(c: Column | str) -> Column:
    """True exactly when the stripped, upper-cased resource type is 'REMOTE'."""
    return resource_type_project(c) == F.lit("REMOTE")


def work_type_upper(c: Column | str) -> Column:
    """Work type upper-cased, not stripped: 'Annotation ' and 'ANNOTATION' differ."""
    return F.upper(key_text(c))


def normalize_categories(df: DataFrame) -> DataFrame:
    """Resource and work type text the way each report reads them."""
    df = conform_columns(df, PROJECT_COLUMNS, F.lit(""))
    return df.select(
        key_text("project_batch").alias("project_batch"),
        resource_type_project("resource_type").alias("resource_type_project"),
        resource_type_merged("resource_type").alias("resource_type_merged"),
        is_remote("resource_type").alias("is_remote"),
        work_type_upper("work_type").alias("work_type_upper"),
    )


def typed_assignments(df: DataFrame) -> DataFrame:
    """Assignment rows with text keys, exact decimal measures, ratios and the span.

    The common typed form every report and analysis starts from: all known
    columns as text (null as ''), measures as ``decimal(20,6)``, both
    accuracy readings as ``decimal(5,4)``, and ``_start``/``_completion``.
    """
    df = conform_project_rows(df)
    df = with_lenient_decimals(df, {f"_{m}": m for m in MEASURE_COLUMNS})
    df = with_accuracy_ratios(df, "accuracy", "_merged_ratio", "_project_ratio", exact=True)
    return with_span(df)


def minute_decimals(df: DataFrame) -> DataFrame:
    """Time-log rows with text keys and the twelve minute columns as exact decimals.

    A minute column absent from the input counts 0 on every row.
    """
    df = conform_columns(df, MINUTE_COLUMNS, F.lit("0"))
    df = conform_columns(df, ["worker_id", "project_batch"], F.lit(""))
    df = df.withColumns({"worker_id": key_text("worker_id"), "project_batch": key_text("project_batch")})
    return with_lenient_decimals(df, {c: c for c in MINUTE_COLUMNS})


def time_log_clean(df: DataFrame) -> DataFrame:
    """Form responses with text keys and twelve numeric minute columns."""
    df = minute_decimals(df)
    return df.select(
        "response_id",
        "submitted_at",
        "worker_id",
        "project_batch",
        *[F.col(c).cast("double").alias(c) for c in MINUTE_COLUMNS],
    )
