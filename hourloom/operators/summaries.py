"""Aggregates behind the two reports.

Project-report side: each part (summary, remote/in-house split, hours by type,
pivot) groups the assignments by just its own keys.  The summary's rows are
dealt out once, by batch and a part of its rows, and meet the small per-batch
parts there.  The industry lookup is applied after aggregation by multiplying
each batch's sums by its task-entry count.

Merged-report side: assignments are dealt out by batch and worker (or, without
log totals, by batch and a part of its rows), aggregated by the twelve row keys
(which include the span), joined in place to their labels and log totals, and
only then split over months.  So one shuffle moves the wide rows, unexpanded,
and nothing is aggregated after the split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.text import key_text
from hourloom.operators.cleaning import (
    conform_columns,
    is_remote,
    resource_type_merged,
    typed_assignments,
    work_type_upper,
)
from hourloom.operators.lookup import batch_labels, explode_labels
from hourloom.operators.spans import END, START, explode_months, is_valid_span, prorate
from hourloom.plans.workspace import stored
from hourloom.schemas import ACTIVITY_HOUR_COLUMNS, MEASURE_COLUMNS

# Sheet keys of the project report, except the looked-up industry.
PROJECT_SHEET_KEYS = [
    "project_batch", "month", "client_source", "start_date", "completion_date",
    "tool_type", "project", "dl",
]
#: A batch's rows are spread over parts of about so many, as one batch can hold a tenth of the sheet.
PART_ROWS = 100_000
PROJECT_KEYS = [
    "project_batch", "month", "client_source", "start_date", "completion_date",
    "tool_type", "industry_type", "project", "dl",
]
PROJECT_MEASURES = ["effective_hours", "bonus", "penalty", "final_hours", "accuracy", "billing_hours"]

# Row keys of the merged report, except the report month and the industry.
MERGED_ROW_KEYS = [
    START, END, "project_batch", "worker_id", "full_name", "client_source", "tool_type",
    "project", "resource_type", "resource_allocation", "dl", "pdl",
]
#: Every assignment belongs to one batch and worker.
PAIR = ["project_batch", "worker_id"]
MERGED_KEYS = [
    "report_month", "start_date", "completion_date", "project_batch", "worker_id",
    "full_name", "client_source", "industry_type", "tool_type", "project",
    "resource_type", "resource_allocation", "dl", "pdl",
]
MERGED_MEASURES = ["effective_hours", "final_hours", "bonus", "penalty", "accuracy", "billing_hours"]


def _times_k(amount: Column, k: Column) -> Column:
    return (amount * k).cast("double")


def _categorised(project_rows: DataFrame) -> DataFrame:
    """Typed assignments with the upper-cased work type and the remote flag."""
    return typed_assignments(project_rows).withColumns(
        {"_wtype": work_type_upper("work_type"), "_remote": is_remote("resource_type")}
    )


def _batch_parts(rows: DataFrame) -> Column:
    """Number of parts that the rows of ``project_batch`` are spread over.

    Only batches of more than ``PART_ROWS`` rows are listed, so the list is
    far shorter than the sheet.
    """
    parts = F.ceil(F.col("_n") / PART_ROWS)
    large = rows.groupBy("project_batch").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > PART_ROWS)
    listed = large.select(F.map_from_entries(F.array_sort(F.collect_list(F.struct("project_batch", parts))))).scalar()
    return F.coalesce(F.try_element_at(listed, F.col("project_batch")), F.lit(1).cast("long"))


def project_facts(typed: DataFrame) -> DataFrame:
    """Typed assignments aggregated by the eight sheet keys, dealt out by batch and ``_part``.

    Exact decimal sums of the measures and of the project-mode accuracy,
    plus the row count.
    """
    measures = [f"_{m}" for m in MEASURE_COLUMNS]
    part = F.pmod(F.xxhash64(*PROJECT_SHEET_KEYS), _batch_parts(typed)).alias("_part")
    rows = typed.select(*PROJECT_SHEET_KEYS, part, *measures, "_project_ratio")
    return rows.repartition("project_batch", "_part").groupBy("_part", *PROJECT_SHEET_KEYS).agg(
        *[F.sum(m).alias(m) for m in measures], F.sum("_project_ratio").alias("_ratio"), F.count(F.lit(1)).alias("_rows")
    )


def _with_batch(typed: DataFrame, batches: DataFrame) -> DataFrame:
    """``project_facts`` with the columns of their batch, which is copied to each part so that the facts stay in place."""
    parts = F.explode(F.sequence(F.lit(0).cast("long"), _batch_parts(typed) - 1)).alias("_part")
    return project_facts(typed).join(batches.select("*", parts), ["project_batch", "_part"], "left").drop("_part")


def project_summary(project_rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Hours, mean project-mode accuracy and row count by the nine project-report keys."""
    labels = batch_labels(dimension).select("project_batch", "labels")
    joined = explode_labels(_with_batch(typed_assignments(project_rows), labels))
    k = F.col("_k")
    return joined.select(
        *PROJECT_KEYS,
        _times_k(F.col("_effective_hours"), k).alias("effective_hours"),
        _times_k(F.col("_bonus"), k).alias("bonus"),
        _times_k(F.col("_penalty"), k).alias("penalty"),
        _times_k(F.col("_final_hours"), k).alias("final_hours"),
        (F.col("_ratio").cast("double") / F.col("_rows")).alias("accuracy"),
        _times_k(F.col("_billing_hours"), k).alias("billing_hours"),
        (F.col("_rows") * k).alias("rows"),
    )


def _entries(labels: DataFrame) -> DataFrame:
    return labels.select("project_batch", F.col("entries").alias("_K"))


def _batch_k() -> Column:
    return F.coalesce(F.col("_K"), F.lit(1))


def remote_split(project_rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per batch, final hours of remote staff versus everyone else."""
    per_batch = _categorised(project_rows).groupBy("project_batch").agg(
        F.sum(F.when(F.col("_remote"), F.col("_final_hours")).otherwise(0)).alias("_remote_h"),
        F.sum(F.when(~F.col("_remote"), F.col("_final_hours")).otherwise(0)).alias("_inhouse_h"),
    )
    joined = per_batch.join(_entries(batch_labels(dimension)), "project_batch", "left")
    return joined.select(
        "project_batch",
        _times_k(F.col("_remote_h"), _batch_k()).alias("remote_hours"),
        _times_k(F.col("_inhouse_h"), _batch_k()).alias("inhouse_hours"),
    )


def hours_by_type(project_rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Final hours per batch and upper-cased work type."""
    per_type = _categorised(project_rows).groupBy("project_batch", "_wtype").agg(F.sum("_final_hours").alias("_h"))
    joined = per_type.join(_entries(batch_labels(dimension)), "project_batch", "left")
    return joined.select(
        "project_batch",
        F.col("_wtype").alias("work_type"),
        _times_k(F.col("_h"), _batch_k()).alias("final_hours"),
    )


def observed_types(rows: DataFrame) -> Column:
    """Sorted array of every upper-cased work type seen, as a scalar column.

    Its size is the number of distinct work types, not the number of rows.
    """
    return rows.select(F.array_sort(F.collect_set("_wtype"))).scalar()


def _batch_level(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Per batch: remote/in-house hours, hours of each of ``observed_types`` in their order, labels and K.

    Two aggregations replace the separate group-bys, pivot and outer join of
    a naive plan.
    """
    per_type = rows.groupBy("project_batch", "_wtype").agg(
        F.sum("_final_hours").alias("_h"),
        F.sum(F.when(F.col("_remote"), F.col("_final_hours")).otherwise(0)).alias("_r"),
    )
    per_batch = per_type.groupBy("project_batch").agg(
        F.map_from_entries(F.collect_list(F.struct("_wtype", "_h"))).alias("_types"),
        F.sum("_r").alias("_remote_h"),
        (F.sum("_h") - F.sum("_r")).alias("_inhouse_h"),
    )
    joined = per_batch.join(labels, "project_batch", "left").withColumn("_all_types", observed_types(rows))
    k = F.coalesce(F.col("entries"), F.lit(1))
    hours = F.transform("_all_types", lambda t: _times_k(F.coalesce(F.try_element_at(F.col("_types"), t), F.lit(0)), k))
    return joined.select(
        "project_batch",
        "labels",
        _times_k(F.col("_remote_h"), k).alias("remote_hours"),
        _times_k(F.col("_inhouse_h"), k).alias("inhouse_hours"),
        hours.alias("_type_hours"),
    )


def _type_hours(rows: DataFrame) -> Column:
    return F.map_from_arrays(observed_types(rows), F.col("_type_hours")).alias("type_hours")


def type_pivot(project_rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per batch, final hours for every work type observed anywhere (0 if none)."""
    rows = _categorised(project_rows)
    return _batch_level(rows, batch_labels(dimension)).select("project_batch", _type_hours(rows))


def project_report(project_rows: DataFrame, time_log_totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """The per-batch project report.

    ``project_rows`` are read once: their typed cells are stored and all parts
    of the report derive from them.  ``time_log_totals`` is ``log_by_batch`` output.  One join attaches all
    batch-level columns (and the batch's industry labels) to the summary
    rows, then the labels are expanded.
    """
    cells = [*PROJECT_SHEET_KEYS, *[f"_{m}" for m in MEASURE_COLUMNS], "_project_ratio", "_wtype", "_remote"]
    rows = stored(_categorised(project_rows).select(*cells), "project_report")
    batch = _batch_level(rows, batch_labels(dimension)).join(time_log_totals, "project_batch", "left")
    joined = explode_labels(_with_batch(rows, batch))
    k = F.col("_k")
    zero = F.lit(0.0)
    return joined.select(
        *PROJECT_KEYS,
        _times_k(F.col("_effective_hours"), k).alias("effective_hours"),
        _times_k(F.col("_bonus"), k).alias("bonus"),
        _times_k(F.col("_penalty"), k).alias("penalty"),
        _times_k(F.col("_final_hours"), k).alias("final_hours"),
        (F.col("_ratio").cast("double") / F.col("_rows")).alias("accuracy"),
        _times_k(F.col("_billing_hours"), k).alias("billing_hours"),
        "remote_hours",
        "inhouse_hours",
        F.coalesce(F.col("logged_hours"), zero).alias("logged_hours"),
        F.coalesce(F.col("other_hours"), zero).alias("other_hours"),
        F.coalesce(F.col("core_hours"), zero).alias("core_hours"),
        _type_hours(rows),
    )


def _pair_details(project_rows: DataFrame, dimension: DataFrame, worker_log_totals: DataFrame) -> DataFrame:
    """Industry labels and log totals of every batch and worker on the sheet."""
    pairs = project_rows.select(*[key_text(c).alias(c) for c in PAIR]).distinct()
    details = pairs.join(batch_labels(dimension).select("project_batch", "labels"), "project_batch", "left")
    return details.join(worker_log_totals, PAIR, "left")


def _labels_by_part(project_rows: DataFrame, dimension: DataFrame) -> tuple[Column, DataFrame]:
    """The part of its batch that an assignment goes to, and every batch's industry labels, copied to each of its parts."""
    parts = _batch_parts(project_rows.select(key_text("project_batch").alias("project_batch")))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_part")
    return F.pmod(F.xxhash64(*MERGED_ROW_KEYS), parts), batch_labels(dimension).select("project_batch", "labels", copies)


def merged_groups(project_rows: DataFrame, dimension: DataFrame, worker_log_totals: DataFrame | None = None) -> DataFrame:
    """Valid assignments aggregated by the twelve row keys, with industry labels and any log totals.

    One row per row-key tuple and label; ``_k`` is the label's entry count.
    Sums are exact decimals, not yet multiplied by ``_k`` or prorated.

    The assignments are dealt out once: by batch and worker if there are log
    totals, else by batch and a part of its rows.  The aggregation and the
    join both keep to that, so the wide rows cross one shuffle; only short
    texts go through those that find labels and totals.
    """
    project_rows = conform_columns(project_rows, PAIR, F.lit(""))
    df = typed_assignments(project_rows).filter(is_valid_span())
    df = df.withColumn("resource_type", resource_type_merged("resource_type"))
    if worker_log_totals is None:
        place = ["project_batch", "_part"]
        part, details = _labels_by_part(project_rows, dimension)
        df = df.withColumn("_part", part)
    else:
        place, details = PAIR, _pair_details(project_rows, dimension, worker_log_totals)
    keys = [*place, *[c for c in MERGED_ROW_KEYS if c not in place]]
    measures = [f"_{m}" for m in MEASURE_COLUMNS]
    dealt = df.select(*keys, *measures, "_merged_ratio").repartition(*place)
    grouped = dealt.groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in measures],
        F.sum("_merged_ratio").alias("_ratio"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return explode_labels(grouped.join(details, place, "left")).drop("_part")


def split_merged_groups(groups: DataFrame, prorate_all: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Split aggregated groups over months and compute the twenty summary columns."""
    df = explode_months(groups)
    k = F.col("_k")

    def whole(m: str) -> Column:
        return prorate(F.col(f"_{m}") * k) if prorate_all else _times_k(F.col(f"_{m}"), k)

    return df.select(
        "report_month",
        F.col(START).alias("start_date"),
        F.col(END).alias("completion_date"),
        "project_batch", "worker_id", "full_name", "client_source", "industry_type",
        "tool_type", "project", "resource_type", "resource_allocation", "dl", "pdl",
        prorate(F.col("_effective_hours") * k).alias("effective_hours"),
        prorate(F.col("_final_hours") * k).alias("final_hours"),
        whole("bonus").alias("bonus"),
        whole("penalty").alias("penalty"),
        (F.col("_ratio").cast("double") / F.col("_rows")).alias("accuracy"),
        whole("billing_hours").alias("billing_hours"),
        *(extra or []),
    )


def monthly_summary(project_rows: DataFrame, dimension: DataFrame, prorate_all: bool = False) -> DataFrame:
    """Merged-report rows before log totals: hours per month and row keys."""
    return split_merged_groups(merged_groups(project_rows, dimension), prorate_all)


def merged_report_rows(groups: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The merged report's rows, and columns ``extra``: ``merged_groups`` with log totals, split over months in place."""
    return split_merged_groups(groups, extra=[*ACTIVITY_HOUR_COLUMNS, "total_logged_hours", *extra])


def merged_report(project_rows: DataFrame, worker_log_totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """The monthly merged report.

    ``worker_log_totals`` is ``log_by_worker`` output; it is joined on exact
    batch and worker text before the month split, so the join sees one row
    per group rather than one per group and month.
    """
    return merged_report_rows(merged_groups(project_rows, dimension, worker_log_totals))
