"""Industry lookup: dropdown options, task scan, decoding and the join.

The dropdown options come from one field-definition row (the first, in
stored order, for the target list and field), so they are a single bounded
array.  It is computed once as a scalar subquery and used inside the
decoding expression; no join or driver round trip is needed for it.

The decoded dimension (task name -> label) grows with the task list, so it
is never broadcast by hint: the planner and AQE choose from runtime sizes.
Reports join it after pre-aggregating the facts, carrying per batch the
list of (label, entries) pairs, so a name shared by k entries multiplies
the batch's sums by k without materialising k copies of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.dropdown import decode_dropdown, first_field_value
from hourloom.functions.text import key_text
from hourloom.schemas import DEFAULT_INDUSTRY_FIELD_ID, DEFAULT_LIST_ID, NOT_SET, PROJECT_COLUMNS
from hourloom.sources.tables import ROW_ORDER


def _field_definition(field_defs: DataFrame, list_id: str, field_id: str) -> DataFrame:
    """One row holding the options of the first matching definition (null if none)."""
    order = F.col(ROW_ORDER) if ROW_ORDER in field_defs.columns else F.monotonically_increasing_id()
    matching = field_defs.filter((F.col("list_id") == list_id) & (F.col("field_id") == field_id))
    options = F.transform(
        F.col("type_config.options"),
        lambda o: F.struct(o["id"].alias("option_id"), o["name"].alias("label")),
    )
    return matching.select(options.alias("options"), order.alias("_order")).agg(
        F.min_by("options", "_order").alias("options")
    )


def options_array(
    field_defs: DataFrame,
    list_id: str = DEFAULT_LIST_ID,
    field_id: str = DEFAULT_INDUSTRY_FIELD_ID,
) -> Column:
    """The dropdown's options, ``array<struct<option_id, label>>``, as a scalar column."""
    return _field_definition(field_defs, list_id, field_id).select("options").scalar()


def dropdown_options(
    field_defs: DataFrame,
    list_id: str = DEFAULT_LIST_ID,
    field_id: str = DEFAULT_INDUSTRY_FIELD_ID,
) -> DataFrame:
    """The dropdown's options in display order: position, option id and label."""
    one = _field_definition(field_defs, list_id, field_id)
    return one.select(F.posexplode("options").alias("position", "option")).select(
        F.col("position").cast("int").alias("position"),
        F.col("option.option_id").alias("option_id"),
        F.col("option.label").alias("label"),
    )


def task_scan(tasks: DataFrame, field_id: str = DEFAULT_INDUSTRY_FIELD_ID) -> DataFrame:
    """Flat task entries with the raw value of the industry field."""
    return tasks.select(
        "task_id",
        "page_no",
        key_text("name").alias("name"),
        "status",
        "archived",
        first_field_value("custom_fields", field_id).alias("industry_value"),
        F.coalesce(F.size("custom_fields"), F.lit(0)).cast("int").alias("field_count"),
    )


def decoded_tasks(
    tasks: DataFrame,
    field_defs: DataFrame,
    list_id: str = DEFAULT_LIST_ID,
    field_id: str = DEFAULT_INDUSTRY_FIELD_ID,
) -> DataFrame:
    """Task entries with ``value_json`` and the decoded ``industry_type``."""
    with_options = tasks.withColumn("_options", options_array(field_defs, list_id, field_id))
    value = first_field_value("custom_fields", field_id)
    decoded = with_options.withColumn("value_json", value).withColumn(
        "industry_type", decode_dropdown(F.col("value_json"), F.col("_options"))
    )
    return decoded.drop("_options")


# The order that makes one entry of a task its latest state.
LATEST_ORDER = ["date_updated", "fetched_at", "page_no"]


def dropdown_decode(
    tasks: DataFrame,
    field_defs: DataFrame,
    list_id: str = DEFAULT_LIST_ID,
    field_id: str = DEFAULT_INDUSTRY_FIELD_ID,
) -> DataFrame:
    """Each task entry's raw industry value and its decoded label."""
    return decoded_tasks(tasks, field_defs, list_id, field_id).select(
        "task_id", "page_no", "value_json", "industry_type"
    )


def industry_dimension(
    tasks: DataFrame,
    field_defs: DataFrame,
    list_id: str = DEFAULT_LIST_ID,
    field_id: str = DEFAULT_INDUSTRY_FIELD_ID,
    one_per_task: bool = False,
) -> DataFrame:
    """Batch-to-industry lookup, one row per task entry (or per task id).

    With ``one_per_task`` the repeated page entries of a task collapse into
    one row, while distinct tasks sharing a name still give one row each.
    The kept entry is the task's latest state (greatest ``date_updated``,
    then ``fetched_at``, then ``page_no``); should entries still tie yet
    disagree, the greater name and label win, so the pick never depends on
    how the scan was split.  The collapse is one partial-aggregated
    ``max_by`` keyed by ``task_id``.
    """
    df = decoded_tasks(tasks, field_defs, list_id, field_id)
    df = df.select(key_text("name").alias("project_batch"), "industry_type", "task_id", *LATEST_ORDER)
    if one_per_task:
        pick = F.struct(*LATEST_ORDER, "project_batch", "industry_type")
        df = df.groupBy("task_id").agg(
            F.max_by(F.struct("project_batch", "industry_type"), pick).alias("_v")
        ).select("_v.*")
    return df.select("project_batch", "industry_type")


def batch_labels(dimension: DataFrame) -> DataFrame:
    """Per batch name: its (label, entries) pairs and the total entry count.

    Output columns: ``project_batch``, ``labels`` (array of
    ``struct<industry_type, entries>``) and ``entries``.  Both aggregations
    are partial-aggregated, and the label array of a name is bounded by the
    number of distinct labels its task entries decode to.
    """
    counted = dimension.groupBy("project_batch", "industry_type").agg(F.count(F.lit(1)).alias("entries"))
    return counted.groupBy("project_batch").agg(
        F.collect_list(F.struct("industry_type", "entries")).alias("labels"),
        F.sum("entries").alias("entries"),
    )


def explode_labels(df: DataFrame) -> DataFrame:
    """Expand the joined ``labels`` array into ``industry_type`` and multiplicity ``_k``.

    A batch without task entries keeps one row, industry 'Not Set', ``_k`` 1.
    """
    out = df.withColumn("_label", F.explode_outer("labels"))
    return out.withColumns(
        {
            "industry_type": F.coalesce(F.col("_label.industry_type"), F.lit(NOT_SET)),
            "_k": F.coalesce(F.col("_label.entries"), F.lit(1)),
        }
    ).drop("_label", "labels")


def industry_lookup(project_rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each assignment paired with every task entry of its exact batch name.

    A batch with k matching entries contributes k rows per assignment; one
    without any keeps one row with industry 'Not Set'.
    """
    missing = [c for c in PROJECT_COLUMNS if c not in project_rows.columns]
    facts = project_rows.withColumns({c: F.lit("") for c in missing}).select(
        key_text("project_batch").alias("project_batch"),
        key_text("worker_id").alias("worker_id"),
        key_text("industry_type").alias("sheet_industry"),
    )
    joined = facts.join(dimension.withColumnRenamed("industry_type", "_label"), "project_batch", "left")
    return joined.select(
        "project_batch",
        "worker_id",
        "sheet_industry",
        F.coalesce(F.col("_label"), F.lit(NOT_SET)).alias("industry_type"),
    )
