"""Jobs that read, type and decode the landing tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions.dropdown import decode_variant, first_field_value
from hourloom.functions.text import key_text
from hourloom.operators import cleaning, logs, lookup, spans
from hourloom.plans import sql_fragments as q
from hourloom.plans.workspace import run_dir
from hourloom.schemas import (
    DEFAULT_INDUSTRY_FIELD_ID,
    DEFAULT_LIST_ID,
    MEASURE_COLUMNS,
    MINUTE_COLUMNS,
    PROJECT_COLUMNS,
    TIME_LOG_SCHEMA,
)
from hourloom.sources import exports, responses
from hourloom.sources.tables import Tables, read_project_rows


def project_rows_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assignment sheet with the 21 known columns as text, blanks as ''."""
    df = read_project_rows(spark, Tables(spark, data_dir).path("project_rows"))
    return cleaning.conform_project_rows(df)


PROJECT_ROWS_CONFORM_SQL = (
    "SELECT " + ", ".join(f"{q.text(c)} AS {c}" for c in PROJECT_COLUMNS) + ", remarks FROM project_rows"
)


def time_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form responses typed: text keys and twelve numeric minute columns."""
    return cleaning.time_log_clean(Tables(spark, data_dir).time_log)


TIME_LOG_CLEAN_SQL = (
    "SELECT response_id, submitted_at, worker_id, project_batch, "
    + ", ".join(f"{c}::DOUBLE AS {c}" for c in MINUTE_COLUMNS)
    + f" FROM ({q.minutes()})"
)


def lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hour measures of each assignment read leniently."""
    return cleaning.lenient_numbers(Tables(spark, data_dir).project_rows)


LENIENT_NUMBERS_SQL = (
    f"SELECT {q.text('project_batch')} AS project_batch, {q.text('worker_id')} AS worker_id, "
    + ", ".join(f"{q.num(m)}::DOUBLE AS {m}" for m in MEASURE_COLUMNS)
    + " FROM project_rows"
)


def accuracy_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accuracy cell as a ratio, read both ways the reports read it."""
    return cleaning.accuracy_ratio(Tables(spark, data_dir).project_rows)


ACCURACY_RATIO_SQL = (
    f"SELECT {q.text('project_batch')} AS project_batch, {q.text('accuracy')} AS accuracy_cell, "
    f"{q.merged_ratio('accuracy')} AS merged_ratio, {q.project_ratio('accuracy')} AS project_ratio "
    "FROM project_rows"
)


def lenient_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and completion cells parsed into dates."""
    return cleaning.lenient_dates(Tables(spark, data_dir).project_rows)


LENIENT_DATES_SQL = (
    f"SELECT project_batch, start_date AS start_cell, completion_date AS completion_cell, "
    f"s AS start_date, e AS completion_date FROM ({q.typed_rows()})"
)


def valid_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments whose span can be prorated."""
    return spans.valid_spans(Tables(spark, data_dir).project_rows)


VALID_SPANS_SQL = (
    "SELECT project_batch, worker_id, s AS start_date, e AS completion_date, "
    f"total_days::INTEGER AS total_days FROM ({q.valid_rows()})"
)


def sheet_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Assignment sheet exports in CSV, one after the other, with every cell as its exact text.

    Columns are found by their header labels, so each export may order them
    its own way; a column that an export lacks is ''.
    """
    parts = [read_project_rows(spark, path, fmt="csv") for path in paths]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(*[key_text(f"`{c}`").alias(c) for c in rows.columns])


def invalid_span_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine the assignments without a valid span, with the reason.

    They replace the content of the table ``out``, so that the sheet's owners
    can mend them; without it, of a fresh table in the shared folder.
    """
    rows = spans.invalid_span_rows(Tables(spark, data_dir).project_rows)
    return exports.replace_table(rows, out or run_dir(spark, "invalid_span_rows"))


INVALID_SPAN_ROWS_SQL = (
    "SELECT project_batch, worker_id, start_date AS start_cell, completion_date AS completion_cell, "
    "CASE WHEN s IS NULL THEN 'no_start' ELSE 'reversed' END AS reason, "
    f"d_final_hours::DOUBLE AS final_hours FROM ({q.typed_rows()}) "
    "WHERE s IS NULL OR e < s"
)


def month_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid assignments split over the calendar months their spans touch."""
    return spans.month_proration(Tables(spark, data_dir).project_rows)


MONTH_PRORATION_SQL = (
    "SELECT project_batch, worker_id, report_month, s AS start_date, e AS completion_date, "
    "days::INTEGER AS days, total_days::INTEGER AS total_days, p_effective AS effective_hours, "
    "p_final AS final_hours, d_bonus::DOUBLE AS bonus, d_penalty::DOUBLE AS penalty, "
    f"d_billing_hours::DOUBLE AS billing_hours FROM ({q.month_rows()})"
)


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource and work type as each report reads them, with the remote flag."""
    return cleaning.normalize_categories(Tables(spark, data_dir).project_rows)


NORMALIZE_CATEGORIES_SQL = (
    f"SELECT {q.text('project_batch')} AS project_batch, "
    f"{q.fold('resource_type')} AS resource_type_project, "
    f"upper({q.text('resource_type')}) AS resource_type_merged, "
    f"{q.fold('resource_type')} = 'REMOTE' AS is_remote, "
    f"upper({q.text('work_type')}) AS work_type_upper FROM project_rows"
)


def time_log_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each form response once, at its latest version."""
    return logs.time_log_latest(Tables(spark, data_dir).time_log)


TIME_LOG_LATEST_SQL = (
    "SELECT " + ", ".join(TIME_LOG_SCHEMA.fieldNames()) + f" FROM ({q.latest_log()})"
)


def log_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response: total, core and other logged hours."""
    return logs.log_breakdown(Tables(spark, data_dir).time_log)


LOG_BREAKDOWN_SQL = (
    "SELECT response_id, project_batch, worker_id, total_min::DOUBLE / 60 AS total_hours, "
    "core_min::DOUBLE / 60 AS core_hours, (total_min - core_min)::DOUBLE / 60 AS other_hours "
    f"FROM ({q.minutes()})"
)


def log_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged, core and other hours per batch named on the form."""
    return logs.log_by_batch(Tables(spark, data_dir).time_log)


LOG_BY_BATCH_SQL = (
    "SELECT project_batch, sum(total_min)::DOUBLE / 60 AS logged_hours, "
    "sum(core_min)::DOUBLE / 60 AS core_hours, (sum(total_min) - sum(core_min))::DOUBLE / 60 AS other_hours "
    f"FROM ({q.minutes()}) GROUP BY project_batch"
)


def log_by_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged hours per batch and worker, per activity and in total."""
    return logs.log_by_worker(Tables(spark, data_dir).time_log)


LOG_BY_WORKER_SQL = (
    "SELECT project_batch, worker_id, "
    + ", ".join(f"sum({c})::DOUBLE / 60 AS {c[:-4]}_hours" for c in MINUTE_COLUMNS)
    + f", sum(total_min)::DOUBLE / 60 AS total_logged_hours FROM ({q.minutes()}) "
    "GROUP BY project_batch, worker_id"
)


def dropdown_options(
    spark: SparkSession,
    data_dir: str,
    list_id: str = DEFAULT_LIST_ID,
    field_id: str = DEFAULT_INDUSTRY_FIELD_ID,
) -> DataFrame:
    """The industry dropdown's options for the target task list."""
    return lookup.dropdown_options(Tables(spark, data_dir).field_defs, list_id, field_id)


DROPDOWN_OPTIONS_SQL = (
    "SELECT (generate_subscripts(opts, 1) - 1)::INTEGER AS position, unnest(opts).id AS option_id, "
    f"unnest(opts).name AS label FROM (SELECT {q.options()} AS opts)"
)


def task_scan(spark: SparkSession, data_dir: str, field_id: str = DEFAULT_INDUSTRY_FIELD_ID) -> DataFrame:
    """Flat task entries with the raw industry field value."""
    return lookup.task_scan(Tables(spark, data_dir).tasks, field_id)


TASK_SCAN_SQL = (
    f"SELECT task_id, page_no, {q.text('name')} AS name, status, archived, {q.first_value()} AS industry_value, "
    "coalesce(len(custom_fields), 0)::INTEGER AS field_count FROM tasks"
)


def dropdown_decode(
    spark: SparkSession,
    data_dir: str,
    list_id: str = DEFAULT_LIST_ID,
    field_id: str = DEFAULT_INDUSTRY_FIELD_ID,
) -> DataFrame:
    """Each task entry's raw industry value and decoded label."""
    t = Tables(spark, data_dir)
    return lookup.dropdown_decode(t.tasks, t.field_defs, list_id, field_id)


DROPDOWN_DECODE_SQL = f"SELECT task_id, page_no, value_json, industry_type FROM ({q.decoded_tasks()})"


def industry_dimension(
    spark: SparkSession,
    data_dir: str,
    list_id: str = DEFAULT_LIST_ID,
    field_id: str = DEFAULT_INDUSTRY_FIELD_ID,
) -> DataFrame:
    """Batch-to-industry lookup table, one row per task entry."""
    t = Tables(spark, data_dir)
    return lookup.industry_dimension(t.tasks, t.field_defs, list_id, field_id)


INDUSTRY_DIMENSION_SQL = q.dimension()


def industry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each assignment with the decoded industry of every task of its batch name."""
    t = Tables(spark, data_dir)
    return lookup.industry_lookup(t.project_rows, lookup.industry_dimension(t.tasks, t.field_defs))


INDUSTRY_LOOKUP_SQL = (
    f"SELECT {q.text('p.project_batch')} AS project_batch, {q.text('p.worker_id')} AS worker_id, "
    f"{q.text('p.industry_type')} AS sheet_industry, coalesce(d.industry_type, 'Not Set') AS industry_type "
    f"FROM project_rows p LEFT JOIN ({q.dimension()}) d ON {q.text('p.project_batch')} = d.project_batch"
)


def task_list_ingest(
    spark: SparkSession,
    pages: str,
    fields: str,
    list_id: str = DEFAULT_LIST_ID,
    field_id: str = DEFAULT_INDUSTRY_FIELD_ID,
) -> DataFrame:
    """Task entries with their industry, read from landed API responses.

    ``pages`` and ``fields`` are the folders of the task pages and of the
    field definitions.  A broken page costs only its own entries and leaves
    a row that says so.
    """
    options = lookup.options_array(responses.read_field_responses(spark, fields), list_id, field_id)
    tasks = responses.read_task_pages(spark, pages).withColumn("_options", options)
    industry = decode_variant(first_field_value("custom_fields", field_id), F.col("_options"))
    return tasks.select(
        "page_no", "readable", "task_id", "name", "status", "archived", F.when(F.col("readable"), industry).alias("industry_type")
    )


def tasks_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One row per task id: its latest entry, decoded industry and entry count.

    The fetched pages are merged into ``table`` (without it, into a fresh one
    in the shared folder): a task keeps its stored state unless an entry at
    least as late arrives, tasks that the pages lack stay, and ``entries``
    counts a task's entries in the last fetch that had it.
    """
    t = Tables(spark, data_dir)
    state, version = ["name", "status", "archived", "date_updated", "industry_type"], ["date_updated", "fetched_at", "page_no"]

    def latest(entries: DataFrame, order: list[str], count: Column) -> DataFrame:
        picked = entries.groupBy("task_id").agg(
            F.max_by(F.struct(*state, *version[1:]), F.struct(*order)).alias("_v"), count.alias("entries")
        )
        return picked.select("task_id", "_v.*", "entries")

    fetched = latest(lookup.decoded_tasks(t.tasks, t.field_defs), version, F.count(F.lit(1)))
    table = table or run_dir(spark, "tasks_latest")
    known = exports.read_current_table(spark, table, fetched.schema)
    both = known.withColumn("_new", F.lit(False)).unionByName(fetched.withColumn("_new", F.lit(True)))
    merged = latest(both, [*version, "_new"], F.max_by("entries", "_new"))
    return exports.replace_table(merged, table).select("task_id", *state, "entries")


TASKS_LATEST_SQL = (
    "SELECT task_id, arg_max(name, (date_updated, fetched_at, page_no)) AS name, "
    "arg_max(status, (date_updated, fetched_at, page_no)) AS status, "
    "arg_max(archived, (date_updated, fetched_at, page_no)) AS archived, max(date_updated) AS date_updated, "
    "arg_max(industry_type, (date_updated, fetched_at, page_no)) AS industry_type, count(*) AS entries "
    f"FROM ({q.decoded_tasks()}) GROUP BY task_id"
)
