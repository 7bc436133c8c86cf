"""The project report, the merged report and the aggregates they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators import logs, lookup, summaries
from hourloom.plans import sql_fragments as q
from hourloom.schemas import MINUTE_COLUMNS
from hourloom.sources.tables import Tables


def _dimension(t: Tables, one_per_task: bool = False) -> DataFrame:
    return lookup.industry_dimension(t.tasks, t.field_defs, one_per_task=one_per_task)


_JOINED_ROWS = (
    f"(SELECT r.*, coalesce(d.industry_type, 'Not Set') AS industry "
    f"FROM ({q.typed_rows()}) r LEFT JOIN ({q.dimension()}) d ON r.project_batch = d.project_batch)"
)
_DISTINCT_TASK_DIMENSION = (
    f"SELECT coalesce(name, '') AS project_batch, industry_type FROM ({q.decoded_tasks()}) "
    "QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY date_updated DESC, fetched_at DESC, "
    "page_no DESC, coalesce(name, '') DESC, industry_type DESC) = 1"
)
_PROJECT_KEYS = "project_batch, month, client_source, start_date, completion_date, tool_type, industry, project, dl"
_PROJECT_SUMS = (
    "sum(d_effective_hours)::DOUBLE AS effective_hours, sum(d_bonus)::DOUBLE AS bonus, "
    "sum(d_penalty)::DOUBLE AS penalty, sum(d_final_hours)::DOUBLE AS final_hours, "
    "sum(project_ratio)::DOUBLE / count(*) AS accuracy, sum(d_billing_hours)::DOUBLE AS billing_hours"
)


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and mean accuracy by the nine project-report keys."""
    t = Tables(spark, data_dir)
    return summaries.project_summary(t.project_rows, _dimension(t))


PROJECT_SUMMARY_SQL = (
    "SELECT project_batch, month, client_source, start_date, completion_date, tool_type, "
    f"industry AS industry_type, project, dl, {_PROJECT_SUMS}, count(*) AS rows "
    f"FROM {_JOINED_ROWS} GROUP BY {_PROJECT_KEYS}"
)


def project_summary_distinct_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project summary in which a task repeated across pages counts once."""
    t = Tables(spark, data_dir)
    return summaries.project_summary(t.project_rows, _dimension(t, one_per_task=True))


PROJECT_SUMMARY_DISTINCT_TASKS_SQL = PROJECT_SUMMARY_SQL.replace(q.dimension(), _DISTINCT_TASK_DIMENSION)


def remote_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, final hours of remote staff versus everyone else."""
    t = Tables(spark, data_dir)
    return summaries.remote_split(t.project_rows, _dimension(t))


REMOTE_SPLIT_SQL = (
    f"SELECT project_batch, "
    f"coalesce(sum(d_final_hours) FILTER (WHERE {q.fold('resource_type')} = 'REMOTE'), 0)::DOUBLE AS remote_hours, "
    f"coalesce(sum(d_final_hours) FILTER (WHERE {q.fold('resource_type')} <> 'REMOTE'), 0)::DOUBLE AS inhouse_hours "
    f"FROM {_JOINED_ROWS} GROUP BY project_batch"
)


def hours_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hours per batch and upper-cased work type."""
    t = Tables(spark, data_dir)
    return summaries.hours_by_type(t.project_rows, _dimension(t))


HOURS_BY_TYPE_SQL = (
    "SELECT project_batch, upper(work_type) AS work_type, sum(d_final_hours)::DOUBLE AS final_hours "
    f"FROM {_JOINED_ROWS} GROUP BY project_batch, upper(work_type)"
)

_TYPE_MAP = (
    "(WITH h AS (SELECT project_batch, upper(work_type) AS wt, sum(d_final_hours)::DOUBLE AS hours "
    f"FROM {_JOINED_ROWS} GROUP BY ALL), "
    "types AS (SELECT list(DISTINCT wt ORDER BY wt) AS ts FROM h), "
    "per AS (SELECT project_batch, map_from_entries(list(struct_pack(k := wt, v := hours))) AS m FROM h GROUP BY ALL) "
    "SELECT project_batch, map_from_entries(list_transform(ts, lambda x: struct_pack(k := x, v := coalesce(m[x], 0.0)))) "
    "AS type_hours FROM per, types)"
)


def type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, final hours for every observed work type."""
    t = Tables(spark, data_dir)
    return summaries.type_pivot(t.project_rows, _dimension(t))


TYPE_PIVOT_SQL = f"SELECT project_batch, type_hours FROM {_TYPE_MAP}"


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-batch project report."""
    t = Tables(spark, data_dir)
    return summaries.project_report(t.project_rows, logs.log_by_batch(t.time_log), _dimension(t))


PROJECT_REPORT_SQL = (
    f"WITH s AS (SELECT project_batch, month, client_source, start_date, completion_date, tool_type, "
    f"industry AS industry_type, project, dl, {_PROJECT_SUMS} FROM {_JOINED_ROWS} GROUP BY {_PROJECT_KEYS}), "
    f"r AS ({REMOTE_SPLIT_SQL}), "
    f"l AS (SELECT project_batch, sum(total_min)::DOUBLE / 60 AS logged_hours, "
    f"sum(core_min)::DOUBLE / 60 AS core_hours, (sum(total_min) - sum(core_min))::DOUBLE / 60 AS other_hours "
    f"FROM ({q.minutes()}) GROUP BY project_batch), "
    f"p AS {_TYPE_MAP} "
    "SELECT s.*, r.remote_hours, r.inhouse_hours, coalesce(l.logged_hours, 0.0) AS logged_hours, "
    "coalesce(l.other_hours, 0.0) AS other_hours, coalesce(l.core_hours, 0.0) AS core_hours, p.type_hours "
    "FROM s LEFT JOIN r USING (project_batch) LEFT JOIN l USING (project_batch) LEFT JOIN p USING (project_batch)"
)


def _monthly_sql(dimension_sql: str, prorate_all: bool) -> str:
    whole = {
        "bonus": "sum(p_bonus)" if prorate_all else "sum(d_bonus)::DOUBLE",
        "penalty": "sum(p_penalty)" if prorate_all else "sum(d_penalty)::DOUBLE",
        "billing_hours": "sum(p_billing)" if prorate_all else "sum(d_billing_hours)::DOUBLE",
    }
    return (
        "SELECT report_month, s AS start_date, e AS completion_date, m.project_batch, worker_id, full_name, "
        "client_source, coalesce(d.industry_type, 'Not Set') AS industry_type, tool_type, project, "
        "upper(resource_type) AS resource_type, resource_allocation, dl, pdl, "
        f"sum(p_effective) AS effective_hours, sum(p_final) AS final_hours, {whole['bonus']} AS bonus, "
        f"{whole['penalty']} AS penalty, sum(merged_ratio)::DOUBLE / count(*) AS accuracy, "
        f"{whole['billing_hours']} AS billing_hours "
        f"FROM ({q.month_rows()}) m LEFT JOIN ({dimension_sql}) d ON m.project_batch = d.project_batch "
        "GROUP BY ALL"
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged-report rows before the log totals are attached."""
    t = Tables(spark, data_dir)
    return summaries.monthly_summary(t.project_rows, _dimension(t))


MONTHLY_SUMMARY_SQL = _monthly_sql(q.dimension(), prorate_all=False)


def monthly_summary_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary with tasks counted once and every measure prorated."""
    t = Tables(spark, data_dir)
    return summaries.monthly_summary(t.project_rows, _dimension(t, one_per_task=True), prorate_all=True)


MONTHLY_SUMMARY_PRORATED_SQL = _monthly_sql(_DISTINCT_TASK_DIMENSION, prorate_all=True)


def merged_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly merged report with each worker's all-time log totals."""
    t = Tables(spark, data_dir)
    return summaries.merged_report(t.project_rows, logs.log_by_worker(t.time_log), _dimension(t))


MERGED_REPORT_SQL = (
    f"WITH s AS ({MONTHLY_SUMMARY_SQL}), "
    "l AS (SELECT project_batch, worker_id, "
    + ", ".join(f"sum({c})::DOUBLE / 60 AS {c[:-4]}_hours" for c in MINUTE_COLUMNS)
    + f", sum(total_min)::DOUBLE / 60 AS total_logged_hours FROM ({q.minutes()}) GROUP BY ALL) "
    "SELECT s.*, " + ", ".join(f"l.{c[:-4]}_hours" for c in MINUTE_COLUMNS) + ", l.total_logged_hours "
    "FROM s LEFT JOIN l ON s.project_batch = l.project_batch AND s.worker_id = l.worker_id"
)
