"""Logged form time against reported sheet hours, and how logged time is spent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions.dates import lenient_date
from hourloom.functions.dropdown import first_field_value
from hourloom.functions.numbers import lenient_decimal
from hourloom.functions.text import key_text
from hourloom.operators import logs
from hourloom.operators.cleaning import typed_assignments
from hourloom.plans import sql_fragments as q
from hourloom.schemas import ACTIVITIES, MINUTE_COLUMNS
from hourloom.sources.tables import Tables

_LATEST_MINUTES = q.minutes("(" + q.latest_log() + ")")


def worker_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and worker, reported sheet hours against logged form hours."""
    t = Tables(spark, data_dir)
    reported = typed_assignments(t.project_rows).groupBy("project_batch", "worker_id").agg(
        F.sum("_final_hours").alias("_rep")
    )
    logged = logs.with_minute_totals(logs.time_log_latest(t.time_log)).groupBy("project_batch", "worker_id").agg(
        F.sum("_total_min").alias("_tot"), F.sum("_core_min").alias("_core")
    )
    joined = reported.join(logged, ["project_batch", "worker_id"], "full")
    rep = F.coalesce(F.col("_rep").cast("double"), F.lit(0.0))
    core = F.coalesce(logs.hours(F.col("_core")), F.lit(0.0))
    return joined.select(
        "project_batch",
        "worker_id",
        rep.alias("reported_hours"),
        F.coalesce(logs.hours(F.col("_tot")), F.lit(0.0)).alias("logged_total_hours"),
        core.alias("logged_core_hours"),
        F.when(rep != 0, core / rep).alias("core_to_reported"),
    )


WORKER_UTILIZATION_SQL = (
    f"WITH r AS (SELECT project_batch, worker_id, sum(d_final_hours)::DOUBLE AS rep FROM ({q.typed_rows()}) GROUP BY ALL), "
    f"l AS (SELECT project_batch, worker_id, sum(total_min)::DOUBLE / 60 AS tot, sum(core_min)::DOUBLE / 60 AS core "
    f"FROM ({_LATEST_MINUTES}) GROUP BY ALL) "
    "SELECT coalesce(r.project_batch, l.project_batch) AS project_batch, coalesce(r.worker_id, l.worker_id) AS worker_id, "
    "coalesce(r.rep, 0.0) AS reported_hours, coalesce(l.tot, 0.0) AS logged_total_hours, "
    "coalesce(l.core, 0.0) AS logged_core_hours, CASE WHEN coalesce(r.rep, 0.0) <> 0 THEN coalesce(l.core, 0.0) / r.rep END "
    "AS core_to_reported FROM r FULL OUTER JOIN l ON r.project_batch = l.project_batch AND r.worker_id = l.worker_id"
)


def logged_vs_reported_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, logged form hours minus reported sheet hours, either side may be missing."""
    t = Tables(spark, data_dir)
    reported = typed_assignments(t.project_rows).groupBy("project_batch").agg(F.sum("_final_hours").alias("_rep"))
    reported = reported.withColumn("on_sheet", F.lit(True))
    logged = logs.log_by_batch(t.time_log).select("project_batch", "logged_hours").withColumn("on_log", F.lit(True))
    joined = reported.join(logged, "project_batch", "full")
    rep = F.coalesce(F.col("_rep").cast("double"), F.lit(0.0))
    lg = F.coalesce(F.col("logged_hours"), F.lit(0.0))
    return joined.select(
        "project_batch",
        rep.alias("reported_hours"),
        lg.alias("logged_hours"),
        (lg - rep).alias("gap_hours"),
        F.coalesce(F.col("on_sheet"), F.lit(False)).alias("on_sheet"),
        F.coalesce(F.col("on_log"), F.lit(False)).alias("on_log"),
    )


LOGGED_VS_REPORTED_GAP_SQL = (
    f"WITH r AS (SELECT project_batch, sum(d_final_hours)::DOUBLE AS rep FROM ({q.typed_rows()}) GROUP BY ALL), "
    f"l AS (SELECT project_batch, sum(total_min)::DOUBLE / 60 AS lg FROM ({q.minutes()}) GROUP BY ALL) "
    "SELECT coalesce(r.project_batch, l.project_batch) AS project_batch, coalesce(r.rep, 0.0) AS reported_hours, "
    "coalesce(l.lg, 0.0) AS logged_hours, coalesce(l.lg, 0.0) - coalesce(r.rep, 0.0) AS gap_hours, "
    "r.project_batch IS NOT NULL AS on_sheet, l.project_batch IS NOT NULL AS on_log "
    "FROM r FULL OUTER JOIN l ON r.project_batch = l.project_batch"
)


def activity_mix_by_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per worker and activity: logged hours and share of the worker's total."""
    latest = logs.with_minute_totals(logs.time_log_latest(Tables(spark, data_dir).time_log))
    per_worker = latest.groupBy("worker_id").agg(
        *[F.sum(c).alias(c) for c in MINUTE_COLUMNS], F.sum("_total_min").alias("_tot")
    )
    pairs = F.array(*[F.struct(F.lit(a).alias("activity"), F.col(c).alias("_m")) for a, c in zip(ACTIVITIES, MINUTE_COLUMNS)])
    flat = per_worker.select("worker_id", "_tot", F.inline(pairs))
    return flat.select(
        "worker_id",
        "activity",
        logs.hours(F.col("_m")).alias("hours"),
        F.when(F.col("_tot") != 0, F.col("_m").cast("double") / F.col("_tot").cast("double")).alias("share"),
    )


ACTIVITY_MIX_BY_WORKER_SQL = " UNION ALL ".join(
    f"SELECT worker_id, '{a}' AS activity, sum({c})::DOUBLE / 60 AS hours, "
    f"CASE WHEN sum(total_min) <> 0 THEN sum({c})::DOUBLE / sum(total_min)::DOUBLE END AS share "
    f"FROM ({_LATEST_MINUTES}) GROUP BY worker_id"
    for a, c in zip(ACTIVITIES, MINUTE_COLUMNS)
)


def nonproductive_share_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the share of logged time spent on breaks, downtime and free time."""
    latest = logs.with_minute_totals(logs.time_log_latest(Tables(spark, data_dir).time_log))
    idle = F.col("break_min") + F.col("downtime_min") + F.col("free_min")
    agg = latest.groupBy("project_batch").agg(F.sum("_total_min").alias("_t"), F.sum(idle).alias("_i"))
    return agg.select(
        "project_batch",
        logs.hours(F.col("_t")).alias("total_hours"),
        logs.hours(F.col("_i")).alias("idle_hours"),
        F.when(F.col("_t") != 0, F.col("_i").cast("double") / F.col("_t").cast("double")).alias("idle_share"),
    )


NONPRODUCTIVE_SHARE_BY_BATCH_SQL = (
    "SELECT project_batch, sum(total_min)::DOUBLE / 60 AS total_hours, "
    "sum(break_min + downtime_min + free_min)::DOUBLE / 60 AS idle_hours, "
    "CASE WHEN sum(total_min) <> 0 THEN sum(break_min + downtime_min + free_min)::DOUBLE / sum(total_min)::DOUBLE END "
    f"AS idle_share FROM ({_LATEST_MINUTES}) GROUP BY project_batch"
)


def worker_daily_logged_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged hours per worker and work day, each response once at its latest version."""
    latest = logs.with_minute_totals(logs.time_log_latest(Tables(spark, data_dir).time_log))
    agg = latest.groupBy("worker_id", lenient_date(F.col("work_date")).alias("work_date")).agg(
        F.sum("_total_min").alias("_t"), F.sum("_core_min").alias("_c"), F.count(F.lit(1)).alias("responses")
    )
    return agg.select(
        "worker_id",
        "work_date",
        logs.hours(F.col("_t")).alias("total_hours"),
        logs.hours(F.col("_c")).alias("core_hours"),
        "responses",
    )


WORKER_DAILY_LOGGED_HOURS_SQL = (
    "SELECT worker_id, wd AS work_date, sum(total_min)::DOUBLE / 60 AS total_hours, sum(core_min)::DOUBLE / 60 AS core_hours, "
    f"count(*) AS responses FROM (SELECT *, {q.date('work_date')} AS wd FROM ({_LATEST_MINUTES})) GROUP BY worker_id, wd"
)


#: The tasks' custom field that holds their number of frames.
FRAMES_FIELD_ID = "d3e4f5a6-b7c8-4d9e-8f01-a2b3c4d5e6f7"


def _frame_count(custom_fields: str) -> Column:
    """A task's frames, from a JSON number or the text of a JSON string; null without a count above 0."""
    value = first_field_value(custom_fields, FRAMES_FIELD_ID)
    json = F.try_parse_json(value)
    kind = F.schema_of_variant(json)
    text = F.when(kind == "STRING", F.try_variant_get(json, "$", "string")).when(value.rlike(r"^\s*[-0-9]"), value)
    count = lenient_decimal(text)
    return F.when(kind.isNotNull() & (count > 0), count)


def batch_frame_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames annotated per hour worked, for every batch with tasks that say how many frames they have.

    A task counts once, at its latest entry.
    """
    t = Tables(spark, data_dir)
    order = ["date_updated", "fetched_at", "page_no", "name", "frames"]
    entries = t.tasks.withColumns({"name": key_text("name"), "frames": _frame_count("custom_fields")})
    latest = entries.groupBy("task_id").agg(F.max(F.struct(*order)).alias("_v")).filter("_v.frames IS NOT NULL")
    frames = latest.groupBy(F.col("_v.name").alias("project_batch")).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("_v.frames").cast("double").alias("frames")
    )
    worked = typed_assignments(t.project_rows).groupBy("project_batch").agg(F.sum("_final_hours").cast("double").alias("final_hours"))
    rate = F.when(F.col("final_hours") != 0, F.col("frames") / F.col("final_hours"))
    return frames.join(worked, "project_batch").select(
        "project_batch", "tasks", "frames", "final_hours", rate.alias("frames_per_hour")
    )


_FRAMES = q.first_value(FRAMES_FIELD_ID)
BATCH_FRAME_RATE_SQL = (
    f"WITH v AS (SELECT *, {_FRAMES} AS j FROM tasks), "
    "c AS (SELECT *, CASE WHEN json_valid(j) THEN CASE json_type(j) WHEN 'VARCHAR' THEN json_extract_string(j, '$') "
    "WHEN 'UBIGINT' THEN j WHEN 'BIGINT' THEN j WHEN 'DOUBLE' THEN j END END AS cell FROM v), "
    f"n AS (SELECT *, CASE WHEN {q.num('cell')} > 0 THEN {q.num('cell')} END AS f FROM c), "
    "l AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY date_updated DESC, fetched_at DESC, "
    "page_no DESC, name DESC, f DESC NULLS LAST) = 1), "
    "b AS (SELECT coalesce(name, '') AS project_batch, count(*) AS tasks, sum(f)::DOUBLE AS frames FROM l WHERE f IS NOT NULL GROUP BY 1), "
    f"h AS (SELECT project_batch, sum(d_final_hours)::DOUBLE AS final_hours FROM ({q.typed_rows()}) GROUP BY 1) "
    "SELECT project_batch, tasks, frames, final_hours, CASE WHEN final_hours <> 0 THEN frames / final_hours END AS frames_per_hour "
    "FROM b JOIN h USING (project_batch)"
)
