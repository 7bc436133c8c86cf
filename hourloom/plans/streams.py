"""The streaming jobs run over the landed time log until it is drained.

Each function starts its stream with an available-now trigger over
``<data_dir>/time_log.parquet``, waits until everything that has landed is
processed, and returns the job's output table.  Output and progress go to
a fresh folder under the session's shared checkpoint folder (or ``base``).
Run the functions in ``hourloom.streaming.jobs`` directly to keep a job
polling, or to resume one from its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.plans import sql_fragments as q
from hourloom.plans.workspace import run_dir
from hourloom.sources.tables import Tables
from hourloom.streaming import jobs


def _log_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/time_log.parquet"


def time_log_stream_ingest(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Upsert the time log, as a stream, into a table keyed by response id."""
    folder = run_dir(spark, "time_log_stream_ingest", base)
    jobs.ingest_time_log(spark, _log_path(data_dir), f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return jobs.read_log_table(spark, f"{folder}/table")


def streaming_batch_log_totals(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Per-batch logged hours kept current as responses and their edits stream in."""
    folder = run_dir(spark, "streaming_batch_log_totals", base)
    jobs.batch_log_totals(
        spark, _log_path(data_dir), f"{folder}/log", f"{folder}/totals", f"{folder}/checkpoint"
    ).awaitTermination()
    return jobs.read_batch_totals(spark, f"{folder}/totals")


def streaming_worker_daily_minutes(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Per worker and submission day, minutes logged in responses that arrive in time, edits replacing what they edit."""
    folder = run_dir(spark, "streaming_worker_daily_minutes", base)
    jobs.worker_daily_minutes(
        spark, _log_path(data_dir), f"{folder}/log", f"{folder}/totals", f"{folder}/checkpoint"
    ).awaitTermination()
    return jobs.read_daily_minutes(spark, f"{folder}/totals")


# For a log that lands at once, so that no response is late.
STREAMING_WORKER_DAILY_MINUTES_SQL = (
    "SELECT worker_id, submitted_at::DATE AS day, date_trunc('day', submitted_at) AS window_start, "
    "date_trunc('day', submitted_at) + INTERVAL 1 DAY AS window_end, sum(total_min)::DOUBLE AS logged_minutes, "
    f"count(*) AS responses FROM ({q.minutes('(' + q.latest_log() + ')')}) GROUP BY ALL"
)


def streaming_unmatched_log_alerts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Alerts for streamed responses naming a batch that is on no assignment."""
    folder = run_dir(spark, "streaming_unmatched_log_alerts", base)
    rows = Tables(spark, data_dir).project_rows
    jobs.unmatched_log_alerts(
        spark, _log_path(data_dir), rows, f"{folder}/alerts", f"{folder}/checkpoint"
    ).awaitTermination()
    return jobs.read_alerts(spark, f"{folder}/alerts")


def streaming_log_corrections(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """What each edited form response changed: its batch and hours before and after."""
    folder = run_dir(spark, "streaming_log_corrections", base)
    jobs.log_corrections(
        spark, _log_path(data_dir), f"{folder}/versions", f"{folder}/corrections", f"{folder}/checkpoint"
    ).awaitTermination()
    return jobs.read_corrections(spark, f"{folder}/corrections")


STREAMING_LOG_CORRECTIONS_SQL = (
    "WITH p AS (SELECT * EXCLUDE (_pos) FROM (SELECT *, row_number() OVER () AS _pos FROM time_log) "
    "QUALIFY row_number() OVER (PARTITION BY response_id, submitted_at ORDER BY _pos DESC) = 1), "
    "v AS (SELECT response_id, submitted_at, lag(submitted_at) OVER w AS replaced_at, lag(project_batch) OVER w AS batch_before, "
    "project_batch AS batch_after, lag(total_min) OVER w::DOUBLE / 60 AS hours_before, total_min::DOUBLE / 60 AS hours_after "
    f"FROM ({q.minutes('p')}) WINDOW w AS (PARTITION BY response_id ORDER BY submitted_at)) "
    "SELECT * FROM v WHERE replaced_at IS NOT NULL"
)


def streaming_log_sittings(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Each worker's sittings: form submissions with at most half an hour between them."""
    folder = run_dir(spark, "streaming_log_sittings", base)
    jobs.log_sittings(
        spark, _log_path(data_dir), f"{folder}/submissions", f"{folder}/sittings", f"{folder}/checkpoint"
    ).awaitTermination()
    return jobs.read_sittings(spark, f"{folder}/submissions", f"{folder}/sittings")


STREAMING_LOG_SITTINGS_SQL = (
    f"WITH s AS (SELECT response_id, worker_id, submitted_at AS ts, {q.date('work_date')} AS wd FROM time_log "
    "WHERE coalesce(worker_id, '') <> ''), "
    "o AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY worker_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens FROM s), "
    "n AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY worker_id ORDER BY ts) AS sitting FROM o) "
    "SELECT worker_id, min(ts) AS sitting_start, max(ts) AS sitting_end, count(DISTINCT response_id) AS responses, "
    "count(DISTINCT wd) AS work_days FROM n GROUP BY worker_id, sitting"
)
