"""Monthly effort analytics over prorated assignments.

Every job here starts from the valid assignments split by calendar month
(``spans.prorated_assignments``).  The split runs inside the scan stage and
the aggregations are partial-aggregated before their shuffle, so each job
is one scan and one (or two) small shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourloom.operators import lookup, spans
from hourloom.operators.cleaning import is_remote, typed_assignments
from hourloom.operators.ranking import dense_ranks, top_k_per_group
from hourloom.plans import sql_fragments as q
from hourloom.plans.workspace import stored
from hourloom.sources.tables import Tables


def _months(spark: SparkSession, data_dir: str, prorate_all: bool = False) -> DataFrame:
    return spans.prorated_assignments(Tables(spark, data_dir).project_rows, prorate_all=prorate_all)


_M = f"({q.month_rows()})"


def worker_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorated hours each worker put into each batch each month."""
    return _months(spark, data_dir).groupBy("report_month", "project_batch", "worker_id").agg(
        F.sum("effective_hours").alias("effective_hours"),
        F.sum("final_hours").alias("final_hours"),
        F.count(F.lit(1)).alias("assignment_rows"),
    )


WORKER_MONTH_HOURS_SQL = (
    "SELECT report_month, project_batch, worker_id, sum(p_effective) AS effective_hours, "
    f"sum(p_final) AS final_hours, count(*) AS assignment_rows FROM {_M} GROUP BY ALL"
)


def batch_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorated hours and head count per batch and month."""
    return _months(spark, data_dir).groupBy("report_month", "project_batch").agg(
        F.sum("effective_hours").alias("effective_hours"),
        F.sum("final_hours").alias("final_hours"),
        F.countDistinct("worker_id").alias("workers"),
    )


BATCH_MONTH_HOURS_SQL = (
    "SELECT report_month, project_batch, sum(p_effective) AS effective_hours, sum(p_final) AS final_hours, "
    f"count(DISTINCT worker_id) AS workers FROM {_M} GROUP BY ALL"
)


def industry_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorated final hours per decoded industry and month.

    Hours are first summed per month and batch, then the batch's industry
    labels are joined and expanded, so the join sees one row per batch-month.
    """
    t = Tables(spark, data_dir)
    per_batch = spans.prorated_assignments(t.project_rows).groupBy("report_month", "project_batch").agg(
        F.sum("final_hours").alias("_h")
    )
    labels = lookup.batch_labels(lookup.industry_dimension(t.tasks, t.field_defs)).select("project_batch", "labels")
    joined = lookup.explode_labels(per_batch.join(labels, "project_batch", "left"))
    return joined.groupBy("report_month", "industry_type").agg(
        F.sum(F.col("_h") * F.col("_k")).alias("final_hours"),
        F.countDistinct("project_batch").alias("batches"),
    )


INDUSTRY_MONTH_HOURS_SQL = (
    "SELECT report_month, coalesce(d.industry_type, 'Not Set') AS industry_type, sum(p_final) AS final_hours, "
    f"count(DISTINCT m.project_batch) AS batches FROM {_M} m LEFT JOIN ({q.dimension()}) d "
    "ON m.project_batch = d.project_batch GROUP BY ALL"
)


def client_month_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing and final hours per client and month, billing prorated like hours."""
    return _months(spark, data_dir, prorate_all=True).groupBy("report_month", "client_source").agg(
        F.sum("billing_hours").alias("billing_hours"), F.sum("final_hours").alias("final_hours")
    )


CLIENT_MONTH_BILLING_SQL = (
    "SELECT report_month, client_source, sum(p_billing) AS billing_hours, sum(p_final) AS final_hours "
    f"FROM {_M} GROUP BY ALL"
)


def dl_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery lead and month: prorated hours, distinct workers and batches."""
    # The two distinct counts copy their input rows, so these are summed up by worker and batch first.
    pairs = _months(spark, data_dir).groupBy("report_month", "dl", "worker_id", "project_batch").agg(
        F.sum("final_hours").alias("final_hours"), F.sum("effective_hours").alias("effective_hours")
    )
    return pairs.groupBy("report_month", "dl").agg(
        F.sum("final_hours").alias("final_hours"),
        F.sum("effective_hours").alias("effective_hours"),
        F.countDistinct("worker_id").alias("workers"),
        F.countDistinct("project_batch").alias("batches"),
    )


DL_MONTH_SUMMARY_SQL = (
    "SELECT report_month, dl, sum(p_final) AS final_hours, sum(p_effective) AS effective_hours, "
    f"count(DISTINCT worker_id) AS workers, count(DISTINCT project_batch) AS batches FROM {_M} GROUP BY ALL"
)


def project_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorated effective and final hours per project and month."""
    return _months(spark, data_dir).groupBy("report_month", "project").agg(
        F.sum("effective_hours").alias("effective_hours"), F.sum("final_hours").alias("final_hours")
    )


PROJECT_MONTH_HOURS_SQL = (
    "SELECT report_month, project, sum(p_effective) AS effective_hours, sum(p_final) AS final_hours "
    f"FROM {_M} GROUP BY ALL"
)


def tool_type_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorated final hours per annotation tool text and month."""
    return _months(spark, data_dir).groupBy("report_month", "tool_type").agg(
        F.sum("final_hours").alias("final_hours"), F.count(F.lit(1)).alias("assignment_rows")
    )


TOOL_TYPE_MONTH_HOURS_SQL = (
    "SELECT report_month, tool_type, sum(p_final) AS final_hours, count(*) AS assignment_rows "
    f"FROM {_M} GROUP BY ALL"
)


def resource_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, prorated final hours of remote versus in-house staff."""
    df = _months(spark, data_dir).withColumn("_remote", is_remote("resource_type"))
    agg = df.groupBy("report_month").agg(
        F.sum(F.when(F.col("_remote"), F.col("final_hours")).otherwise(0.0)).alias("remote_hours"),
        F.sum(F.when(~F.col("_remote"), F.col("final_hours")).otherwise(0.0)).alias("inhouse_hours"),
    )
    total = F.col("remote_hours") + F.col("inhouse_hours")
    return agg.withColumn("remote_share", F.when(total != 0, F.col("remote_hours") / total))


RESOURCE_MIX_BY_MONTH_SQL = (
    "SELECT report_month, remote_hours, inhouse_hours, "
    "CASE WHEN remote_hours + inhouse_hours <> 0 THEN remote_hours / (remote_hours + inhouse_hours) END AS remote_share "
    f"FROM (SELECT report_month, coalesce(sum(p_final) FILTER (WHERE {q.fold('resource_type')} = 'REMOTE'), 0.0) AS remote_hours, "
    f"coalesce(sum(p_final) FILTER (WHERE {q.fold('resource_type')} <> 'REMOTE'), 0.0) AS inhouse_hours "
    f"FROM {_M} GROUP BY ALL)"
)


def bonus_penalty_by_worker_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bonus, penalty and net adjustment per worker, booked in the completion month."""
    df = typed_assignments(Tables(spark, data_dir).project_rows).filter(spans.is_valid_span())
    agg = df.groupBy(F.date_format(spans.END, "yyyy-MM").alias("completion_month"), "worker_id").agg(
        F.sum("_bonus").alias("_b"),
        F.sum("_penalty").alias("_p"),
        F.count(F.when((F.col("_bonus") != 0) | (F.col("_penalty") != 0), 1)).alias("adjusted_rows"),
    )
    return agg.select(
        "completion_month",
        "worker_id",
        F.col("_b").cast("double").alias("bonus"),
        F.col("_p").cast("double").alias("penalty"),
        (F.col("_b") - F.col("_p")).cast("double").alias("net_adjustment"),
        "adjusted_rows",
    )


BONUS_PENALTY_BY_WORKER_MONTH_SQL = (
    "SELECT strftime(e, '%Y-%m') AS completion_month, worker_id, sum(d_bonus)::DOUBLE AS bonus, "
    "sum(d_penalty)::DOUBLE AS penalty, (sum(d_bonus) - sum(d_penalty))::DOUBLE AS net_adjustment, "
    f"count(*) FILTER (WHERE d_bonus <> 0 OR d_penalty <> 0) AS adjusted_rows FROM ({q.valid_rows()}) GROUP BY ALL"
)


def accuracy_by_worker_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per worker and month, plain and hours-weighted mean accuracy."""
    df = _months(spark, data_dir).withColumn("_acc", F.col("_merged_ratio").cast("double"))
    agg = df.groupBy("report_month", "worker_id").agg(
        (F.sum("_merged_ratio").cast("double") / F.count(F.lit(1))).alias("mean_accuracy"),
        F.sum(F.col("_acc") * F.col("final_hours")).alias("_wsum"),
        F.sum("final_hours").alias("_h"),
        F.count(F.lit(1)).alias("assignment_rows"),
    )
    return agg.select(
        "report_month",
        "worker_id",
        "mean_accuracy",
        F.when(F.col("_h") != 0, F.col("_wsum") / F.col("_h")).alias("weighted_accuracy"),
        "assignment_rows",
    )


ACCURACY_BY_WORKER_MONTH_SQL = (
    "SELECT report_month, worker_id, sum(merged_ratio)::DOUBLE / count(*) AS mean_accuracy, "
    "CASE WHEN sum(p_final) <> 0 THEN sum(merged_ratio::DOUBLE * p_final) / sum(p_final) END AS weighted_accuracy, "
    f"count(*) AS assignment_rows FROM {_M} GROUP BY ALL"
)


def top_workers_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` workers with the most prorated final hours in each month."""
    hours = (
        _months(spark, data_dir)
        .filter(F.col("worker_id") != "")
        .groupBy("report_month", "worker_id")
        .agg(F.sum("final_hours").alias("final_hours"))
    )
    ranked = top_k_per_group(
        hours, ["report_month"], [F.desc("final_hours"), F.asc("worker_id")], k, salt_col="worker_id"
    )
    return ranked.select("report_month", F.col("rank").cast("int").alias("rank"), "worker_id", "final_hours")


TOP_WORKERS_BY_MONTH_SQL = (
    "SELECT report_month, rank::INTEGER AS rank, worker_id, final_hours FROM ("
    "SELECT *, row_number() OVER (PARTITION BY report_month ORDER BY final_hours DESC, worker_id) AS rank "
    f"FROM (SELECT report_month, worker_id, sum(p_final) AS final_hours FROM {_M} WHERE worker_id <> '' GROUP BY ALL)) "
    "WHERE rank <= 10"
)


def cumulative_batch_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and month, prorated final hours and the running total.

    The window is partitioned by batch over its months, so a partition
    holds at most one row per calendar month however large the batch is.
    """
    per_month = _months(spark, data_dir).groupBy("project_batch", "report_month").agg(
        F.sum("final_hours").alias("month_hours")
    )
    w = Window.partitionBy("project_batch").orderBy("report_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_month.withColumn("cumulative_hours", F.sum("month_hours").over(w))


CUMULATIVE_BATCH_HOURS_SQL = (
    "SELECT project_batch, report_month, month_hours, sum(month_hours) OVER (PARTITION BY project_batch "
    "ORDER BY report_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_hours FROM "
    f"(SELECT project_batch, report_month, sum(p_final) AS month_hours FROM {_M} GROUP BY ALL)"
)


def month_over_month_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and month, hours against the previous calendar month."""
    per_month = _months(spark, data_dir).groupBy("project", "_month").agg(F.sum("final_hours").alias("hours"))
    previous = per_month.select(
        "project",
        F.add_months("_month", 1).alias("_month"),
        F.col("hours").alias("_prev"),
    )
    joined = per_month.join(previous, ["project", "_month"], "left")
    prev = F.coalesce(F.col("_prev"), F.lit(0.0))
    change = F.col("hours") - prev
    return joined.select(
        "project",
        F.date_format("_month", "yyyy-MM").alias("report_month"),
        "hours",
        prev.alias("previous_hours"),
        change.alias("change"),
        F.when(prev != 0, change / prev).alias("change_ratio"),
    )


MONTH_OVER_MONTH_PROJECT_HOURS_SQL = (
    f"WITH h AS (SELECT project, m, sum(p_final) AS hours FROM {_M} GROUP BY ALL) "
    "SELECT a.project, strftime(a.m, '%Y-%m') AS report_month, a.hours, coalesce(b.hours, 0.0) AS previous_hours, "
    "a.hours - coalesce(b.hours, 0.0) AS change, "
    "CASE WHEN coalesce(b.hours, 0.0) <> 0 THEN (a.hours - b.hours) / b.hours END AS change_ratio "
    "FROM h a LEFT JOIN h b ON a.project = b.project AND b.m = (a.m - INTERVAL 1 MONTH)::DATE"
)


def industry_client_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hours by industry and client with per-industry subtotals and a total."""
    t = Tables(spark, data_dir)
    rows = typed_assignments(t.project_rows)
    per_batch = rows.groupBy("project_batch", "client_source").agg(F.sum("_final_hours").alias("_h"))
    labels = lookup.batch_labels(lookup.industry_dimension(t.tasks, t.field_defs)).select("project_batch", "labels")
    joined = lookup.explode_labels(per_batch.join(labels, "project_batch", "left"))
    rolled = joined.rollup("industry_type", "client_source").agg(
        F.sum(F.col("_h") * F.col("_k")).cast("double").alias("final_hours"),
        F.countDistinct("project_batch").alias("batches"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "industry_type", "client_source", "final_hours", "batches"
    )


INDUSTRY_CLIENT_ROLLUP_SQL = (
    "SELECT (CASE grouping(industry, client_source) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END)::INTEGER AS level, "
    "industry AS industry_type, client_source, sum(d_final_hours)::DOUBLE AS final_hours, "
    f"count(DISTINCT project_batch) AS batches FROM (SELECT r.*, coalesce(d.industry_type, 'Not Set') AS industry "
    f"FROM ({q.typed_rows()}) r LEFT JOIN ({q.dimension()}) d ON r.project_batch = d.project_batch) "
    "GROUP BY ROLLUP (industry, client_source)"
)


def worker_accuracy_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each project, workers ranked densely by mean merged accuracy."""
    rows = typed_assignments(Tables(spark, data_dir).project_rows).filter(F.col("worker_id") != "")
    agg = rows.groupBy("project", "worker_id").agg(
        (F.sum("_merged_ratio").cast("double") / F.count(F.lit(1))).alias("mean_accuracy"),
        F.count(F.lit(1)).alias("assignment_rows"),
        # Doubles differ in the last digit for equal means; this quotient doesn't.
        (F.sum("_merged_ratio").cast("decimal(18,4)") / F.count(F.lit(1)).cast("decimal(12,0)")).alias("_exact"),
    )
    ranked = dense_ranks(stored(agg, "worker_accuracy"), ["project"], "_exact")
    return ranked.select("project", "worker_id", "mean_accuracy", "assignment_rows", F.col("rank").cast("int").alias("accuracy_rank"))


WORKER_ACCURACY_RANK_SQL = (
    "SELECT project, worker_id, mean_accuracy, assignment_rows, "
    "dense_rank() OVER (PARTITION BY project ORDER BY exact DESC)::INTEGER AS accuracy_rank FROM "
    "(SELECT project, worker_id, sum(merged_ratio)::DOUBLE / count(*) AS mean_accuracy, count(*) AS assignment_rows, "
    "(sum(merged_ratio) * 10000)::HUGEINT * 1000000000000000 // count(*) AS exact "
    f"FROM ({q.typed_rows()}) WHERE worker_id <> '' GROUP BY ALL)"
)


def billing_efficiency_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, billed hours against final worked hours."""
    rows = typed_assignments(Tables(spark, data_dir).project_rows)
    agg = rows.groupBy("client_source").agg(
        F.sum("_billing_hours").cast("double").alias("billing_hours"),
        F.sum("_final_hours").cast("double").alias("final_hours"),
        F.countDistinct("project_batch").alias("batches"),
    )
    return agg.select(
        "client_source",
        "billing_hours",
        "final_hours",
        F.when(F.col("final_hours") != 0, F.col("billing_hours") / F.col("final_hours")).alias("billing_ratio"),
        "batches",
    )


BILLING_EFFICIENCY_BY_CLIENT_SQL = (
    "SELECT client_source, billing_hours, final_hours, "
    "CASE WHEN final_hours <> 0 THEN billing_hours / final_hours END AS billing_ratio, batches FROM "
    "(SELECT client_source, sum(d_billing_hours)::DOUBLE AS billing_hours, sum(d_final_hours)::DOUBLE AS final_hours, "
    f"count(DISTINCT project_batch) AS batches FROM ({q.typed_rows()}) GROUP BY ALL)"
)
