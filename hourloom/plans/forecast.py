"""Forward-looking and anomaly analyses built from the monthly and daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourloom.functions.dates import lenient_date
from hourloom.functions.text import key_text
from hourloom.operators import logs, spans
from hourloom.plans.workspace import stored
from hourloom.sources.tables import Tables


def project_hours_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast each project's prorated final hours for the next ``horizon`` months.

    All projects are forecast from the same month, the last one with any
    hours.  The monthly history is densified (months without rows count 0)
    from the project's first month to that one.  A least-squares trend over
    all of it gives the forecast, floored at 0; the mean of
    the last three months is returned alongside as a naive baseline.
    Everything is per-project aggregation over at most one row per month.
    """
    per_month = spans.prorated_assignments(Tables(spark, data_dir).project_rows).groupBy("project", "_month").agg(
        F.sum("final_hours").alias("hours")
    )
    per_month = stored(per_month, "project_hours_forecast")
    last = F.lit(per_month.agg(F.max("_month")).first()[0]).cast("date").alias("_last")
    bounds = per_month.groupBy("project").agg(F.min("_month").alias("_first")).select("*", last)
    dense = bounds.select(
        "project", "_last", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    ).join(per_month, ["project", "_month"], "left")
    dense = dense.withColumn("hours", F.coalesce("hours", F.lit(0.0))).withColumn(
        "_age", F.months_between("_last", "_month").cast("int")
    )
    dense = dense.withColumn("_x", F.months_between("_month", F.lit("2000-01-01").cast("date")).cast("double"))
    fit = dense.groupBy("project", "_last").agg(
        F.regr_slope("hours", "_x").alias("trend_slope"),
        F.regr_intercept("hours", "_x").alias("_intercept"),
        F.avg(F.when(F.col("_age") < 3, F.col("hours"))).alias("recent_average"),
        F.count(F.lit(1)).alias("history_months"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    month = F.add_months("_last", F.col("months_ahead"))
    x = F.months_between(month, F.lit("2000-01-01").cast("date"))
    trend = F.col("_intercept") + F.col("trend_slope") * x
    forecast = F.greatest(F.coalesce(trend, F.col("recent_average")), F.lit(0.0))
    return ahead.select(
        "project",
        F.date_format(month, "yyyy-MM").alias("forecast_month"),
        F.col("months_ahead").cast("int").alias("months_ahead"),
        forecast.alias("forecast_hours"),
        F.coalesce(F.col("trend_slope"), F.lit(0.0)).alias("trend_slope"),
        "recent_average",
        "history_months",
    )


def logged_hours_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Score each worker-day-batch of logged hours against the worker's and batch's pattern.

    Worker pattern: median and median absolute deviation of the worker's
    daily logged hours (robust to the anomalies being scored); a worker with
    the same hours on most days is measured by the mean absolute deviation.  Batch
    pattern: mean and standard deviation of worker-day hours on the batch.
    A row is flagged when either score exceeds ``threshold``.  ``on_sheet``
    tells whether the batch text appears on any assignment.
    """
    t = Tables(spark, data_dir)
    latest = logs.with_minute_totals(logs.time_log_latest(t.time_log)).withColumn(
        "work_date", lenient_date(F.col("work_date"))
    )
    daily = latest.filter(F.col("work_date").isNotNull()).groupBy("worker_id", "project_batch", "work_date").agg(
        logs.hours(F.sum("_total_min")).alias("hours")
    )
    per_worker_day = daily.groupBy("worker_id", "work_date").agg(F.sum("hours").alias("_day_hours"))
    worker_median = per_worker_day.groupBy("worker_id").agg(
        F.percentile_approx("_day_hours", 0.5, 10000).alias("worker_median")
    )
    deviations = per_worker_day.join(worker_median, "worker_id").withColumn(
        "_dev", F.abs(F.col("_day_hours") - F.col("worker_median"))
    )
    worker_pattern = deviations.groupBy("worker_id", "worker_median").agg(
        F.percentile_approx("_dev", 0.5, 10000).alias("worker_mad"), F.avg("_dev").alias("_mean_dev")
    )
    batch_pattern = daily.groupBy("project_batch").agg(
        F.avg("hours").alias("batch_mean"), F.stddev_samp("hours").alias("batch_std")
    )
    sheet = t.project_rows.select(key_text("project_batch").alias("project_batch")).distinct().withColumn(
        "on_sheet", F.lit(True)
    )
    scored = (
        daily.join(per_worker_day, ["worker_id", "work_date"])
        .join(worker_pattern, "worker_id")
        .join(batch_pattern, "project_batch")
        .join(sheet, "project_batch", "left")
    )
    # Each deviation is scaled to equal the standard deviation of normally distributed hours.
    scale = F.when(F.col("worker_mad") > 0, 1.4826 * F.col("worker_mad")).when(F.col("_mean_dev") > 0, 1.2533 * F.col("_mean_dev"))
    worker_score = F.coalesce((F.col("_day_hours") - F.col("worker_median")) / scale, F.lit(0.0))
    batch_score = F.when(F.col("batch_std") > 0, (F.col("hours") - F.col("batch_mean")) / F.col("batch_std"))
    out = scored.select(
        "worker_id",
        "work_date",
        "project_batch",
        "hours",
        F.col("_day_hours").alias("day_hours"),
        "worker_median",
        "worker_mad",
        worker_score.alias("worker_score"),
        "batch_mean",
        "batch_std",
        batch_score.alias("batch_score"),
        F.coalesce(F.col("on_sheet"), F.lit(False)).alias("on_sheet"),
    )
    flag = (F.abs(F.coalesce("worker_score", F.lit(0.0))) > threshold) | (
        F.abs(F.coalesce("batch_score", F.lit(0.0))) > threshold
    )
    return out.withColumn("is_anomaly", flag)
