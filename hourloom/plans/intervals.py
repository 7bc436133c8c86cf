"""Calendar-day analyses of workers' valid assignment spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourloom.operators import intervals, spans
from hourloom.plans import sql_fragments as q
from hourloom.sources.tables import Tables


def _worker_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spans.valid_spans(Tables(spark, data_dir).project_rows)
    return df.filter(F.col("worker_id") != "")


def worker_overlap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per worker, days booked on two or more different batches, and the most at once.

    Spans are first merged per worker and batch (so repeats and several
    spans of one batch count once), then the merged segments are counted
    per worker and day.
    """
    df = _worker_spans(spark, data_dir).filter(F.col("project_batch") != "")
    segments = intervals.covered_segments(df, ["worker_id", "project_batch"])
    runs = intervals.coverage_runs(segments, ["worker_id"], "seg_start", "seg_end")
    busy = runs.filter((F.col("covering") >= 2) & F.col("next_day").isNotNull())
    agg = busy.groupBy("worker_id").agg(
        F.sum(F.datediff("next_day", "day")).cast("long").alias("overlap_days"),
        F.max("covering").cast("int").alias("max_batches"),
    )
    return agg


_DAYS = (
    f"(SELECT DISTINCT worker_id, project_batch, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS d "
    f"FROM ({q.valid_rows()}) WHERE worker_id <> '')"
)

WORKER_OVERLAP_DAYS_SQL = (
    "SELECT worker_id, count(*) AS overlap_days, max(n)::INTEGER AS max_batches FROM ("
    f"SELECT worker_id, d, count(*) AS n FROM {_DAYS} WHERE project_batch <> '' GROUP BY worker_id, d) "
    "WHERE n >= 2 GROUP BY worker_id"
)


def worker_active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per worker, maximal runs of consecutive days covered by any valid span.

    Each span's start is an event day of its worker, so a span is placed in
    its period by an equi-join on (worker, day) with the event table.
    """
    df = _worker_spans(spark, data_dir)
    runs = intervals.coverage_runs(df, ["worker_id"])
    w = Window.partitionBy("worker_id").orderBy("day")
    prev = F.coalesce(F.lag("covering").over(w), F.lit(0))
    marked = runs.withColumn("_opens", (F.col("covering") > 0) & (prev == 0))
    marked = marked.withColumn(
        "_period", F.sum(F.col("_opens").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    periods = marked.filter(F.col("covering") > 0).groupBy("worker_id", "_period").agg(
        F.min("day").alias("period_start"), F.date_sub(F.max("next_day"), 1).alias("period_end")
    )
    starts = df.select("worker_id", "project_batch", F.col("start_date").alias("day")).distinct()
    placed = starts.join(marked.select("worker_id", "day", "_period"), ["worker_id", "day"])
    batches = placed.groupBy("worker_id", "_period").agg(F.countDistinct("project_batch").alias("batches"))
    out = periods.join(batches, ["worker_id", "_period"], "left")
    return out.select(
        "worker_id",
        "period_start",
        "period_end",
        (F.datediff("period_end", "period_start") + 1).cast("int").alias("days"),
        F.coalesce(F.col("batches"), F.lit(0)).alias("batches"),
    )


WORKER_ACTIVE_PERIODS_SQL = (
    "WITH d AS (SELECT DISTINCT worker_id, d FROM " + _DAYS + "), "
    "g AS (SELECT worker_id, d, d - (row_number() OVER (PARTITION BY worker_id ORDER BY d))::INTEGER AS grp FROM d), "
    "p AS (SELECT worker_id, min(d) AS period_start, max(d) AS period_end FROM g GROUP BY worker_id, grp) "
    "SELECT p.worker_id, p.period_start, p.period_end, ((p.period_end - p.period_start) + 1)::INTEGER AS days, "
    "count(DISTINCT v.project_batch) AS batches FROM p JOIN "
    f"(SELECT * FROM ({q.valid_rows()}) WHERE worker_id <> '') v "
    "ON v.worker_id = p.worker_id AND v.s BETWEEN p.period_start AND p.period_end GROUP BY ALL"
)
