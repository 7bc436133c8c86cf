"""Distinct workers over time and clients, from summaries stored once.

Head counts can't be added up, as most workers are active in many months
and for several clients.  Exact counts merge bitmaps of numbered workers;
estimates of shared workers intersect small sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions.dates import month_label, months_touched
from hourloom.operators import spans
from hourloom.operators.cleaning import typed_assignments
from hourloom.plans import sql_fragments as q
from hourloom.plans.workspace import stored
from hourloom.sources.tables import Tables

#: A theta sketch keeps up to 2^14 workers exactly; beyond, it errs by about 0.8 %.
THETA_LG_K = 14


def _active_workers(project_rows: DataFrame) -> DataFrame:
    """Assignments with a valid span and a worker."""
    return typed_assignments(project_rows).filter(spans.is_valid_span() & (F.col("worker_id") != ""))


def monthly_workers(project_rows: DataFrame) -> DataFrame:
    """Who was active for each client and month, as stored bitmaps.

    Workers are numbered once; ``bucket`` says which 32,768 of the numbers a
    bitmap covers.
    """
    active = _active_workers(project_rows)
    numbers = active.select("worker_id").distinct().withColumn("number", F.monotonically_increasing_id())
    numbers = stored(numbers, "worker_numbers")
    months = active.select("client_source", "worker_id", F.explode(months_touched(F.col(spans.START), F.col(spans.END))).alias("month"))
    numbered = months.distinct().join(numbers, "worker_id")
    bitmaps = numbered.groupBy("month", "client_source", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("workers")
    )
    return stored(bitmaps, "monthly_workers")


def headcounts(months: DataFrame) -> DataFrame:
    """Distinct workers per month, quarter and year, by client and (client null) overall."""
    year = F.year("month").cast("string")
    labels = {"month": month_label("month"), "quarter": F.concat(year, F.lit("-Q"), F.quarter("month").cast("string")), "year": year}
    periods = F.array(*[F.struct(F.lit(kind).alias("period_type"), label.alias("period")) for kind, label in labels.items()])
    clients = F.array("client_source", F.lit(None).cast("string"))
    each = months.select(F.explode(periods).alias("p"), "client_source", "bucket", "workers")
    each = each.select("p.*", F.explode(clients).alias("client_source"), "bucket", "workers")
    merged = each.groupBy("period_type", "period", "client_source", "bucket").agg(F.bitmap_or_agg("workers").alias("workers"))
    return merged.groupBy("period_type", "period", "client_source").agg(F.sum(F.bitmap_count("workers")).alias("workers"))


def headcount_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active workers per month, quarter and year, by client and overall."""
    return headcounts(monthly_workers(Tables(spark, data_dir).project_rows))


HEADCOUNT_BY_PERIOD_SQL = (
    f"WITH m AS (SELECT DISTINCT client_source, worker_id, m FROM ({q.month_rows()}) WHERE worker_id <> ''), "
    "p AS (SELECT 'month' AS period_type, strftime(m, '%Y-%m') AS period, client_source, worker_id FROM m "
    "UNION ALL SELECT 'quarter', year(m) || '-Q' || quarter(m), client_source, worker_id FROM m "
    "UNION ALL SELECT 'year', year(m)::VARCHAR, client_source, worker_id FROM m) "
    "SELECT period_type, period, client_source, count(DISTINCT worker_id) AS workers FROM p GROUP BY ALL "
    "UNION ALL SELECT period_type, period, NULL, count(DISTINCT worker_id) FROM p GROUP BY 1, 2"
)


def client_year_sketches(project_rows: DataFrame) -> DataFrame:
    """One stored sketch of the workers that served each client in each year."""
    served = _active_workers(project_rows).filter("client_source <> ''")
    years = F.sequence(F.year(spans.START), F.year(spans.END))
    each = served.select("client_source", "worker_id", F.explode(years).alias("year"))
    sketches = each.groupBy("year", "client_source").agg(F.theta_sketch_agg("worker_id", THETA_LG_K).alias("workers"))
    return stored(sketches, "client_year_sketches")


def approx_shared_workers_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many workers every two clients share in a year, and how many serve just one of them.

    All pairs are answered from one sketch per client and year.
    """
    sketches = client_year_sketches(Tables(spark, data_dir).project_rows)
    a = sketches.select("year", F.col("client_source").alias("client_a"), F.col("workers").alias("a"))
    b = sketches.select("year", F.col("client_source").alias("client_b"), F.col("workers").alias("b"))
    pairs = a.join(b, "year").filter("client_a < client_b")
    return pairs.select(
        "year",
        "client_a",
        "client_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared_workers"),
        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("only_a"),
        F.theta_sketch_estimate(F.theta_difference("b", "a")).alias("only_b"),
    )
