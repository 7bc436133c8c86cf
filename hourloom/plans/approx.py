"""Approximate summaries and the audit sample.

Sketches keep memory per group bounded no matter how many rows a group
has: distinct workers use a DataSketches HLL (exact while a group is small,
within about 1% beyond), quantiles use Spark's Greenwald-Khanna summary.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions.text import key_text
from hourloom.operators import spans
from hourloom.operators.cleaning import typed_assignments
from hourloom.operators.ranking import top_k_per_group
from hourloom.sources.tables import Tables

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_workers_by_project_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct workers per project and month; the blank worker counts as one.

    Sketches pass over empty strings, hence the prefix.
    """
    months = spans.prorated_assignments(Tables(spark, data_dir).project_rows)
    return months.groupBy("project", "report_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "worker_id"), HLL_LG_K)).alias("workers")
    )


def approx_hours_quantiles_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-assignment final hours."""
    rows = typed_assignments(Tables(spark, data_dir).project_rows).withColumn(
        "_h", F.col("_final_hours").cast("double")
    )
    agg = rows.groupBy("project").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_h", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "project", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_heavy_batches(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Batches holding at least ``threshold`` of all assignment rows.

    Counts are exact (partial-aggregated per batch); the total row count is
    a scalar subquery, so nothing passes through the Spark driver.
    """
    rows = Tables(spark, data_dir).project_rows.select(key_text("project_batch").alias("project_batch"))
    counts = rows.groupBy("project_batch").agg(F.count(F.lit(1)).alias("rows"))
    total = rows.select(F.count(F.lit(1))).scalar()
    with_total = counts.withColumn("_n", total)
    heavy = with_total.filter(F.col("rows") >= F.lit(threshold) * F.col("_n"))
    return heavy.select("project_batch", "rows", (F.col("rows") / F.col("_n")).alias("share"))


def stratified_accuracy_sample(
    spark: SparkSession, data_dir: str, per_lead: int = 20, seed: int | None = None
) -> DataFrame:
    """Up to ``per_lead`` assignments per delivery lead, uniformly at random.

    Every row gets an independent uniform key and each lead keeps its
    smallest keys, which makes every subset of that size equally likely.
    The cut runs in two salted phases so a lead with most of the rows is
    spread over many tasks.
    """
    seed = random.randrange(1 << 31) if seed is None else seed
    rows = typed_assignments(Tables(spark, data_dir).project_rows).withColumn("_key", F.rand(seed))
    picked = top_k_per_group(rows, ["dl"], [F.asc("_key")], per_lead, salt_col=F.col("_key"), rank_col="_pick")
    return picked.select(
        "dl",
        "project_batch",
        "worker_id",
        "work_type",
        F.col("accuracy").alias("accuracy_cell"),
        F.col("_merged_ratio").cast("double").alias("accuracy"),
    )
