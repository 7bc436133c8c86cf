"""Teams: workers grouped by the batches they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions.text import key_text
from hourloom.operators.graph import connected_components
from hourloom.plans.workspace import stored
from hourloom.sources.tables import Tables


def worker_batch_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the graph linking workers to their batches.

    ``component_id`` is the smallest worker id of the component; the
    component's worker and batch node counts ride along.
    """
    rows = Tables(spark, data_dir).project_rows.select(
        key_text("worker_id").alias("worker_id"), key_text("project_batch").alias("project_batch")
    )
    workers = rows.filter(F.col("worker_id") != "").select("worker_id").distinct()
    linked = rows.filter((F.col("worker_id") != "") & (F.col("project_batch") != "")).distinct()
    # The prefixes keep the two kinds of node apart and sort workers first.
    edges = linked.select(
        F.concat(F.lit("0"), "worker_id").alias("worker"), F.concat(F.lit("1"), "project_batch").alias("batch")
    )
    labels = stored(connected_components(edges, "worker", "batch"), "worker_teams")
    nodes = labels.groupBy("component").agg(
        F.count_if(F.col("node").startswith("0")).alias("component_workers"),
        F.count_if(F.col("node").startswith("1")).alias("component_batches"),
    )
    members = labels.filter(F.col("node").startswith("0")).join(nodes, "component")
    return workers.join(members.withColumn("worker_id", F.expr("substr(node, 2)")), "worker_id", "left").select(
        "worker_id",
        F.coalesce(F.expr("substr(component, 2)"), "worker_id").alias("component_id"),
        F.coalesce("component_workers", F.lit(1)).cast("long").alias("component_workers"),
        F.coalesce("component_batches", F.lit(0)).cast("long").alias("component_batches"),
    )
