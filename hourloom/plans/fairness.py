"""Accuracy of workers, adjusted for how hard their projects are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.operators.cleaning import typed_assignments
from hourloom.plans.workspace import stored
from hourloom.sources.tables import Tables


def adjusted_means(rows: DataFrame, who: str, where: str, value: str, shrink: float = 10.0) -> DataFrame:
    """Means of ``value`` per ``who`` and per ``where``, each freed of the other's effect.

    A value is modelled as a level plus the effects of its ``who`` and its
    ``where``.  They minimise the squared errors plus ``shrink`` times the
    squared effects, so that few rows move little.  The effects of ``who``,
    of which there may be very many, follow from the others and are
    eliminated in Spark.  What remains is one equation for every ``where``,
    solved on the driver; these must be few, such as projects or clients.

    Returns ``kind`` (the column's name), ``name``, ``n``, ``mean`` and ``adjusted``.
    """
    cells = rows.groupBy(who, where).agg(F.count(F.lit(1)).alias("n"), F.sum(value).cast("double").alias("sum"))
    people = cells.groupBy(who).agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.collect_list(F.struct(where, "n", "sum")).alias("cells")
    )
    people = stored(people.withColumn("weight", 1 / (F.col("n") + shrink)), "adjusted_means")

    each = people.select("weight", F.col("n").alias("all_n"), F.col("sum").alias("all_sum"), "cells", F.explode("cells").alias("c"))
    places = each.groupBy(f"c.{where}").agg(
        F.sum("c.n").alias("n"),
        F.sum("c.sum").alias("sum"),
        F.sum(F.col("weight") * F.col("c.n") * F.col("all_n")).alias("shared_n"),
        F.sum(F.col("weight") * F.col("c.n") * F.col("all_sum")).alias("shared_sum"),
    )
    places = places.toPandas().sort_values(where, ignore_index=True)
    both = each.select("weight", "c", F.explode("cells").alias("d")).groupBy(F.col(f"c.{where}").alias("a"), F.col(f"d.{where}").alias("b"))
    shared = both.agg(F.sum(F.col("weight") * F.col("c.n") * F.col("d.n")).alias("n")).toPandas()

    at = {name: i + 1 for i, name in enumerate(places[where])}
    left, right = np.zeros((len(at) + 1,) * 2), np.zeros(len(at) + 1)
    n, free = places["n"].to_numpy(float), (places["n"] - places["shared_n"]).to_numpy(float)
    left[0, 1:] = left[1:, 0] = free
    left[1:, 1:] = np.diag(n + shrink)
    np.subtract.at(left, (shared["a"].map(at).to_numpy(int), shared["b"].map(at).to_numpy(int)), shared["n"].to_numpy(float))
    left[0, 0], right[1:] = free.sum(), places["sum"] - places["shared_sum"]
    right[0] = right[1:].sum()
    level, *effects = np.linalg.solve(left, right).tolist() if at else [0.0]

    places["mean"], places["adjusted"] = places["sum"] / places["n"], level + np.array(effects)
    table = [(where, r[where], int(r["n"]), float(r["mean"]), float(r["adjusted"])) for _, r in places.iterrows()]
    by_place = rows.sparkSession.createDataFrame(table, "kind string, name string, n bigint, mean double, adjusted double")
    known = by_place.select(F.col("name").alias("_place"), (F.col("adjusted") - level).alias("_effect"))
    own = people.select(who, "n", "sum", "weight", F.explode("cells").alias("c")).join(known, F.col(f"c.{where}") == F.col("_place"))
    own = own.groupBy(who, "n", "sum", "weight").agg(F.sum(F.col("c.n") * F.col("_effect")).alias("_placed"))
    effect = F.col("weight") * (F.col("sum") - F.col("n") * level - F.col("_placed"))
    by_person = own.select(
        F.lit(who).alias("kind"), F.col(who).alias("name"), "n", (F.col("sum") / F.col("n")).alias("mean"), (level + effect).alias("adjusted")
    )
    return by_person.union(by_place)


def worker_accuracy_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers' and projects' mean accuracy, and what is due to the worker or project alone."""
    rows = typed_assignments(Tables(spark, data_dir).project_rows).filter("worker_id <> '' AND project <> ''")
    means = adjusted_means(rows, "worker_id", "project", "_merged_ratio")
    return means.select(
        F.when(F.col("kind") == "project", "project").otherwise("worker").alias("kind"),
        "name",
        F.col("n").alias("assignment_rows"),
        F.col("mean").alias("mean_accuracy"),
        F.col("adjusted").alias("adjusted_accuracy"),
    )
