"""Merge-on-read keyed tables written by streaming micro-batches.

A micro-batch upserts by writing its rows, already reduced to one row per
key, into its own folder ``<table>/_batch=<id>``.  Writing that folder with
overwrite makes a replayed batch (after a restart) replace its own earlier
attempt instead of adding to it, so the table never double counts.  The
current table is read by keeping, per key, the row of the latest batch
(and within it the latest version); a ``_deleted`` flag lets a batch
retract a key.  The read is one partial-aggregated ``max_by`` per key.

``compact`` folds every batch written so far into a snapshot kept beside
the table (``<table>.snapshots/<id>``).  Reads then start from the newest
committed snapshot and only scan batch folders after it, which partition
pruning skips at the file listing, so read cost stays bounded by the
batches since the last compaction.  Batch folders are never deleted here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
DELETED = "_deleted"
COMMITTED = "_COMMITTED"


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's upserts (and retractions) under its batch id."""
    if DELETED not in rows.columns:
        rows = rows.withColumn(DELETED, F.lit(False))
    rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")


def read_batch(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """The rows that one micro-batch stored."""
    return spark.read.parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order``."""
    value_cols = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_v")
    )
    return picked.select(*keys, "_v.*")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}.snapshots"


def committed_snapshots(spark: SparkSession, table: str) -> list[int]:
    """Batch ids covered by the committed snapshots of ``table``, ascending."""
    folder, fs = _fs(spark, _snapshots(table))
    if not fs.exists(folder):
        return []
    out = []
    for status in fs.listStatus(folder):
        marker, _ = _fs(spark, f"{status.getPath().toString()}/{COMMITTED}")
        if fs.exists(marker):
            out.append(int(status.getPath().getName()))
    return sorted(out)


def read_table(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    order: Sequence[Column | str] = (BATCH,),
    before_batch: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """The current rows of a keyed table (optionally as of before a batch).

    ``order`` decides which stored row of a key is current; it may name
    ``_batch``, the id of the micro-batch that wrote the row.  ``only``
    limits the read to the keys, or part of the keys, that it holds: other
    rows are left out right after the scan, before any shuffle where the
    keys are few.
    """
    rows = spark.read.parquet(table)
    if before_batch is not None:
        rows = rows.filter(F.col(BATCH) < before_batch)
    usable = [n for n in committed_snapshots(spark, table) if before_batch is None or n < before_batch]
    if usable:
        base = spark.read.parquet(f"{_snapshots(table)}/{usable[-1]:012d}")
        rows = base.unionByName(rows.filter(F.col(BATCH) > usable[-1]))
    if only is not None:
        held = [k for k in keys if k in only.columns]
        rows = rows.join(only.select(*held), held, "left_semi")
    current = latest_per_key(rows, keys, order)
    return current.filter(~F.col(DELETED)).drop(DELETED, BATCH)


def compact(spark: SparkSession, table: str, keys: Sequence[str], order: Sequence[Column | str] = (BATCH,)) -> int:
    """Fold all batches written so far into a committed snapshot; return its batch id.

    The snapshot keeps each key's current row with its own ``_batch`` and
    order columns, so rows of later batches still compare against it
    exactly as against the batches it replaces.  Running it again for the
    same batch id rewrites the same snapshot.
    """
    upto = spark.read.parquet(table).agg(F.max(BATCH)).first()[0]
    rows = spark.read.parquet(table).filter(F.col(BATCH) <= upto)
    usable = [n for n in committed_snapshots(spark, table) if n <= upto]
    if usable:
        base = spark.read.parquet(f"{_snapshots(table)}/{usable[-1]:012d}")
        rows = base.unionByName(rows.filter(F.col(BATCH) > usable[-1]))
    current = latest_per_key(rows, keys, order).filter(~F.col(DELETED))
    target = f"{_snapshots(table)}/{upto:012d}"
    current.select(*rows.columns).write.mode("overwrite").parquet(target)
    marker, fs = _fs(spark, f"{target}/{COMMITTED}")
    fs.create(marker, True).close()
    return upto
