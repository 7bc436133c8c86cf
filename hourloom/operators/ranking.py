"""Ranking helpers that stay safe when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.plans.workspace import stored


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_col: str | Column,
    salt_buckets: int = 32,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    Two phases: rows are first ranked within (group, hash(salt_col) mod
    ``salt_buckets``) and cut to ``k``, so a huge group is spread over many
    tasks; the surviving ``k * salt_buckets`` candidates per group are then
    ranked again.  The result equals a single window over the whole group
    because every global top-k row is in the top k of its own bucket.
    """
    salt = F.col(salt_col) if isinstance(salt_col, str) else salt_col
    bucket = F.pmod(F.xxhash64(salt), F.lit(salt_buckets))
    salted = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k)
    second = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = candidates.withColumn(rank_col, F.row_number().over(second)).filter(F.col(rank_col) <= k)
    return ranked.drop("_bucket", "_r")


def dense_ranks(df: DataFrame, group_cols: list[str], value: str, rank_col: str = "rank") -> DataFrame:
    """``df`` with the dense rank of ``value`` within its group, greatest first.

    The distinct values are dealt over range partitions, numbered within
    each, and lifted by the count of all values in the partitions before; no
    task holds a whole group.  ``value`` must not be null.
    """
    values = df.select(*group_cols, value).distinct()
    dealt = values.repartitionByRange(*group_cols, F.desc(value)).withColumn("_part", F.spark_partition_id())
    dealt = stored(dealt, "dense_ranks")  # ranges come from a sample, so they must not be drawn again
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy(*group_cols, "_part").orderBy(F.desc(value)))
    ranked = dealt.withColumn("_place", within).join(counts, [*group_cols, "_part"])
    ranked = ranked.select(*group_cols, value, (F.col("_before") + F.col("_place")).alias(rank_col))
    return df.join(ranked, [*group_cols, value])
