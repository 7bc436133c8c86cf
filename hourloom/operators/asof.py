"""As-of join: each row with the state that was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    rows: DataFrame, states: DataFrame, keys: list[str], at: str, since: str, ties: list[str] | None = None, period: str = "month"
) -> DataFrame:
    """``rows`` with ``state``, the latest of ``states`` whose ``since`` is not after ``at``.

    ``state`` is a struct of ``since`` and all other columns of ``states``;
    of several with the same time the greatest ``ties`` (by default the
    columns in their order) win.  It is null where none had begun yet;
    ``has_states`` tells such rows from those whose key has no states at
    all.  A row without a time knows no state.

    Rows and states are sorted together within one key and ``period``.  The
    state at the beginning of a period is carried into it, so a key with
    most of the rows is spread over its periods.
    """
    ties = ties or [c for c in states.columns if c not in (*keys, since)]
    left = rows.select(*keys, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    right = states.select(*keys, F.col(since).alias("_at"), F.struct(since, *ties).alias("_state"))
    both = left.unionByName(right, allowMissingColumns=True).withColumn("_period", F.date_trunc(period, "_at"))

    periods = both.groupBy(*keys, "_period").agg(F.max("_state").alias("_last"), F.count("_row").alias("_rows"))
    of_key = Window.partitionBy(*keys)
    before = of_key.orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select(
        *keys,
        "_period",
        F.col("_period").alias("_at"),
        F.max("_last").over(before).alias("_state"),
        F.max("_last").over(of_key).isNotNull().alias("_known"),
        "_rows",
    )
    carried = carried.filter("_rows > 0").drop("_rows")
    until = Window.partitionBy(*keys, "_period").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = both.unionByName(carried, allowMissingColumns=True).select(
        "_row", F.max("_state").over(until).alias("state"), F.max("_known").over(until).alias("has_states")
    )
    return placed.filter("_row IS NOT NULL").select("_row.*", "state", "has_states")
