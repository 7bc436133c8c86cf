"""As-of, interval and typing-error joins, ranks and head counts against brute force, on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from hourloom.operators import ranking
from hourloom.operators.asof import as_of_join
from hourloom.plans import headcount
from hourloom.schemas import PROJECT_ROWS_SCHEMA

START = dt.datetime(2024, 1, 1)


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_as_of_join_equals_brute_force(spark):
    pick = random.Random(3)
    # one key holds most rows and spreads over many months; a few times coincide
    rows = [(i, pick.choice("aaaaaaab"), START + dt.timedelta(hours=pick.randrange(0, 9000, 7))) for i in range(400)]
    rows += [(400, "c", START), (401, "a", None), (402, None, START), (403, "a", START - dt.timedelta(days=900))]
    states = [(pick.choice("aaabd"), START + dt.timedelta(hours=pick.randrange(0, 9000, 7)), pick.choice("xyz")) for _ in range(60)]
    states += states[:5]
    got = as_of_join(
        spark.createDataFrame(rows, "id int, key string, ts timestamp"),
        spark.createDataFrame(states, "key string, since timestamp, label string"),
        ["key"], "ts", "since",
    )
    for row in got.collect():
        known = [(since, label) for key, since, label in states if key == row.key and row.ts and since <= row.ts]
        want = max(known, default=None)
        assert (tuple(row.state) if row.state else None) == want, row
        assert bool(row.has_states) == any(key == row.key for key, *_ in states), row
    assert got.count() == len(rows)


def test_states_after_the_row_change_nothing(spark):
    rows = spark.createDataFrame([(1, "k", START)], "id int, key string, ts timestamp")
    early, late = ("k", START - dt.timedelta(days=40), "old"), ("k", START + dt.timedelta(seconds=1), "new")
    for states, want in [([early], "old"), ([early, late], "old"), ([late], None)]:
        frame = spark.createDataFrame(states, "key string, since timestamp, label string")
        (row,) = as_of_join(rows, frame, ["key"], "ts", "since").collect()
        assert (row.state and row.state.label, row.has_states) == (want, True)


def test_one_large_group_is_ranked_by_many_tasks(spark, monkeypatch):
    parts = []
    keep = ranking.stored
    monkeypatch.setattr(ranking, "stored", lambda df, job: parts.append(keep(df, job)) or parts[-1])
    rows = [("hot", i % 3000) for i in range(9000)] + [("small", 5), ("small", 5), ("small", 7), (None, 1)]
    df = spark.createDataFrame(rows, "grp string, value int").filter("grp IS NOT NULL")
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf, "false")
    try:
        ranked = ranking.dense_ranks(df, ["grp"], "value").collect()
        assert parts[0].filter("grp = 'hot'").select("_part").distinct().count() > 3
    finally:
        spark.conf.unset(conf)
    assert len(ranked) == 9003
    assert all(r["rank"] == (3000 - r.value if r.grp == "hot" else {7: 1, 5: 2}[r.value]) for r in ranked)


@pytest.fixture(scope="module")
def staff(spark):
    """Made-up assignments: w0 to w59 for client A, w40 to w99 for client B, over the turn of a year."""
    rows = [
        {"project_batch": "b", "worker_id": f"w{i}", "client_source": client, "start_date": "2023-12-15", "completion_date": "2024-01-02"}
        for client, workers in {"A": range(60), "B": range(40, 100)}.items()
        for i in workers
    ]
    rows += [{"project_batch": "b", "worker_id": "w1", "start_date": "2024-03-31"}, {"project_batch": "b", "start_date": "2024-03-31"}]
    return _frame(spark, PROJECT_ROWS_SCHEMA, rows * 2)


def test_longer_periods_count_a_worker_once(staff):
    got = {(r.period, r.client_source): r.workers for r in headcount.headcounts(headcount.monthly_workers(staff)).collect()}
    assert got["2023-12", "A"] == got["2024-Q1", "A"] == got["2024", "B"] == 60
    assert got["2023-12", None] == got["2024-Q1", None] == got["2024", None] == 100
    assert got["2024-03", ""] == got["2024-03", None] == 1


def test_shared_workers_from_sketches(spark, staff, tmp_path):
    staff.write.parquet(f"{tmp_path}/project_rows.parquet")
    got = {tuple(r) for r in headcount.approx_shared_workers_by_client(spark, str(tmp_path)).collect()}
    assert got == {(2023, "A", "B", 20, 40, 40), (2024, "A", "B", 20, 40, 40)}


def test_large_sketches_stay_within_the_error(spark, tmp_path):
    # made-up: 60,000 workers, the middle third serves both clients
    workers = spark.range(60_000).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("worker_id"), "id")
    parts = [workers.filter("id < 40000").withColumn("client_source", F.lit("A")), workers.filter("id >= 20000").withColumn("client_source", F.lit("B"))]
    rows = parts[0].union(parts[1]).withColumns({"project_batch": F.lit("b"), "start_date": F.lit("2024-05-01")})
    missing = {c: F.lit(None).cast("string") for c in PROJECT_ROWS_SCHEMA.fieldNames() if c not in rows.columns}
    rows.withColumns(missing).drop("id").write.parquet(f"{tmp_path}/project_rows.parquet")
    (row,) = headcount.approx_shared_workers_by_client(spark, str(tmp_path)).collect()
    assert all(abs(n - 20_000) < 3_000 for n in (row.shared_workers, row.only_a, row.only_b))
