"""Jobs without a SQL restatement, checked against brute force on small built tables.

The rows are made up for the tests; they include blanks, nulls, repeated
rows, one delivery lead holding most rows and key texts that differ only
by white space.
"""

from __future__ import annotations

import collections
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourloom.operators.ranking import top_k_per_group
from hourloom.plans import approx, forecast, teams
from hourloom.schemas import PROJECT_ROWS_SCHEMA


def _row(**cells):
    return tuple(cells.get(c) for c in PROJECT_ROWS_SCHEMA.fieldNames())


def _write_rows(spark, folder, rows):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, PROJECT_ROWS_SCHEMA).coalesce(2).write.mode("overwrite").parquet(
        os.path.join(folder, "project_rows.parquet")
    )
    return folder


@pytest.fixture(scope="module")
def graph_dir(spark, tmp_path_factory):
    pairs = [
        ("w3", "b1"), ("w1", "b1"), ("w1", "b2"), ("w2", "b2"), ("w2", "b2"),  # one chain w1-w2-w3
        ("w4", "b3"), ("w5", "b4"), ("w5", "b5"), ("w6", "b5"),                # two small teams
        ("w7", None), ("w7", ""), (None, "b6"), ("", "b7"),                    # blank ends
        ("w8", "b8 "), ("w9", "b8"),                                           # near-duplicate names
        ("W1", "b9"), ("w10", "b9"), ("w10", "b3"),                            # case and reach-back
    ]
    rows = [_row(worker_id=w, project_batch=b if b is not None else None) for w, b in pairs]
    return _write_rows(spark, str(tmp_path_factory.mktemp("graph")), rows)


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    workers = set()
    for w, b in pairs:
        w, b = w or "", b or ""
        if w:
            workers.add(w)
            find(("w", w))
        if w and b:
            ra, rb = find(("w", w)), find(("b", b))
            if ra != rb:
                parent[ra] = rb
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for nodes in groups.values():
        ws = sorted(n[1] for n in nodes if n[0] == "w")
        bs = [n for n in nodes if n[0] == "b"]
        for w in ws:
            out[w] = (ws[0], len(ws), len(bs))
    return {w: out[w] for w in workers}


def test_components_match_union_find(spark, graph_dir):
    got = {
        r.worker_id: (r.component_id, r.component_workers, r.component_batches)
        for r in teams.worker_batch_components(spark, graph_dir).collect()
    }
    raw = [(r.worker_id, r.project_batch) for r in spark.read.parquet(graph_dir + "/project_rows.parquet").collect()]
    assert got == _union_find_components(raw)
    assert got["w3"] == ("w1", 3, 2)
    assert got["w7"] == ("w7", 1, 0)
    assert got["w8"] != got["w9"]


def test_components_on_the_given_tables(spark, small_dir):
    got = {
        r.worker_id: (r.component_id, r.component_workers, r.component_batches)
        for r in teams.worker_batch_components(spark, small_dir).collect()
    }
    raw = [
        (r.worker_id, r.project_batch)
        for r in spark.read.parquet(small_dir + "/project_rows.parquet").select("worker_id", "project_batch").collect()
    ]
    assert got == _union_find_components(raw)


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    rows = []
    for i in range(700):  # one lead holds most rows
        rows.append(_row(dl="Lead A", project_batch=f"B{i % 7}", worker_id=f"w{i % 13}", accuracy=f"{80 + i % 20}%"))
    for i in range(12):
        rows.append(_row(dl="Lead B", project_batch="B9", worker_id=f"w{i}", accuracy="0.9"))
    rows += [_row(dl=None, project_batch="B1", worker_id="w1", accuracy="n/a")] * 3  # repeated, null lead
    rows += [_row(dl=" Lead A", project_batch="B2", worker_id="w2", accuracy="")]
    return _write_rows(spark, str(tmp_path_factory.mktemp("skewed")), rows)


def test_sample_sizes_and_membership(spark, skewed_dir):
    sample = approx.stratified_accuracy_sample(spark, skewed_dir, seed=7).collect()
    per_lead = collections.Counter(r.dl for r in sample)
    assert per_lead == {"Lead A": 20, "Lead B": 12, "": 3, " Lead A": 1}
    source = collections.Counter(
        ((r.dl or ""), (r.project_batch or ""), (r.worker_id or ""))
        for r in spark.read.parquet(skewed_dir + "/project_rows.parquet").collect()
    )
    picked = collections.Counter((r.dl, r.project_batch, r.worker_id) for r in sample)
    assert all(source[k] >= n for k, n in picked.items())


def test_sample_is_random_but_repeatable(spark, skewed_dir):
    def lead_a(seed):
        rows = approx.stratified_accuracy_sample(spark, skewed_dir, seed=seed).filter(F.col("dl") == "Lead A")
        return sorted((r.project_batch, r.worker_id, r.accuracy_cell) for r in rows.collect())

    assert lead_a(1) == lead_a(1)
    assert lead_a(1) != lead_a(2)


def test_salted_top_k_equals_one_window(spark):
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 10).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 1009).alias("v"),
        F.col("id"),
    )
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 5, salt_col="id")
    got = sorted((r.g, r.rank, r.id) for r in got.collect())
    rows = sorted(df.collect(), key=lambda r: (r.g, -r.v, r.id))
    want = []
    for g, grp in collections.OrderedDict((g, [r for r in rows if r.g == g]) for g in {r.g for r in rows}).items():
        want += [(g, i + 1, r.id) for i, r in enumerate(grp[:5])]
    assert got == sorted(want)


def test_heavy_batches_bounds(spark, small_dir):
    rows = spark.read.parquet(small_dir + "/project_rows.parquet").select("project_batch").collect()
    counts = collections.Counter(r.project_batch or "" for r in rows)
    n = len(rows)
    got = {r.project_batch: (r.rows, r.share) for r in approx.approx_heavy_batches(spark, small_dir).collect()}
    for batch, c in counts.items():
        if c >= 0.01 * n:
            assert batch in got
        if c < 0.009 * n:
            assert batch not in got
    for batch, (est, share) in got.items():
        assert abs(est - counts[batch]) <= 0.001 * n
        assert math.isclose(share, est / n)


def test_distinct_workers_close_to_exact(spark, small_dir):
    from hourloom.operators import spans
    from hourloom.sources.tables import Tables

    months = spans.prorated_assignments(Tables(spark, small_dir).project_rows)
    exact = {
        (r.project, r.report_month): r.n
        for r in months.groupBy("project", "report_month").agg(F.countDistinct("worker_id").alias("n")).collect()
    }
    got = {
        (r.project, r.report_month): r.workers
        for r in approx.approx_distinct_workers_by_project_month(spark, small_dir).collect()
    }
    assert got.keys() == exact.keys()
    assert all(got[k] == exact[k] for k in exact if exact[k] <= 20)
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] + 1 for k in exact)


def test_quantiles_within_rank_error(spark, small_dir):
    from hourloom.operators.cleaning import typed_assignments
    from hourloom.sources.tables import Tables

    rows = typed_assignments(Tables(spark, small_dir).project_rows).select(
        "project", F.col("_final_hours").cast("double").alias("h")
    )
    values = collections.defaultdict(list)
    for r in rows.collect():
        values[r.project].append(r.h)
    for r in approx.approx_hours_quantiles_by_project(spark, small_dir).collect():
        xs = sorted(values[r.project])
        assert r.n == len(xs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = xs[max(0, math.ceil(q * len(xs)) - 2)]
            hi = xs[min(len(xs) - 1, math.ceil(q * len(xs)))]
            assert lo <= got <= hi


@pytest.fixture(scope="module")
def trend_dir(spark, tmp_path_factory):
    rows = []
    # made-up history: project P grows 10 hours a month, Q is flat with a gap month
    for m, hours in enumerate([10, 20, 30, 40, 50, 60], start=1):
        rows.append(_row(project="P", project_batch="B1", start_date=f"2024-{m:02d}-01",
                         completion_date=f"2024-{m:02d}-01", final_hours=str(hours)))
    for m in (1, 2, 4):
        rows.append(_row(project="Q", project_batch="B2", start_date=f"2024-{m:02d}-05",
                         completion_date=f"2024-{m:02d}-05", final_hours="12"))
    return _write_rows(spark, str(tmp_path_factory.mktemp("trend")), rows)


def test_forecast_matches_least_squares(spark, trend_dir):
    got = {
        (r.project, r.months_ahead): r
        for r in forecast.project_hours_forecast(spark, trend_dir, horizon=2).collect()
    }
    assert got[("P", 1)].forecast_month == "2024-07"
    assert math.isclose(got[("P", 1)].forecast_hours, 70.0, rel_tol=1e-9)
    assert math.isclose(got[("P", 2)].forecast_hours, 80.0, rel_tol=1e-9)
    # Both projects are forecast from June on; Q has no hours in May and June.
    assert got[("Q", 1)].forecast_month == "2024-07"
    xs, ys = np.arange(1, 7), np.array([12.0, 12.0, 0.0, 12.0, 0.0, 0.0])
    slope, intercept = np.polyfit(xs, ys, 1)
    assert math.isclose(got[("Q", 1)].trend_slope, slope, abs_tol=1e-9)
    assert math.isclose(got[("Q", 1)].forecast_hours, max(0.0, intercept + slope * 7), rel_tol=1e-9)
    assert got[("Q", 1)].history_months == 6


def test_anomaly_batch_scores_match_pandas(spark, small_dir):
    out = forecast.logged_hours_anomalies(spark, small_dir).toPandas()
    by_batch = out.groupby("project_batch")["hours"]
    mean, std = by_batch.transform("mean"), by_batch.transform("std")
    assert np.allclose(out["batch_mean"], mean)
    want = (out["hours"] - mean) / std
    have = out["batch_score"].astype(float)
    mask = std > 0
    assert np.allclose(have[mask], want[mask])
    day_totals = out.groupby(["worker_id", "work_date"])["hours"].sum()
    assert np.allclose(out.set_index(["worker_id", "work_date"])["day_hours"], day_totals.loc[
        out.set_index(["worker_id", "work_date"]).index])
