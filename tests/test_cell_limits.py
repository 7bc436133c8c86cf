"""Cells, ranks and days at the edges: worked by hand, not restated in SQL."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import pytest

from hourloom.functions.accuracy import with_accuracy_ratios
from hourloom.functions.dates import lenient_date
from hourloom.operators.cleaning import typed_assignments
from hourloom.plans import monthly
from hourloom.sources.tables import Tables


@pytest.mark.parametrize(
    ("cell", "merged", "project"),
    [
        ("95%", 0.95, 0.0),
        ("95 %", 0.95, 0.0),
        ("0.95", 0.95, 0.95),
        ("87.5", 0.875, 0.875),
        ("150", 1.0, 1.0),
        ("-3", 0.0, 0.0),
        ("inf", 1.0, 1.0),
        ("None", 0.0, 0.0),
        ("5f", 0.0, 0.0),
        ("1700000000000", 1.0, 1.0),
        ("17000000000000", 1.0, 1.0),
        ("-17000000000000", 0.0, 0.0),
    ],
)
def test_accuracy_cells(spark, cell, merged, project):
    row = with_accuracy_ratios(spark.createDataFrame([(cell,)], "c string"), "c", merged="m", project="p").first()
    assert (row.m, row.p) == (merged, project)


def test_a_line_break_is_white_space_too(spark):
    cells = spark.createDataFrame([("2024-01-05\n",), ("1/5/2024\n",), ("2024-01-05",)], "c string")
    assert [r[0] for r in cells.select(lenient_date("c")).collect()] == [None, None, dt.date(2024, 1, 5)]


def test_equal_means_share_a_rank(spark, small_dir):
    ratios = defaultdict(list)
    for r in typed_assignments(Tables(spark, small_dir).project_rows).select("project", "worker_id", "_merged_ratio").collect():
        if r.worker_id:
            ratios[r.project, r.worker_id].append(Fraction(r[2]))
    means = {k: sum(v) / len(v) for k, v in ratios.items()}
    order = defaultdict(set)
    for (project, _), mean in means.items():
        order[project].add(mean)
    places = {p: {m: i for i, m in enumerate(sorted(ms, reverse=True), 1)} for p, ms in order.items()}
    for r in monthly.worker_accuracy_rank(spark, small_dir).collect():
        assert r.accuracy_rank == places[r.project][means[r.project, r.worker_id]]
