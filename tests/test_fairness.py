"""Adjusted means against the whole least-squares problem, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from hourloom.plans import fairness


def plain(rows, shrink=10.0):
    people, places = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    size = 1 + len(people) + len(places)
    a = np.zeros((len(rows), size))
    for i, (who, where, _) in enumerate(rows):
        a[i, [0, 1 + people.index(who), 1 + len(people) + places.index(where)]] = 1
    penalty = np.diag([0.0] + [shrink] * (size - 1))
    found = np.linalg.solve(a.T @ a + penalty, a.T @ np.array([r[2] for r in rows]))
    names = [("who", p) for p in people] + [("where", p) for p in places]
    return {name: found[0] + effect for name, effect in zip(names, found[1:])}


def test_adjusted_means_solve_the_whole_problem(spark):
    pick = np.random.default_rng(3)
    rows = []
    for i in range(400):
        who, where = int(pick.integers(40) ** 2 // 40), int(pick.integers(6))
        rows.append((f"w{who}", f"p{where}", float(0.9 - 0.05 * where + 0.002 * who + pick.normal() * 0.02)))
    got = fairness.adjusted_means(spark.createDataFrame(rows, "who string, where string, value double"), "who", "where", "value")
    got = {(r.kind, r["name"]): r for r in got.collect()}
    want = plain(rows)
    assert got.keys() == want.keys()
    assert all(got[k].adjusted == pytest.approx(want[k], abs=1e-9) for k in want)
    assert sum(r.n for k, r in got.items() if k[0] == "who") == 400


def test_equal_values_stay_as_they_are(spark):
    rows = [("a", "x", 0.7), ("a", "y", 0.7), ("b", "y", 0.7)]
    frame = spark.createDataFrame(rows, "who string, where string, value double")
    assert all(r.adjusted == pytest.approx(0.7) for r in fairness.adjusted_means(frame, "who", "where", "value").collect())
    assert fairness.adjusted_means(frame.limit(0), "who", "where", "value").collect() == []
