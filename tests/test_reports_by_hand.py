"""Both reports, dropdown decoding and kept tables over small made-up inputs, worked by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hourloom.operators import lookup, summaries
from hourloom.plans import inputs, reports
from hourloom.schemas import (
    DEFAULT_INDUSTRY_FIELD_ID,
    DEFAULT_LIST_ID,
    FIELD_DEFS_SCHEMA,
    PROJECT_COLUMNS,
    TASKS_SCHEMA,
    TIME_LOG_SCHEMA,
)
from hourloom.sources.tables import read_project_rows

NOON = dt.datetime(2024, 1, 1, 12)


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def _task(task_id, name, value, updated=NOON, page=0):
    field = {"id": DEFAULT_INDUSTRY_FIELD_ID, "type": "drop_down", "value": value}
    return {"task_id": task_id, "name": name, "page_no": page, "fetched_at": updated, "status": "open", "archived": False,
            "date_updated": updated, "list_id": DEFAULT_LIST_ID, "custom_fields": [field]}


def _write_task_tables(spark, folder, tasks):
    options = [{"id": "o1", "name": "Retail", "orderindex": 0}, {"id": "o2", "name": "Farming", "orderindex": 1}]
    options = [tuple(o.get(c) for c in ("id", "name", "color", "orderindex")) for o in options]
    field = {"field_id": DEFAULT_INDUSTRY_FIELD_ID, "list_id": DEFAULT_LIST_ID, "type_config": (options, None)}
    _frame(spark, FIELD_DEFS_SCHEMA, [field]).write.parquet(f"{folder}/field_defs.parquet")
    _frame(spark, TASKS_SCHEMA, tasks).write.parquet(f"{folder}/tasks.parquet")


def test_dropdown_values(spark, tmp_path):
    values = {
        json.dumps({"name": "Mining", "id": "o1"}): "Mining",
        json.dumps({"name": "", "id": "o2"}): "Farming",
        '"o1"': "Retail",
        "1": "Farming",
        "true": "Farming",
        "false": "Retail",
        '"3"': "Not Set",
        "2.0": "Not Set",
        "-1": "Not Set",
        "[1]": "Not Set",
        "2": "Not Set",
        '"o9"': "Not Set",
    }
    _write_task_tables(spark, tmp_path, [_task(f"t{i}", "B", v) for i, v in enumerate(values)])
    got = {r.value_json: r.industry_type for r in inputs.dropdown_decode(spark, str(tmp_path)).collect()}
    assert got == values


@pytest.fixture()
def landed(spark, tmp_path):
    """Two assignments of batch A (one over a month's end, one without a start), one of batch B; A has two tasks."""
    blank = dict.fromkeys(PROJECT_COLUMNS, "")
    a = {**blank, "project_batch": "A", "worker_id": "w1", "start_date": "2024-01-30", "completion_date": "2024-02-02",
         "resource_type": " remote ", "work_type": "qc", "effective_hours": "6", "final_hours": "8", "bonus": "1",
         "billing_hours": "4", "accuracy": "0.9"}
    late = {**a, "worker_id": "w2", "start_date": "soon", "completion_date": "", "resource_type": "Inhouse",
            "work_type": "Annotation", "final_hours": "3", "accuracy": "95%"}
    b = {**a, "project_batch": "B", "completion_date": "2024-01-30", "final_hours": "x"}
    rows = spark.createDataFrame([tuple(r[c] for c in PROJECT_COLUMNS) for r in (a, late, b)], [*PROJECT_COLUMNS])
    rows.write.parquet(str(tmp_path / "project_rows.parquet"))
    log = {"response_id": 1, "submitted_at": NOON, "worker_id": "w1", "project_batch": "A", "annotation_min": "60", "break_min": "30"}
    _frame(spark, TIME_LOG_SCHEMA, [log]).write.parquet(str(tmp_path / "time_log.parquet"))
    _write_task_tables(spark, tmp_path, [_task("t1", "A", "0"), _task("t2", "A", "0")])
    return str(tmp_path)


def test_project_report(spark, landed):
    report = reports.project_report(spark, landed)
    assert not [f for f in report.inputFiles() if "project_rows.parquet" in f]
    got = {(r.project_batch, r.start_date): r for r in report.collect()}
    assert set(got) == {("A", "2024-01-30"), ("A", "soon"), ("B", "2024-01-30")}
    r = got["A", "2024-01-30"]
    # the two tasks of the batch count its hours twice
    assert (r.industry_type, r.effective_hours, r.final_hours, r.bonus, r.billing_hours, r.accuracy) == ("Retail", 12, 16, 2, 8, 0.9)
    assert (r.remote_hours, r.inhouse_hours, r.logged_hours, r.core_hours, r.other_hours) == (16, 6, 1.5, 1, 0.5)
    assert r.type_hours == {"ANNOTATION": 6, "QC": 16}
    assert got["A", "soon"].accuracy == 0
    r = got["B", "2024-01-30"]
    assert (r.industry_type, r.final_hours, r.logged_hours, r.type_hours) == ("Not Set", 0, 0, {"ANNOTATION": 0, "QC": 0})


def test_merged_report(spark, landed):
    got = {(r.project_batch, r.report_month): r for r in reports.merged_report(spark, landed).collect()}
    assert set(got) == {("A", "2024-01"), ("A", "2024-02"), ("B", "2024-01")}
    for month in ("2024-01", "2024-02"):
        # two of four days in each month, counted for both tasks; bonus and billing are whole in each
        r = got["A", month]
        assert (r.effective_hours, r.final_hours, r.bonus, r.billing_hours) == (6, 8, 2, 8)
        assert (r.resource_type, r.annotation_hours, r.break_hours, r.total_logged_hours) == (" REMOTE ", 1, 0.5, 1.5)
    assert got["B", "2024-01"].total_logged_hours is None


def test_single_parts_equal_the_report(spark, landed):
    dimension = lookup.industry_dimension(spark.read.parquet(f"{landed}/tasks.parquet"), inputs.Tables(spark, landed).field_defs)
    rows = read_project_rows(spark, f"{landed}/project_rows.parquet")
    split = {r.project_batch: (r.remote_hours, r.inhouse_hours) for r in summaries.remote_split(rows, dimension).collect()}
    assert split == {"A": (16, 6), "B": (0, 0)}
    types = {(r.project_batch, r.work_type): r.final_hours for r in summaries.hours_by_type(rows, dimension).collect()}
    assert types == {("A", "QC"): 16, ("A", "ANNOTATION"): 6, ("B", "QC"): 0}


def test_task_table_is_merged_by_task(spark, tmp_path):
    table, later = str(tmp_path / "table"), NOON + dt.timedelta(days=1)
    fetches = [
        [_task("t1", "old", "0"), _task("t1", "old", "0", page=1), _task("t2", "kept", "1"), _task("t3", "newer", "1", updated=later)],
        [_task("t1", "new", "1", updated=later), _task("t3", "stale", "0"), _task("t4", "added", "0")],
    ]
    for i, tasks in enumerate(fetches):
        _write_task_tables(spark, tmp_path / str(i), tasks)
        got = inputs.tasks_latest(spark, str(tmp_path / str(i)), table=table)
    want = {"t1": ("new", "Farming", 1), "t2": ("kept", "Farming", 1), "t3": ("newer", "Farming", 1), "t4": ("added", "Retail", 1)}
    assert {r.task_id: (r.name, r.industry_type, r.entries) for r in got.collect()} == want
    again = inputs.tasks_latest(spark, str(tmp_path / "1"), table=table)
    assert {r.task_id: (r.name, r.industry_type, r.entries) for r in again.collect()} == want
