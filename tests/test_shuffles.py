"""How often jobs move their wide rows between tasks, where no side is small enough to broadcast."""

from __future__ import annotations

import re

import pytest

from hourloom.operators import summaries
from hourloom.operators.cleaning import typed_assignments
from hourloom.plans import  reports
from hourloom.schemas import PROJECT_ROWS_SCHEMA
from hourloom.sources.tables import Tables


@pytest.fixture
def moves(spark, capsys):
    """Number of a plan's shuffles that carry all the named columns."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")

    def count(df, *columns: str) -> int:
        capsys.readouterr()
        df.explain("formatted")
        shuffles = re.findall(r"^\(\d+\) Exchange *\nInput \[\d+\]: \[(.*)\]$", capsys.readouterr().out, re.MULTILINE)
        assert shuffles
        return sum({*columns} <= {re.sub(r"#.*", "", c.strip()) for c in s.split(",")} for s in shuffles)

    yield count
    spark.conf.set(setting, before)


def test_merged_report_moves_assignments_once(spark, small_dir, moves):
    assert moves(reports.merged_report(spark, small_dir), "full_name") == 1


def test_monthly_summary_moves_assignments_once(spark, small_dir, moves):
    assert moves(reports.monthly_summary(spark, small_dir), "full_name") == 1


def test_prorated_summary_moves_assignments_once(spark, small_dir, moves):
    assert moves(reports.monthly_summary_prorated(spark, small_dir), "full_name") == 1


def test_project_report_moves_assignments_once(spark, small_dir, moves):
    assert moves(reports.project_report(spark, small_dir), "client_source") == 1


def test_project_summary_moves_assignments_once(spark, small_dir, moves):
    assert moves(reports.project_summary(spark, small_dir), "client_source") == 1


def test_distinct_task_summary_moves_assignments_once(spark, small_dir, moves):
    assert moves(reports.project_summary_distinct_tasks(spark, small_dir), "client_source") == 1


def test_parts_of_a_batch_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(summaries, "PART_ROWS", 100)
    rows = [{"project_batch": "large", "month": str(i)} for i in range(3000)] + [{"project_batch": "small", "month": str(i)} for i in range(50)]
    texts = [tuple(row.get(c, "") for c in PROJECT_ROWS_SCHEMA.fieldNames()) for row in rows]
    typed = typed_assignments(spark.createDataFrame(texts, PROJECT_ROWS_SCHEMA))
    parts = {(r.project_batch, r._part): r["count"] for r in summaries.project_facts(typed).groupBy("project_batch", "_part").count().collect()}
    assert parts.pop(("small", 0)) == 50
    assert len(parts) == 30 and max(parts.values()) < 200
    dimension = spark.createDataFrame([("large", "Retail"), ("small", "Maps")], "project_batch string, industry_type string")
    report = summaries.project_summary(spark.createDataFrame(texts, PROJECT_ROWS_SCHEMA), dimension)
    assert {(r.industry_type, r["count"]) for r in report.groupBy("industry_type").count().collect()} == {("Retail", 3000), ("Maps", 50)}


def test_distinct_task_summary_is_the_same_in_many_parts(spark, small_dir, monkeypatch):
    whole = reports.project_summary_distinct_tasks(spark, small_dir)
    before = sorted(map(tuple, whole.collect()))
    monkeypatch.setattr(summaries, "PART_ROWS", 20)
    assert sorted(map(tuple, reports.project_summary_distinct_tasks(spark, small_dir).collect())) == before


@pytest.mark.parametrize("summary", [reports.monthly_summary, reports.monthly_summary_prorated])
def test_monthly_summaries_move_workers_only_with_their_assignments(spark, small_dir, moves, summary):
    assert moves(summary(spark, small_dir), "worker_id") == 1


@pytest.mark.parametrize("summary", [reports.monthly_summary, reports.monthly_summary_prorated])
def test_monthly_summaries_are_the_same_in_many_parts(spark, small_dir, monkeypatch, summary):
    before = sorted(map(tuple, summary(spark, small_dir).collect()))
    monkeypatch.setattr(summaries, "PART_ROWS", 20)
    assert sorted(map(tuple, summary(spark, small_dir).collect())) == before
