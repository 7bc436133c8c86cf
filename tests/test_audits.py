"""Repaired log keys, changes between two reports and sheet exports, on small made-up rows."""

from __future__ import annotations

from hourloom.plans import  inputs, reports


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_sheet_exports_in_different_orders(spark, tmp_path):
    """Cells keep quotes, commas, line breaks and padding; an absent column is blank."""
    first, second = tmp_path / "a.csv", tmp_path / "b.csv"
    first.write_text('Type,Project Batch,remarks\n" QC ",0012,"a ""b"", c\r\nd"\n', newline="")
    second.write_text("Project Batch,Industry Type\nB-2,Retail\n")
    rows = inputs.sheet_exports(spark, [str(first), str(second)]).select("project_batch", "work_type", "industry_type", "remarks")
    assert sorted(map(tuple, rows.collect())) == [("0012", " QC ", "", 'a "b", c\r\nd'), ("B-2", "", "Retail", "")]
