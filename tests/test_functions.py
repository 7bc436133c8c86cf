"""Cell parsers and calendar helpers against hand-worked and brute-force values.

The cells are made up for the tests and include blanks, junk text, commas,
percent signs and impossible dates.
"""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourloom.functions.dates import lenient_date
from hourloom.functions.numbers import lenient_number
from hourloom.functions.text import key_text
from hourloom.operators.spans import explode_months


def _one_column(spark, values, fn, kind="STRING"):
    df = spark.createDataFrame([(v,) for v in values], f"c {kind}")
    return [r[0] for r in df.select(fn(F.col("c"))).collect()]


def test_lenient_number(spark):
    cells = ["12", " 7 ", "1,200", "95%", "abc", "", None, "-3.5", ".5", "1e2", "NaN"]
    got = _one_column(spark, cells, lenient_number)
    assert got[:10] == [12.0, 7.0, 1200.0, 0.0, 0.0, 0.0, 0.0, -3.5, 0.5, 100.0]


def test_lenient_date(spark):
    cells = ["2024-01-31", "1/5/2024", "1/5/2024 13:45", "2024-02-30", "tbd", "", None, " 2024-01-31", "2024-1-5"]
    got = _one_column(spark, cells, lenient_date)
    assert got == [dt.date(2024, 1, 31), dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None, None]


def test_key_text_keeps_spaces_and_case(spark):
    assert _one_column(spark, [" a", "A", None, "007"], key_text) == [" a", "A", "", "007"]


def _brute_force_split(start, end):
    """Days of [start, end] per calendar month, walking one day at a time."""
    out = {}
    day = start
    while day <= end:
        key = f"{day.year:04d}-{day.month:02d}"
        out[key] = out.get(key, 0) + 1
        day += dt.timedelta(days=1)
    return out


spans = st.tuples(
    st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2026, 12, 31)),
    st.integers(min_value=0, max_value=500),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(spans, min_size=1, max_size=8))
def test_month_split_matches_day_walk(spark, cases):
    rows = [(i, s, s + dt.timedelta(days=n)) for i, (s, n) in enumerate(cases)]
    df = spark.createDataFrame(rows, "id INT, s DATE, e DATE")
    got = {}
    for r in explode_months(df, "s", "e").collect():
        got.setdefault(r.id, {})[r.report_month] = (r.days, r.total_days)
    for i, s, e in rows:
        want = _brute_force_split(s, e)
        assert {m: d for m, (d, _) in got[i].items()} == want
        assert all(t == (e - s).days + 1 for _, t in got[i].values())
        assert sum(d for d, _ in got[i].values()) == (e - s).days + 1


def test_month_split_from_month_end(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 3, 1))], "s DATE, e DATE")
    got = sorted((r.report_month, r.days) for r in explode_months(df, "s", "e").collect())
    assert got == [("2024-01", 1), ("2024-02", calendar.monthrange(2024, 2)[1]), ("2024-03", 1)]


def test_invalid_span_gives_no_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 2), dt.date(2024, 3, 1)), (None, dt.date(2024, 3, 1))], "s DATE, e DATE")
    assert explode_months(df, "s", "e").count() == 0


def test_strip_functions_trim_whole_sets(spark):
    from hourloom.functions.text import strip_ascii, strip_unicode

    cells = ["　 a b  ", "\t x \x0b", "​ y", " ", None]
    assert _one_column(spark, cells, strip_unicode) == ["a b", "x", "​ y", "", None]
    assert _one_column(spark, cells, strip_ascii) == ["　 a b  ", "x", "​ y", "", None]
