"""Whole jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landing tables as
``project_rows.parquet``, ``time_log.parquet``, ``tasks.parquet`` and
``field_defs.parquet``.  Jobs that write outputs take their target folder
from the session's ``spark.checkpoint.dir`` (see ``hourloom.plans.workspace``)
unless one is passed in.

Many jobs have a SQL restatement next to them (``*_SQL``), a DuckDB
restatement of the same result over views named after the tables; the
tests run both and compare.
"""
