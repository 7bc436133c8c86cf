"""hourloom: timesheet and project-effort analytics on Spark.

The package cleans spreadsheet-style assignment exports and time-log form
responses, decodes the industry dropdown of a task list, prorates work over
the calendar months it spans, and builds the per-project and per-worker
monthly reports from those pieces.  Everything is expressed with the
DataFrame API and built-in Spark SQL functions so Catalyst can prune,
push down and code-generate the whole plan.

Layout:

* ``hourloom.functions``  -- ``Column -> Column`` parsers and decoders.
* ``hourloom.sources``    -- declared-schema readers and report writers.
* ``hourloom.operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``hourloom.plans``      -- whole jobs taking ``(spark, data_dir)``.
* ``hourloom.streaming``  -- Structured Streaming jobs over the time log.
"""

__version__ = "0.1.0"
