"""Streaming jobs: drained results equal the batch results, across restarts.

The time log is landed in several files; a job runs over the first ones,
stops, and is started again with the same folders after more files land.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hourloom.operators import logs
from hourloom.plans import inputs, streams
from hourloom.plans import sql_fragments as q
from hourloom.schemas import TIME_LOG_SCHEMA
from hourloom.sources.tables import read_time_log
from hourloom.streaming import jobs, keyed
from tests.compare import assert_same_rows, duck

TOTALS_SQL = (
    "SELECT coalesce(project_batch, '') AS project_batch, sum(total_min)::DOUBLE / 60 AS logged_hours, "
    "sum(core_min)::DOUBLE / 60 AS core_hours, sum(total_min - core_min)::DOUBLE / 60 AS other_hours, "
    f"count(*) AS responses FROM ({q.minutes('(' + q.latest_log() + ')')}) GROUP BY 1"
)


def _write_file(df, folder, name):
    """Write ``df`` as the single Parquet file ``folder/name``, keeping row order."""
    staging = os.path.join(folder, "_staging", name)
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.startswith("part-") and f.endswith(".parquet"))
    os.rename(os.path.join(staging, part), os.path.join(folder, name))
    return os.path.join(folder, name)


def _land(spark, rows_df, folder, parts):
    """Land the rows in stored order as ``parts`` files, one file after another."""
    os.makedirs(folder, exist_ok=True)
    ordered = rows_df.toPandas()
    chunk = (len(ordered) + parts - 1) // parts
    paths = []
    for i in range(parts):
        part = spark.createDataFrame(ordered.iloc[i * chunk : (i + 1) * chunk], TIME_LOG_SCHEMA)
        paths.append(_write_file(part, folder, f"part-{i:03d}.parquet"))
    return paths


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_ingest_matches_latest_versions(spark, odd_dir, work):
    got = streams.time_log_stream_ingest(spark, odd_dir, base=work)
    assert_same_rows(got, duck(odd_dir, inputs.TIME_LOG_LATEST_SQL))


def test_totals_match_batch_totals(spark, odd_dir, work):
    got = streams.streaming_batch_log_totals(spark, odd_dir, base=work)
    assert_same_rows(got, duck(odd_dir, TOTALS_SQL))


def test_ingest_and_totals_survive_restarts(spark, small_dir, work):
    log = read_time_log(spark, f"{small_dir}/time_log.parquet")
    held = os.path.join(work, "held")
    paths = _land(spark, log, held, 4)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for step in range(2):
        for p in paths[2 * step : 2 * step + 2]:
            os.rename(p, os.path.join(landing, os.path.basename(p)))
        jobs.batch_log_totals(
            spark, landing, f"{work}/log", f"{work}/totals", f"{work}/ck", max_files_per_trigger=1
        ).awaitTermination()
    assert_same_rows(jobs.read_log_table(spark, f"{work}/log"), duck(small_dir, inputs.TIME_LOG_LATEST_SQL))
    assert_same_rows(jobs.read_batch_totals(spark, f"{work}/totals"), duck(small_dir, TOTALS_SQL))
    batches = spark.read.parquet(f"{work}/log").select(keyed.BATCH).distinct().count()
    assert batches == 4


def test_edit_moves_hours_between_batches(spark, work):
    # made-up responses: response 1 is edited to name batch B, so A keeps no row
    t0 = dt.datetime(2024, 5, 1, 9, 0, 0)
    blank = {c: None for c in TIME_LOG_SCHEMA.fieldNames()}

    def response(rid, at, batch, minutes):
        return {**blank, "response_id": rid, "submitted_at": at, "worker_id": "w1",
                "project_batch": batch, "annotation_min": minutes, "break_min": "15"}

    first = [response(1, t0, "A", "60"), response(2, t0, "B", "30"), response(2, t0, "B", "30")]
    second = [response(1, t0 + dt.timedelta(hours=1), "B", "90"), response(3, t0, None, "x")]
    landing = os.path.join(work, "edits")
    os.makedirs(landing)
    for i, rows in enumerate([first, second]):
        _write_file(spark.createDataFrame(rows, TIME_LOG_SCHEMA), landing, f"part-{i}.parquet")
        jobs.batch_log_totals(spark, landing, f"{work}/log", f"{work}/totals", f"{work}/ck").awaitTermination()
    got = {r.project_batch: (r.logged_hours, r.core_hours, r.responses)
           for r in jobs.read_batch_totals(spark, f"{work}/totals").collect()}
    assert got == {"B": (105 / 60 + 45 / 60, 120 / 60, 2), "": (15 / 60, 0.0, 1)}


def test_replayed_batch_is_not_counted_twice(spark, work):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    keyed.write_batch(rows, f"{work}/t", 0)
    keyed.write_batch(rows, f"{work}/t", 0)
    keyed.write_batch(spark.createDataFrame([(2, "c")], "k INT, v STRING"), f"{work}/t", 1)
    got = sorted(tuple(r) for r in keyed.read_table(spark, f"{work}/t", ["k"]).collect())
    assert got == [(1, "a"), (2, "c")]


def test_alerts_match_anti_join(spark, odd_dir, work):
    got = streams.streaming_unmatched_log_alerts(spark, odd_dir, base=work)
    want = duck(
        odd_dir,
        "SELECT response_id, submitted_at, coalesce(project_batch, '') AS project_batch, worker_id FROM time_log "
        "WHERE coalesce(project_batch, '') NOT IN (SELECT DISTINCT coalesce(project_batch, '') FROM project_rows)",
    )
    assert_same_rows(got, want)


def test_alerts_not_repeated_after_restart(spark, small_dir, work):
    log = read_time_log(spark, f"{small_dir}/time_log.parquet")
    landing = os.path.join(work, "landing")
    _land(spark, log, landing, 3)
    rows = spark.read.parquet(f"{small_dir}/project_rows.parquet")
    for _ in range(2):
        jobs.unmatched_log_alerts(spark, landing, rows, f"{work}/alerts", f"{work}/ck").awaitTermination()
    want = duck(
        small_dir,
        "SELECT count(*) AS n FROM time_log WHERE coalesce(project_batch, '') NOT IN "
        "(SELECT DISTINCT coalesce(project_batch, '') FROM project_rows)",
    )
    assert jobs.read_alerts(spark, f"{work}/alerts").count() == int(want.n[0])


def test_daily_minutes_count_the_latest_versions(spark, odd_dir, work):
    got = streams.streaming_worker_daily_minutes(spark, odd_dir, base=work)
    # one file is one micro-batch, so no row comes after the watermark has passed its day
    assert_same_rows(got, duck(odd_dir, streams.STREAMING_WORKER_DAILY_MINUTES_SQL))


def test_daily_minutes_follow_edits_and_drop_late_rows(spark, work):
    # made-up responses: the first is edited the next day, the last comes days late
    blank = {c: None for c in TIME_LOG_SCHEMA.fieldNames()} | {"worker_id": "w"}
    files = [[(1, 1, "60"), (2, 1, "30")], [(1, 2, "45")], [(3, 20, "5")], [(4, 21, "5"), (5, 2, "99")]]
    landing = os.path.join(work, "edits")
    os.makedirs(landing)
    found = []
    for k, rows in enumerate(files):
        rows = [{**blank, "response_id": i, "submitted_at": dt.datetime(2024, 5, day), "qa_min": m} for i, day, m in rows]
        _write_file(spark.createDataFrame(rows, TIME_LOG_SCHEMA), landing, f"{k}.parquet")
        jobs.worker_daily_minutes(spark, landing, f"{work}/log", f"{work}/out", f"{work}/ck").awaitTermination()
        rows = jobs.read_daily_minutes(spark, f"{work}/out").collect()
        found.append({r.day.day: (r.logged_minutes, r.responses) for r in rows})
    assert found[0] == {1: (90, 2)}
    assert found[1] == {1: (30, 1), 2: (45, 1)}
    assert found[3] == {1: (30, 1), 2: (45, 1), 20: (5, 1), 21: (5, 1)}


def test_compaction_keeps_the_current_rows(spark, small_dir, work):
    log = read_time_log(spark, f"{small_dir}/time_log.parquet")
    held = os.path.join(work, "held")
    paths = _land(spark, log, held, 4)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for step in range(2):
        for p in paths[2 * step : 2 * step + 2]:
            os.rename(p, os.path.join(landing, os.path.basename(p)))
        jobs.batch_log_totals(
            spark, landing, f"{work}/log", f"{work}/totals", f"{work}/ck", max_files_per_trigger=1
        ).awaitTermination()
        if step == 0:
            assert jobs.compact_log_table(spark, f"{work}/log") == 1
            assert jobs.compact_batch_totals(spark, f"{work}/totals") == 1
    assert keyed.committed_snapshots(spark, f"{work}/log") == [1]
    assert_same_rows(jobs.read_log_table(spark, f"{work}/log"), duck(small_dir, inputs.TIME_LOG_LATEST_SQL))
    assert_same_rows(jobs.read_batch_totals(spark, f"{work}/totals"), duck(small_dir, TOTALS_SQL))
    jobs.compact_log_table(spark, f"{work}/log")
    assert keyed.committed_snapshots(spark, f"{work}/log") == [1, 3]
    assert_same_rows(jobs.read_log_table(spark, f"{work}/log"), duck(small_dir, inputs.TIME_LOG_LATEST_SQL))


def test_snapshot_respects_retractions(spark, work):
    table = f"{work}/t"
    keyed.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING"), table, 0)
    keyed.write_batch(
        spark.createDataFrame([(2, None, True)], "k INT, v STRING, _deleted BOOLEAN"), table, 1
    )
    keyed.compact(spark, table, ["k"])
    keyed.write_batch(spark.createDataFrame([(3, "c")], "k INT, v STRING"), table, 2)
    got = sorted(tuple(r) for r in keyed.read_table(spark, table, ["k"]).collect())
    assert got == [(1, "a"), (3, "c")]
    before = sorted(tuple(r) for r in keyed.read_table(spark, table, ["k"], before_batch=1).collect())
    assert before == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("job,order", [("corrections", [[0, 1], [2], [3]]), ("sittings", [[1, 3], [0], [2]])])
def test_restarts_change_no_result(spark, odd_dir, work, job, order):
    """Sittings also see later submissions land before earlier ones."""
    paths = _land(spark, read_time_log(spark, f"{odd_dir}/time_log.parquet"), os.path.join(work, "held"), 4)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    start, read, sql = {
        "corrections": (jobs.log_corrections, lambda: jobs.read_corrections(spark, f"{work}/out"), streams.STREAMING_LOG_CORRECTIONS_SQL),
        "sittings": (jobs.log_sittings, lambda: jobs.read_sittings(spark, f"{work}/log", f"{work}/out"), streams.STREAMING_LOG_SITTINGS_SQL),
    }[job]
    for step in order:
        for i in step:
            os.rename(paths[i], os.path.join(landing, os.path.basename(paths[i])))
        start(spark, landing, f"{work}/log", f"{work}/out", f"{work}/ck", max_files_per_trigger=1).awaitTermination()
    assert_same_rows(read(), duck(odd_dir, sql))


def test_a_late_version_takes_its_place(spark, work):
    # made-up versions of one response; the middle one lands last
    blank = {c: None for c in TIME_LOG_SCHEMA.fieldNames()}
    hours = [dt.datetime(2024, 5, 1, h) for h in range(3)]
    versions = [{**blank, "response_id": 1, "submitted_at": at, "project_batch": f"b{h}", "qa_min": str(60 * h)} for h, at in enumerate(hours)]
    landing = os.path.join(work, "late")
    os.makedirs(landing)
    found = []
    for name, rows in {"a": [versions[0], versions[2], versions[0]], "b": [versions[1]]}.items():
        _write_file(spark.createDataFrame(rows, TIME_LOG_SCHEMA), landing, f"{name}.parquet")
        jobs.log_corrections(spark, landing, f"{work}/log", f"{work}/out", f"{work}/ck").awaitTermination()
        rows = jobs.read_corrections(spark, f"{work}/out").collect()
        found.append(sorted((r.batch_before, r.batch_after, r.hours_after - r.hours_before) for r in rows))
    assert found == [[("b0", "b2", 2.0)], [("b0", "b1", 1.0), ("b1", "b2", 1.0)]]
