"""Streaming jobs over the time log.

Each job is a function that starts a query and returns its
``StreamingQuery``; the caller chooses the trigger (``available_now`` runs
what has landed and stops, otherwise it keeps polling).  Progress lives in
the ``checkpoint`` folder, so stopping a job and starting it again with the
same folders continues where it left off: a micro-batch that was cut short
is replayed and, because every sink below either writes one folder per
batch id or uses the exactly-once file sink, it is never counted twice.

The ``*_result`` helpers read a job's current output as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourloom.functions.dates import lenient_date
from hourloom.functions.text import key_text
from hourloom.operators import logs
from hourloom.operators.asof import as_of_join
from hourloom.operators.intervals import merged_spans
from hourloom.plans.workspace import stored
from hourloom.schemas import TIME_LOG_SCHEMA
from hourloom.streaming import keyed
from hourloom.streaming.source import ARRIVAL, time_log_stream

# A stored response is replaced by a version submitted later, or at the same
# time but arriving later.
VERSION_ORDER = ["submitted_at", keyed.BATCH, ARRIVAL]
LOG_KEY = ["response_id"]


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_in_batch(batch: DataFrame) -> DataFrame:
    return keyed.latest_per_key(batch, LOG_KEY, ["submitted_at", ARRIVAL])


def read_log_table(
    spark: SparkSession, table: str, before_batch: int | None = None, only: DataFrame | None = None
) -> DataFrame:
    """Current state of an ingested log table: each response (or those in ``only``) at its latest version."""
    current = keyed.read_table(spark, table, LOG_KEY, VERSION_ORDER, before_batch, only)
    return current.select(*TIME_LOG_SCHEMA.fieldNames())


def compact_log_table(spark: SparkSession, table: str) -> int:
    """Snapshot an ingested log table so reads skip the batches before it."""
    return keyed.compact(spark, table, LOG_KEY, VERSION_ORDER)


def ingest_time_log(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert arriving form responses by ``response_id`` into ``table``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(_latest_in_batch(batch), table, batch_id)

    stream = time_log_stream(spark, source, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(upsert), checkpoint, available_now)


#: Exact minutes and number of responses under a key, as stored between micro-batches.
TOTALS_SCHEMA = "total_min DECIMAL(38,6), core_min DECIMAL(38,6), responses BIGINT"
DAY_KEY = ["worker_id", "day"]


def _signed_minutes(responses: DataFrame, sign: int, keys: dict[str, Column]) -> DataFrame:
    """What each response adds to (1) or takes from (-1) the total it belongs to."""
    df = logs.with_minute_totals(responses)
    return df.select(
        *[key.alias(name) for name, key in keys.items()],
        (F.col("_total_min") * sign).cast("decimal(38,6)").alias("total_min"),
        (F.col("_core_min") * sign).cast("decimal(38,6)").alias("core_min"),
        F.lit(sign).cast("long").alias("responses"),
    )


def _summed(parts: DataFrame, keys: Iterable[str]) -> DataFrame:
    measures = ["total_min", "core_min", "responses"]
    kinds = {c: parts.schema[c].dataType for c in measures}
    return parts.groupBy(*keys).agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in measures])


def _keep_totals(
    spark: SparkSession, log_table: str, totals_table: str, keys: dict[str, Column]
) -> Callable[[DataFrame, int], None]:
    """A micro-batch step that counts each response once, at its latest version.

    It upserts its responses into ``log_table`` and looks up only those
    there.  Their new versions add to the stored totals and the replaced
    ones are taken off, also where an edit moves a response to another key,
    so history is never summed again.  A key left with no responses is
    retracted.  Totals start from those before the micro-batch, so a replay
    counts nothing twice.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(_latest_in_batch(batch), log_table, batch_id)
        changed = keyed.read_batch(spark, log_table, batch_id)
        now = read_log_table(spark, log_table, only=changed)
        before = read_log_table(spark, log_table, before_batch=batch_id, only=changed)
        change = _summed(_signed_minutes(now, 1, keys).unionByName(_signed_minutes(before, -1, keys)), keys)
        stored_totals = keyed.read_table(spark, totals_table, list(keys), before_batch=batch_id, only=change)
        totals = _summed(change.unionByName(stored_totals), keys)
        keyed.write_batch(totals.withColumn(keyed.DELETED, F.col("responses") == 0), totals_table, batch_id)

    return update


def batch_log_totals(
    spark: SparkSession,
    source: str,
    log_table: str,
    totals_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-batch logged, core and other hours current as responses and their edits arrive."""
    # An empty first batch, so that there are always totals to start from.
    keyed.write_batch(spark.createDataFrame([], f"project_batch STRING, {TOTALS_SCHEMA}"), totals_table, -1)
    update = _keep_totals(spark, log_table, totals_table, {"project_batch": F.col("project_batch")})
    stream = time_log_stream(spark, source, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def compact_batch_totals(spark: SparkSession, totals_table: str) -> int:
    """Snapshot the per-batch totals table so reads skip the batches before it."""
    return keyed.compact(spark, totals_table, ["project_batch"])


def read_batch_totals(spark: SparkSession, totals_table: str) -> DataFrame:
    """Current per-batch totals written by ``batch_log_totals``."""
    return keyed.read_table(spark, totals_table, ["project_batch"]).select(
        "project_batch",
        logs.hours(F.col("total_min")).alias("logged_hours"),
        logs.hours(F.col("core_min")).alias("core_hours"),
        logs.hours(F.col("total_min") - F.col("core_min")).alias("other_hours"),
        "responses",
    )


def worker_daily_minutes(
    spark: SparkSession,
    source: str,
    log_table: str,
    totals_table: str,
    checkpoint: str,
    lateness: str = "2 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Logged minutes per worker and UTC submission day, each response at its latest version.

    The watermark trails the latest ``submitted_at`` seen by ``lateness``;
    rows older than that arrive too late and are dropped.  An edit replaces
    the minutes of the version before it, on the day that one was submitted.
    """
    keyed.write_batch(spark.createDataFrame([], f"worker_id STRING, day DATE, {TOTALS_SCHEMA}"), totals_table, -1)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86_400).cast("int"))
    update = _keep_totals(spark, log_table, totals_table, {"worker_id": key_text("worker_id"), "day": day})
    stream = time_log_stream(spark, source, max_files_per_trigger).withWatermark("submitted_at", lateness)
    # Every row is distinct by its arrival; this step drops those behind the watermark.
    timely = stream.dropDuplicatesWithinWatermark(["response_id", "submitted_at", ARRIVAL])
    return _start(timely.writeStream.foreachBatch(update), checkpoint, available_now)


def read_daily_minutes(spark: SparkSession, totals_table: str) -> DataFrame:
    """Current per-worker daily minutes written by ``worker_daily_minutes``."""
    start = F.unix_date("day").cast("long") * 86_400
    return keyed.read_table(spark, totals_table, DAY_KEY).select(
        *DAY_KEY,
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + 86_400).alias("window_end"),
        F.col("total_min").cast("double").alias("logged_minutes"),
        "responses",
    )


def unmatched_log_alerts(
    spark: SparkSession,
    source: str,
    project_rows: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append an alert for every arriving response whose batch is on no assignment.

    A stream-static anti join against the distinct batch texts of the
    assignment sheet, which are stored once when the job starts; start it
    again to pick up batches added to the sheet since.
    Alerts go to the exactly-once file sink, so a restart never repeats
    one.
    """
    batches = stored(project_rows.select(key_text("project_batch").alias("_pb")).distinct(), "known_batches")
    stream = time_log_stream(spark, source, max_files_per_trigger).withColumn("_pb", key_text("project_batch"))
    alerts = stream.join(batches, "_pb", "left_anti").select(
        "response_id", "submitted_at", F.col("_pb").alias("project_batch"), "worker_id"
    )
    writer = alerts.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Alerts committed so far by ``unmatched_log_alerts``."""
    return spark.read.parquet(output)


VERSION_KEY = ["response_id", "submitted_at"]


def log_corrections(
    spark: SparkSession,
    source: str,
    versions_table: str,
    corrections_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a table of what each edit of a response changed.

    All versions are kept in ``versions_table``.  A micro-batch looks up
    only those of its own responses and puts them in order again, however
    long ago they came: a version that arrives late becomes the one that
    the next replaced.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        typed = logs.with_minute_totals(batch).select(*VERSION_KEY, "project_batch", "_total_min", ARRIVAL)
        keyed.write_batch(keyed.latest_per_key(typed, VERSION_KEY, [ARRIVAL]), versions_table, batch_id)
        changed = keyed.read_batch(spark, versions_table, batch_id).select("response_id").distinct()
        order = [keyed.BATCH, ARRIVAL]
        versions = keyed.read_table(spark, versions_table, VERSION_KEY, order, before_batch=batch_id + 1, only=changed)
        now = F.struct("submitted_at", "project_batch", "_total_min")
        before = F.lag(now).over(Window.partitionBy("response_id").orderBy("submitted_at"))
        corrections = versions.withColumn("_before", before).filter("_before IS NOT NULL").select(
            *VERSION_KEY,
            F.col("_before.submitted_at").alias("replaced_at"),
            F.col("_before.project_batch").alias("batch_before"),
            F.col("project_batch").alias("batch_after"),
            logs.hours(F.col("_before._total_min")).alias("hours_before"),
            logs.hours(F.col("_total_min")).alias("hours_after"),
        )
        keyed.write_batch(corrections, corrections_table, batch_id)

    stream = time_log_stream(spark, source, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def read_corrections(spark: SparkSession, corrections_table: str) -> DataFrame:
    """Current corrections written by ``log_corrections``."""
    return keyed.read_table(spark, corrections_table, VERSION_KEY)


SITTING_KEY = ["worker_id", "sitting_start"]
SUBMISSION = ["worker_id", "submitted_at", "response_id"]


def log_sittings(
    spark: SparkSession,
    source: str,
    submissions_table: str,
    sittings_table: str,
    checkpoint: str,
    gap: str = "30 minutes",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Group each worker's submissions into sittings, with at most ``gap`` between two of them.

    No submission is too late.  A micro-batch joins its own submissions with
    the stored sittings within reach; a sitting that was joined to an
    earlier one is retracted.
    """
    keyed.write_batch(spark.createDataFrame([], "worker_id STRING, sitting_start TIMESTAMP, sitting_end TIMESTAMP"), sittings_table, -1)

    def update(batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumns({"worker_id": key_text("worker_id"), "work_date": lenient_date(F.col("work_date"))})
        keyed.write_batch(named.filter("worker_id <> ''").select(*SUBMISSION, "work_date").distinct(), submissions_table, batch_id)
        times = keyed.read_batch(spark, submissions_table, batch_id).select("worker_id", F.col("submitted_at").alias("start")).distinct()
        new = merged_spans(times.withColumn("end", F.col("start")), ["worker_id"], gap)
        workers = new.select("worker_id").distinct()
        known = keyed.read_table(spark, sittings_table, SITTING_KEY, before_batch=batch_id, only=workers)
        known = known.select("worker_id", F.col("sitting_start").alias("start"), F.col("sitting_end").alias("end"))
        reach = F.expr(f"INTERVAL {gap}")
        near = (F.col("k.start") <= F.col("n.end") + reach) & (F.col("k.end") >= F.col("n.start") - reach)
        near = known.alias("k").join(new.alias("n"), (F.col("k.worker_id") == F.col("n.worker_id")) & near, "left_semi")
        joined = merged_spans(new.unionByName(near), ["worker_id"], gap)
        # A sitting under the same key replaces the stored one; the others that were joined are gone.
        rows = joined.withColumn(keyed.DELETED, F.lit(False)).unionByName(near.withColumn(keyed.DELETED, F.lit(True)))
        rows = rows.groupBy("worker_id", "start").agg(F.min_by("end", keyed.DELETED).alias("end"), F.min(keyed.DELETED).alias(keyed.DELETED))
        keyed.write_batch(rows.withColumnsRenamed({"start": "sitting_start", "end": "sitting_end"}), sittings_table, batch_id)

    stream = time_log_stream(spark, source, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def read_sittings(spark: SparkSession, submissions_table: str, sittings_table: str) -> DataFrame:
    """Current sittings with their distinct responses and days worked."""
    submissions = spark.read.parquet(submissions_table).select(*SUBMISSION, "work_date")
    sittings = keyed.read_table(spark, sittings_table, SITTING_KEY)
    placed = as_of_join(submissions, sittings, ["worker_id"], "submitted_at", "sitting_start")
    return placed.groupBy("worker_id", "state.sitting_start", "state.sitting_end").agg(
        F.countDistinct("response_id").alias("responses"), F.countDistinct("work_date").alias("work_days")
    )
