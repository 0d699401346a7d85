"""Streaming loads and counters over archive files as they arrive.

Every job reads a folder of archive files with an explicit schema, keeps its
progress in a checkpoint folder (the file source logs which files it has
handled, the sinks log which batches they committed), and runs with
``availableNow``: it processes what is there, then stops. Started again it
resumes after the last committed batch, so no file is lost or read twice.

Sinks are exactly-once: Parquet file sinks commit through their own log, and
what ``foreachBatch`` writers append for a replayed batch either repeats its
earlier attempt, which readers see through, or adds only what is missing.

Archive files are expected in time order (the file source hands out the
oldest files first). Several files form one micro-batch; the jobs never rely
on one file per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from activitylake.functions.time import archive_hour, archive_hour_start, event_date, event_month
from activitylake.operators.validate import judge_archive_lines, judge_events
from activitylake.schema import FLAT_COLUMNS, PARTITION_COLUMNS, RAW_EVENT_SCHEMA

#: By default a stream passes over files a week older than the newest; archives may arrive in any order.
ANY_AGE = "36500d"
DEFAULT_FILES_PER_TRIGGER = 48


def read_archive_stream(
    spark: SparkSession,
    path: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    partitioned: bool = False,
) -> DataFrame:
    """Raw events from JSON archive files under ``path`` as a stream.

    With ``partitioned`` the files sit in ``source_file=<name>`` folders and
    the name comes from the folder; otherwise it is the file's own name.
    """
    if partitioned:
        schema = RAW_EVENT_SCHEMA
    else:
        schema = T.StructType([f for f in RAW_EVENT_SCHEMA.fields if f.name != "source_file"])
    stream = spark.readStream.schema(schema).options(maxFilesPerTrigger=files_per_trigger, maxFileAge=ANY_AGE).json(path)
    if not partitioned:
        stream = stream.withColumn("source_file", F.col("_metadata.file_name"))
    return stream


def read_line_stream(spark: SparkSession, path: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Raw archive text lines (``source_file``, ``line_no``, ``line``) from Parquet files as a stream."""
    schema = T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
            T.StructField("source_file", T.StringType()),
        ]
    )
    return spark.readStream.schema(schema).options(maxFilesPerTrigger=files_per_trigger, maxFileAge=ANY_AGE).parquet(path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _stored(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(
        *FLAT_COLUMNS,
        event_month(F.col("created_at")).alias("event_month"),
        event_date(F.col("created_at")).alias("event_date"),
        "load_date",
    )


def incremental_import(stream: DataFrame, output: str, rejects: str, checkpoint: str) -> None:
    """Flattens and validates archive files as they arrive.

    Valid rows go to ``output`` (Parquet, partitioned by event month, event
    day and load day), rejected rows to ``rejects`` with their reason and
    location. Each sink is its own query with its own checkpoint, so either
    can be restarted alone. The output folder belongs to the stream: batch
    loads must not append there, as readers only see files the sink logged.
    """
    judged = judge_events(stream.withColumn("_raw", F.to_json(F.struct(*stream.columns))), keep=("source_file", "_raw"))
    _run(
        _stored(judged)
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", output)
        .option("checkpointLocation", f"{checkpoint}/events")
    )
    bad = judged.where(F.col("reason").isNotNull()).select(
        "source_file", "id", "reason", F.col("_raw").alias("raw"), "load_date"
    )
    _run(
        bad.writeStream.format("parquet")
        .partitionBy("load_date")
        .option("path", rejects)
        .option("checkpointLocation", f"{checkpoint}/rejects")
    )


def _append_new_ids(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rest = [c for c in batch.columns if c not in ("id", "load_date", "_hour")]
        first = batch.groupBy("id").agg(F.min(F.struct("load_date", "_hour", *rest)).alias("r"))
        loaded = batch.sparkSession.read.parquet(output).select("id")
        fresh = first.join(loaded, "id", "left_anti").select("id", *[F.col(f"r.{c}").alias(c) for c in [*rest, "load_date"]])
        fresh.write.mode("append").parquet(output)

    return write


def streaming_dedup_events(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Loads valid events keeping each id once, however far apart its copies arrive.

    Each micro-batch keeps an id's copy from its earliest file (day, then
    hour) and appends the ids that ``output`` does not hold yet. The output is
    thus the memory of what was loaded: it outlives restarts, takes no
    executor memory, and a batch that is run again adds only what is missing.
    """
    judged = judge_events(stream).where(F.col("reason").isNull())
    rows = judged.select(*FLAT_COLUMNS, "load_date", archive_hour(F.col("source_file")).alias("_hour"))
    spark = stream.sparkSession
    spark.createDataFrame([], rows.drop("_hour").schema).write.mode("append").parquet(output)
    _run(rows.writeStream.foreachBatch(_append_new_ids(output)).option("checkpointLocation", checkpoint))


def _write_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{root}/batch_id={batch_id}")

    return write


def streaming_daily_commit_totals(stream: DataFrame, changes: str, checkpoint: str) -> None:
    """Keeps commit and push totals per actor and day current as files stream in.

    A streaming aggregation in update mode: each micro-batch writes the
    totals it changed, tagged with its batch id. Late rows count whenever
    they arrive, so the state holds every actor-day seen.
    """
    pushes = judge_events(stream).where(F.col("reason").isNull() & (F.col("type") == "PushEvent"))
    totals = pushes.groupBy(event_date(F.col("created_at")).alias("events_date"), "actor_id").agg(
        F.sum("commit_amount").cast("bigint").alias("daily_commits"), F.count(F.lit(1)).alias("pushes")
    )
    _run(
        totals.writeStream.outputMode("update")
        .foreachBatch(_write_batch(changes))
        .option("checkpointLocation", checkpoint)
    )


def latest_totals(spark: SparkSession, changes: str) -> DataFrame:
    """The current totals: per actor-day, the row of the latest batch that changed it."""
    rows = spark.read.parquet(changes)
    latest = rows.groupBy("events_date", "actor_id").agg(
        F.max_by(F.struct("daily_commits", "pushes"), "batch_id").alias("t")
    )
    return latest.select("events_date", "actor_id", "t.daily_commits", "t.pushes")


_ALERT_OUT = T.StructType(
    [
        T.StructField("actor_id", T.LongType()),
        T.StructField("alert_at", T.TimestampType()),
        T.StructField("creations", T.LongType()),
        T.StructField("first_alert", T.BooleanType()),
    ]
)
_ALERT_STATE = T.StructType(
    [
        T.StructField("first", T.TimestampType()),
        T.StructField("second", T.TimestampType()),
        T.StructField("creations", T.LongType()),
        T.StructField("alerted", T.BooleanType()),
    ]
)


def _second_creation():
    def track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times = pd.concat([b["created_at"] for b in batches], ignore_index=True)
        if state.exists:
            first, second, creations, alerted = state.get
            known = [pd.Timestamp(t) for t in (first, second) if t is not None]
        else:
            known, creations, alerted = [], 0, False
        smallest = sorted(known + list(pd.to_datetime(times).nsmallest(2)))[:2]
        creations = int(creations) + len(times)
        first = smallest[0].to_pydatetime() if smallest else None
        second = smallest[1].to_pydatetime() if len(smallest) > 1 else None
        state.update((first, second, creations, bool(alerted) or creations >= 2))
        if creations >= 2:
            yield pd.DataFrame(
                {"actor_id": [key[0]], "alert_at": [second], "creations": [creations], "first_alert": [not alerted]}
            )

    return track


def streaming_repo_creation_alerts(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Raises one alert per actor when its second repository creation streams in.

    State per actor holds its two earliest creation times and its count.
    Every change is appended to ``output``; the row flagged ``first_alert``
    is the alert itself, and later rows revise its time (if an earlier
    creation arrives late) and count.
    """
    created = judge_events(stream).where(
        F.col("reason").isNull() & (F.col("type") == "CreateEvent") & (F.col("ref_type") == "repository")
    )
    alerts = created.select("actor_id", "created_at").groupBy("actor_id").applyInPandasWithState(
        _second_creation(), _ALERT_OUT, _ALERT_STATE, "append", GroupStateTimeout.NoTimeout
    )
    _run(alerts.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint))


def current_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Per alerted actor, its newest alert row (the highest creation count)."""
    rows = spark.read.parquet(output)
    latest = rows.groupBy("actor_id").agg(F.max_by(F.struct("alert_at", "creations"), "creations").alias("a"))
    return latest.select("actor_id", "a.alert_at", "a.creations")


def streaming_quarantine(lines: DataFrame, quarantine: str, checkpoint: str) -> None:
    """Routes rejected archive lines to ``quarantine`` with reason and location, continuously."""
    judged = judge_archive_lines(lines)
    bad = judged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "load_date")
    _run(
        bad.writeStream.format("parquet")
        .partitionBy("load_date")
        .option("path", quarantine)
        .option("checkpointLocation", checkpoint)
    )


def streaming_hourly_type_counts(
    stream: DataFrame, output: str, checkpoint: str, allowed_lateness_hours: int = 2
) -> None:
    """Valid events per UTC hour window and type; closed windows are emitted once.

    A row is too late, and dropped, when its event time is more than
    ``allowed_lateness_hours`` before the start of its file's hour. The
    event-time watermark trails the newest event by the same delay; in
    append mode a window is written once the watermark passes its end and
    never revised.
    """
    valid = judge_events(stream).where(F.col("reason").isNull())
    in_time = valid.where(
        F.col("created_at")
        >= archive_hour_start(F.col("source_file")) - F.expr(f"INTERVAL {allowed_lateness_hours} HOURS")
    )
    counts = (
        in_time.withWatermark("created_at", f"{allowed_lateness_hours} hours")
        .groupBy(F.window("created_at", "1 hour").alias("w"), "type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), "type", "events")
    )
    _run(counts.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint))


def hourly_counts_so_far(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Closed windows from the sink plus the windows still open in the job's state.

    The open windows come from the aggregation's state store in the
    checkpoint (read with the ``statestore`` source); they are the counts
    the stream will emit once later files close them.
    """
    closed = spark.read.parquet(output)
    state = spark.read.format("statestore").load(checkpoint)
    window_key, type_key = [f.name for f in state.schema["key"].dataType.fields]
    count_field = state.schema["value"].dataType.fields[0].name
    open_windows = state.select(
        F.col("key").getField(window_key).getField("start").alias("window_start"),
        F.col("key").getField(type_key).alias("type"),
        F.col("value").getField(count_field).cast("bigint").alias("events"),
    )
    return closed.unionByName(open_windows)
