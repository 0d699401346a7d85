"""Load jobs: daily import, quarantine, text import, backfill, reload, merge, repair.

Each load scans, flattens and judges its raw input once and writes the judged
rows to a folder of its own; rejects, counts and the range-partitioned, sorted
append all start from there. No row passes through the driver. Jobs that must
fail on a bad row do so in that first write with ``raise_error``, before the
table is touched.

Rejected rows go to a reject table (Parquet, partitioned by ``load_date``)
with the input kind, location, id, reason and the raw row as JSON.
"""

from __future__ import annotations

import datetime as dt
import logging
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from activitylake.functions.time import archive_hour
from activitylake.operators.flatten import with_details
from activitylake.operators.validate import judge_archive_lines, judge_events
from activitylake.plans.table import EventTable, stored_rows
from activitylake.schema import DETAIL_COLUMNS, FLAT_COLUMNS
from activitylake.session import work_dir
from activitylake.sources.archive import select_archive_days

log = logging.getLogger("activitylake.jobs")

#: Marks a staged copy of the table that a finished repair has put in place.
USED = "_USED"
#: Reason of the row that marks a day's earlier rejects as replaced.
REPLACED = "replaced"
REJECT_COLUMNS = ["source", "source_file", "line_no", "id", "reason", "raw", "load_date"]


class MissingArchiveDay(RuntimeError):
    """The requested archive day has no input files."""


def _day(day: str | dt.date) -> str:
    return dt.date.fromisoformat(str(day)).isoformat()


def _judged_once(spark: SparkSession, judged: DataFrame, name: str, day: str | None = None) -> DataFrame:
    """The judged rows as written to a folder of their own, so that the input is read and parsed once.

    Logs the rows to append and to reject of each archive day. With ``day``,
    input without any row fails.
    """
    path = work_dir(spark, name)
    judged.write.parquet(path)
    staged = spark.read.parquet(path)
    counts = staged.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"), F.count("reason").alias("rejected"))
    for r in counts.orderBy("load_date").collect():
        log.info("%s %s: appends %d rows, rejects %d", name, r.load_date, r.rows - r.rejected, r.rejected)
    if day and staged.isEmpty():
        raise MissingArchiveDay(f"no archive input for {day}")
    return staged


def _judged(batch: DataFrame) -> DataFrame:
    """Judged nested events; rejected ones with their whole raw row as JSON."""
    whole = batch.withColumn("_whole", F.struct(*[F.col(c) for c in batch.columns]))
    raw = F.when(F.col("reason").isNotNull(), F.to_json("_whole"))
    judged = judge_events(with_details(whole), keep=("source_file", "_whole", *DETAIL_COLUMNS))
    return judged.withColumn("raw", raw).drop("_whole")


def _rejects(judged: DataFrame, source: str) -> DataFrame:
    line_no = F.col("line_no") if "line_no" in judged.columns else F.lit(None).cast("bigint")
    rows = judged.where(F.col("reason").isNotNull())
    return rows.withColumns({"source": F.lit(source), "line_no": line_no}).select(*REJECT_COLUMNS)


def write_rejects(rejects: DataFrame, path: str, replace_day: str | None = None) -> int:
    """Appends rejected rows under ``path`` and returns their number.

    With ``replace_day``, the day they all belong to, a row with the reason
    ``replaced`` is added: ``current_rejects`` passes over what was rejected
    of that day before. Nothing is deleted, so the history stays.
    """
    seen = Observation("rejected")
    out = rejects.select(*REJECT_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows"))
    if replace_day:
        day = {"reason": F.lit(REPLACED), "load_date": F.lit(replace_day).cast("date")}
        mark = rejects.sparkSession.range(1).select(
            *[day.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in out.schema.fields]
        )
        out = out.unionByName(mark)
    out.withColumn("loaded_at", F.current_timestamp()).write.partitionBy("load_date").mode("append").parquet(path)
    return int(seen.get["rows"])


def current_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected rows under ``path`` that no later load of their day has replaced."""
    rows = spark.read.parquet(path)
    replaced = rows.where(F.col("reason") == REPLACED).groupBy("load_date").agg(F.max("loaded_at").alias("_since"))
    valid = (F.col("reason") != REPLACED) & (F.col("_since").isNull() | (F.col("loaded_at") >= F.col("_since")))
    return rows.join(replaced, "load_date", "left").where(valid).drop("_since")


def _valid(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(*FLAT_COLUMNS, *DETAIL_COLUMNS, "load_date")


def _append(table: EventTable, staged: DataFrame) -> DataFrame:
    """Appends the valid rows of a staged batch and returns them as stored."""
    rows = _valid(staged)
    table.append(rows)
    return stored_rows(rows)


def daily_import(table: EventTable, raw: DataFrame, day: str | dt.date) -> DataFrame:
    """Loads one archive day, failing the whole day on a missing day or any invalid row.

    ``raw`` holds raw events with ``source_file`` (a raw table or a file
    scan); rows are chosen by the day their file names. Everything is
    appended, even if the day was loaded before. Returns the rows appended.
    """
    d = _day(day)
    judged = judge_events(with_details(select_archive_days(raw, d)), keep=("source_file", *DETAIL_COLUMNS))
    failure = F.raise_error(
        F.concat(F.lit(f"invalid event in archive day {d}: "), F.col("reason"), F.lit(" in "), F.col("source_file"))
    )
    guarded = judged.withColumn("id", F.when(F.col("reason").isNull(), F.col("id")).otherwise(failure.cast("string")))
    return _append(table, _judged_once(table.spark, guarded, "daily_import", d))


def daily_import_quarantine(
    table: EventTable, rejects_path: str, raw: DataFrame, day: str | dt.date
) -> DataFrame:
    """Loads one archive day, appending valid rows and setting invalid ones aside."""
    d = _day(day)
    judged = _judged_once(table.spark, _judged(select_archive_days(raw, d)), "daily_import_quarantine", d)
    write_rejects(_rejects(judged, "nested"), rejects_path)
    return _append(table, judged)


def text_archive_import(table: EventTable, rejects_path: str, lines: DataFrame) -> DataFrame:
    """Loads raw JSON archive lines: malformed and invalid lines are quarantined."""
    judged = judge_archive_lines(lines)
    details = {"commit_total": "$.payload.size", "org_id": "$.org.id"}
    judged = judged.withColumns(
        {c: F.get_json_object("line", path).try_cast(DETAIL_COLUMNS[c]) for c, path in details.items()}
    )
    raw = F.when(F.col("reason").isNotNull(), F.col("line"))
    judged = _judged_once(table.spark, judged.withColumn("raw", raw).drop("line"), "text_archive_import")
    write_rejects(_rejects(judged, "text"), rejects_path)
    return _append(table, judged)


def backfill_range(
    table: EventTable, rejects_path: str, raw: DataFrame, first: str | dt.date, last: str | dt.date
) -> DataFrame:
    """Imports every archive day from ``first`` to ``last`` in one job; days without files are skipped."""
    lo, hi = _day(first), _day(last)
    judged = _judged_once(table.spark, _judged(select_archive_days(raw, lo, hi)), "backfill_range")
    write_rejects(_rejects(judged, "nested"), rejects_path)
    return _append(table, judged)


def reload_day(table: EventTable, rejects_path: str, raw: DataFrame, day: str | dt.date) -> DataFrame:
    """Replaces one archive day by a fresh load; repeating it leaves the same table.

    A day without input fails before anything changes. Returns the whole
    table afterwards.
    """
    d = _day(day)
    judged = _judged_once(table.spark, _judged(select_archive_days(raw, d)), "reload_day", d)
    write_rejects(_rejects(judged, "nested"), rejects_path, replace_day=d)
    table.replace_load_days(_valid(judged), [d])
    return table.read()


def upsert_events_by_id(table: EventTable, rejects_path: str, raw: DataFrame, day: str | dt.date) -> DataFrame:
    """Inserts the day's events whose id the table does not hold yet; repeating changes nothing.

    Within the batch one row per id is kept: the one from the earliest file
    (day, then hour as a number). Ids the table already holds are found by a
    semi-join of the stored ids with the batch's ids and then excluded, so
    existing rows (duplicates included) never change.
    """
    d = _day(day)
    judged = _judged_once(table.spark, _judged(select_archive_days(raw, d)), "upsert_events_by_id", d)
    write_rejects(_rejects(judged, "nested"), rejects_path, replace_day=d)
    valid = judged.where(F.col("reason").isNull()).withColumn("_hour", archive_hour(F.col("source_file")))
    rest = [*FLAT_COLUMNS[1:], *DETAIL_COLUMNS]
    first = valid.groupBy("id").agg(F.min(F.struct("load_date", "_hour", *rest)).alias("r"))
    picked = first.select("id", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.load_date"))
    # Semi-join first: the stored ids are filtered by the batch's ids, a side
    # small enough for Spark to broadcast when its measured size allows, so
    # the table's id column is scanned but not shuffled. The anti-join then
    # runs against the few ids already present.
    present = table.read().select("id").join(picked.select("id"), "id", "left_semi").distinct()
    fresh = picked.join(present, "id", "left_anti")
    path = work_dir(table.spark, "upsert_events_by_id")
    fresh.write.parquet(path)
    table.append(table.spark.read.parquet(path))
    return table.read().select(*FLAT_COLUMNS, "load_date")


def _marker(spark, path: str, name: str):
    """A marker file in a folder, and the file system it is on."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}")
    return marker, marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_marked(spark, path: str, name: str) -> bool:
    marker, files = _marker(spark, path, name)
    return bool(files.exists(marker))


def open_copy(spark, folder: str) -> str:
    """The first numbered folder below ``folder`` that is new, or holds a whole copy no repair has put in place.

    Used and half-written copies stay where they are.
    """
    for number in count():
        path = f"{folder.rstrip('/')}/{number}"
        whole = _is_marked(spark, path, "_SUCCESS") and not _is_marked(spark, path, USED)
        if whole or not _is_marked(spark, path, ""):
            return path


def is_whole_copy(spark, path: str) -> bool:
    return _is_marked(spark, path, "_SUCCESS")


def finish_copy(spark, path: str) -> None:
    """Mark a copy as put in place."""
    marker, files = _marker(spark, path, USED)
    files.create(marker).close()


def dedupe_event_table(table: EventTable, staging_path: str) -> DataFrame:
    """Rewrites the table with one row per id: the smallest by load day, then the other columns.

    Ids are counted first, and only rows of repeated ids are compared; the
    others pass through. The kept rows are first written to ``staging_path``, since Spark
    cannot overwrite a table from a plan reading that table, and the table
    is then overwritten from the staged copy, keeping its partitioning. If
    the overwrite is interrupted, running the repair again with the same
    ``staging_path`` resumes from the complete staged copy instead of
    reading the half-written table. A finished repair marks its copy as used,
    so the next one reads the table again and keeps what was added since.
    """
    spark = table.spark
    staging_path = open_copy(spark, staging_path)
    if not is_whole_copy(spark, staging_path):
        order = ["load_date", *FLAT_COLUMNS[1:], *table.details()]
        rows = table.read().select("id", *order)
        repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
        first = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct(*order)).alias("r"))
        kept = first.select("id", *[F.col(f"r.{c}").alias(c) for c in order])
        rows.join(repeated, "id", "left_anti").unionByName(kept).write.parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    table.overwrite_all(staged)
    finish_copy(spark, staging_path)
    return table.read().select(*FLAT_COLUMNS, "load_date")
