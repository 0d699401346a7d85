"""Extend a stored event table by columns that flattening dropped, also for days already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activitylake.operators.flatten import with_details
from activitylake.operators.validate import judge_events
from activitylake.plans.jobs import finish_copy, is_whole_copy, open_copy
from activitylake.plans.table import EventTable, sorted_for_write
from activitylake.schema import DETAIL_COLUMNS, FLAT_COLUMNS, PARTITION_COLUMNS, STORED_COLUMNS


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows that are equal in all flat columns get numbers, those with details first."""
    details = [F.col(c).asc_nulls_last() for c in DETAIL_COLUMNS]
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("load_date", *FLAT_COLUMNS).orderBy(*details)))


def _with_raw_details(table: EventTable, raw: DataFrame) -> DataFrame:
    """The stored rows of the raw events' days with the details of their raw rows, and whether these are ``new``."""
    judged = judge_events(with_details(raw), keep=tuple(DETAIL_COLUMNS)).where(F.col("reason").isNull())
    theirs = F.struct(*DETAIL_COLUMNS).alias("theirs")
    source = _numbered(judged.drop("reason")).select("load_date", *FLAT_COLUMNS, "nth", theirs)
    stored = _numbered(table.read().join(judged.select("load_date").distinct(), "load_date", "left_semi"))
    pairs = stored.join(source, ["load_date", *FLAT_COLUMNS, "nth"], "left")
    own = F.struct(*DETAIL_COLUMNS)
    best = F.coalesce("theirs", own)
    return pairs.select(*STORED_COLUMNS, *[best[c].alias(c) for c in DETAIL_COLUMNS], (~best.eqNullSafe(own)).alias("new"))


def extend_event_table(table: EventTable, raw: DataFrame, staging_path: str) -> DataFrame:
    """Add the full number of commits and the owning organization to the table and fill them from raw events.

    Each stored row gets the details of its own raw row. Where raw rows of a
    day differ in nothing but their details, each one's appear once. Rows
    without a raw row keep what they have. Only partitions in which a row
    changes are rewritten, so a second run writes nothing, and later loads
    fill the columns by themselves.

    The rows are first copied to ``staging_path``. If the job is interrupted,
    running it again with the same path, before anything else is loaded,
    starts from that copy, so no row is lost.
    """
    spark = table.spark
    absent = [f"{name} {kind}" for name, kind in DETAIL_COLUMNS.items() if name not in table.details()]
    if absent:
        spark.sql(f"ALTER TABLE {table.full_name} ADD COLUMNS ({', '.join(absent)})")
    path = open_copy(spark, staging_path)
    if not is_whole_copy(spark, path):
        _with_raw_details(table, raw).write.parquet(path)
    copy = spark.read.parquet(path)
    changed = copy.where("new").select(*PARTITION_COLUMNS).distinct()
    table.replace_partitions(sorted_for_write(copy.join(changed, PARTITION_COLUMNS, "left_semi")))
    finish_copy(spark, path)
    return table.read().select(*STORED_COLUMNS, *DETAIL_COLUMNS)
