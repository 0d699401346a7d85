"""Merge the event table's small files, since each load adds some to every partition it touches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.plans.jobs import finish_copy, is_whole_copy, open_copy
from activitylake.plans.table import EventTable
from activitylake.schema import PARTITION_COLUMNS


def _file_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of rows and each file in it: number of rows, lowest and highest id."""
    for batch in batches:
        files = pa.Table.from_batches([batch]).group_by([*PARTITION_COLUMNS, "file", "size"])
        found = files.aggregate([([], "count_all"), ("id", "min"), ("id", "max")])
        yield from found.select([*PARTITION_COLUMNS, "file", "size", "count_all", "id_min", "id_max"]).to_batches()


def partition_files(table: EventTable) -> DataFrame:
    """For each partition: rows, files, bytes, and whether ids of its files overlap.

    The ids of a file are compared batch by batch as they are read, since
    Spark would sort all rows of a task to find the lowest and highest text.
    """
    rows = table.read().select(*PARTITION_COLUMNS, F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("size"), "id")
    parts = rows.mapInArrow(_file_parts, "event_month int, event_date date, load_date date, file string, size bigint, rows bigint, low string, high string")
    files = parts.groupBy(*PARTITION_COLUMNS, "file", "size").agg(F.sum("rows").alias("rows"), F.min("low").alias("low"), F.max("high").alias("high"))
    spans = F.array_sort(F.collect_list(F.struct("low", "high")))
    found = files.groupBy(*PARTITION_COLUMNS).agg(F.sum("rows").alias("rows"), F.count("*").cast("int").alias("files"), F.sum("size").alias("bytes"), spans.alias("spans"))
    pairs = F.arrays_zip(F.expr("slice(spans, 1, files - 1)").alias("a"), F.expr("slice(spans, 2, files - 1)").alias("b"))
    return found.withColumn("overlap", F.exists(pairs, lambda p: p["a"]["high"] > p["b"]["low"])).drop("spans")


def compact_event_table(table: EventTable, staging_path: str, max_bytes: int = 512 << 20) -> DataFrame:
    """Leave one file, ordered by id, in each partition, or several ordered ones where it holds over ``max_bytes``.

    Compact partitions aren't touched. The rows of the others are first
    copied to ``staging_path``, and the partitions are then replaced from the
    copy. If that is interrupted, running the job again with the same
    ``staging_path``, before anything else is loaded, replaces them from the
    same copy, so no row is lost or doubled. Returns rows and files of each
    partition.
    """
    spark = table.spark
    path = open_copy(spark, staging_path)
    if not is_whole_copy(spark, path):
        several = F.ceil(F.col("bytes") / max_bytes)
        scattered = (F.col("files") > 1) & (F.col("overlap") | (F.col("files") > F.when(several > 1, 2 * several + 1).otherwise(1)))
        chosen = partition_files(table).where(scattered).select(*PARTITION_COLUMNS, "bytes")
        table.read().join(F.broadcast(chosen), PARTITION_COLUMNS).write.parquet(path)
    copy = spark.read.parquet(path)
    large = copy.where(F.col("bytes") > max_bytes)
    order = [*PARTITION_COLUMNS, "id"]
    table.replace_partitions(copy.where(F.col("bytes") <= max_bytes).repartition(*PARTITION_COLUMNS).sortWithinPartitions(*order))
    total = large.select(*PARTITION_COLUMNS, "bytes").distinct().agg(F.sum("bytes")).first()[0]
    if total:
        table.replace_partitions(large.repartitionByRange(-(-total // max_bytes), *order).sortWithinPartitions(*order))
    finish_copy(spark, path)
    return partition_files(table).select(*PARTITION_COLUMNS, "rows", "files")
