"""Merging small files: same rows, one ordered file a partition, and recovery after a stop midway."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from activitylake import queries as Q
from activitylake.plans.compaction import compact_event_table, partition_files
from activitylake.plans.table import EventTable
from activitylake.session import unique_name, work_dir


@pytest.fixture
def scattered(spark, sf_small):
    root = work_dir(spark, "compaction")
    table = EventTable(spark, unique_name("github_data"), "archive_events", f"{root}/warehouse").create()
    for part in range(3):
        table.append(Q.event_table(spark, sf_small).where(F.pmod(F.xxhash64("id"), F.lit(3)) == part))
    return table, f"{root}/staging"


def _rows(table):
    return Counter(map(tuple, table.read().collect()))


def _paths(table):
    return {r[0] for r in table.read().select("_metadata.file_path").distinct().collect()}


def test_partitions_end_with_one_ordered_file(scattered):
    table, staging = scattered
    before = _rows(table)
    assert partition_files(table).where("files > 1").count() > 0
    report = compact_event_table(table, staging).collect()
    assert {r.files for r in report} == {1} and sum(r.rows for r in report) == sum(before.values())
    assert _rows(table) == before
    for path in sorted(_paths(table))[:5]:
        ids = [r.id for r in table.spark.read.parquet(path).coalesce(1).collect()]
        assert ids == sorted(ids)
    paths = _paths(table)
    compact_event_table(table, staging)
    assert _paths(table) == paths


def test_large_partitions_keep_several_files_in_order(scattered):
    table, staging = scattered
    before = _rows(table)
    compact_event_table(table, staging, max_bytes=4000)
    assert _rows(table) == before and partition_files(table).where("overlap").count() == 0
    paths = _paths(table)
    compact_event_table(table, staging, max_bytes=4000)
    assert _paths(table) == paths


def test_a_stopped_run_is_finished_by_the_next(scattered, monkeypatch):
    table, staging = scattered
    before = _rows(table)

    def stop(self, rows):
        spec = partition_files(self).where("files > 1").first()
        self.spark.sql(
            f"ALTER TABLE {self.full_name} DROP PARTITION (event_month = {spec.event_month}, event_date = DATE'{spec.event_date}', load_date = DATE'{spec.load_date}')"
        )
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(EventTable, "replace_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            compact_event_table(table, staging)
    assert _rows(table) != before
    compact_event_table(table, staging)
    assert _rows(table) == before


def test_file_spans_are_found_without_sorting_the_rows(scattered):
    table, _ = scattered
    plan = partition_files(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Sort [") < plan.index("MapInArrow") < plan.index("FileScan")
    ids = table.read().groupBy("_metadata.file_path").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    assert partition_files(table).agg(F.sum("files"), F.sum("rows")).first()[:] == ids.agg(F.count("*"), F.sum("n")).first()[:]
