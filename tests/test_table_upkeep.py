"""Extending the stored table by dropped columns, and repairing the days that differ from the archive."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from activitylake import queries as Q
from activitylake.plans import jobs, reconcile, views
from activitylake.plans.compaction import compact_event_table
from activitylake.plans.details import extend_event_table
from activitylake.plans.table import EventTable
from activitylake.session import unique_name, work_dir

FIRST, LAST, LATER = "2024-03-04", "2024-03-06", "2024-03-07"


@pytest.fixture
def loaded(spark, sf_small):
    root = work_dir(spark, "upkeep")
    table = EventTable(spark, unique_name("github_data"), "archive_events", f"{root}/warehouse").create()
    table.append(Q.event_table(spark, sf_small))
    raw = Q.raw_events(spark, sf_small)
    jobs.backfill_range(table, f"{root}/rejects", raw, FIRST, LAST)
    return root, table, raw


def _rows(rows):
    return Counter(map(tuple, rows.collect()))


def _paths(table):
    return {(r[0], r[1]) for r in table.read().select(F.col("load_date").cast("string"), "_metadata.file_path").distinct().collect()}


def _details(raw, first, last):
    days = raw.where(F.substring("source_file", 1, 10).between(first, last))
    return Counter((r.id, r.payload and r.payload.size, r.org and r.org.id) for r in days.collect())


def _stored_details(table, since=FIRST):
    return _rows(table.read().where(F.col("load_date") >= F.lit(since).cast("date")).select("id", "commit_total", "org_id"))


def test_details_come_from_each_rows_own_raw_row(loaded):
    root, table, raw = loaded
    flat = table.read().columns
    before, metrics = _rows(table.read()), _rows(views.register_metric_views(table))
    # a raw row that differs from another in its organization only, made up for the test
    twin = raw.where(F.col("source_file").startswith(FIRST) & (F.col("type") == "PushEvent")).limit(1).checkpoint()
    twin = twin.withColumn("org", F.struct(F.lit(77).cast("bigint").alias("id"), F.lit("twin").alias("login")))
    raw = raw.unionByName(twin)
    jobs.reload_day(table, f"{root}/rejects", raw, FIRST)
    before = _rows(table.read())
    days = raw.where(F.substring("source_file", 1, 10).between(FIRST, LAST))
    extended = extend_event_table(table, days, f"{root}/staging")
    assert extended.columns == [*flat, "commit_total", "org_id"]
    assert _rows(table.read().select(*flat)) == before
    found = _stored_details(table)
    assert not found - _details(raw, FIRST, LAST) and any(org == 77 for _, _, org in found)
    assert table.read().where(f"load_date < '{FIRST}' and (commit_total is not null or org_id is not null)").count() == 0

    paths = _paths(table)
    extend_event_table(table, days, f"{root}/staging")
    assert _paths(table) == paths

    whole = _rows(table.read())
    compact_event_table(table, f"{root}/compaction")
    assert _rows(table.read()) == whole
    jobs.reload_day(table, f"{root}/rejects", raw, FIRST)
    assert _rows(table.read()) == whole
    jobs.backfill_range(table, f"{root}/rejects", raw, LATER, LATER)
    later = _stored_details(table, LATER)
    assert later and not later - _details(raw, LATER, LATER)
    jobs.dedupe_event_table(table, f"{root}/dedupe")
    assert table.read().where("commit_total is not null").count() > 0
    assert len(metrics) == views.register_metric_views(table).count()


def test_only_days_that_differ_are_reloaded(loaded):
    root, table, raw = loaded
    days = raw.where(F.substring("source_file", 1, 10).between(FIRST, LAST))
    right = _rows(table.read())
    table.append(table.spark.createDataFrame(table.read().where(f"load_date = '{FIRST}'").limit(3).collect(), table.read().schema))
    table.replace_load_days(table.read().limit(0), [LAST])
    paths = _paths(table)
    report = {str(r.load_date): r[1:] for r in reconcile.reconcile_event_table(table, f"{root}/rejects", days, f"{root}/report").collect()}
    size = Counter(str(row[-1]) for row in right.elements())
    assert report == {
        FIRST: (size[FIRST], size[FIRST] + 3, 0, 3),
        "2024-03-05": (size["2024-03-05"], size["2024-03-05"], 0, 0),
        LAST: (size[LAST], 0, size[LAST], 0),
    }
    assert _rows(table.read()) == right
    assert {p for p in paths if p[0] != FIRST} <= _paths(table)
    surplus = table.spark.read.parquet(f"{root}/report/before/rows").where("surplus > 0").agg(F.sum("surplus")).first()[0]
    assert surplus == 3


def test_comparison_finds_stored_days_without_shuffling_the_table(loaded):
    _, table, _ = loaded
    days = table.read().select("load_date").where("load_date < '2024-02-04'").distinct().checkpoint()
    found = reconcile.stored_on(table, days)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert _rows(found.select(table.read().columns)) == _rows(table.read().where("load_date < '2024-02-04'"))
