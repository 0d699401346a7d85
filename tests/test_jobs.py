"""Load jobs, the event table and its views."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from activitylake import queries as Q
from activitylake.plans import jobs, views
from activitylake.plans.stored_metrics import daily_developer_metrics, dates_of_loads, update_daily_metrics
from activitylake.plans.table import EventTable, write_monthly_sorted
from activitylake.schema import FLAT_COLUMNS
from activitylake.session import unique_name, work_dir
from activitylake.sources.archive import scan_archive_day, scan_archive_range

def _table(spark, tables_dir, job):
    root = work_dir(spark, job)
    table = EventTable(spark, unique_name("github_data"), "archive_events", f"{root}/warehouse").create()
    table.append(Q.event_table(spark, tables_dir))
    return root, table


def test_daily_import_fails_without_writing(spark, sf_mid):
    _, table = _table(spark, sf_mid, "fail")
    before = table.read().count()
    raw = Q.raw_events(spark, sf_mid)
    with pytest.raises(Exception, match="invalid event"):
        jobs.daily_import(table, raw, "2024-03-01")
    with pytest.raises(jobs.MissingArchiveDay):
        jobs.daily_import(table, raw, "2024-03-10")
    assert table.read().count() == before


def test_quarantine_accounts_for_every_row(spark, sf_mid):
    root, table = _table(spark, sf_mid, "quarantine")
    raw = Q.raw_events(spark, sf_mid)
    appended = jobs.daily_import_quarantine(table, f"{root}/rejects", raw, "2024-03-06").count()
    rejected = spark.read.parquet(f"{root}/rejects").count()
    day_rows = raw.where(F.col("source_file").startswith("2024-03-06-")).count()
    assert rejected > 0 and appended + rejected == day_rows


def test_reload_is_idempotent_and_keeps_other_days(spark, sf_mid):
    root, table = _table(spark, sf_mid, "reload")
    raw = Q.raw_events(spark, sf_mid)
    jobs.daily_import_quarantine(table, f"{root}/rejects", raw, "2024-03-05")
    jobs.daily_import_quarantine(table, f"{root}/rejects", raw, "2024-03-05")
    doubled = table.read().count()
    once = sorted(map(tuple, jobs.reload_day(table, f"{root}/rejects", raw, "2024-03-05").collect()))
    twice = sorted(map(tuple, jobs.reload_day(table, f"{root}/rejects", raw, "2024-03-05").collect()))
    assert once == twice
    day = raw.where(F.col("source_file").startswith("2024-03-05-")).count()
    assert len(once) < doubled and len(once) <= Q.event_table(spark, sf_mid).count() + day
    assert table.read().where("load_date = DATE'2024-02-14'").count() == (
        Q.event_table(spark, sf_mid).where("load_date = DATE'2024-02-14'").count()
    )


def test_reload_drops_partitions_the_new_load_does_not_fill(spark):
    # made-up stored rows for the test
    root = work_dir(spark, "stale")
    table = EventTable(spark, unique_name("github_data"), "events", f"{root}/warehouse").create()
    old = spark.createDataFrame(
        [("1", "2024-03-04 23:00:00", "2024-03-05"), ("2", "2024-03-05 10:00:00", "2024-03-05"),
         ("3", "2024-03-05 11:00:00", "2024-03-06")],
        "id string, ts string, load_date string",
    ).select(
        "id", F.to_timestamp("ts").alias("created_at"), F.lit("PushEvent").alias("type"),
        F.lit(1).cast("bigint").alias("actor_id"), F.lit(1).cast("bigint").alias("repo_id"),
        F.lit("").alias("ref_type"), F.lit(0).cast("bigint").alias("push_id"),
        F.lit(1).alias("commit_amount"), F.to_date("load_date").alias("load_date"),
    )
    table.append(old)
    fresh = old.where("id = '2'").withColumn("id", F.lit("2b"))
    table.replace_load_days(fresh, ["2024-03-05"])
    assert sorted(r.id for r in table.read().collect()) == ["2b", "3"]


def test_upsert_is_idempotent(spark, sf_mid):
    root, table = _table(spark, sf_mid, "upsert")
    raw = Q.raw_events(spark, sf_mid)
    first = jobs.upsert_events_by_id(table, f"{root}/rejects", raw, "2024-03-05").count()
    second = jobs.upsert_events_by_id(table, f"{root}/rejects", raw, "2024-03-05").count()
    assert first == second


def test_dedupe_keeps_one_row_per_id(spark, sf_mid):
    root, table = _table(spark, sf_mid, "dedupe")
    out = jobs.dedupe_event_table(table, f"{root}/staging")
    distinct_ids = Q.event_table(spark, sf_mid).select("id").distinct().count()
    assert out.count() == distinct_ids == out.select("id").distinct().count()


def test_views_follow_later_appends(spark, sf_mid):
    root, table = _table(spark, sf_mid, "views")
    counts = {r.view_name: r.row_count for r in views.register_metric_views(table).collect()}
    assert counts["devs_less_than_one_commit_daily"] == Q.devs_less_than_one_commit_daily(spark, sf_mid).count()
    again = {r.view_name: r.row_count for r in views.register_metric_views(table).collect()}
    assert again == counts
    table.append(Q.event_table(spark, sf_mid))
    view = spark.table(f"{table.database}.devs_own_more_than_one_repo")
    assert view.columns == ["actor_id", "repo_created_count"]
    assert view.count() >= counts["devs_own_more_than_one_repo"]


def test_files_sorted_by_id_and_partitioned(spark, sf_mid):
    folder = work_dir(spark, "sorted")
    write_monthly_sorted(Q.event_table(spark, sf_mid), folder)
    base = None
    for root, _, files in os.walk(folder.replace("file:", "")):
        if any(f.endswith(".parquet") for f in files):
            base = root
            for f in files:
                if f.endswith(".parquet"):
                    ids = pq.read_table(os.path.join(root, f), columns=["id"]).column("id").to_pylist()
                    assert ids == sorted(ids)
    assert base is not None
    parts = [p.split("=")[0] for p in base.split("/") if "=" in p]
    assert parts == ["event_month", "event_date", "load_date"]


def test_date_filter_prunes_partitions(spark, sf_mid):
    df = _table(spark, sf_mid, "prune")[1].read().where("event_date = DATE'2024-02-10'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    assert df.count() == Q.event_table(spark, sf_mid).where("to_date(created_at) = DATE'2024-02-10'").count()


def test_scan_gzipped_archive_files(spark):
    # made-up archive events for the test
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = [
        {"id": "1", "type": "PushEvent", "created_at": "2024-03-05T10:00:00Z", "actor": {"id": 5, "login": "a"},
         "repo": {"id": 9}, "payload": {"push_id": 3, "commits": [{"sha": "x"}, {"sha": "y"}]}, "extra": 1},
        {"id": "2", "type": "WatchEvent", "created_at": "2024-03-05T11:00:00+02:00"},
    ]
    for hour, event in enumerate(events):
        with gzip.open(os.path.join(folder, f"2024-03-05-{hour}.json.gz"), "wt") as fh:
            fh.write(json.dumps(event) + "\n")
    raw = scan_archive_day(spark, folder, "2024-03-05")
    rows = {r.id: r for r in jobs.judge_events(raw).collect()}
    assert rows["1"].commit_amount == 2 and rows["1"].actor_id == 5 and rows["1"].reason is None
    assert rows["2"].created_at.hour == 9 and rows["2"].actor_id == 0
    assert {r.source_file for r in raw.collect()} == {"2024-03-05-0.json.gz", "2024-03-05-1.json.gz"}
    assert scan_archive_range(spark, folder, "2024-03-01", "2024-03-09").count() == 2
    with pytest.raises(Exception):
        scan_archive_day(spark, folder, "2024-03-06").count()


def test_dedupe_resumes_an_interrupted_repair(spark, sf_mid, monkeypatch):
    root, table = _table(spark, sf_mid, "dedupe_resume")
    ids = table.read().select("id").distinct().count()
    with monkeypatch.context() as broken, pytest.raises(OSError, match="interrupted"):
        broken.setattr(type(table), "overwrite_all", lambda *_: (_ for _ in ()).throw(OSError("interrupted")))
        jobs.dedupe_event_table(table, f"{root}/staging")
    table.append(Q.event_table(spark, sf_mid))
    assert jobs.dedupe_event_table(table, f"{root}/staging").count() == ids


def test_second_repair_keeps_rows_added_since(spark, sf_mid):
    root, table = _table(spark, sf_mid, "dedupe_twice")
    ids = jobs.dedupe_event_table(table, f"{root}/staging").count()
    added = table.read().limit(50).select(*FLAT_COLUMNS, "load_date").withColumn("id", F.concat(F.lit("new-"), "id"))
    table.append(added)
    assert jobs.dedupe_event_table(table, f"{root}/staging").count() == ids + 50


def test_loading_a_day_twice_returns_each_load(spark, sf_mid):
    root, table = _table(spark, sf_mid, "load_twice")
    raw = Q.raw_events(spark, sf_mid)
    first, second = (jobs.daily_import(table, raw, "2024-03-02").count() for _ in range(2))
    assert first == second > 0


def test_clean_reload_leaves_no_rejects(spark, sf_mid):
    root, table = _table(spark, sf_mid, "clean_reload")
    raw = Q.raw_events(spark, sf_mid)
    jobs.reload_day(table, f"{root}/rejects", raw, "2024-03-05")
    assert jobs.current_rejects(spark, f"{root}/rejects").count() > 0
    jobs.reload_day(table, f"{root}/rejects", raw.where("id is not null and created_at like '____-%Z' and repo.id > 0 and actor.id > 0"), "2024-03-05")
    assert jobs.current_rejects(spark, f"{root}/rejects").count() == 0


def test_scan_range_skips_missing_days_and_fails_when_empty(spark):
    # made-up archive files for the test
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day in ("2024-03-01", "2024-03-03"):
        with gzip.open(os.path.join(folder, f"{day}-5.json.gz"), "wt") as fh:
            fh.write(json.dumps({"id": day, "created_at": f"{day}T05:00:00Z"}) + "\n")
    got = sorted(r.source_file for r in scan_archive_range(spark, folder, "2024-03-01", "2024-03-04").collect())
    assert got == ["2024-03-01-5.json.gz", "2024-03-03-5.json.gz"]
    with pytest.raises(Exception):
        scan_archive_range(spark, folder, "2024-04-01", "2024-04-02").count()


def test_views_wait_for_a_ready_day(spark, sf_mid):
    root, table = _table(spark, sf_mid, "ready")
    report = spark.createDataFrame(
        [("2024-02-02", "success", True), ("2024-02-03", "failed", False), ("2024-02-04", "running", False)],
        "load_date string, final_state string, ready boolean",
    ).withColumn("load_date", F.to_date("load_date"))
    for day, error in (("2024-02-03", views.ImportFailed), ("2024-02-04", TimeoutError), ("2024-02-09", TimeoutError)):
        with pytest.raises(error):
            views.refresh_metrics_when_ready(table, lambda: report, day, limit_seconds=0)
    assert not spark.catalog.tableExists(f"{table.database}.devs_own_more_than_one_repo")
    assert views.refresh_metrics_when_ready(table, lambda: report, "2024-02-02").count() == 4


def test_archive_files_reach_the_metric_views(spark):
    # made-up archive files for the test
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    push = {"type": "PushEvent", "actor": {"id": 5}, "repo": {"id": 9}, "payload": {"commits": [{"sha": "x"}, None]}}
    watch = {"type": "WatchEvent", "actor": {"id": 6}, "repo": {"id": 9}}
    for name, events in (("2024-03-05-0", [push, watch]), ("2024-03-06-13", [push, {**push, "repo": {"id": -1}}])):
        with gzip.open(os.path.join(folder, f"{name}.json.gz"), "wt") as fh:
            for n, event in enumerate(events):
                fh.write(json.dumps({"id": f"{name}-{n}", "created_at": f"{name[:10]}T00:30:00Z", **event}) + "\n")
    root = work_dir(spark, "chain")
    table = EventTable(spark, unique_name("github_data"), "events", f"{root}/warehouse").create()
    jobs.daily_import(table, scan_archive_day(spark, folder, "2024-03-05"), "2024-03-05")
    jobs.daily_import_quarantine(table, f"{root}/rejects", scan_archive_day(spark, folder, "2024-03-06"), "2024-03-06")
    assert [r.reason for r in jobs.current_rejects(spark, f"{root}/rejects").collect()] == ["out_of_range"]
    views.register_metric_views(table)
    assert {r.metric: (r.row_count, r.value_sum) for r in views.metric_totals(table).collect()} == {
        "devs_own_more_than_one_repo": (0, 0),
        "devs_more_than_one_commit_daily": (2, 4),
        "devs_less_than_one_commit_daily": (1, 0),
        "repo_more_than_ten_members": (0, 0),
        "zero_commit_devs_per_day": (1, 1),
    }


def test_stored_metrics_follow_loads(spark, sf_mid):
    root, table = _table(spark, sf_mid, "stored_metrics")
    update_daily_metrics(table, {p["event_date"] for p in table.partitions()})
    raw = Q.raw_events(spark, sf_mid)
    jobs.backfill_range(table, f"{root}/rejects", raw, "2024-03-05", "2024-03-06")
    touched = dates_of_loads(table, ["2024-03-05", "2024-03-06"])
    kept = sorted(map(tuple, update_daily_metrics(table, touched).collect()))
    assert kept == sorted(map(tuple, daily_developer_metrics(table.read()).collect()))
    # a reload that leaves nothing of the day but one event
    jobs.reload_day(table, f"{root}/rejects", raw.limit(1).withColumn("source_file", F.lit("2024-03-05-1.json.gz")), "2024-03-05")
    kept = sorted(map(tuple, update_daily_metrics(table, touched | dates_of_loads(table, ["2024-03-05"])).collect()))
    assert kept == sorted(map(tuple, daily_developer_metrics(table.read()).collect()))
