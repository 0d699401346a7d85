"""Activity, quality and approximate analytics against reference SQL and exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from activitylake import queries as Q
from activitylake.operators import activity, quality
from tests.helpers import assert_same_rows

ACTIVITY = [
    "daily_type_counts",
    "daily_active_actors",
    "daily_push_summary",
    "actor_activity_profile",
    "repo_activity_profile",
    "new_repos_daily",
    "create_to_first_push",
    "weekly_active_developers",
    "actor_push_streaks",
    "top_committers_daily",
    "top_repos_by_pushers",
    "event_type_rollup",
    "hourly_activity_profile",
    "commit_amount_histogram",
    "actor_retention_weekly",
    "actor_sessions",
    "repo_churn_weekly",
]
QUALITY = [
    "late_event_report",
    "duplicate_event_report",
    "bot_activity_share",
    "day_coverage",
    "archive_file_coverage",
    "load_readiness",
    "org_activity_daily",
]


@pytest.mark.parametrize("name", ACTIVITY)
def test_activity_matches_sql(spark, sf_mid, name):
    assert_same_rows(getattr(Q, name)(spark, sf_mid), sf_mid, getattr(activity, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", QUALITY)
def test_quality_matches_sql(spark, sf_mid, name):
    assert_same_rows(getattr(Q, name)(spark, sf_mid), sf_mid, getattr(quality, f"{name.upper()}_SQL"))


def test_reject_counts_add_up(spark, sf_mid):
    counts: dict[tuple[str, str], int] = {}
    for r in Q.reject_reason_counts(spark, sf_mid).collect():
        counts[(r.source, r.reason)] = counts.get((r.source, r.reason), 0) + r.rejected
    nested = Q.validate_events(spark, sf_mid).where("reason is not null").groupBy("reason").count().collect()
    for r in nested:
        assert counts[("nested", r.reason)] == r["count"]
    assert all(src in ("nested", "text") for src, _ in counts)
    assert any(src == "text" and reason == "malformed" for src, reason in counts)


def test_approx_repo_members_close(spark, sf_mid):
    events = Q.event_table(spark, sf_mid)
    exact = events.where("type = 'PushEvent'").groupBy("repo_id").agg(F.count_distinct("actor_id").alias("n"))
    joined = exact.join(Q.approx_repo_members(spark, sf_mid), "repo_id", "full").collect()
    for r in joined:
        assert r.n is not None and r.approx_pushers is not None
        if r.n <= 10:
            assert r.approx_pushers == r.n
        assert abs(r.approx_pushers - r.n) <= 0.05 * r.n


def test_approx_daily_actors_close(spark, sf_mid):
    exact = {r.events_date: r.active_actors for r in Q.daily_active_actors(spark, sf_mid).collect()}
    approx = Q.approx_daily_active_actors(spark, sf_mid).collect()
    assert {r.events_date for r in approx} == set(exact)
    for r in approx:
        assert abs(r.approx_actors - exact[r.events_date]) <= 0.05 * exact[r.events_date]


def test_approx_quantiles_rank_bound(spark, sf_mid):
    events = Q.event_table(spark, sf_mid)
    per = (
        events.where("type = 'PushEvent'")
        .groupBy(F.to_date("created_at").alias("d"), "actor_id")
        .agg(F.sum("commit_amount").alias("c"))
        .groupBy("d")
        .agg(F.sort_array(F.collect_list("c")).alias("vals"))
        .collect()
    )
    values = {r.d: r.vals for r in per}
    for r in Q.approx_daily_commit_quantiles(spark, sf_mid).collect():
        vals = values[r.events_date]
        n = len(vals)
        assert r.actor_days == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_approx_top_repos_bounds(spark, sf_mid):
    events = Q.event_table(spark, sf_mid)
    exact = {
        r.repo_id: r["count"] for r in events.where("type = 'PushEvent'").groupBy("repo_id").count().collect()
    }
    c20 = sorted(exact.values(), reverse=True)[19]
    top = Q.approx_top_repos(spark, sf_mid).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    returned = {r.repo_id for r in top}
    for r in top:
        assert exact[r.repo_id] >= 0.95 * c20
        assert abs(r.approx_pushes - exact[r.repo_id]) <= 0.02 * exact[r.repo_id]
    assert all(repo in returned for repo, c in exact.items() if c > 1.05 * c20)


def test_sessions_gap_boundaries(spark):
    # made-up pushes for the test, spaced around the 30-minute gap
    import datetime as dt

    base = dt.datetime(2024, 2, 1, 0, 29, 59)
    offsets = [0, 1800, 3600, 5401, 5402, 90000]
    rows = [
        (str(i), base + dt.timedelta(seconds=o), "PushEvent", 7, 1, "", 0, 2, dt.date(2024, 2, 1))
        for i, o in enumerate(offsets)
    ]
    schema = (
        "id string, created_at timestamp, type string, actor_id bigint, repo_id bigint, "
        "ref_type string, push_id bigint, commit_amount int, load_date date"
    )
    out = sorted(activity.actor_sessions(spark.createDataFrame(rows, schema)).collect(), key=lambda r: r.session_start)
    assert [(r.events, r.duration_seconds, r.commits) for r in out] == [(3, 3600, 6), (2, 1, 4), (1, 0, 2)]


def test_results_do_not_depend_on_the_session_zone(spark, sf_mid):
    from activitylake.sources.tables import read_event_table

    path = f"{sf_mid}/archive_events.parquet"
    jobs = [
        activity.daily_type_counts,
        activity.hourly_activity_profile,
        activity.event_type_rollup,
        activity.actor_retention_weekly,
        activity.repo_churn_weekly,
        activity.actor_push_streaks,
    ]

    def run():
        events = read_event_table(spark, path)
        return [sorted(map(tuple, job(events).collect()), key=repr) for job in jobs]

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def _rows_made(plan, kind: str) -> int:
    own = plan.metrics().apply("numOutputRows").value() if plan.nodeName() == kind else 0
    return own + sum(_rows_made(plan.children().apply(i), kind) for i in range(plan.children().size()))


def test_first_push_repeats_creations_only_for_the_dates_of_a_week(spark):
    # made-up events: a push exactly seven days after its repository's creation, and one a second later
    rows = [(1, "CreateEvent", "repository", "2024-02-01 23:59:59"), (1, "PushEvent", "", "2024-02-08 23:59:59"), (1, "PushEvent", "", "2024-02-01 10:00:00"),
            (2, "CreateEvent", "repository", "2024-02-01 00:00:00"), (2, "PushEvent", "", "2024-02-08 00:00:01")]
    events = spark.createDataFrame(rows, "repo_id long, type string, ref_type string, at string").withColumn("created_at", F.col("at").cast("timestamp"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = activity.create_to_first_push(events)
        assert {r.repo_id: r.seconds_to_push for r in found.collect()} == {1: 604_800, 2: None}
        assert 0 < _rows_made(found._jdf.queryExecution().executedPlan(), "Generate") <= 2 * 8
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
