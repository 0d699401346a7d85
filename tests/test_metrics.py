"""The metric views and their relatives, checked against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from activitylake import queries as Q
from activitylake.operators import flatten, metrics, validate
from tests.helpers import assert_same_rows

CASES = [
    ("flatten_events", Q.flatten_events, flatten.FLATTEN_EVENTS_SQL),
    ("validate_events", Q.validate_events, validate.VALIDATE_EVENTS_SQL),
    ("devs_own_more_than_one_repo", Q.devs_own_more_than_one_repo, metrics.DEVS_OWN_MORE_THAN_ONE_REPO_SQL),
    ("devs_more_than_one_commit_daily", Q.devs_more_than_one_commit_daily, metrics.DEVS_MORE_THAN_ONE_COMMIT_DAILY_SQL),
    ("devs_less_than_one_commit_daily", Q.devs_less_than_one_commit_daily, metrics.DEVS_LESS_THAN_ONE_COMMIT_DAILY_SQL),
    ("repo_more_than_ten_members", Q.repo_more_than_ten_members, metrics.REPO_MORE_THAN_TEN_MEMBERS_SQL),
    ("zero_commit_devs_per_day", Q.zero_commit_devs_per_day, metrics.ZERO_COMMIT_DEVS_PER_DAY_SQL),
    ("sort_by_actor_commits", Q.sort_by_actor_commits, metrics.SORT_BY_ACTOR_COMMITS_SQL),
    ("metrics_invariant_check", Q.metrics_invariant_check, metrics.METRICS_INVARIANT_CHECK_SQL),
    ("daily_commits_in_range", Q.daily_commits_in_range, metrics.DAILY_COMMITS_IN_RANGE_SQL),
    ("zero_commit_share_daily", Q.zero_commit_share_daily, metrics.ZERO_COMMIT_SHARE_DAILY_SQL),
    ("devs_created_distinct_repos", Q.devs_created_distinct_repos, metrics.DEVS_CREATED_DISTINCT_REPOS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, query, sql):
    assert_same_rows(query(spark, sf_mid), sf_mid, sql)


def _flat(spark, rows):
    schema = (
        "id string, created_at timestamp, type string, actor_id bigint, repo_id bigint, "
        "ref_type string, push_id bigint, commit_amount int, load_date date"
    )
    return spark.createDataFrame(rows, schema)


def _row(i, ts, type_, actor, repo=1, ref="", commits=0):
    return (str(i), dt.datetime.fromisoformat(ts), type_, actor, repo, ref, 0, commits, dt.date(2024, 2, 1))


def test_thresholds(spark):
    # made-up flat rows for the test
    rows = [
        _row(1, "2024-02-01 09:00:00", "CreateEvent", 1, ref="repository"),
        _row(2, "2024-02-01 09:00:00", "CreateEvent", 1, ref="branch"),
        _row(3, "2024-02-01 09:00:00", "CreateEvent", 2, repo=7, ref="repository"),
        _row(4, "2024-02-02 09:00:00", "CreateEvent", 2, repo=7, ref="repository"),
        _row(5, "2024-02-01 10:00:00", "PushEvent", 3, commits=1),
        _row(6, "2024-02-01 10:00:00", "PushEvent", 4, commits=1),
        _row(7, "2024-02-01 11:00:00", "PushEvent", 4, commits=1),
        _row(8, "2024-02-01 23:59:59", "PushEvent", 5, commits=1),
        _row(9, "2024-02-02 00:00:00", "PushEvent", 5, commits=1),
        _row(10, "2024-02-01 12:00:00", "WatchEvent", 6),
        _row(11, "2024-02-01 12:00:00", "PushEvent", 7, commits=0),
        _row(12, "2024-02-01 12:00:00", "IssuesEvent", 8, commits=2),
    ]
    events = _flat(spark, rows)
    assert {tuple(r) for r in metrics.devs_own_more_than_one_repo(events).collect()} == {(2, 2)}
    m2 = {(r.actor_id, r.daily_commits) for r in metrics.devs_more_than_one_commit_daily(events).collect()}
    assert m2 == {(4, 2)}
    m3 = {r.actor_id for r in metrics.devs_less_than_one_commit_daily(events).collect()}
    assert m3 == {1, 2, 6, 7}
    m5 = metrics.zero_commit_devs_per_day(events).collect()
    assert sorted((r.events_date.isoformat(), r.dev_number) for r in m5) == [("2024-02-01", 4), ("2024-02-02", 1)]


def test_members_threshold_counts_actor_zero(spark):
    rows = [_row(i, "2024-02-01 10:00:00", "PushEvent", a, repo=9) for i, a in enumerate(range(1, 11))]
    events = _flat(spark, rows)
    assert metrics.repo_more_than_ten_members(events).count() == 0
    more = _flat(spark, rows + [_row(99, "2024-02-01 10:00:00", "PushEvent", 0, repo=9)])
    assert [tuple(r) for r in metrics.repo_more_than_ten_members(more).collect()] == [(9, 11)]


def test_doubled_day(spark):
    rows = [
        _row(1, "2024-02-01 10:00:00", "PushEvent", 1, commits=1),
        _row(2, "2024-02-01 10:00:00", "CreateEvent", 2, ref="repository"),
        _row(3, "2024-02-01 10:00:00", "WatchEvent", 3),
    ]
    once = _flat(spark, rows)
    twice = _flat(spark, rows + rows)
    assert metrics.devs_more_than_one_commit_daily(once).count() == 0
    assert metrics.devs_more_than_one_commit_daily(twice).count() == 1
    assert metrics.devs_own_more_than_one_repo(twice).count() == 1
    assert metrics.devs_less_than_one_commit_daily(twice).count() == metrics.devs_less_than_one_commit_daily(once).count()


def test_rank_is_dense_and_ordered(spark, sf_mid):
    ranked = Q.sort_by_actor_commits(spark, sf_mid).collect()
    ordered = sorted(ranked, key=lambda r: (r.actor_id, r.daily_commits, r.events_date))
    assert [r.rank for r in ordered] == list(range(1, len(ranked) + 1))


def test_flatten_defaults_and_whole_seconds(spark):
    # made-up events for the test
    sample = spark.createDataFrame(
        [
            ("f1", "CreateEvent", "2024-05-02T08:00:05+00:00", (31,), (77,), ("tag", 5, ["a", "b"]), "2024-05-02-8.json.gz"),
            ("f2", "PushEvent", "2024-05-02T09:00:07.25Z", None, (None,), (None, None, [None]), "2024-05-02-9.json.gz"),
        ],
        "id string, type string, created_at string, actor struct<id:bigint>, repo struct<id:bigint>, "
        "payload struct<ref_type:string, push_id:bigint, commits:array<string>>, source_file string",
    )
    out = {r.id: r for r in flatten.flatten_events(sample).collect()}
    assert (out["f1"].actor_id, out["f1"].repo_id, out["f1"].ref_type, out["f1"].push_id, out["f1"].commit_amount) == (31, 77, "tag", 5, 2)
    assert (out["f2"].actor_id, out["f2"].repo_id, out["f2"].ref_type, out["f2"].push_id, out["f2"].commit_amount) == (0, 0, "", 0, 1)
    assert out["f2"].created_at == dt.datetime(2024, 5, 2, 9, 0, 7)


BLOCKS = [
    ("extract_nested_fields", flatten.EXTRACT_NESTED_FIELDS_SQL),
    ("fill_defaults", flatten.FILL_DEFAULTS_SQL),
    ("filter_push_events", metrics.FILTER_PUSH_EVENTS_SQL),
    ("filter_repo_creations", metrics.FILTER_REPO_CREATIONS_SQL),
    ("count_by_actor", metrics.COUNT_BY_ACTOR_SQL),
    ("daily_commit_sum", metrics.DAILY_COMMIT_SUM_SQL),
    ("distinct_actors_by_repo", metrics.DISTINCT_ACTORS_BY_REPO_SQL),
    ("having_threshold", metrics.HAVING_THRESHOLD_SQL),
]


@pytest.mark.parametrize("name,sql", BLOCKS, ids=[b[0] for b in BLOCKS])
def test_building_blocks_match_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(Q, name)(spark, sf_mid), sf_mid, sql)


def test_time_functions(spark, sf_mid):
    parsed = Q.parse_event_time(spark, sf_mid).collect()
    flat = {r.id: r.created_at for r in Q.flatten_events(spark, sf_mid).collect() if r.id is not None}
    for r in parsed:
        if r.id is not None:
            assert r.created_at == flat[r.id]
        if r.created_at is not None:
            assert r.epoch_seconds == int(r.created_at.replace(tzinfo=dt.timezone.utc).timestamp())
    months = Q.event_month(spark, sf_mid).collect()
    assert all(r.event_month == r.created_at.year * 100 + r.created_at.month for r in months)
    dates = Q.event_date(spark, sf_mid).collect()
    assert all(r.event_date == r.created_at.date() for r in dates)
    counts = [r.commit_amount for r in Q.commit_count(spark, sf_mid).collect()]
    assert sum(counts) == sum(r.commit_amount for r in Q.flatten_events(spark, sf_mid).collect())


def test_having_threshold_rejects_other_comparisons(spark):
    df = spark.createDataFrame([(1, 3)], "actor_id bigint, events bigint")
    assert metrics.having_threshold(df, "events", "<", 4).count() == 1
    with pytest.raises(ValueError):
        metrics.having_threshold(df, "events", ">=", 1)
