"""Golden results for a six-event sample, single-record edge cases, and plan shape."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from activitylake import queries as Q
from activitylake.operators import metrics
from activitylake.operators.flatten import flatten_events
from activitylake.operators.validate import judge_archive_lines, judge_events

# Made-up events for the test: (id, created_at, type, actor, repo, ref_type, push_id, commits).
SAMPLE = [
    ("a1", "2024-05-02T08:00:00Z", "CreateEvent", 7, 501, "repository", 0, ["c"]),
    ("a2", "2024-05-02T09:30:00Z", "CreateEvent", 7, 502, "repository", 0, []),
    ("a3", "2024-05-03T10:00:00Z", "PushEvent", 8, 501, "branch", 31, ["c", "d", "e"]),
    ("a4", "2024-05-03T11:00:00Z", "PushEvent", 9, 502, None, 32, []),
]


def _sample_lines(commits_in_payload: bool) -> list[str]:
    lines = []
    for i, ts, kind, actor, repo, ref, push, commits in SAMPLE:
        event = {"id": i, "created_at": ts, "type": kind, "actor": {"id": actor}, "repo": {"id": repo},
                 "payload": {"ref_type": ref, "push_id": push}}
        if commits_in_payload:
            event["payload"]["commits"] = commits
        else:
            event["commits"] = commits
        lines.append(json.dumps(event))
    return lines


def _lines(spark, lines, source_file="2020-06-08-0.json.gz"):
    return spark.createDataFrame(
        [(source_file, n + 1, line) for n, line in enumerate(lines)], "source_file string, line_no bigint, line string"
    )


def _flat(spark, commits_in_payload):
    judged = judge_archive_lines(_lines(spark, _sample_lines(commits_in_payload)))
    assert judged.where("reason is not null").count() == 0
    return judged.select("id", "created_at", "type", "actor_id", "repo_id", "ref_type", "push_id", "commit_amount")


@pytest.mark.parametrize("corrected", [False, True])
def test_sample_golden(spark, corrected):
    flat = _flat(spark, corrected)
    rows = {r.id: r for r in flat.collect()}
    assert [rows[e[0]].commit_amount for e in SAMPLE] == ([1, 0, 3, 0] if corrected else [0] * 4)
    assert rows["a1"].created_at == dt.datetime(2024, 5, 2, 8) and rows["a4"].ref_type == ""
    second, third = dt.date(2024, 5, 2), dt.date(2024, 5, 3)
    assert [tuple(r) for r in metrics.devs_own_more_than_one_repo(flat).collect()] == [(7, 2)]
    most = [tuple(r) for r in metrics.devs_more_than_one_commit_daily(flat).collect()]
    none = sorted(tuple(r) for r in metrics.devs_less_than_one_commit_daily(flat).collect())
    per_day = sorted(tuple(r) for r in metrics.zero_commit_devs_per_day(flat).collect())
    assert metrics.repo_more_than_ten_members(flat).count() == 0
    if corrected:
        assert (most, none, per_day) == ([(third, 8, 3)], [(third, 9, 0)], [(1, third)])
    else:
        assert (most, none) == ([], [(second, 7, 0), (third, 8, 0), (third, 9, 0)])
        assert per_day == [(1, second), (2, third)]


# Made-up single records for the test, several deliberately broken.
BASE = {"id": "x", "created_at": "2020-06-08T00:59:32Z"}

# (change to the base record, expected reason, expected (actor_id, repo_id, commit_amount, month))
EDGE_CASES = [
    ({}, None, (0, 0, 0, 202006)),
    ({"type": None, "actor": {"id": None}}, None, (0, 0, 0, 202006)),
    ({"payload": {"commits": None}}, None, (0, 0, 0, 202006)),
    ({"payload": {"size": 40, "commits": [{"sha": "a"}, {"sha": "b"}]}}, None, (0, 0, 2, 202006)),
    ({"payload": {"commits": [None, None]}}, None, (0, 0, 2, 202006)),
    ({"created_at": "2020-06-08T00:59:32.999Z"}, None, (0, 0, 0, 202006)),
    ({"created_at": "2020-07-01T01:30:00+02:00"}, None, (0, 0, 0, 202006)),
    ({"actor": None, "repo": None, "payload": None}, None, (0, 0, 0, 202006)),
    ({"id": None}, "missing_id", None),
    ({"created_at": None}, "bad_created_at", None),
    ({"created_at": "junk"}, "bad_created_at", None),
    ({"repo": {"id": -1}}, "out_of_range", None),
    ({"payload": {"commits": [1] * 65536}}, "out_of_range", None),
    ({"actor": {"id": "x"}}, "malformed", None),
    ({"actor": {"id": 9223372036854775808}}, "malformed", None),
    ({"payload": {"commits": "abc"}}, "malformed", None),
]


@pytest.mark.parametrize("change,reason,values", EDGE_CASES, ids=[str(i) for i in range(len(EDGE_CASES))])
def test_single_record_edge_cases(spark, change, reason, values):
    record = {**BASE, **change}
    judged = judge_archive_lines(_lines(spark, [json.dumps(record)])).collect()
    assert len(judged) == 1
    row = judged[0]
    assert row.reason == reason
    if values is not None:
        assert (row.actor_id, row.repo_id, row.commit_amount, row.created_at.year * 100 + row.created_at.month) == values
        assert row.created_at.second == 32 or row.created_at == dt.datetime(2020, 6, 30, 23, 30)


def test_text_lines_skip_blank_and_flag_non_objects(spark):
    # made-up archive lines, including a deliberately truncated one and an error page
    good = json.dumps(BASE)
    bad = ["<html>error</html>", '{"id": "y", "created_at": ', "[1, 2]", "null", f"{good} trailing", good + good, f"{good},{good}", good.replace('"', "'")]
    judged = judge_archive_lines(_lines(spark, ["", "   ", "\t \r", good, *bad])).collect()
    assert sorted((r.line_no, r.reason) for r in judged) == [(4, None), *((n, "malformed") for n in range(5, 5 + len(bad)))]


def test_typed_rows_never_malformed(spark, sf_mid):
    reasons = {r.reason for r in judge_events(Q.raw_events(spark, sf_mid)).select("reason").distinct().collect()}
    assert "malformed" not in reasons and None in reasons


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["devs_own_more_than_one_repo", "devs_more_than_one_commit_daily", "devs_less_than_one_commit_daily",
     "repo_more_than_ten_members", "zero_commit_devs_per_day", "flatten_events", "validate_events"],
)
def test_plans_stay_in_the_jvm(spark, sf_mid, name):
    df = getattr(Q, name)(spark, sf_mid)
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "*(" in plan


def test_metric_filters_reach_the_scan(spark, sf_mid):
    plan = _plan(Q.devs_own_more_than_one_repo(spark, sf_mid))
    assert "EqualTo(type,CreateEvent)" in plan and "EqualTo(ref_type,repository)" in plan
    plan = _plan(Q.repo_more_than_ten_members(spark, sf_mid))
    assert "EqualTo(type,PushEvent)" in plan


def test_flatten_keeps_row_count(spark, sf_mid):
    raw = Q.raw_events(spark, sf_mid)
    assert flatten_events(raw).count() == raw.count()
    assert flatten_events(raw).where(F.col("created_at").isNull()).count() == (
        judge_events(raw).where("reason = 'bad_created_at'").count()
        + judge_events(raw).where("reason = 'missing_id' and created_at is null").count()
    )


def test_iso_variants(spark):
    from activitylake.functions.time import parse_event_time

    cases = {
        "2024-03-01T00:27:37Z": dt.datetime(2024, 3, 1, 0, 27, 37),
        "2024-03-01T00:27:37.999+02:00": dt.datetime(2024, 2, 29, 22, 27, 37),
        "2024-03-01T00:27:37+0200": dt.datetime(2024, 2, 29, 22, 27, 37),
        "2024-03-01T00:27:37-03": dt.datetime(2024, 3, 1, 3, 27, 37),
        "2024-03-01T00:27Z": dt.datetime(2024, 3, 1, 0, 27, 0),
        "2024-03-01T00:27+01:00": dt.datetime(2024, 2, 29, 23, 27, 0),
        " 2024-03-01T00:27:37Z ": dt.datetime(2024, 3, 1, 0, 27, 37),
        "2024-03-01": None,
        "2024-03-01 00:27:37": None,
        "2024-02-30T00:00:00Z": None,
        "junk": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_event_time(F.col("s")).alias("t")).collect()}
    assert got == cases
