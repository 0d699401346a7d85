"""Reports that match events in time, against reference SQL, exact counts and made-up edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from activitylake import queries as Q
from activitylake.operators import timelines as T
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (Q.events_with_names, T.EVENTS_WITH_NAMES_SQL),
        (Q.last_push_before_star, T.LAST_PUSH_BEFORE_STAR_SQL),
        (Q.repo_launch_funnel, T.REPO_LAUNCH_FUNNEL_SQL),
        (Q.trending_repos, T.TRENDING_REPOS_SQL),
    ],
)
def test_report_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_estimates_stay_within_two_percent(spark, sf_mid):
    days = [(r[0], r[1]) for r in Q.event_table(spark, sf_mid).select(F.to_date("created_at"), "actor_id").collect()]
    found = Q.active_actors_any_range(spark, sf_mid).collect()
    dates = sorted({day for day, _ in days})
    assert len(found) == len(dates) * (len(dates) + 1) // 2
    for row in found[::17]:
        own = [actor for day, actor in days if row.start_date <= day <= row.end_date]
        assert row.events == len(own) and abs(row.approx_actors - len(set(own))) <= 0.02 * len(set(own))


def test_names_at_the_edges_of_their_periods(spark):
    time = lambda hour: dt.datetime(2024, 2, 1, hour)
    events = spark.createDataFrame([(str(h), 1, time(h)) for h in range(8)] + [("x", 2, time(0))], "id string, repo_id long, created_at timestamp")
    periods = [(1, "b/old", time(1), time(3)), (1, "b/new", time(2), time(4)), (1, "a/new", time(2), time(4)), (1, "a/never", time(5), time(5)), (1, "a/last", time(6), None)]
    names = spark.createDataFrame(periods, "repo_id long, name string, valid_from timestamp, valid_to timestamp")
    found = {r.id: r.repo_name for r in T.events_with_names(events, names).collect()}
    assert found == {"0": None, "1": "b/old", "2": "a/new", "3": "a/new", "4": None, "5": None, "6": "a/last", "7": "a/last", "x": None}
    assert T.events_with_names(events.limit(0), names).count() == 0
