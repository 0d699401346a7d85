"""Learned and statistical analytics: held-out quality and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from activitylake import queries as Q
from activitylake.operators import models


def test_bot_classifier_separates_bots(spark, sf_mid):
    scored = Q.bot_actor_classifier(spark, sf_mid).cache()
    rows = scored.collect()
    assert len(rows) == len({r.actor_id for r in rows})
    assert all(r.actor_id > 0 and r.fold == r.actor_id % 5 and 0.0 <= r.bot_score <= 1.0 for r in rows)
    raw = Q.raw_events(spark, sf_mid)
    bots = {
        r.id for r in raw.where(F.col("actor.login").endswith("[bot]")).select(F.col("actor.id").alias("id")).collect()
    }
    assert {r.actor_id for r in rows if r.is_bot} <= bots
    assert models.roc_auc(scored) >= 0.8


def test_actor_features_count_hours_and_repositories_without_multiplying_rows(spark):
    # made-up events: two days of one actor, with 2 and 1 distinct hours, and 2 and 2 repositories
    events = [("2024-03-01 05:10:00", 1), ("2024-03-01 05:50:00", 2), ("2024-03-01 23:00:00", 1), ("2024-03-02 00:00:00", 1), ("2024-03-02 00:30:00", 3)]
    valid = spark.createDataFrame([(7, "PushEvent", at, repo, "", 1) for at, repo in events], "actor_id long, type string, at string, repo_id long, ref_type string, commit_amount int")
    features = models.actor_features(valid.withColumn("created_at", F.col("at").cast("timestamp")))
    assert "Expand" not in features._jdf.queryExecution().executedPlan().toString()
    row = features.first()
    assert [round(math.expm1(row[c]), 6) for c in ("f_hours", "f_repos", "f_repos_day")] == [1.5, 3, 2]


def test_forecast_beats_mean_on_held_out_week(spark, sf_mid):
    events = Q.event_table(spark, sf_mid)
    series = models.daily_series(events).collect()
    last = max(r.events_date for r in series)
    cut = last - dt.timedelta(days=7)
    history = events.where(F.to_date("created_at") <= F.lit(cut))
    forecast = models.daily_activity_forecast(history, horizon=7).where("series = 'events'").collect()
    actual = {r.events_date: r.value for r in series if r.series == "events"}
    past = [v for d, v in actual.items() if d <= cut and d >= cut - dt.timedelta(days=27)]
    baseline = sum(past) / len(past)
    err_model = sum(abs(r.forecast - actual[r.forecast_date]) for r in forecast) / len(forecast)
    err_mean = sum(abs(baseline - actual[r.forecast_date]) for r in forecast) / len(forecast)
    assert len(forecast) == 7 and err_model < err_mean
    assert all(r.lower <= r.forecast <= r.upper for r in forecast)


def test_anomalies_match_leave_one_out(spark, sf_mid):
    events = Q.event_table(spark, sf_mid)
    per = events.groupBy("actor_id", F.to_date("created_at").alias("d")).count().collect()
    days = defaultdict(dict)
    for r in per:
        days[r.actor_id][r.d] = r["count"]
    want = set()
    for actor, counts in days.items():
        if len(counts) < 5:
            continue
        for d, x in counts.items():
            others = [v for k, v in counts.items() if k != d]
            m = sum(others) / len(others)
            sd = math.sqrt(max(sum(v * v for v in others) / len(others) - m * m, 0.0))
            z = (x - m) / sd if sd > 0 else (math.inf if x > m else 0.0)
            if z >= 3.0 - 1e-9 and x >= 10:
                want.add((actor, d))
    got = {(r.actor_id, r.events_date) for r in Q.actor_anomaly_days(spark, sf_mid).collect()}
    assert got == want
