"""Learned and statistical analytics: bot scoring, forecasting, anomaly days.

* ``bot_actor_classifier`` builds one activity profile per actor with
  aggregations, then trains Spark ML logistic regressions, one per fold,
  each scoring only the actors it did not see. Training is distributed
  (gradient sums are tree-aggregated across partitions).
* ``daily_activity_forecast`` forecasts each daily series by its seasonal
  (same weekday) median. A series has one row per day, so each is a small
  group handed to ``applyInPandas``.
* ``actor_anomaly_days`` compares each actor-day with that actor's other
  days, using leave-one-out means and deviations derived from per-actor
  sums; no actor's rows are ever gathered into one task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.functions.time import event_date, event_hour
from activitylake.operators.metrics import events_date
from activitylake.operators.validate import judge_events

# Event kinds whose shares describe an actor's activity mix.
PROFILE_TYPES = [
    "PushEvent",
    "CreateEvent",
    "DeleteEvent",
    "WatchEvent",
    "ForkEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "PullRequestEvent",
    "PullRequestReviewEvent",
    "PullRequestReviewCommentEvent",
    "ReleaseEvent",
]

BOT_SUFFIX = "[bot]"
FOLDS = 5


def actor_features(valid: DataFrame) -> DataFrame:
    """Per-actor activity profile from valid flat rows; never uses login, display name or url.

    Two phases: per actor-day first (bounded by the calendar per actor),
    then per actor, so a hot automation account is combined on the map side.
    The hours of a day are kept as bits of a number, and distinct repositories
    are counted apart from the other figures, in narrow rows.
    """
    push = F.col("type") == "PushEvent"
    valid = valid.withColumns({"d": event_date(F.col("created_at")), "hour": event_hour(F.col("created_at"))})
    day = valid.groupBy("actor_id", "d").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.col("type") == t, F.lit(1))).alias(f"t_{i}") for i, t in enumerate(PROFILE_TYPES)],
        F.sum(F.when(push, F.col("commit_amount")).otherwise(0)).alias("commits"),
        F.count(F.when(push & (F.col("commit_amount") <= 2), F.lit(1))).alias("small_pushes"),
        F.count(F.when(F.col("ref_type") == "branch", F.lit(1))).alias("branches"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).alias("hours"),
    )
    repo_days = valid.select("actor_id", "repo_id", "d").distinct().groupBy("actor_id", "repo_id").agg(F.count(F.lit(1)).alias("days"))
    repos = repo_days.groupBy("actor_id").agg(F.count(F.lit(1)).alias("repos"), F.sum("days").alias("repo_days"))
    per = day.groupBy("actor_id").agg(
        F.sum("n").alias("events"),
        F.count(F.lit(1)).alias("days"),
        *[F.sum(f"t_{i}").alias(f"t_{i}") for i in range(len(PROFILE_TYPES))],
        F.sum("commits").alias("commits"),
        F.sum("small_pushes").alias("small_pushes"),
        F.sum("branches").alias("branches"),
        F.avg("hours").alias("hours_per_day"),
        F.max("n").alias("max_day"),
    )
    per = per.join(repos, "actor_id").withColumn("repos_per_day", F.col("repo_days") / F.col("days"))
    pushes = F.col(f"t_{PROFILE_TYPES.index('PushEvent')}")
    return per.select(
        "actor_id",
        F.log1p("events").alias("f_events"),
        F.log1p("days").alias("f_days"),
        F.log1p(F.col("events") / F.col("days")).alias("f_rate"),
        F.log1p("max_day").alias("f_max_day"),
        F.log1p("repos").alias("f_repos"),
        (F.col("repos") / F.col("events")).alias("f_repo_ratio"),
        F.log1p("hours_per_day").alias("f_hours"),
        F.log1p("repos_per_day").alias("f_repos_day"),
        (F.col("commits") / F.greatest(pushes, F.lit(1))).alias("f_commits_per_push"),
        (F.col("small_pushes") / F.greatest(pushes, F.lit(1))).alias("f_small_pushes"),
        (F.col("branches") / F.col("events")).alias("f_branches"),
        *[(F.col(f"t_{i}") / F.col("events")).alias(f"f_share_{i}") for i in range(len(PROFILE_TYPES))],
    )


def _logistic_score(model, cols: list[str]):
    """The model's probability of the positive class as a plain column expression.

    Scoring with the fitted coefficients keeps prediction inside whole-stage
    code generation instead of a vector UDF.
    """
    z = F.lit(float(model.intercept))
    for weight, col in zip(model.coefficients.toArray(), cols):
        z = z + F.lit(float(weight)) * F.col(col)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def bot_actor_classifier(raw: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Scores every known actor (id above 0) for being an automation account.

    The label is whether any of the actor's valid rows has a login ending in
    ``[bot]``; features come from activity only. ``fold = actor_id mod 5``,
    and each fold is scored by a model trained on the other folds, with
    class weights balancing the rare bots.
    """
    judged = judge_events(raw, keep=("source_file", "actor")).where(F.col("reason").isNull())
    valid = judged.where(F.col("actor.id").isNotNull() & (F.col("actor.id") > 0))
    labels = valid.groupBy("actor_id").agg(
        F.max(F.coalesce(F.col("actor.login").endswith(BOT_SUFFIX), F.lit(False)).cast("int")).alias("label")
    )
    features = actor_features(valid.drop("actor"))
    data = features.join(labels, "actor_id").withColumn("fold", (F.col("actor_id") % folds).cast("int"))
    cols = [c for c in features.columns if c.startswith("f_")]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(
        data.fillna(0.0, subset=cols)
    ).checkpoint()
    scored = []
    for fold in range(folds):
        train = assembled.where(F.col("fold") != fold)
        counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
        pos, neg = counts.get(1, 0), counts.get(0, 0)
        test = assembled.where(F.col("fold") == fold)
        if pos == 0 or neg == 0:
            scored.append(test.select("actor_id", "label", "fold", F.lit(float(pos > 0)).alias("bot_score")))
            continue
        weighted = train.withColumn(
            "w", F.when(F.col("label") == 1, F.lit(neg / pos)).otherwise(F.lit(1.0))
        )
        model = LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="w", maxIter=100, regParam=0.01
        ).fit(weighted)
        scored.append(test.select("actor_id", "label", "fold", _logistic_score(model, cols).alias("bot_score")))
    return reduce(DataFrame.unionByName, scored).select(
        "actor_id", (F.col("label") == 1).alias("is_bot"), "fold", F.col("bot_score").cast("double")
    )


def _forecast(horizon: int, seasons: int):
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("events_date")
        days = pd.to_datetime(rows["events_date"]).reset_index(drop=True)
        y = rows["value"].to_numpy(dtype=float)
        dow = days.dt.dayofweek.to_numpy()

        def seasonal(upto: int, weekday: int) -> float:
            same = y[:upto][dow[:upto] == weekday][-seasons:]
            pool = same if len(same) else y[:upto][-7 * seasons:]
            return float(np.median(pool)) if len(pool) else 0.0

        # One-step-ahead residuals over the history give the band width.
        resid = np.array([y[i] - seasonal(i, dow[i]) for i in range(1, len(y))])
        spread = float(1.4826 * np.median(np.abs(resid - np.median(resid)))) if len(resid) else 0.0
        last = days.max()
        future = pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D")
        pred = np.array([seasonal(len(y), wd) for wd in future.dayofweek])
        return pd.DataFrame(
            {
                "series": rows["series"].iloc[0],
                "forecast_date": future.date,
                "forecast": pred,
                "lower": np.maximum(pred - 1.96 * spread, 0.0),
                "upper": pred + 1.96 * spread,
                "history_days": len(y),
            }
        )

    return fit


def daily_series(events: DataFrame) -> DataFrame:
    """``(series, events_date, value)``: zero-commit developers and event volume per day, gaps as 0."""
    d = events_date(events)
    per_actor = events.groupBy(d.alias("events_date"), "actor_id").agg(F.sum("commit_amount").alias("c"))
    per_day = per_actor.groupBy("events_date").agg(
        F.count(F.when(F.col("c") < 1, F.lit(1))).alias("zero_commit_devs"),
        F.sum(F.lit(1)).alias("_actors"),
    )
    volume = events.groupBy(d.alias("events_date")).agg(F.count(F.lit(1)).alias("events"))
    bounds = volume.agg(F.min("events_date").alias("lo"), F.max("events_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("events_date"))
    joined = spine.join(volume, "events_date", "left").join(per_day, "events_date", "left")
    return joined.select(
        "events_date",
        F.stack(
            F.lit(2),
            F.lit("zero_commit_devs"),
            F.coalesce("zero_commit_devs", F.lit(0)).cast("double"),
            F.lit("events"),
            F.coalesce("events", F.lit(0)).cast("double"),
        ).alias("series", "value"),
    )


def daily_activity_forecast(events: DataFrame, horizon: int = 7, seasons: int = 4) -> DataFrame:
    """Forecasts of the next ``horizon`` days for each daily series, with 95 % bands.

    Model: seasonal median, the median of the last ``seasons`` values on
    the same weekday. Medians shrug off one-off spikes such as a doubled
    load and the thin edge days that late events create. Bands come from
    the median absolute deviation of one-step-ahead errors over the history.
    """
    series = daily_series(events)
    schema = (
        "series string, forecast_date date, forecast double, lower double, upper double, history_days int"
    )
    return series.groupBy("series").applyInPandas(_forecast(horizon, seasons), schema)


def actor_anomaly_days(
    events: DataFrame, z_threshold: float = 3.0, min_days: int = 5, min_events: int = 10
) -> DataFrame:
    """Actor-days whose event count departs sharply from the actor's other days.

    For each actor-day the baseline is the mean and standard deviation of
    the actor's other active days (leave one out), derived from per-actor
    sums. A day is flagged when the actor has at least ``min_days`` active
    days, the day or the baseline has at least ``min_events`` events, and the
    z-score is ``z_threshold`` or more away from zero: busy days and quiet
    ones (with a perfectly steady baseline, any change is anomalous).
    """
    d = events_date(events)
    per_day = events.groupBy("actor_id", d.alias("events_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("type") == "PushEvent", F.col("commit_amount")).otherwise(0)).cast("bigint").alias("commits"),
    )
    stats = per_day.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("events").cast("double").alias("s"),
        F.sum(F.col("events").cast("double") * F.col("events")).alias("q"),
    )
    joined = per_day.join(stats, "actor_id").where(F.col("n") >= min_days)
    x = F.col("events").cast("double")
    m = (F.col("s") - x) / (F.col("n") - 1)
    var = F.greatest((F.col("q") - x * x) / (F.col("n") - 1) - m * m, F.lit(0.0))
    sd = F.sqrt(var)
    z = F.when(sd > 0, (x - m) / sd).when(x > m, F.lit(float("inf"))).when(x < m, F.lit(float("-inf"))).otherwise(F.lit(0.0))
    scored = joined.select(
        "actor_id",
        "events_date",
        "events",
        "commits",
        m.alias("baseline_mean"),
        sd.alias("baseline_std"),
        z.alias("z_score"),
    )
    large = F.greatest(F.col("events"), F.col("baseline_mean")) >= min_events
    return scored.where((F.abs("z_score") >= z_threshold) & large)


def roc_auc(scored: DataFrame, label: str = "is_bot", score: str = "bot_score") -> float:
    """Area under the ROC curve, from ranks (ties averaged), computed with Spark."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="_y", metricName="areaUnderROC")
    return float(evaluator.evaluate(scored.withColumn("_y", F.col(label).cast("double"))))
