"""Activity analytics over the flat event table.

Plans follow two rules so that they hold at any size:

* Aggregate first. Per-group figures are computed by hash aggregation with
  map-side partial combining, usually in two phases (per actor-day or
  repository-actor, then per group), so a hot actor or repository is reduced
  on every map task before the shuffle and no task receives its raw rows.
* Windows only over bounded groups: the days of one actor, the hours of one
  type, or the top-k per day, which Spark limits on the map side before the
  shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activitylake.functions.time import event_date, event_hour, event_month, week_start
from activitylake.operators.metrics import events_date, is_push, is_repo_creation

WATCH = "WatchEvent"
SECONDS_PER_WEEK = 7 * 24 * 3600


def _count(cond: Column | None = None) -> Column:
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, F.lit(1)))


def daily_type_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct actors per UTC day and stored type."""
    return events.groupBy(events_date(events).alias("events_date"), "type").agg(
        _count().alias("events"), F.count_distinct("actor_id").alias("actors")
    )


def daily_active_actors(events: DataFrame) -> DataFrame:
    """Distinct active actors and distinct pushers per day, exactly.

    Phase one reduces the table to actor-days with a push flag; phase two
    counts them, so neither distinct count needs an expanded copy of the rows.
    """
    per_actor = events.groupBy(events_date(events).alias("events_date"), "actor_id").agg(
        F.max(is_push().cast("int")).alias("pushed")
    )
    return per_actor.groupBy("events_date").agg(
        _count().alias("active_actors"), _count(F.col("pushed") == 1).alias("pushers")
    )


def daily_push_summary(events: DataFrame) -> DataFrame:
    """Pushes, commits, distinct pushers and repositories, and empty pushes per day."""
    return (
        events.where(is_push())
        .groupBy(events_date(events).alias("events_date"))
        .agg(
            _count().alias("pushes"),
            F.sum("commit_amount").cast("bigint").alias("commits"),
            F.count_distinct("actor_id").alias("pushers"),
            F.count_distinct("repo_id").alias("repos"),
            _count(F.col("commit_amount") == 0).alias("empty_pushes"),
        )
    )


def actor_activity_profile(events: DataFrame) -> DataFrame:
    """One row per actor: volume, pushes, commits, creations, active days, first and last seen."""
    per_day = events.groupBy("actor_id", events_date(events).alias("d")).agg(
        _count().alias("events"),
        _count(is_push()).alias("pushes"),
        F.sum(F.when(is_push(), F.col("commit_amount")).otherwise(0)).alias("commits"),
        _count(is_repo_creation()).alias("repos_created"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return per_day.groupBy("actor_id").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("pushes").cast("bigint").alias("pushes"),
        F.sum("commits").cast("bigint").alias("commits"),
        F.sum("repos_created").cast("bigint").alias("repos_created"),
        _count().alias("active_days"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def repo_activity_profile(events: DataFrame) -> DataFrame:
    """One row per repository: events, pushes, commits, distinct pushers and watchers, first and last seen."""
    per_actor = events.groupBy("repo_id", "actor_id").agg(
        _count().alias("events"),
        _count(is_push()).alias("pushes"),
        F.sum(F.when(is_push(), F.col("commit_amount")).otherwise(0)).alias("commits"),
        _count(F.col("type") == F.lit(WATCH)).alias("watches"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return per_actor.groupBy("repo_id").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("pushes").cast("bigint").alias("pushes"),
        F.sum("commits").cast("bigint").alias("commits"),
        _count(F.col("pushes") > 0).alias("pushers"),
        _count(F.col("watches") > 0).alias("watchers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def new_repos_daily(events: DataFrame) -> DataFrame:
    """Repository creations per day with distinct creators and repositories."""
    return (
        events.where(is_repo_creation())
        .groupBy(events_date(events).alias("events_date"))
        .agg(
            _count().alias("creations"),
            F.count_distinct("actor_id").alias("creators"),
            F.count_distinct("repo_id").alias("repos"),
        )
    )


def create_to_first_push(events: DataFrame, within_seconds: int = SECONDS_PER_WEEK) -> DataFrame:
    """For each created repository, its first push within ``within_seconds`` of creation.

    The creations reduce to one row per repository, repeated for each date
    on which its first push can fall. Pushes join on repository and date, and
    each date keeps its earliest push, so a repository that takes most pushes
    is spread over its dates.
    """
    created = events.where(is_repo_creation()).groupBy("repo_id").agg(F.min("created_at").alias("created_at_first"))
    pushes = events.where(is_push()).select("repo_id", event_date(F.col("created_at")).alias("d"), F.col("created_at").alias("push_at"))
    last = F.timestamp_seconds(F.unix_seconds("created_at_first") + within_seconds)
    dates = created.withColumn("d", F.explode(F.sequence(event_date(F.col("created_at_first")), event_date(last))))
    joined = pushes.join(dates, ["repo_id", "d"]).where(
        (F.col("push_at") >= F.col("created_at_first"))
        & (F.unix_seconds("push_at") - F.unix_seconds("created_at_first") <= within_seconds)
    )
    per_date = joined.groupBy("repo_id", "d").agg(F.min("push_at").alias("push_at"))
    first = per_date.groupBy("repo_id").agg(F.min("push_at").alias("first_push_at"))
    return created.join(first, "repo_id", "left").select(
        "repo_id",
        "created_at_first",
        "first_push_at",
        (F.unix_seconds("first_push_at") - F.unix_seconds("created_at_first")).cast("bigint").alias("seconds_to_push"),
    )


def _date_spine(bounds: DataFrame, lo: str, hi: str, name: str) -> DataFrame:
    """One row per date from column ``lo`` to ``hi`` of a one-row frame."""
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias(name))


def weekly_active_developers(events: DataFrame) -> DataFrame:
    """Distinct pushers on each day and over the seven days ending that day.

    Each distinct pushing actor-day is spread to the seven days whose window
    holds it (seven copies of the actor-day set, not of the rows), reduced to
    one row per actor and day, then counted per day. The spine covers every
    date of the table, pushes or not.
    """
    d = events_date(events)
    bounds = events.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
    push_days = events.where(is_push()).select(d.alias("d"), "actor_id").distinct()
    spread = push_days.select(
        "actor_id",
        "d",
        F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), 6))).alias("events_date"),
    )
    per_actor = spread.groupBy("events_date", "actor_id").agg(
        F.max((F.col("d") == F.col("events_date")).cast("int")).alias("same_day")
    )
    rolled = per_actor.groupBy("events_date").agg(
        F.count(F.lit(1)).alias("pushers_7d"), F.count(F.when(F.col("same_day") == 1, F.lit(1))).alias("pushers_1d")
    )
    spine = _date_spine(bounds, "lo", "hi", "events_date")
    return spine.join(rolled, "events_date", "left").select(
        "events_date",
        F.coalesce("pushers_1d", F.lit(0)).cast("bigint").alias("pushers_1d"),
        F.coalesce("pushers_7d", F.lit(0)).cast("bigint").alias("pushers_7d"),
    )


def actor_push_streaks(events: DataFrame) -> DataFrame:
    """Each pusher's longest run of consecutive push days, its first day and the push-day count.

    Gaps and islands over distinct push days: within an actor, a day minus
    its position is constant along a run. The window holds one row per push
    day of one actor, so its size is bounded by the calendar, not the rows.
    """
    days = events.where(is_push()).select("actor_id", events_date(events).alias("d")).distinct()
    pos = F.row_number().over(Window.partitionBy("actor_id").orderBy("d"))
    islands = days.withColumn("island", F.date_sub(F.col("d"), pos))
    runs = islands.groupBy("actor_id", "island").agg(_count().alias("len"), F.min("d").alias("start"))
    best = runs.groupBy("actor_id").agg(
        F.max(F.struct(F.col("len"), F.negative(F.unix_date("start")).alias("neg_start"))).alias("best"),
        F.sum("len").alias("push_days"),
    )
    return best.select(
        "actor_id",
        F.col("best.len").cast("int").alias("longest_streak"),
        F.date_from_unix_date(F.negative(F.col("best.neg_start"))).alias("streak_start"),
        F.col("push_days").cast("int").alias("push_days"),
    )


def top_committers_daily(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` actors with most pushed commits per day (ties by smaller actor id)."""
    per_actor = events.where(is_push()).groupBy(events_date(events).alias("events_date"), "actor_id").agg(
        F.sum("commit_amount").cast("bigint").alias("daily_commits")
    )
    order = Window.partitionBy("events_date").orderBy(F.col("daily_commits").desc(), F.col("actor_id").asc())
    ranked = per_actor.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("events_date", F.col("rank").cast("int").alias("rank"), "actor_id", "daily_commits")


def top_repos_by_pushers(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with most distinct pushers (then pushes, then smaller id).

    Ordering plus limit plans as a per-partition top-k merged on one task, so
    only ``k`` rows per partition move.
    """
    per_repo = (
        events.where(is_push())
        .groupBy("repo_id", "actor_id")
        .agg(_count().alias("n"))
        .groupBy("repo_id")
        .agg(_count().alias("pushers"), F.sum("n").cast("bigint").alias("pushes"))
    )
    keys = [F.col("pushers").desc(), F.col("pushes").desc(), F.col("repo_id").asc()]
    top = per_repo.orderBy(*keys).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*keys)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "repo_id", "pushers", "pushes")


def event_type_rollup(events: DataFrame) -> DataFrame:
    """Events per (month, type), month subtotals and a grand total."""
    rolled = events.rollup(event_month(F.col("created_at")).alias("event_month"), "type").agg(
        _count().alias("events"), F.grouping("type").alias("_g")
    )
    return rolled.select("event_month", "type", "events", (F.col("_g") == 1).alias("is_total"))


def hourly_activity_profile(events: DataFrame) -> DataFrame:
    """How each type spreads over the 24 UTC hours; the window holds at most 24 rows per type."""
    per_hour = events.groupBy("type", event_hour(F.col("created_at")).alias("hour")).agg(_count().alias("events"))
    total = F.sum("events").over(Window.partitionBy("type"))
    return per_hour.select("type", "hour", "events", (F.col("events") / total).alias("share"))


def commit_amount_histogram(events: DataFrame) -> DataFrame:
    """Pushes per commit count and their share of all pushes."""
    pushes = events.where(is_push())
    hist = pushes.groupBy("commit_amount").agg(_count().alias("pushes"))
    total = hist.agg(F.sum("pushes")).scalar()
    return hist.select("commit_amount", "pushes", (F.col("pushes") / total).alias("share"))


def actor_retention_weekly(events: DataFrame) -> DataFrame:
    """Weekly cohorts by first activity (weeks start Monday, UTC) and their later activity."""
    weeks = events.select("actor_id", week_start(event_date(F.col("created_at"))).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("actor_id"))
    tagged = weeks.withColumn("cohort_week", cohort).withColumn(
        "weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    active = tagged.groupBy("cohort_week", "weeks_since").agg(_count().alias("active_actors"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_actors"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_since", "active_actors", size.cast("bigint").alias("cohort_size"))


def actor_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each actor's activity: runs of events at most ``gap_seconds`` apart.

    Exact without a per-row window: two events in the same ``gap_seconds``
    bucket are closer than the gap, so they always share a session. Rows are
    first reduced per (actor, bucket) by partial aggregation; a new session
    starts at a bucket whose first event is more than the gap after the
    previous active bucket's last event. The window runs over an actor's
    active buckets only (at most 48 per day for the default gap), never over
    its rows.
    """
    secs = F.unix_seconds("created_at")
    buckets = events.groupBy("actor_id", F.floor(secs / gap_seconds).alias("bucket")).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        _count().alias("events"),
        _count(is_push()).alias("pushes"),
        F.sum(F.when(is_push(), F.col("commit_amount")).otherwise(0)).alias("commits"),
    )
    order = Window.partitionBy("actor_id").orderBy("bucket")
    prev_last = F.lag("last_at").over(order)
    starts = buckets.withColumn(
        "_new",
        F.when(
            prev_last.isNull() | (F.unix_seconds("first_at") - F.unix_seconds(prev_last) > gap_seconds), 1
        ).otherwise(0),
    )
    numbered = starts.withColumn(
        "session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = numbered.groupBy("actor_id", "session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("pushes").cast("bigint").alias("pushes"),
        F.sum("commits").cast("bigint").alias("commits"),
    )
    return sessions.select(
        "actor_id",
        "session_start",
        "session_end",
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).cast("bigint").alias("duration_seconds"),
        "events",
        "pushes",
        "commits",
    )


def repo_churn_weekly(events: DataFrame) -> DataFrame:
    """Per repository and week (Monday, UTC): pushers, and how many are new, returning or lost.

    A pusher is new in a week when it did not push to the repository the
    week before, returning when it did, and lost when it pushed the week
    before but not this week. Rows exist for each week up to the table's
    last week in which the repository had pushers this week or the week
    before. The week-to-week comparison is a union and an aggregation, not
    a join, so a hot repository is pre-combined on the map side.
    """
    week = week_start(event_date(F.col("created_at")))
    last_week = events.agg(F.max(week)).scalar()
    now = events.where(is_push()).select("repo_id", "actor_id", week.alias("week")).distinct()
    tagged = now.select("repo_id", "actor_id", "week", F.lit(1).alias("now"), F.lit(0).alias("prev")).unionByName(
        now.select(
            "repo_id", "actor_id", F.date_add("week", 7).alias("week"), F.lit(0).alias("now"), F.lit(1).alias("prev")
        )
    )
    per_actor = tagged.groupBy("repo_id", "actor_id", "week").agg(F.max("now").alias("now"), F.max("prev").alias("prev"))
    per_week = per_actor.groupBy("repo_id", "week").agg(
        _count(F.col("now") == 1).alias("pushers"),
        _count((F.col("now") == 1) & (F.col("prev") == 0)).alias("new_pushers"),
        _count((F.col("now") == 1) & (F.col("prev") == 1)).alias("returning_pushers"),
        _count((F.col("now") == 0) & (F.col("prev") == 1)).alias("lost_pushers"),
    )
    return per_week.where(F.col("week") <= last_week).select(
        "repo_id", "week", "pushers", "new_pushers", "returning_pushers", "lost_pushers"
    )


# Reference SQL (DuckDB dialect) over a table named archive_events, used by the
# tests to check the plans above.

_DAY = "CAST(created_at AT TIME ZONE 'UTC' AS DATE)"

DAILY_TYPE_COUNTS_SQL = f"""
SELECT {_DAY} AS events_date, type, count(*) AS events, count(DISTINCT actor_id) AS actors
FROM archive_events GROUP BY 1, 2
"""

DAILY_ACTIVE_ACTORS_SQL = f"""
SELECT {_DAY} AS events_date, count(DISTINCT actor_id) AS active_actors,
       count(DISTINCT actor_id) FILTER (WHERE type = 'PushEvent') AS pushers
FROM archive_events GROUP BY 1
"""

DAILY_PUSH_SUMMARY_SQL = f"""
SELECT {_DAY} AS events_date, count(*) AS pushes, CAST(sum(commit_amount) AS BIGINT) AS commits,
       count(DISTINCT actor_id) AS pushers, count(DISTINCT repo_id) AS repos,
       count(*) FILTER (WHERE commit_amount = 0) AS empty_pushes
FROM archive_events WHERE type = 'PushEvent' GROUP BY 1
"""

ACTOR_ACTIVITY_PROFILE_SQL = f"""
SELECT actor_id, count(*) AS events,
       count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
       CAST(coalesce(sum(commit_amount) FILTER (WHERE type = 'PushEvent'), 0) AS BIGINT) AS commits,
       count(*) FILTER (WHERE type = 'CreateEvent' AND ref_type = 'repository') AS repos_created,
       count(DISTINCT {_DAY}) AS active_days,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM archive_events GROUP BY actor_id
"""

REPO_ACTIVITY_PROFILE_SQL = """
SELECT repo_id, count(*) AS events,
       count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
       CAST(coalesce(sum(commit_amount) FILTER (WHERE type = 'PushEvent'), 0) AS BIGINT) AS commits,
       count(DISTINCT actor_id) FILTER (WHERE type = 'PushEvent') AS pushers,
       count(DISTINCT actor_id) FILTER (WHERE type = 'WatchEvent') AS watchers,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM archive_events GROUP BY repo_id
"""

NEW_REPOS_DAILY_SQL = f"""
SELECT {_DAY} AS events_date, count(*) AS creations, count(DISTINCT actor_id) AS creators,
       count(DISTINCT repo_id) AS repos
FROM archive_events WHERE type = 'CreateEvent' AND ref_type = 'repository' GROUP BY 1
"""

CREATE_TO_FIRST_PUSH_SQL = """
WITH c AS (
  SELECT repo_id, min(created_at) AS created_at_first FROM archive_events
  WHERE type = 'CreateEvent' AND ref_type = 'repository' GROUP BY repo_id
), p AS (
  SELECT c.repo_id, min(e.created_at) AS first_push_at
  FROM c JOIN archive_events e ON e.repo_id = c.repo_id AND e.type = 'PushEvent'
   AND e.created_at >= c.created_at_first
   AND epoch(e.created_at) - epoch(c.created_at_first) <= 604800
  GROUP BY c.repo_id
)
SELECT c.repo_id, c.created_at_first, p.first_push_at,
       CAST(epoch(p.first_push_at) - epoch(c.created_at_first) AS BIGINT) AS seconds_to_push
FROM c LEFT JOIN p USING (repo_id)
"""

WEEKLY_ACTIVE_DEVELOPERS_SQL = f"""
WITH b AS (SELECT min({_DAY}) AS lo, max({_DAY}) AS hi FROM archive_events),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS events_date FROM b),
pd AS (SELECT DISTINCT {_DAY} AS d, actor_id FROM archive_events WHERE type = 'PushEvent')
SELECT s.events_date,
       (SELECT count(DISTINCT actor_id) FROM pd WHERE pd.d = s.events_date) AS pushers_1d,
       (SELECT count(DISTINCT actor_id) FROM pd WHERE pd.d BETWEEN s.events_date - 6 AND s.events_date) AS pushers_7d
FROM spine s
"""

ACTOR_PUSH_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT actor_id, {_DAY} AS d FROM archive_events WHERE type = 'PushEvent'),
i AS (SELECT actor_id, d, d - CAST(row_number() OVER (PARTITION BY actor_id ORDER BY d) AS INTEGER) AS g FROM d),
r AS (SELECT actor_id, g, count(*) AS len, min(d) AS start FROM i GROUP BY 1, 2)
SELECT actor_id, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, struct_pack(l := -len, s := start)) AS streak_start,
       CAST(sum(len) AS INTEGER) AS push_days
FROM r GROUP BY actor_id
"""

TOP_COMMITTERS_DAILY_SQL = f"""
SELECT events_date, CAST(rank AS INTEGER) AS rank, actor_id, daily_commits FROM (
  SELECT events_date, actor_id, daily_commits,
         row_number() OVER (PARTITION BY events_date ORDER BY daily_commits DESC, actor_id) AS rank
  FROM (SELECT {_DAY} AS events_date, actor_id, CAST(sum(commit_amount) AS BIGINT) AS daily_commits
        FROM archive_events WHERE type = 'PushEvent' GROUP BY 1, 2) AS s
) AS t WHERE rank <= 3
"""

TOP_REPOS_BY_PUSHERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pushers DESC, pushes DESC, repo_id) AS INTEGER) AS rank,
       repo_id, pushers, pushes
FROM (SELECT repo_id, count(DISTINCT actor_id) AS pushers, count(*) AS pushes
      FROM archive_events WHERE type = 'PushEvent' GROUP BY repo_id) AS s
ORDER BY rank LIMIT 10
"""

EVENT_TYPE_ROLLUP_SQL = """
SELECT CAST(year(created_at AT TIME ZONE 'UTC') * 100 + month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS event_month,
       type, count(*) AS events, grouping(type) = 1 AS is_total
FROM archive_events GROUP BY ROLLUP (1, type)
"""

HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT type, CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY type) AS share
FROM archive_events GROUP BY 1, 2
"""

COMMIT_AMOUNT_HISTOGRAM_SQL = """
SELECT commit_amount, count(*) AS pushes, count(*) / sum(count(*)) OVER () AS share
FROM archive_events WHERE type = 'PushEvent' GROUP BY commit_amount
"""

ACTOR_RETENTION_WEEKLY_SQL = """
WITH w AS (SELECT DISTINCT actor_id, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week
           FROM archive_events),
c AS (SELECT actor_id, min(week) AS cohort_week FROM w GROUP BY actor_id),
a AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since,
             count(*) AS active_actors
      FROM w JOIN c USING (actor_id) GROUP BY 1, 2)
SELECT a.cohort_week, a.weeks_since, a.active_actors, s.cohort_size
FROM a JOIN (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1) AS s USING (cohort_week)
"""

ACTOR_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT actor_id, created_at FROM archive_events),
g AS (
  SELECT actor_id, created_at,
         lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at) AS prev_at
  FROM t
), n AS (
  SELECT actor_id, created_at,
         sum(CASE WHEN prev_at IS NULL OR epoch(created_at) - epoch(prev_at) > 1800 THEN 1 ELSE 0 END)
           OVER (PARTITION BY actor_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session
  FROM g
)
SELECT e.actor_id, min(e.created_at) AS session_start, max(e.created_at) AS session_end,
       CAST(epoch(max(e.created_at)) - epoch(min(e.created_at)) AS BIGINT) AS duration_seconds,
       count(*) AS events, count(*) FILTER (WHERE e.type = 'PushEvent') AS pushes,
       CAST(coalesce(sum(e.commit_amount) FILTER (WHERE e.type = 'PushEvent'), 0) AS BIGINT) AS commits
FROM archive_events e JOIN n USING (actor_id, created_at)
GROUP BY e.actor_id, n.session
"""

REPO_CHURN_WEEKLY_SQL = """
WITH p AS (
  SELECT DISTINCT repo_id, actor_id, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week
  FROM archive_events WHERE type = 'PushEvent'
), lw AS (SELECT max(CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE)) AS last_week FROM archive_events),
k AS (
  SELECT repo_id, actor_id, week, max(now) AS now, max(prev) AS prev FROM (
    SELECT repo_id, actor_id, week, 1 AS now, 0 AS prev FROM p
    UNION ALL SELECT repo_id, actor_id, CAST(week + INTERVAL 7 DAY AS DATE), 0, 1 FROM p
  ) AS u GROUP BY 1, 2, 3
)
SELECT repo_id, week,
       count(*) FILTER (WHERE now = 1) AS pushers,
       count(*) FILTER (WHERE now = 1 AND prev = 0) AS new_pushers,
       count(*) FILTER (WHERE now = 1 AND prev = 1) AS returning_pushers,
       count(*) FILTER (WHERE now = 0 AND prev = 1) AS lost_pushers
FROM k, lw WHERE week <= last_week GROUP BY repo_id, week
"""
