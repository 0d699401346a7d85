"""Reports that match events of one repository in time: names, pushes before stars, launches, trends, active actors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activitylake.functions.time import event_date

STAR, PUSH = "WatchEvent", "PushEvent"


def _month(time: Column) -> Column:
    """Months since year 0, in UTC like all dates here."""
    day = event_date(time)
    return F.year(day) * 12 + F.month(day)


def events_with_names(events: DataFrame, names: DataFrame) -> DataFrame:
    """Every event with ``repo_name``, the repository's name when it happened.

    Where several periods apply, the one that began last wins, then the
    smaller name; where none does, the name is null. Periods are split by
    month, so that an event meets only those of its repository and month.
    """
    first, last = (F.lit(x) for x in events.agg(_month(F.min("created_at")), _month(F.max("created_at"))).first())
    ends = F.coalesce("valid_to", F.timestamp_seconds(F.lit(253_402_300_799)))
    months = F.sequence(F.greatest(_month(F.col("valid_from")), first), F.least(_month(ends), last))
    held = names.where(ends > F.col("valid_from")).where((_month(F.col("valid_from")) <= last) & (_month(ends) >= first))
    period = F.struct((-F.unix_micros("valid_from")).alias("order"), "name", "valid_from", ends.alias("ends"))
    periods = held.select("repo_id", F.explode(months).alias("month"), period.alias("period"))
    periods = periods.groupBy("repo_id", "month").agg(F.array_sort(F.collect_set("period")).alias("periods"))
    applying = F.filter("periods", lambda p: (p["valid_from"] <= F.col("created_at")) & (F.col("created_at") < p["ends"]))
    named = events.withColumn("month", _month(F.col("created_at"))).join(periods, ["repo_id", "month"], "left")
    return named.select(*events.columns, F.get(applying, F.lit(0))["name"].alias("repo_name"))


def last_push_before_star(events: DataFrame) -> DataFrame:
    """Each star with the latest push to its repository at or before it.

    A repository's events are matched hour by hour, and the latest push of
    earlier hours is carried forward, so a busy repository isn't one task.
    """
    push = F.when(F.col("type") == PUSH, F.struct("created_at", "push_id"))
    hour = F.floor(F.unix_seconds("created_at") / 3600)
    rows = events.where(F.col("type").isin(STAR, PUSH)).select("id", "repo_id", "created_at", "type", hour.alias("hour"), push.alias("push"))
    before = Window.partitionBy("repo_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("repo_id", "hour").agg(F.max("push").alias("push")).select("repo_id", "hour", F.max("push").over(before).alias("earlier"))
    within = Window.partitionBy("repo_id", "hour").orderBy("created_at")
    stars = rows.withColumn("own", F.max("push").over(within)).where(F.col("type") == STAR).join(carried, ["repo_id", "hour"])
    last = F.coalesce("own", "earlier")
    seconds = F.unix_seconds("created_at") - F.unix_seconds(last["created_at"])
    return stars.select(
        "id", "repo_id", F.col("created_at").alias("starred_at"), last["created_at"].alias("last_push_at"), last["push_id"].alias("push_id"), seconds.alias("seconds_since_push")
    )


def repo_launch_funnel(events: DataFrame) -> DataFrame:
    """Repositories by the day of their first creation: how many there are, got a push after it, and a star after that."""

    def next_step(reached: DataFrame, kind: str, name: str, since: str) -> DataFrame:
        later = events.where(F.col("type") == kind).select("repo_id", "created_at").join(reached.select("repo_id", since), "repo_id")
        first = later.where(F.col("created_at") >= F.col(since)).groupBy("repo_id").agg(F.min("created_at").alias(name))
        return reached.join(first, "repo_id", "left")

    creations = events.where((F.col("type") == "CreateEvent") & (F.col("ref_type") == "repository"))
    created = creations.groupBy("repo_id").agg(F.min("created_at").alias("created_at_first"))
    steps = next_step(next_step(created, PUSH, "pushed_at", "created_at_first"), STAR, "starred_at", "pushed_at")
    day = event_date(F.col("created_at_first")).alias("created_date")
    return steps.groupBy(day).agg(F.count("*").alias("created"), F.count("pushed_at").alias("pushed"), F.count("starred_at").alias("starred"))


def trending_repos(events: DataFrame, top: int = 10) -> DataFrame:
    """For each day, the repositories whose stars of seven days grew most against the seven days before.

    Stars are distinct actors. Each star day counts for the week from it on
    and, as the week before, for the one after that.
    """
    last = event_date(F.lit(events.agg(F.max("created_at")).first()[0]))
    stars = events.where(F.col("type") == STAR).select(event_date(F.col("created_at")).alias("day"), "repo_id", "actor_id").distinct()
    after = F.explode(F.sequence(F.lit(0), F.lit(13))).alias("after")
    reach = stars.select("repo_id", "actor_id", "day", after).select("repo_id", "actor_id", F.date_add("day", F.col("after")).alias("events_date"), (F.col("after") < 7).alias("now"))
    seen = reach.where(F.col("events_date") <= last).distinct().groupBy("events_date", "repo_id")
    counts = seen.agg(F.count_if("now").alias("stars"), F.count_if(~F.col("now")).alias("stars_before")).withColumn("growth", F.col("stars") - F.col("stars_before"))
    order = Window.partitionBy("events_date").orderBy(F.desc("growth"), F.desc("stars"), "repo_id")
    ranked = counts.where("growth > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("events_date", "rank", "repo_id", "stars", "stars_before", "growth")


def daily_actor_sketches(events: DataFrame, precision: int = 16) -> DataFrame:
    """A small summary of each date's actors that can be merged with others: events_date, actors (HyperLogLog), events."""
    return events.groupBy(event_date(F.col("created_at")).alias("events_date")).agg(F.hll_sketch_agg("actor_id", precision).alias("actors"), F.count("*").alias("events"))


def active_actors_any_range(sketches: DataFrame) -> DataFrame:
    """Distinct actors, estimated, and events for every range between two dates of ``daily_actor_sketches``."""
    starts = sketches.select(F.col("events_date").alias("start_date"))
    so_far = Window.partitionBy("start_date").orderBy("events_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = starts.join(F.broadcast(sketches), F.col("start_date") <= F.col("events_date"))
    actors = F.hll_sketch_estimate(F.hll_union_agg("actors").over(so_far)).cast("double")
    return ranges.select("start_date", F.col("events_date").alias("end_date"), actors.alias("approx_actors"), F.sum("events").over(so_far).alias("events"))


# Reference SQL (DuckDB dialect) over tables named archive_events and
# repo_names, used by the tests to check the reports above.
EVENTS_WITH_NAMES_SQL = """
SELECT e.*, (SELECT n.name FROM repo_names n
             WHERE n.repo_id = e.repo_id AND e.created_at >= n.valid_from AND (n.valid_to IS NULL OR e.created_at < n.valid_to)
             ORDER BY n.valid_from DESC, n.name LIMIT 1) AS repo_name
FROM archive_events e
"""

LAST_PUSH_BEFORE_STAR_SQL = """
WITH p AS (SELECT repo_id, created_at, max(push_id) AS push_id FROM archive_events WHERE type = 'PushEvent' GROUP BY ALL)
SELECT s.id, s.repo_id, s.created_at AS starred_at, p.created_at AS last_push_at, p.push_id,
       date_diff('second', p.created_at, s.created_at) AS seconds_since_push
FROM (SELECT * FROM archive_events WHERE type = 'WatchEvent') s
ASOF LEFT JOIN p ON s.repo_id = p.repo_id AND s.created_at >= p.created_at
"""

REPO_LAUNCH_FUNNEL_SQL = """
WITH c AS (SELECT repo_id, min(created_at) AS t FROM archive_events WHERE type = 'CreateEvent' AND ref_type = 'repository' GROUP BY 1),
p AS (SELECT repo_id, min(e.created_at) AS t FROM archive_events e JOIN c USING (repo_id) WHERE type = 'PushEvent' AND e.created_at >= c.t GROUP BY 1),
s AS (SELECT repo_id, min(e.created_at) AS t FROM archive_events e JOIN p USING (repo_id) WHERE type = 'WatchEvent' AND e.created_at >= p.t GROUP BY 1)
SELECT c.t::DATE AS created_date, count(*) AS created, count(p.t) AS pushed, count(s.t) AS starred
FROM c LEFT JOIN p USING (repo_id) LEFT JOIN s USING (repo_id) GROUP BY 1
"""

TRENDING_REPOS_SQL = """
WITH s AS (SELECT DISTINCT created_at::DATE AS day, repo_id, actor_id FROM archive_events WHERE type = 'WatchEvent'),
d AS (SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS events_date FROM archive_events),
c AS (SELECT events_date, repo_id, count(DISTINCT actor_id) FILTER (WHERE day > events_date - 7) AS stars,
             count(DISTINCT actor_id) FILTER (WHERE day <= events_date - 7) AS stars_before
      FROM d JOIN s ON day BETWEEN events_date - 13 AND events_date GROUP BY ALL)
SELECT events_date, CAST(row_number() OVER (PARTITION BY events_date ORDER BY stars - stars_before DESC, stars DESC, repo_id) AS INTEGER) AS rank,
       repo_id, stars, stars_before, stars - stars_before AS growth
FROM c WHERE stars > stars_before QUALIFY rank <= 10
"""
