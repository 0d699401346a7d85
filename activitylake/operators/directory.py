"""Directories built from the raw archive: names, commits, and the fields its lines hold."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.functions.time import archive_day
from activitylake.operators.validate import judge_events


def name_directory(raw: DataFrame) -> DataFrame:
    """The current name of every actor and repository, the number of names it has had, and when it was last seen.

    Of several names at the latest time, the smallest text counts.
    """
    valid = judge_events(raw, keep=("source_file", "actor", "repo")).where(F.col("reason").isNull())
    sightings = F.array(
        F.struct(F.lit("actor").alias("kind"), F.col("actor.id").alias("id"), F.col("actor.login").alias("name")),
        F.struct(F.lit("repo").alias("kind"), F.col("repo.id").alias("id"), F.col("repo.name").alias("name")),
    )
    seen = valid.select("created_at", F.inline(sightings)).where((F.col("id") > 0) & F.col("name").isNotNull())
    names = seen.groupBy("kind", "id", "name").agg(F.max("created_at").alias("last_seen"))
    latest = F.min(F.struct(-F.unix_seconds("last_seen"), F.col("name").alias("name")))
    return names.groupBy("kind", "id").agg(
        latest["name"].alias("name"), F.count(F.lit(1)).alias("names"), F.max("last_seen").alias("last_seen")
    )


def commit_catalog(raw: DataFrame) -> DataFrame:
    """Every distinct commit: first appearance, author then, and the events, repositories and pushers listing it."""
    valid = judge_events(raw, keep=("source_file", "payload")).where(F.col("reason").isNull())
    listed = valid.select("id", "created_at", "repo_id", "actor_id", F.explode("payload.commits").alias("c")).select(
        F.col("c.sha").alias("sha"), "id", "created_at", "repo_id", "actor_id", F.col("c.author.email").alias("email")
    )
    first = F.min(F.struct("created_at", F.col("email").isNull(), F.col("email").alias("email")))
    return listed.where(F.col("sha").isNotNull()).groupBy("sha").agg(
        F.min("created_at").alias("first_seen_at"),
        F.count_distinct("id").alias("events"),
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct("actor_id").alias("pushers"),
        first["email"].alias("author_email"),
    )


KINDS = {dict: "object", list: "list", str: "text", bool: "boolean", type(None): "null", int: "number"}


def _fields(line: str) -> set[tuple[str, str]]:
    """The paths of a JSON object with the kind of value at each; nothing for any other text.

    Nor is there anything for an object nested deeper than the parser can go.
    Half of a surrogate pair in a key becomes U+FFFD.
    """

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    def number(_: str) -> int:
        return 0

    try:
        event = json.loads(line.strip(), parse_int=number, parse_float=number, parse_constant=refuse)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(event, dict):
        return set()
    found, open_values = set(), [("", event)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, KINDS[type(v)]) for p, v in inner)
        open_values += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return {(p.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), kind) for p, kind in found}


def archive_field_inventory(lines: DataFrame) -> DataFrame:
    """Fields and kinds of value in raw archive lines, with the lines holding them and the first archive day.

    JSON keys are not known beforehand, so lines are walked in Python; each
    batch sends on one row per field, kind and day.
    """

    def count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[tuple, int] = defaultdict(int)
            for line, day in zip(batch["line"], batch["day"]):
                for path, kind in _fields(line):
                    counts[path, kind, day] += 1
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["path", "kind", "day", "n"])

    days = lines.where(F.col("line").isNotNull()).select("line", archive_day(F.col("source_file")).alias("day"))
    counted = days.mapInPandas(count_fields, "path string, kind string, day date, n bigint")
    return counted.groupBy("path", "kind").agg(F.sum("n").alias("lines"), F.min("day").alias("first_day"))


# Reference SQL (DuckDB dialect) over a table named gh_events, used by the
# tests to check the directories above.
_VALID = r"""
SELECT id, actor, repo, payload, coalesce(actor.id, 0) AS actor_id, coalesce(repo.id, 0) AS repo_id,
       date_trunc('second', try_cast(trim(created_at) AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts
FROM gh_events
WHERE id IS NOT NULL AND try_cast(trim(created_at) AS TIMESTAMPTZ) IS NOT NULL
  AND regexp_matches(trim(created_at), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
  AND coalesce(actor.id, 0) >= 0 AND coalesce(repo.id, 0) >= 0 AND coalesce(payload.push_id, 0) >= 0
  AND coalesce(len(payload.commits), 0) <= 65535
"""

NAME_DIRECTORY_SQL = f"""
WITH v AS ({_VALID}), s AS (
  SELECT 'actor' AS kind, actor.id AS id, actor.login AS name, ts FROM v
  UNION ALL SELECT 'repo', repo.id, repo.name, ts FROM v
)
SELECT kind, id, first(name ORDER BY ts DESC, name) AS name, count(DISTINCT name) AS names, max(ts) AS last_seen
FROM s WHERE id > 0 AND name IS NOT NULL GROUP BY kind, id
"""

COMMIT_CATALOG_SQL = f"""
WITH v AS ({_VALID}), c AS (SELECT id, ts, repo_id, actor_id, unnest(payload.commits) AS c FROM v)
SELECT c.sha AS sha, min(ts) AS first_seen_at, count(DISTINCT id) AS events, count(DISTINCT repo_id) AS repos,
       count(DISTINCT actor_id) AS pushers, first(c.author.email ORDER BY ts, c.author.email NULLS LAST) AS author_email
FROM c WHERE c.sha IS NOT NULL GROUP BY c.sha
"""
