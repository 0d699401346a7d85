"""Graph analytics on the repository-pusher graph.

The graph is bipartite: repositories and the (known, non-zero) actors who
pushed to them, one edge per distinct pair. Nothing here materializes the
repository-repository graph: pair counting joins repositories on their rarer
pushers only, and the iterative jobs pass messages along the
bipartite edges (two joins and two aggregations per round), cutting the
lineage with a reliable checkpoint each round so a lost executor never
forces a replay from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activitylake.operators.metrics import is_push
from activitylake.operators.ranking import global_rank


def push_edges(events: DataFrame) -> DataFrame:
    """Distinct ``(repo_id, actor_id)`` pairs of pushes by known actors."""
    return events.where(is_push() & (F.col("actor_id") != 0)).select("repo_id", "actor_id").distinct()


def repo_pusher_overlap(events: DataFrame, k: int = 5) -> DataFrame:
    """Repository pairs ``repo_a < repo_b`` sharing at least ``k`` pushers, with Jaccard similarity.

    Exact. Each repository sets aside the ``k - 1`` of its pushers who push
    to the most repositories. Two repositories that share ``k`` pushers also
    share one that neither has set aside: the rarest of the shared ones has
    ``k - 1`` busier ones after it in both. So only the other pushers make
    candidate pairs, and an actor who pushes nearly everywhere makes hardly
    any. The shared pushers among those set aside are then added.
    """
    edges = push_edges(events)
    counts = edges.groupBy("repo_id").agg(F.count(F.lit(1)).alias("pushers")).where(F.col("pushers") >= k).checkpoint()
    eligible = edges.join(counts, "repo_id", "left_semi")
    degree = eligible.groupBy("actor_id").agg(F.count(F.lit(1)).alias("degree")).checkpoint()
    ranked = eligible.join(degree, "actor_id").checkpoint()
    busiest_first = Window.partitionBy("repo_id").orderBy(F.desc("degree"), F.desc("actor_id"))
    aside = ranked.withColumn("n", F.row_number().over(busiest_first)).where(F.col("n") < k)
    aside = aside.select("repo_id", "actor_id").checkpoint()
    rare = ranked.select("repo_id", "actor_id").join(aside, ["repo_id", "actor_id"], "left_anti").checkpoint()

    a, b = (rare.select("actor_id", F.col("repo_id").alias(name)) for name in ("repo_a", "repo_b"))
    found = (
        a.join(b, "actor_id")
        .where(F.col("repo_a") < F.col("repo_b"))
        .groupBy("repo_a", "repo_b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .checkpoint()
    )
    repos = counts.join(aside.groupBy("repo_id").agg(F.collect_list("actor_id").alias("aside")), "repo_id", "left")
    repos = repos.withColumn("aside", F.coalesce("aside", F.array().cast("array<bigint>"))).checkpoint()
    for side in ("a", "b"):
        found = found.join(repos.select(*[F.col(c).alias(f"{c}_{side}") for c in repos.columns]).withColumnRenamed(
            f"repo_id_{side}", f"repo_{side}"), f"repo_{side}")
    both = F.size(F.array_intersect("aside_a", "aside_b"))
    found = found.withColumn("shared", F.col("shared") + both).checkpoint()

    # pushers that one repository has set aside and the other has not
    pair = ["repo_a", "repo_b", "pushers_a", "pushers_b"]
    ask = [
        found.select(*pair, F.col(mine).alias("repo_id"), F.explode(F.array_except(other, own)).alias("actor_id"))
        for mine, own, other in (("repo_a", "aside_a", "aside_b"), ("repo_b", "aside_b", "aside_a"))
    ]
    more = ask[0].unionByName(ask[1]).join(rare, ["repo_id", "actor_id"]).select(*pair, F.lit(1).alias("shared"))
    total = found.select(*pair, "shared").unionByName(more).groupBy(*pair).agg(F.sum("shared").alias("shared"))
    either = F.col("pushers_a") + F.col("pushers_b") - F.col("shared")
    return total.where(F.col("shared") >= k).select(
        "repo_a", "repo_b", F.col("shared").cast("bigint").alias("shared"), (F.col("shared") / either).alias("jaccard")
    )


def repo_contributor_components(events: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Connected components of repositories linked by shared pushers.

    Min-label propagation over the bipartite edges: each round an actor
    takes the smallest label of its repositories and each repository the
    smallest label of its actors. A label is itself a repository of the same
    component, so each round also lets a repository take its label's label
    (pointer jumping), which shortens long chains quickly. It stops when no
    label changes; the label is then the smallest repository id of the
    component.

    Aggregates are checkpointed before they are joined: adaptive execution
    splits a hot actor or label only if the join's sides come from a shuffle
    of their own.
    """
    edges = push_edges(events).checkpoint()
    labels = edges.select("repo_id").distinct().withColumn("label", F.col("repo_id")).checkpoint()
    for _ in range(max_rounds):
        actor_label = edges.join(labels, "repo_id").groupBy("actor_id").agg(F.min("label").alias("label")).checkpoint()
        spread = edges.join(actor_label, "actor_id").groupBy("repo_id").agg(F.min("label").alias("label")).checkpoint()
        hop = spread.select(F.col("repo_id").alias("label"), F.col("label").alias("hop"))
        fresh = (
            spread.join(hop, "label", "left")
            .select("repo_id", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = fresh.join(labels.withColumnRenamed("label", "old"), "repo_id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = fresh
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return labels.join(sizes, "label").select(
        "repo_id", F.col("label").alias("component_id"), "component_size"
    )


def _supported(links: DataFrame, node: str, other: str, depths: DataFrame) -> DataFrame:
    """For each ``node``, the largest k such that k of the ``other`` nodes it is linked to have depth k or more."""
    counts = links.join(depths, other).groupBy(node, "core").agg(F.count(F.lit(1)).alias("n"))
    deepest_first = Window.partitionBy(node).orderBy(F.desc("core"))
    reached = counts.withColumn("core", F.least("core", F.sum("n").over(deepest_first)))
    return reached.groupBy(node).agg(F.max("core").alias("core")).checkpoint()


def collaboration_cores(events: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """How deep each actor and repository lies in the core of the push graph.

    ``core`` is the largest k for which the node belongs to a set in which
    every node is linked to at least k others of the set. Depths start at the
    number of links and fall to what the linked nodes support, actors and
    repositories in turn, until none changes; what is left is the core
    number. A round only counts links by depth, so a node with very many
    links is counted in parts and never gathered in one task.

    Returns ``kind`` ('actor' or 'repo'), ``id``, ``links`` and ``core``.
    """
    edges = push_edges(events).checkpoint()
    repo_links, actor_links = (edges.groupBy(c).agg(F.count(F.lit(1)).alias("links")).checkpoint() for c in ("repo_id", "actor_id"))
    repos, total = repo_links.withColumnRenamed("links", "core"), None
    for _ in range(max_rounds):
        actors = _supported(edges, "actor_id", "repo_id", repos)
        repos = _supported(edges, "repo_id", "actor_id", actors)
        # Depths never rise, so an equal sum means that none has changed.
        before, total = total, repos.agg(F.sum("core")).first()[0]
        if total == before:
            break
    else:
        raise RuntimeError(f"cores did not settle within {max_rounds} rounds")
    sides = [
        links.join(cores, key).select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "links", "core")
        for kind, key, links, cores in (("actor", "actor_id", actor_links, actors), ("repo", "repo_id", repo_links, repos))
    ]
    return sides[0].unionByName(sides[1])


def repo_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-7, max_rounds: int = 200
) -> DataFrame:
    """Influence of repositories in the graph of shared pushers, by propagation until it settles.

    A random surfer at a repository moves to one of its pushers, then to one
    of that pusher's repositories, each step uniform; with probability
    ``1 - damping`` it restarts at a uniformly chosen repository. Scores are
    the stationary probabilities (they sum to 1). Each round passes mass
    repository -> actor -> repository along the bipartite edges, so the
    repository-repository graph is never built. Rounds stop when the total
    change falls below ``tolerance``.

    Returns ``repo_id``, ``score``, ``pushers`` and ``rank`` (1 = highest
    score, ties by smaller id).
    """
    edges = push_edges(events).checkpoint()
    repo_deg = edges.groupBy("repo_id").agg(F.count(F.lit(1)).alias("repo_deg")).checkpoint()
    actor_deg = edges.groupBy("actor_id").agg(F.count(F.lit(1)).alias("actor_deg")).checkpoint()
    weighted = edges.join(repo_deg, "repo_id").join(actor_deg, "actor_id").checkpoint()
    n = repo_deg.count()
    if n == 0:
        empty = repo_deg.select("repo_id", F.lit(0.0).alias("score"), F.col("repo_deg").alias("pushers"))
        return empty.withColumn("rank", F.lit(0).cast("bigint"))
    scores = repo_deg.select("repo_id", F.lit(1.0 / n).alias("score")).checkpoint()
    for _ in range(max_rounds):
        to_actor = (
            weighted.join(scores, "repo_id")
            .groupBy("actor_id", "actor_deg")
            .agg(F.sum(F.col("score") / F.col("repo_deg")).alias("mass"))
            .checkpoint()
        )
        back = (
            weighted.select("repo_id", "actor_id")
            .join(to_actor, "actor_id")
            .groupBy("repo_id")
            .agg(F.sum(F.col("mass") / F.col("actor_deg")).alias("inflow"))
        )
        fresh = back.select(
            "repo_id", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("inflow")).alias("score")
        ).checkpoint()
        delta = (
            fresh.join(scores.withColumnRenamed("score", "old"), "repo_id")
            .agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("d"))
            .collect()[0]["d"]
        )
        scores = fresh
        if delta is not None and delta < tolerance:
            break
    else:
        raise RuntimeError(f"scores did not settle within {max_rounds} rounds")
    scored = scores.join(repo_deg, "repo_id").select("repo_id", "score", F.col("repo_deg").alias("pushers"))
    return global_rank(scored, [F.col("score").desc(), F.col("repo_id").asc()])


# Reference SQL (DuckDB dialect) over a table named archive_events: the
# brute-force pair self-join, used by the tests to check repo_pusher_overlap.
REPO_PUSHER_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT repo_id, actor_id FROM archive_events WHERE type = 'PushEvent' AND actor_id <> 0),
p AS (SELECT repo_id, count(*) AS n FROM e GROUP BY repo_id),
s AS (SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared
      FROM e a JOIN e b ON a.actor_id = b.actor_id AND a.repo_id < b.repo_id GROUP BY 1, 2)
SELECT repo_a, repo_b, shared, shared / (pa.n + pb.n - shared) AS jaccard
FROM s JOIN p pa ON pa.repo_id = repo_a JOIN p pb ON pb.repo_id = repo_b
WHERE shared >= 5
"""
