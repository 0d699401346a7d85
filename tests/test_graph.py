"""Graph analytics against brute-force answers."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np

from activitylake import queries as Q
from activitylake.operators import graph
from tests.helpers import assert_same_rows


def _pushes(spark, pairs):
    """Made-up push rows for the test, one per (repo, actor) pair."""
    rows = [
        (str(i), dt.datetime(2024, 2, 1, 10), "PushEvent", actor, repo, "", 0, 1, dt.date(2024, 2, 1))
        for i, (repo, actor) in enumerate(pairs)
    ]
    schema = (
        "id string, created_at timestamp, type string, actor_id bigint, repo_id bigint, "
        "ref_type string, push_id bigint, commit_amount int, load_date date"
    )
    return spark.createDataFrame(rows, schema)


def _brute_overlap(pairs, k):
    pushers = defaultdict(set)
    for repo, actor in pairs:
        if actor != 0:
            pushers[repo].add(actor)
    out = {}
    for a, b in itertools.combinations(sorted(pushers), 2):
        shared = len(pushers[a] & pushers[b])
        if shared >= k:
            out[(a, b)] = (shared, shared / len(pushers[a] | pushers[b]))
    return out


def test_overlap_matches_sql(spark, sf_mid):
    assert_same_rows(Q.repo_pusher_overlap(spark, sf_mid), sf_mid, graph.REPO_PUSHER_OVERLAP_SQL)


def test_overlap_heavy_actors_split(spark):
    rng = np.random.default_rng(7)
    pairs = [(int(r), int(a)) for r, a in zip(rng.integers(1, 30, 600), rng.integers(1, 40, 600))]
    # a few actors that push to almost every repository, plus actor 0 (unknown)
    pairs += [(r, 1000 + h) for h in range(6) for r in range(1, 30) if (r + h) % 5]
    pairs += [(r, 0) for r in range(1, 30)]
    events = _pushes(spark, pairs)
    for k in (2, 5, 8):
        got = {
            (r.repo_a, r.repo_b): (r.shared, r.jaccard)
            for r in graph.repo_pusher_overlap(events, k=k).collect()
        }
        want = _brute_overlap(pairs, k)
        assert set(got) == set(want), k
        for key, (shared, jac) in want.items():
            assert got[key][0] == shared and abs(got[key][1] - jac) < 1e-12


def test_components_match_union_find(spark):
    pairs = [(1, 10), (2, 10), (3, 11), (4, 11), (4, 12), (5, 12), (6, 13), (7, 0), (8, 0), (9, 14), (9, 14)]
    out = {r.repo_id: (r.component_id, r.component_size) for r in graph.repo_contributor_components(_pushes(spark, pairs)).collect()}
    assert out == {
        1: (1, 2), 2: (1, 2), 3: (3, 3), 4: (3, 3), 5: (3, 3), 6: (6, 1), 9: (9, 1),
    }


def test_components_on_table(spark, sf_mid):
    events = Q.event_table(spark, sf_mid)
    edges = [(r.repo_id, r.actor_id) for r in graph.push_edges(events).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for repo, actor in edges:
        ra, aa = find(("r", repo)), find(("a", actor))
        if ra != aa:
            parent[ra] = aa
    groups = defaultdict(list)
    for repo, _ in edges:
        groups[find(("r", repo))].append(repo)
    want = {}
    for members in groups.values():
        ms = sorted(set(members))
        for m in ms:
            want[m] = (ms[0], len(ms))
    got = {r.repo_id: (r.component_id, r.component_size) for r in Q.repo_contributor_components(spark, sf_mid).collect()}
    assert got == want


def test_rank_matches_power_iteration(spark):
    pairs = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (4, 13), (5, 13), (1, 13), (2, 14)]
    out = {r.repo_id: r for r in graph.repo_rank(_pushes(spark, pairs), tolerance=1e-12).collect()}
    repos = sorted({r for r, _ in pairs})
    actors = sorted({a for _, a in pairs})
    ri = {r: i for i, r in enumerate(repos)}
    ai = {a: i for i, a in enumerate(actors)}
    b = np.zeros((len(repos), len(actors)))
    for r, a in set(pairs):
        b[ri[r], ai[a]] = 1
    step = (b / b.sum(1, keepdims=True)) @ (b / b.sum(0, keepdims=True)).T
    s = np.full(len(repos), 1 / len(repos))
    for _ in range(500):
        s = 0.15 / len(repos) + 0.85 * s @ step
    for r in repos:
        assert abs(out[r].score - s[ri[r]]) < 1e-8
    assert abs(sum(v.score for v in out.values()) - 1) < 1e-9
    assert sorted(v.rank for v in out.values()) == list(range(1, len(repos) + 1))


def test_components_on_a_long_chain(spark):
    # repositories 1..40 chained through actors that each push to two neighbours
    pairs = [(r, 1000 + r) for r in range(1, 40)] + [(r + 1, 1000 + r) for r in range(1, 40)]
    out = {r.repo_id: (r.component_id, r.component_size) for r in graph.repo_contributor_components(_pushes(spark, pairs)).collect()}
    assert out == {r: (1, 40) for r in range(1, 41)}


def _brute_cores(pairs):
    """Core numbers by removing, again and again, a node with the fewest links left."""
    links = defaultdict(set)
    for repo, actor in pairs:
        if actor:
            links["repo", repo].add(("actor", actor))
            links["actor", actor].add(("repo", repo))
    left, core, depth = {node: set(others) for node, others in links.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        depth = max(depth, len(left[node]))
        core[node] = depth
        for other in left.pop(node):
            left[other].discard(node)
    return {(*node, len(links[node]), core[node]) for node in core}


def test_cores_match_peeling(spark, sf_mid):
    rng = np.random.default_rng(3)
    dense = [(int(r), int(a)) for r, a in zip(rng.integers(0, 12, 90), rng.integers(0, 12, 90))]
    chain = [(100 + i + step, 100 + i) for i in range(12) for step in (0, 1)]
    hub = [(500, 1000 + i) for i in range(50)]
    pairs = [*dense, *dense[:20], *chain, *hub]
    found = graph.collaboration_cores(_pushes(spark, pairs))
    assert sorted(map(tuple, found.collect())) == sorted(_brute_cores(pairs))
    assert graph.collaboration_cores(_pushes(spark, pairs).limit(0)).count() == 0
    stored = [tuple(r) for r in graph.push_edges(Q.event_table(spark, sf_mid)).collect()]
    assert sorted(map(tuple, Q.collaboration_cores(spark, sf_mid).collect())) == sorted(_brute_cores(stored))
