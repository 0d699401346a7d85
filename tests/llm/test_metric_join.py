"""Exact near-duplicate vectors against a comparison of all pairs, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from activitylake.llm.metric_join import near_vectors


def _expected(rows, cosine):
    """Links and components by comparing every pair of usable vectors."""
    usable = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows if v and None not in v and i is not None]
    usable = [(i, v) for i, v in usable if np.isfinite(v).all() and v.any()]
    links = {i: set() for i, _ in rows}
    for i, v in usable:
        for j, w in usable:
            if i != j and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= cosine:
                links[i].add(j)
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in own)]) if own else root[i] for i, own in links.items()}
    return {i: (len(own), root[i]) for i, own in links.items()}


@pytest.mark.parametrize("per_cell", [8192, 40])
def test_links_and_groups_match_all_pairs(spark, per_cell):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 6))
    near = centres[rng.integers(0, 12, 300)] + rng.standard_normal((300, 6)) * rng.choice([0.05, 0.3, 1.5], (300, 1))
    vectors = [*near.astype(np.float32).tolist(), *(centres[:3] * 1e-30).tolist(), *[near[0].astype(np.float32).tolist()] * 90, [1.0, 2.0], [2.0, 4.1]]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [1.0, None] * 3, [float("inf")] * 6]
    rows = [(7 * i % 1000, v) for i, v in enumerate([*vectors, *odd])]
    frame = spark.createDataFrame([*rows, rows[0], rows[5]], "vec_id long, embedding array<float>")
    found = near_vectors(frame, 0.95, per_cell=per_cell).collect()
    assert len(found) == len(rows) + 2
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == _expected(rows, 0.95)


def test_no_rows_and_no_ids(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in near_vectors(frame).collect()] == [(None, 0, None)] * 2
    assert near_vectors(frame.limit(0)).count() == 0
