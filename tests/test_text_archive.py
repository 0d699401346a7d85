"""Judging raw archive text lines, checked against a brute-force Python parser."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from activitylake import queries as Q
from activitylake.operators.validate import judge_archive_lines
from tests.conftest import data_root

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


class Malformed(Exception):
    pass


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _long(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, int) or not LONG_MIN <= v <= LONG_MAX:
        raise Malformed
    return v


def _obj(v):
    if v is None:
        return {}
    if not isinstance(v, dict):
        raise Malformed
    return v


def _time(v):
    if v is None or not ISO.match(v.strip()):
        return None
    t = dt.datetime.fromisoformat(v.strip().replace("Z", "+00:00"))
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t.replace(microsecond=0)


def judge(line: str):
    """(reason, id, created_at, actor_id, repo_id, push_id, commit_amount) of one line."""
    try:
        event = json.loads(line)
        if not isinstance(event, dict):
            raise Malformed
        actor, repo, payload = _obj(event.get("actor")), _obj(event.get("repo")), _obj(event.get("payload"))
        actor_id, repo_id = _long(actor.get("id")), _long(repo.get("id"))
        push_id = _long(payload.get("push_id"))
        commits = payload.get("commits")
        if commits is not None and not isinstance(commits, list):
            raise Malformed
        event_id, created = _text(event.get("id")), _text(event.get("created_at"))
    except (Malformed, ValueError):
        return ("malformed",)
    ts = _time(created)
    flat = (event_id, ts, actor_id or 0, repo_id or 0, push_id or 0, len(commits or []))
    if event_id is None:
        return ("missing_id", *flat)
    if ts is None:
        return ("bad_created_at", *flat)
    if min(flat[2], flat[3], flat[4]) < 0 or flat[5] > 65535:
        return ("out_of_range", *flat)
    return (None, *flat)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_text_judge_matches_brute_force(spark, folder):
    tables = os.path.join(data_root(), folder)
    table = pq.read_table(os.path.join(tables, "archive_lines.parquet")).to_pylist()
    want = Counter()
    for row in table:
        if row["line"].strip() == "":
            continue
        verdict = judge(row["line"])
        key = (row["source_file"], row["line_no"], verdict[0])
        want[key + (verdict[1:] if verdict[0] != "malformed" else ())] += 1
    got = Counter()
    for r in judge_archive_lines(Q.archive_lines(spark, tables)).collect():
        key = (r.source_file, r.line_no, r.reason)
        if r.reason != "malformed":
            key += (r.id, r.created_at, r.actor_id, r.repo_id, r.push_id, r.commit_amount)
        got[key] += 1
    assert got == want


def test_text_behind_an_object_is_malformed(spark):
    # made-up archive lines for the test
    event = '{"id": "1", "created_at": "2024-03-05T00:00:00Z"}'
    lines = [event, f"{event}]}} junk", f"{event} junk", f'{event}],"end":"1"}}', f" {event}\t"]
    frame = spark.createDataFrame([("2024-03-05-0.json.gz", i, x) for i, x in enumerate(lines)], "source_file string, line_no long, line string")
    found = {r.line_no: r.reason for r in judge_archive_lines(frame).collect()}
    assert found == {0: None, 1: "malformed", 2: "malformed", 3: "malformed", 4: None}
