"""Streams read files of any age and load each id once, across restarts."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

from activitylake.streaming import archive_stream as S


def _file(folder: str, name: str, ids: list[str], modified: int) -> None:
    """An hourly archive file of events made up for the test."""
    path = os.path.join(folder, name)
    with gzip.open(path, "wt") as out:
        for event_id in ids:
            event = {"id": event_id, "type": "PushEvent", "created_at": "2024-03-01T00:00:00Z", "actor": {"id": 1}, "repo": {"id": 2}}
            out.write(json.dumps(event) + "\n")
    os.utime(path, (modified, modified))


def test_dedup_keeps_new_ids_of_old_files_and_remembers_ids(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = f"{root}/files"
    os.mkdir(files)
    now, month = 1_710_000_000, 30 * 86_400

    def load() -> dict:
        S.streaming_dedup_events(S.read_archive_stream(spark, files), f"{root}/events", f"{root}/checkpoint")
        rows = spark.read.parquet(f"{root}/events").collect()
        assert len(rows) == len({r.id for r in rows})
        return {r.id: str(r.load_date) for r in rows}

    _file(files, "2024-03-09-10.json.gz", ["a", "b"], now)
    _file(files, "2024-03-09-9.json.gz", ["a", "a"], now)
    assert load() == {"a": "2024-03-09", "b": "2024-03-09"}
    _file(files, "2024-02-08-3.json.gz", ["a", "c"], now - month)
    assert load() == {"a": "2024-03-09", "b": "2024-03-09", "c": "2024-02-08"}
    assert len(load()) == 3
