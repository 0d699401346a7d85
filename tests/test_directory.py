"""Names, commits and fields of the raw archive."""

from __future__ import annotations

import pytest

from activitylake import queries as Q
from activitylake.operators import directory
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", ["name_directory", "commit_catalog"])
def test_directory_matches_sql(spark, sf_mid, name):
    assert_same_rows(getattr(Q, name)(spark, sf_mid), sf_mid, getattr(directory, f"{name.upper()}_SQL"))


def test_field_inventory(spark):
    # made-up archive lines for the test
    lines = [
        ("2024-03-05-1.json.gz", '{"id": 1e999, "a": {"b": [{"c": null}, {"c": "x"}, 2]}}'),
        ("2024-03-04-1.json.gz", ' {"id": "7", "a": {}, "\\u0062": [[true]]}\t'),
        ("2024-03-03-1.json.gz", '{"id": 1} {"id": 2}'),
        ("2024-03-03-1.json.gz", "[1]"),
        ("2024-03-03-1.json.gz", '{"id": NaN}'),
        ("2024-03-03-1.json.gz", None),
    ]
    found = directory.archive_field_inventory(spark.createDataFrame(lines, "source_file string, line string"))
    assert {(r.path, r.kind): (r.lines, r.first_day.day) for r in found.collect()} == {
        ("id", "number"): (1, 5), ("id", "text"): (1, 4), ("a", "object"): (2, 4),
        ("a.b", "list"): (1, 5), ("a.b[]", "object"): (1, 5), ("a.b[]", "number"): (1, 5),
        ("a.b[].c", "null"): (1, 5), ("a.b[].c", "text"): (1, 5),
        ("b", "list"): (1, 4), ("b[]", "list"): (1, 4), ("b[][]", "boolean"): (1, 4),
    }


def test_deep_nesting_and_half_surrogate_pairs(spark):
    # made-up archive lines for the test
    lines = ["{" * 200_000, '{"a": ' * 150_000 + "1" + "}" * 150_000, '{"\\ud800x": 1, "\\ud83d\\ude42": 2}']
    frame = spark.createDataFrame([("2024-03-05-1.json.gz", x) for x in lines], "source_file string, line string")
    assert {r.path for r in directory.archive_field_inventory(frame).collect()} == {"�x", "🙂"}
