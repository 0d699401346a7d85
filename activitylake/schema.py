"""Schemas of the raw archive events and of the flat event table.

Raw input is always read with one of these explicit schemas, never an
inferred one: inference scans the data, and a schema that drifts with the
input would silently change the table.
"""

from __future__ import annotations

from pyspark.sql import types as T

_commit = T.StructType(
    [
        T.StructField("sha", T.StringType()),
        T.StructField(
            "author",
            T.StructType(
                [T.StructField("email", T.StringType()), T.StructField("name", T.StringType())]
            ),
        ),
        T.StructField("message", T.StringType()),
        T.StructField("distinct", T.BooleanType()),
    ]
)

# One archive line as the hourly files deliver it, plus the file it came from.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "actor",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("login", T.StringType()),
                    T.StructField("display_login", T.StringType()),
                    T.StructField("url", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "repo",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("url", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("action", T.StringType()),
                    T.StructField("ref", T.StringType()),
                    T.StructField("ref_type", T.StringType()),
                    T.StructField("master_branch", T.StringType()),
                    T.StructField("description", T.StringType()),
                    T.StructField("pusher_type", T.StringType()),
                    T.StructField("push_id", T.LongType()),
                    T.StructField("size", T.IntegerType()),
                    T.StructField("distinct_size", T.IntegerType()),
                    T.StructField("head", T.StringType()),
                    T.StructField("before", T.StringType()),
                    T.StructField("commits", T.ArrayType(_commit)),
                ]
            ),
        ),
        T.StructField("public", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("org", T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())])),
        T.StructField("source_file", T.StringType()),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"

# The fields flattening reads from a JSON line, and nothing else. Commits are
# strings so that any entry (object, number or null) parses and counts; only
# the length of the list is used. The corrupt-record column catches lines that
# are not a JSON object or hold a used field of the wrong kind.
RAW_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("actor", T.StructType([T.StructField("id", T.LongType())])),
        T.StructField("repo", T.StructType([T.StructField("id", T.LongType())])),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("ref_type", T.StringType()),
                    T.StructField("push_id", T.LongType()),
                    T.StructField("commits", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

# A line between the brackets of a list: its events, which should be one.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("e", T.ArrayType(T.StructType([f for f in RAW_TEXT_SCHEMA.fields if f.name != CORRUPT_COLUMN]))),
        T.StructField("end", T.StringType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

# The eight flat columns, in table order.
FLAT_COLUMNS = [
    "id",
    "created_at",
    "type",
    "actor_id",
    "repo_id",
    "ref_type",
    "push_id",
    "commit_amount",
]

PARTITION_COLUMNS = ["event_month", "event_date", "load_date"]

# Columns that an extended table holds besides, null where the raw event has
# none: all commits of a push, as its list may be cut short, and the owning
# organization.
DETAIL_COLUMNS = {"commit_total": "INT", "org_id": "BIGINT"}

# Stored table: flat columns followed by the partition columns.
STORED_COLUMNS = FLAT_COLUMNS + PARTITION_COLUMNS

STORED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("actor_id", T.LongType(), False),
        T.StructField("repo_id", T.LongType(), False),
        T.StructField("ref_type", T.StringType(), False),
        T.StructField("push_id", T.LongType(), False),
        T.StructField("commit_amount", T.IntegerType(), False),
        T.StructField("event_month", T.IntegerType(), False),
        T.StructField("event_date", T.DateType(), False),
        T.StructField("load_date", T.DateType(), False),
    ]
)

# Stored flat table without the derived partition columns.
FLAT_TABLE_SCHEMA = T.StructType(
    [f for f in STORED_SCHEMA.fields if f.name not in ("event_month", "event_date")]
)

TABLE_DDL = (
    "id STRING, created_at TIMESTAMP, type STRING, actor_id BIGINT, repo_id BIGINT, "
    "ref_type STRING, push_id BIGINT, commit_amount INT, event_month INT, "
    "event_date DATE, load_date DATE"
)

# Upper bound of the commit counter column (an unsigned 16-bit value).
MAX_COMMIT_AMOUNT = 65535
