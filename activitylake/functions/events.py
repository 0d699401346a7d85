"""Default handling for the flat event columns.

Stored rows carry no NULL: a missing id becomes 0, a missing text '' and a
missing list an empty one (so its length is 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_or_zero(col: Column) -> Column:
    """A numeric id, or 0 when it or its parent object is missing."""
    return F.coalesce(col, F.lit(0).cast("bigint"))


def text_or_empty(col: Column) -> Column:
    """A text value, or '' when it or its parent object is missing."""
    return F.coalesce(col, F.lit(""))


def commit_count(commits: Column) -> Column:
    """Entries in a commit list, null entries included; 0 for a missing list.

    ``array_size`` is NULL for a NULL list under ANSI and non-ANSI settings
    alike, unlike ``size``.
    """
    return F.coalesce(F.array_size(commits), F.lit(0)).cast("int")
