"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence, Sized

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fifth of the documents that no model learns from.

    The fold is the CRC-32 of the id as text; a null id counts as empty text,
    whose fold is 0, so it is held out.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == 0


def pieces(texts: Sequence[Sized | None], limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts (or lists) hold about ``limit`` characters (or entries) together.

    Arrays over all words of a batch are several times as large as its text,
    so the operators work through a batch in such ranges. A longer text is a
    range of its own.
    """
    start, size = 0, 0
    for i, text in enumerate(texts):
        n = 0 if text is None else len(text)
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def offsets(counts: Sequence[int]) -> np.ndarray:
    """Start of each group when groups of these sizes lie end to end, and the total."""
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def bounded_sample(rows: DataFrame, by: str, limit: int, key: str = "text") -> DataFrame:
    """About ``limit`` rows of each value of ``by``, picked by the hash of ``key``, or all if there are fewer.

    For fitting classifiers: ``by`` holds labels, so it has few values. Rows
    where it is null are left out.
    """
    known = rows.where(F.col(by).isNotNull())
    sizes = known.groupBy(by).count().collect()
    if not sizes:
        return known
    share = F.create_map(*[F.lit(x) for name, n in sizes for x in (name, min(1.0, limit / n))])
    return known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share[F.col(by)] * 1_000_000)


def free_name(table: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as it takes to differ from the table's columns in any letter case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def send_few_texts(spark: SparkSession, rows: int = 1000, size: int = 4 << 20) -> None:
    """Hand texts to Python tasks in batches of so many rows and bytes.

    Spark's 10,000 rows suit numbers; so many texts take hundreds of megabytes
    in the executor and again in its Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
