"""Find and remove passages of benchmark items in documents.

Every task indexes the words of its own documents in shards and looks up the
benchmark's windows in them, so documents never move. Only words that occur
in the benchmark can match; a shard's index holds just the runs of them that
are long enough for a window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitylake.llm.fm_index import FMIndex
from activitylake.llm.text import offsets, pieces
from activitylake.session import work_dir

#: ASCII letters in lower case, digits, and every byte of other characters; a blank for the rest.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Words of the benchmark that are broadcast at a time.
BLOCK_WORDS = 2_000_000

FOUND = "n_words long, spans array<long>, items array<long>"


def split_words(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


class Windows:
    """The distinct windows of some benchmark items, by length, with the items each comes from."""

    def __init__(self, items: list[tuple[int, list[bytes]]], length: int):
        self.numbers: dict[bytes, int] = {}
        self.ids = sorted({item for item, _ in items})
        found: dict[tuple[int, ...], set[int]] = {}
        for item, words in items:
            coded = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            for i in range(max(1, len(coded) - length + 1)):
                found.setdefault(tuple(coded[i : i + length]), set()).add(item)
        self.by_length = []
        for n in sorted({len(w) for w in found}):
            some = [w for w in found if len(w) == n]
            self.by_length.append((n, np.array(some), [found[w] for w in some]))
        self.shortest = min((n for n, _, _ in self.by_length), default=0)


def _blocks(benchmark: DataFrame, item_id: str, text: str, length: int) -> Iterator[Windows]:
    """The benchmark's windows in blocks of bounded size; items without id or words have none."""
    block, size = [], 0
    for item, value in benchmark.select(item_id, text).dropna().toLocalIterator():
        words = split_words(value)
        if size + len(words) > BLOCK_WORDS and block:
            yield Windows(block, length)
            block, size = [], 0
        if words:
            block.append((item, words))
            size += len(words)
    yield Windows(block, length)


def _search(texts: list[str | None], windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set[int]]]:
    """Word counts, starts and ends of occurrences among all words of the texts, and each text's items."""
    coded = []
    for text in texts:
        words = split_words(text)
        coded.append(np.fromiter(map(windows.numbers.get, words, [0] * len(words)), dtype=np.int32, count=len(words)))
    counts = np.array([len(c) for c in coded])
    starts = offsets(counts)
    items: list[set[int]] = [set() for _ in texts]
    closed = np.zeros(starts[-1] + len(texts), dtype=np.int64)
    closed[np.arange(starts[-1]) + np.repeat(np.arange(len(texts)), counts)] = np.concatenate(coded)
    bounds = np.flatnonzero(closed == 0)
    sizes = np.diff(bounds, prepend=-1)
    kept = np.repeat(sizes > windows.shortest, sizes)
    where = np.flatnonzero(kept)
    begins, ends = [], []
    if len(where) and windows.by_length:
        index = FMIndex(closed[where], len(windows.numbers))
        for n, phrases, owners in windows.by_length:
            which, at = index.search(phrases)
            at = where[at]
            doc = np.searchsorted(starts + np.arange(len(starts)), at, side="right") - 1
            begins.append(at - doc)
            ends.append(at - doc + n)
            pairs = np.unique(doc * len(phrases) + which)
            for d, p in zip(*np.divmod(pairs, len(phrases)), strict=True):
                items[d] |= owners[p]
    none = np.empty(0, dtype=np.int64)
    return counts, np.concatenate([none, *begins]), np.concatenate([none, *ends]), items


def _find(texts: pd.Series, spans: pd.Series, items: pd.Series, windows: Windows) -> pd.DataFrame:
    """Merge this block's occurrences with the spans and items found before."""
    out: list[tuple[int, list[int], list[int]]] = []
    for low, high in pieces(texts):
        counts, begins, ends, found = _search(texts.iloc[low:high].tolist(), windows)
        starts = offsets(counts)
        depth = np.zeros(starts[-1] + 1, dtype=np.int64)
        np.add.at(depth, begins, 1)
        np.add.at(depth, ends, -1)
        hit = np.cumsum(depth[:-1]) > 0
        for i in range(high - low):
            mine = hit[starts[i] : starts[i + 1]]
            for a, b in np.reshape(spans.iat[low + i], (-1, 2)):
                mine[a:b] = True
            edges = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0)) if mine.any() else []
            out.append((int(counts[i]), list(edges), sorted(found[i].union(items.iat[low + i]))))
    return pd.DataFrame(out, columns=["n_words", "spans", "items"])


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text", item_id: str = "item_id", length: int = 10, cut: bool = False
) -> DataFrame:
    """``docs`` with one more column, a struct that tells which words lie in passages of the benchmark.

    An item's windows are its runs of ``length`` words, or all its words if it
    has fewer. The struct holds ``n_words``, ``spans`` (first word and end of
    each maximal run of covered words, end to end in one list) and ``items``
    (ids of the items with a window in the text). Null texts have no words.
    Items without id or words are passed over; repeated items count once.
    With ``cut`` it also has ``rest``: the text without covered words and what
    stands between them, or null if none is covered. A benchmark of over
    ``BLOCK_WORDS`` words takes a pass for each block.
    """
    spark = docs.sparkSession
    empty = F.array().cast("array<long>")
    out = docs.withColumn(into, F.struct(F.lit(0).cast("long").alias("n_words"), empty.alias("spans"), empty.alias("items")))
    for number, windows in enumerate(_blocks(benchmark, item_id, "text", length)):
        if number:
            path = work_dir(spark, "benchmark-pass")
            out.write.parquet(path)
            out = spark.read.parquet(path)
        out = out.withColumn(into, _finder(spark.sparkContext.broadcast(windows), cut)(F.col(text), F.col(into)["spans"], F.col(into)["items"]))
    return out


def _finder(windows, cut: bool):
    """The search as a function that Spark evaluates once for each text, also where a filter uses its result."""

    def run(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        found = _find(texts, spans, items, windows.value)
        return found.assign(rest=_rest(texts, found["spans"])) if cut else found

    return F.pandas_udf(run, f"{FOUND}, rest string" if cut else FOUND).asNondeterministic()


def covered_words(found: Column) -> Column:
    """Number of words inside the spans of a struct made by ``find_benchmark``."""
    signed = F.transform(found["spans"], lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def _rest(texts: pd.Series, spans: pd.Series) -> list[str | None]:
    return [_cut(t, s) if len(s) else None for t, s in zip(texts, spans, strict=True)]


def _cut(text: str, spans: np.ndarray) -> str:
    data = text.encode()
    words = [m.span() for m in WORD.finditer(data)]
    kept, last = [], 0
    for first, end in np.reshape(spans, (-1, 2)):
        kept.append(data[last : words[first][0]])
        last = words[end - 1][1]
    return b"".join([*kept, data[last:]]).decode()
