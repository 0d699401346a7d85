"""Remove every byte that lies in a string of some length which occurs more than once in the corpus.

Suffixes are sorted, but only those that can matter. Each window of ``WINDOW``
bytes has an anchor, the short string in it with the smallest hash, so equal
windows have equal anchors at the same place, and neighbouring windows mostly
share one. A stretch of windows with one anchor is dropped if its anchor
occurs nowhere else. The others are sorted by the text from the anchor on:
tasks exchange front-coded sorted runs and merge them. Neighbours in that
order, and in the order of the text before the anchor read backwards, tell
exactly which windows occur twice.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.llm.suffix_runs import LoserTree, front_code
from activitylake.llm.text import offsets, pieces
from activitylake.session import work_dir

WINDOW, ANCHOR = 200, 32
ANCHORS = WINDOW - ANCHOR + 1
#: Bits for the place of an anchor among the texts that are looked at together.
PLACE_BITS = 28
#: Different stretches of one anchor that are compared in one go; more are dealt out as pairs of parts.
GROUP = 8192
#: Windows of a long text that are looked at together.
SECTION = 1 << 22
#: Bytes of stretches for each merge, and in a task's memory before it sends its runs.
MERGE_BYTES, RUN_BYTES = 16 << 20, 64 << 20


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on."""
    out, reach = data.astype(np.uint64) + np.uint64(1), 1
    while reach < ANCHOR:
        out = out[:-reach] * np.uint64(0xD6E8FEB86659FD93 + 2 * reach) ^ (out[reach:] + np.uint64(0x9E3779B97F4A7C15))
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        reach *= 2
    return out


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: text number, first window, number of windows, anchor's place, anchor's hash, hash of all its bytes."""
    sizes = np.array([len(t) for t in texts])
    bounds = offsets(sizes)
    if bounds[-1] < WINDOW:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(6))
    hashes = anchor_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8))
    places = np.arange(len(hashes), dtype=np.uint64)
    keys = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places
    blocks = np.concatenate([keys, np.full(-len(keys) % ANCHORS, np.iinfo(np.uint64).max)]).reshape(-1, ANCHORS)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - ANCHORS + 1
    anchors = (np.minimum(behind[:n], ahead[ANCHORS - 1 : ANCHORS - 1 + n]) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:n]
    whole = np.arange(n) + WINDOW <= bounds[text + 1]
    change = np.flatnonzero(np.diff(anchors, prepend=-1) | np.diff(text, prepend=-1) | np.diff(whole.astype(np.int8), prepend=-1))
    first, count = change[whole[change]], np.diff(change, append=n)[whole[change]]
    whole = np.zeros(len(first), dtype=np.uint64)
    for step in range(0, ANCHORS - 1 + WINDOW, ANCHOR):
        whole = whole * np.uint64(0x9E3779B97F4A7C15) + hashes[first + np.minimum(step, count - 1 + WINDOW - ANCHOR)]
    anchor = hashes[anchors[first]].view(np.int64)
    return text[first], first - bounds[text[first]], count, anchors[first] - bounds[text[first]], anchor, (whole >> np.uint64(32)).astype(np.int32)


def _sections(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts together, or one long text in sections that share no window, with where they start."""
    if len(texts) > 1:
        yield 0, texts
        return
    for start in range(0, len(texts[0]) - WINDOW + 1, SECTION):
        yield start, [texts[0][start : start + SECTION + WINDOW - 1]]


def _find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low, high in pieces(batch["text"], 1 << 20):
            for start, texts in _sections([(t or "").encode() for t in batch["text"].iloc[low:high]]):
                text, first, count, place, anchor, whole = stretches(texts)
                packed = start + first << 16 | count << 8 | place - first
                yield pd.DataFrame({"doc": batch["doc"].to_numpy()[low:high][text], "stretch": packed, "anchor": anchor, "whole": whole})


def _send_runs(batches: Iterator[pd.DataFrame], merges: int) -> Iterator[pd.DataFrame]:
    """Sort the marked stretches of the texts at hand into a front-coded run for each merge; equal ones are sent once, with all their places."""
    runs: dict[int, dict[tuple[bytes, bytes], list[tuple[int, int]]]] = defaultdict(dict)
    size = 0

    def sent() -> Iterator[pd.DataFrame]:
        for merge, found in runs.items():
            members = sorted(found)
            shared, rest = front_code([right for right, _ in members])
            docs, firsts = zip(*(place for m in members for place in found[m]), strict=True)
            row = [merge, shared, rest, [left for _, left in members], [len(found[m]) for m in members], docs, firsts]
            yield pd.DataFrame([row], columns=["merge", "shared", "rest", "before", "copies", "docs", "firsts"])
        runs.clear()

    for batch in batches:
        for doc, value, found in zip(batch["doc"], batch["text"], batch["found"], strict=True):
            data = value.encode()
            for packed in found.tolist():
                parts, first, count, before = packed >> 48, packed >> 16 & 0xFFFFFFFF, packed >> 8 & 0xFF, packed & 0xFF
                place = first + before
                right, left = data[place : first + count - 1 + WINDOW], data[first:place][::-1]
                anchor = zlib.crc32(right[:ANCHOR])
                part = zlib.crc32(left, zlib.crc32(right)) % parts
                for cell in {(anchor + min(part, other) * 7919 + max(part, other) * 104_729) % merges for other in range(parts)}:
                    places = runs[cell].setdefault((right, left), [])
                    size += 16 if places else len(right) + len(left) + 200
                    places.append((doc, first))
            if size > RUN_BYTES:
                yield from sent()
                size = 0
    yield from sent()


def repeated_windows(shared: np.ndarray, rights: np.ndarray, lefts: list[bytes], copies: np.ndarray) -> np.ndarray:
    """Which windows of each stretch occur twice: a row for each stretch, a column for each distance from window to anchor.

    The stretches are sorted by the text from the anchor on, of ``rights``
    bytes; ``shared`` is what each has in common with the one before.
    """
    distance = np.arange(ANCHORS)
    width = max(1, max(map(len, lefts)))
    sizes = np.array([len(x) for x in lefts])
    group = np.cumsum(shared < ANCHOR)
    order = sorted(range(len(lefts)), key=lambda i: (group[i], lefts[i]))
    text = np.frombuffer(b"".join(lefts[i].ljust(width, b"\0") for i in order), dtype=np.uint8).reshape(-1, width)
    differs = np.concatenate([text[1:] != text[:-1], np.ones((len(text) - 1, 1), dtype=bool)], axis=1)
    back = np.where(np.diff(group[order]) == 0, differs.argmax(axis=1), -1)
    lefts_alike = np.empty((len(order), ANCHORS), dtype=np.int64)
    lefts_alike[order] = np.cumsum(np.concatenate([[-1], back])[:, None] < distance, axis=0)
    rights_alike = np.cumsum(shared[:, None] < WINDOW - distance, axis=0)
    inside = (distance <= sizes[:, None]) & (WINDOW - distance <= rights[:, None])
    alike = np.where(inside, rights_alike * (len(order) + 1) + lefts_alike, -1 - np.arange(len(order))[:, None])
    by_value = np.argsort(alike, axis=0, kind="stable")
    ordered = np.take_along_axis(alike, by_value, axis=0)
    same = np.zeros((len(order) + 1, ANCHORS), dtype=bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    twice = np.empty_like(inside)
    np.put_along_axis(twice, by_value, same[1:] | same[:-1], axis=0)
    return inside & (twice | (copies > 1)[:, None])


def _merge(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs and give the byte ranges that repeated windows cover: doc, low, high."""
    starts = [offsets(c) for c in runs["copies"]]
    out, members = [], []

    def judge() -> None:
        shared, rights, lefts, copies = (list(x) for x in zip(*(m[:4] for m in members), strict=True))
        twice = repeated_windows(np.array(shared), np.array(rights), lefts, np.array(copies))
        edges = np.diff(np.pad(twice[:, ::-1], ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (who, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        for i, a, b in zip(who.tolist(), low.tolist(), high.tolist(), strict=True):
            places = members[i][4:]
            shift = len(lefts[i]) - (ANCHORS - 1)
            out.append((*places, a + shift, b - 1 + shift + WINDOW))
        members.clear()

    for shared, suffix, run, place in LoserTree(list(zip(runs["shared"], runs["rest"], strict=True))):
        if shared < ANCHOR and len(members) > 4096:
            judge()
        a, b = starts[run][place : place + 2]
        members.append((shared, len(suffix), runs["before"].iat[run][place], b - a, run, a, b))
    if members:
        judge()
    if not out:
        return pd.DataFrame({"doc": [], "low": [], "high": []})
    docs, low, high = [], [], []
    for run, a, b, begin, end in out:
        docs.append(runs["docs"].iat[run][a:b])
        first = np.asarray(runs["firsts"].iat[run][a:b])
        low.append(first + begin)
        high.append(first + end)
    return pd.DataFrame({"doc": np.concatenate(docs), "low": np.concatenate(low), "high": np.concatenate(high)})


def _cut(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
    """The bytes outside the ranges, and the ranges merged where they meet."""
    out = []
    for text, low, high in zip(texts, lows, highs, strict=True):
        data = (text or "").encode()
        starts, ends = [], []
        for a, b in sorted(zip(low, high, strict=True)) if low is not None else ():
            if ends and a <= ends[-1]:
                ends[-1] = max(ends[-1], b)
            else:
                starts.append(a)
                ends.append(b)
        kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))
        out.append((kept, starts, ends))
    return pd.DataFrame(out, columns=["kept", "starts", "ends"])


def remove_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each document without strings of ``WINDOW`` bytes that occur more than once.

    Returns the id, ``kept``, the UTF-8 bytes that stay, and where each removed
    run ``starts`` and ``ends`` in the bytes of the document. A run can end
    inside a character, so ``kept`` needn't be valid text. Overlapping
    occurrences count, also in one document; no match crosses documents. Null
    texts are empty. A repeated row is an occurrence like any other.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.xxhash64(doc_id, text).alias("doc"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    path = work_dir(spark, "stretches")
    found = keyed.select("doc", "text").mapInPandas(_find_stretches, "doc long, stretch long, anchor long, whole int")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    frequent = found.join(again.where(F.col("n") > GROUP).select("anchor"), "anchor").select("anchor", "whole").distinct().groupBy("anchor")
    frequent = frequent.count().where(F.col("count") > GROUP).select("anchor", F.ceil(F.col("count") / GROUP).alias("parts")).checkpoint()
    again = again.join(frequent, "anchor", "left").select("anchor", F.coalesce("parts", F.lit(1).cast("long")).alias("parts"))
    marked = F.shiftleft("parts", 48).bitwiseOR(F.col("stretch"))
    mine = found.join(again, "anchor").groupBy("doc").agg(F.collect_set(marked).alias("found"))
    merges = max(1, found.count() * 2 * WINDOW // MERGE_BYTES)
    run = "merge long, shared array<int>, rest array<binary>, before array<binary>, copies array<int>, docs array<long>, firsts array<int>"
    runs = keyed.join(mine, "doc").mapInPandas(lambda batches: _send_runs(batches, merges), run)
    ranges = runs.groupBy("merge").applyInPandas(_merge, "doc long, low int, high int")
    # The texts meet ``mine`` and ``cuts`` with the same columns, so that Spark shuffles them once.
    cuts = ranges.groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("cuts"))
    _cut.__annotations__ = {"texts": pd.Series, "lows": pd.Series, "highs": pd.Series, "return": pd.DataFrame}
    left = F.pandas_udf(_cut, "kept binary, starts array<int>, ends array<int>")("text", "cuts.low", "cuts.high")
    return keyed.join(cuts, "doc", "left").select(F.col("id").alias(doc_id), left.alias("left")).select(doc_id, "left.*")
