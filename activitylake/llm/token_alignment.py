"""Align the tokens that two tokenizers make of the same text.

Both cut a text's bytes into tokens. Where a token of each ends at the same
byte, the text falls into groups that can be matched as wholes. Every token
points to the farthest-right token that it shares a byte with; following the
pointers by doubling leads each token to the last one of its group.

Texts are encoded once and stored as ids. How often two ids are linked in the
whole corpus is counted from those, and then looked up for every text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activitylake.llm.text import offsets, pieces
from activitylake.session import work_dir

#: Pairs of ids whose counts are sent to the tasks; texts meet the counts of rarer pairs in a join.
FREQUENT = 1 << 20
#: Tokens that are aligned at a time.
ALIGNED = 1 << 18
#: Distinct pairs that a task counts before it hands them on.
COUNTED = 1 << 19
#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank between two visible characters.
WORD_BREAK = re.compile(r" (?=\S)(?<=\S )")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be seen, else the next free one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {**{chr(b): b for b in seen}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


@dataclass
class TokenizerPair:
    """A byte-level BPE (a ``tokenizers`` JSON file) and a SentencePiece model with byte fallback, as their files' contents."""

    byte_level: str
    piece_model: bytes

    @classmethod
    def read(cls, byte_level: str, piece_model: str) -> TokenizerPair:
        """Read both files on the driver; tasks get their contents."""
        with open(byte_level, encoding="utf-8") as first, open(piece_model, "rb") as second:
            return cls(first.read(), second.read())

    @cached_property
    def encoders(self) -> tuple[tiktoken.Encoding, sentencepiece.SentencePieceProcessor]:
        """Both encoders. The first merges by rank, so the file's ids must follow its merges."""
        model = json.loads(self.byte_level)["model"]
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        if [model["vocab"][m] for m in merged] != [*range(256, 256 + len(merged))]:
            raise ValueError("the ids of the byte-level vocabulary don't follow its merges")
        ranks = {name: i for i, name in enumerate(self.token_bytes[0][: 256 + len(merged)])}
        first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return first, sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def token_bytes(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes that each id of either vocabulary stands for."""
        letters, vocab = _byte_letters(), json.loads(self.byte_level)["model"]["vocab"]
        a = [bytes(letters.get(c, 0) for c in name) for name in sorted(vocab, key=vocab.get)]
        second = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        names = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        return a, [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """How many bytes each id of either vocabulary stands for."""
        first, second = (np.array(list(map(len, names)), dtype=np.int64) for names in self.token_bytes)
        return first, second

    @cached_property
    def joins_words(self) -> bool:
        """Whether a piece reaches over a blank from one word into the next."""
        second = self.encoders[1]
        return any("▁" in second.id_to_piece(i).lstrip("▁") for i in range(second.get_piece_size()))

    def encode(self, texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of both for a blank and each text; none if the text is null or empty or either can't give it back.

        Names of special tokens in a text are ordinary text.
        """
        a, b = self.encode_arrays(texts)
        return zip(a.to_pylist(), b.to_pylist(), strict=True)

    def encode_arrays(self, texts: Sequence[str | None]) -> tuple[pa.ListArray, pa.ListArray]:
        """What ``encode`` finds, as one list array for each tokenizer.

        No token reaches over a blank between two visible characters, unless
        ``joins_words``. So each distinct word is encoded once.
        """
        numbers = defaultdict(count().__next__)
        split = [[] if not text else [text] if self.joins_words else WORD_BREAK.split(text) for text in texts]
        counts = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        found = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=counts.sum())
        first, second, kept = self._encode_words(list(numbers))
        lost = np.diff(offsets(~kept[found])[offsets(counts)]) > 0
        found = found[~np.repeat(lost, counts)]
        bounds = offsets(np.where(lost, 0, counts))
        return _gathered(*first, found, bounds), _gathered(*second, found, bounds)

    def _encode_words(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], np.ndarray]:
        """For each tokenizer all ids and where each word's begin and end; and whether the second gives the word back.

        The first merges bytes, so it gives back every word. It gets all words
        as one text, with a full stop behind those that end in white space,
        which would otherwise run on into the next word.
        """
        first, second = self.encoders
        names = self.token_bytes[1]
        data = [f" {word}".encode() for word in words]
        a = np.array(first.encode_ordinary("".join([f" {word} ." if word[-1].isspace() else f" {word}" for word in words])), dtype=np.int32)
        starts = offsets([len(x) + 2 * word[-1].isspace() for x, word in zip(data, words, strict=True)])[:-1]
        ends = starts + np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        at = offsets(self.sizes[0][a])
        b = second.encode(words, num_threads=1) if words else []
        kept = np.array([b"".join(map(names.__getitem__, ids)) == x for ids, x in zip(b, data, strict=True)], dtype=bool)
        b_bounds = offsets(list(map(len, b)))
        return (
            (a, np.stack([np.searchsorted(at, starts), np.searchsorted(at, ends)])),
            (np.fromiter(chain.from_iterable(b), dtype=np.int32, count=b_bounds[-1]), np.stack([b_bounds[:-1], b_bounds[1:]])),
            kept,
        )


def _gathered(ids: np.ndarray, spans: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The ids of these words, given where each word's begin and end, as one list for each text; ``bounds`` says where the texts' words begin."""
    starts, ends = spans[:, words]
    at = offsets(ends - starts)
    values = ids[np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts)]
    return pa.ListArray.from_arrays(pa.array(at[bounds].astype(np.int32)), pa.array(values))


@dataclass
class Alignment:
    """Tokens of some texts, laid end to end, with their groups and links.

    ``last_a`` and ``last_b`` are the last token of each group, ``link_a`` and
    ``link_b`` the two tokens of each link; ``groups`` and ``links`` say where
    each text's begin.
    """

    last_a: np.ndarray
    last_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    groups: np.ndarray
    links: np.ndarray


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def align(sizes_a: np.ndarray, sizes_b: np.ndarray, counts_a: np.ndarray) -> Alignment:
    """Align tokens of these sizes in bytes; ``counts_a`` is how many of the first kind each text has."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = np.arange(n)
    farthest = np.concatenate([np.where(ends_b[over_a] > ends_a, n + over_a, own), over_b]) if n else own
    while (further := farthest[farthest]).tobytes() != farthest.tobytes():
        farthest = further
    last_a = np.flatnonzero(farthest[:n] == own)
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[_runs(ends)]
    bounds = offsets(counts_a)
    text_ends = np.concatenate([[0], ends_a])[bounds]
    return Alignment(
        last_a, over_a[last_a], np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends), np.searchsorted(last_a, bounds), np.searchsorted(ends, text_ends, side="right")
    )


def _aligned(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, Alignment]]:
    """Ids and alignment of a batch's texts, a bounded number of tokens at a time."""
    flat = [batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("a", "b")]
    counts = [pc.list_value_length(batch.column(name)).to_numpy() for name in ("a", "b")]
    bounds = [offsets(n) for n in counts]
    for low, high in pieces(list(map(range, counts[0])), ALIGNED):
        a, b = (ids[ends[low] : ends[high]] for ids, ends in zip(flat, bounds, strict=True))
        yield a, b, align(sizes[0][a], sizes[1][b], counts[0][low:high])


def _added(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal codes."""
    order = np.argsort(codes, kind="stable")
    starts = _runs(codes[order])
    return codes[order][starts], np.add.reduceat(times[order], starts) if len(starts) else times


class TokenAlignment:
    """Token groups and links of all texts of a corpus.

    ``encoded`` has one row for each document: ``id``, the ids ``a`` and ``b``
    of its tokens, and ``row``, a unique number. A text that is null or
    empty, or that one of the tokenizers can't give back byte for byte, has
    none. It lies in the shared checkpoint folder.
    """

    def __init__(self, docs: DataFrame, pair: TokenizerPair, doc_id: str = "doc_id", text: str = "text"):
        self.spark, self.doc_id = docs.sparkSession, doc_id
        self.sizes = pair.sizes
        sent = self.spark.sparkContext.broadcast(TokenizerPair(pair.byte_level, pair.piece_model))

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = sent.value.encode_arrays(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], ["id", "a", "b"])

        self.id_type = docs.select(doc_id).dtypes[0][1]
        ids = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(encode, f"id {self.id_type}, a array<int>, b array<int>")
        self.encoded = self._stored(ids.withColumn("row", F.monotonically_increasing_id()), "tokens")

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(self.spark, name)
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def pairs(self) -> DataFrame:
        """How many links of the corpus hold each pair of ids: a, b, n, and whether no other ``a`` is linked to ``b`` more often: best."""
        sizes = self.sizes

        def sent(codes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array(codes.astype(np.int32)), pa.array(times)], ["a", "b", "n"])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes, times = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
            for batch in batches:
                for a, b, found in _aligned(batch, sizes):
                    new = np.sort(a[found.link_a] << 32 | b[found.link_b])
                    n = np.diff(np.append(_runs(new), len(new)))
                    codes, times = _added(np.concatenate([codes, new[_runs(new)]]), np.concatenate([times, n]))
                    if len(codes) > COUNTED:
                        yield sent(codes, times)
                        codes, times = codes[:0], times[:0]
            yield sent(codes, times)

        counts = self.encoded.select("a", "b").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
        most = F.max("n").over(Window.partitionBy("b"))
        return self._stored(counts.withColumn("best", F.col("n") == most), "token-pairs")

    def _frequent(self) -> pd.DataFrame:
        """The most frequent pairs, as many as fit in ``FREQUENT``: whole powers of two of ``n``, so that nothing need be sorted."""
        power = F.floor(F.log2("n")).alias("power")
        sizes = self.pairs.groupBy(power).count().orderBy(F.desc("power")).collect()
        total = np.cumsum([r["count"] for r in sizes])
        held = [r["power"] for r, size in zip(sizes, total, strict=True) if size <= FREQUENT]
        code = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long")).alias("code")
        return self.pairs.where(power >= min(held, default=64)).select(code, "n", "best").toPandas().sort_values("code", ignore_index=True)

    def figures(self) -> DataFrame:
        """For each document: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

        ``n_best`` counts the links to a ``b`` to which no other ``a`` is linked
        more often, and ``count_sum`` adds up how often the links' pairs are
        linked in the corpus. The digest is that of the text that ``groups`` gives.
        """
        sizes, frequent = self.sizes, self.spark.sparkContext.broadcast(self._frequent())
        ids = tuple(map(len, sizes))
        numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, n, best = (frequent.value[c].to_numpy() for c in ("code", "n", "best"))
            for batch in batches:
                out, rare, digests = [np.empty((0, 4), dtype=np.int64)], [], []
                for a, b, found in _aligned(batch, sizes):
                    codes = a[found.link_a] << 32 | b[found.link_b]
                    place = np.minimum(np.searchsorted(known, codes), max(0, len(known) - 1))
                    held = known[place] == codes if len(known) else np.zeros(len(codes), dtype=bool)
                    values = np.zeros((2, len(codes) + 1), dtype=np.int64)
                    values[:, 1:][:, held] = best[place[held]], n[place[held]]
                    sums = np.diff(np.cumsum(values, axis=1)[:, found.links], axis=1)
                    out.append(np.stack([np.diff(found.groups), np.diff(found.links), *sums], axis=1))
                    rare += [codes[x:y][~held[x:y]] for x, y in zip(found.links[:-1], found.links[1:], strict=True)]
                    digests += [hashlib.sha256(text.encode()).hexdigest() for text in _texts(a, b, found, ids)]
                tokens = [pc.list_value_length(batch.column(name)).cast(pa.int64()) for name in ("a", "b")]
                figures = [pa.array(np.ascontiguousarray(x)) for x in np.concatenate(out).T]
                columns = [batch.column("id"), batch.column("row"), *tokens, *figures, pa.array(digests, pa.string()), pa.array(rare, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "row", *numbers, "groups_sha256", "rare"])

        fields = ", ".join([f"id {self.id_type}, row long", *(f"{name} long" for name in numbers), "groups_sha256 string", "rare array<long>"])
        found = self._stored(self.encoded.select("id", "row", "a", "b").mapInArrow(measure, fields), "token-links")
        rare = found.select("row", F.explode("rare").alias("code")).groupBy("row", "code").agg(F.count("*").alias("times"))
        rare = rare.select("row", "times", F.shiftright("code", 32).cast("int").alias("a"), F.col("code").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"))
        sums = {"more_best": F.sum(F.col("best").cast("long") * F.col("times")), "more": F.sum(F.col("n") * F.col("times"))}
        rest = rare.join(self.pairs, ["a", "b"]).groupBy("row").agg(*[value.alias(name) for name, value in sums.items()])
        more = {name: F.col(name) + F.coalesce(extra, F.lit(0)) for name, extra in (("n_best", "more_best"), ("count_sum", "more"))}
        whole = found.drop("rare").join(rest, "row", "left").withColumns(more)
        return whole.select(F.col("id").alias(self.doc_id), *numbers, "groups_sha256")

    def groups(self) -> DataFrame:
        """For each document: its id and ``groups`` as ``a1,a2|b1;a3|b2,b3``: the ids of either kind, in order."""
        sizes, ids = self.sizes, tuple(map(len, self.sizes))

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [text for a, b, found in _aligned(batch, sizes) for text in _texts(a, b, found, ids)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "groups"])

        return self.encoded.select("id", "a", "b").mapInArrow(write, f"id {self.id_type}, groups string").withColumnRenamed("id", self.doc_id)


@cache
def _written(sizes: tuple[int, int]) -> pa.Array:
    """Every id of the first kind as text with a comma behind it, then with ``|``; every id of the second with a comma, then with ``;``."""
    return pa.array([f"{i}{end}" for size, last in zip(sizes, "|;", strict=True) for end in (",", last) for i in range(size)], pa.large_string())


def _texts(a: np.ndarray, b: np.ndarray, found: Alignment, sizes: tuple[int, int]) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of either kind, in order."""
    names = a.copy(), b + 2 * sizes[0]
    for codes, last, size in zip(names, (found.last_a, found.last_b), sizes, strict=True):
        codes[last] += size
    # Tokens of the second kind follow those of the first in each group.
    held_a, held_b = (np.diff(last, prepend=-1) for last in (found.last_a, found.last_b))
    whole = np.empty(len(a) + len(b), dtype=np.int64)
    whole[np.arange(len(a)) + np.repeat(offsets(held_b)[:-1], held_a)] = names[0]
    whole[np.arange(len(b)) + np.repeat(offsets(held_a)[1:], held_b)] = names[1]
    bounds = offsets(held_a + held_b)[found.groups]
    written = pa.LargeListArray.from_arrays(pa.array(bounds), _written(sizes).take(pa.array(whole)))
    return pc.ascii_rtrim(pc.binary_join(written, pa.scalar("", pa.large_string())), ";").to_pylist()
