"""Near-duplicate documents by the distance of their SimHash fingerprints.

All pairs of fingerprints within the radius are found exactly. The 64 bits are
cut into ``radius + 2`` blocks; two fingerprints within the radius agree on at
least two whole blocks, so only fingerprints that share a pair of blocks are
compared. Those are laid out in tiles sorted by bit count, and a pair of tiles
is an exclusive-or and a bit count in numpy, or nothing at all when the bit
counts lie further apart than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitylake.llm.components import connected_components
from activitylake.llm.text import free_name, offsets, pieces
from activitylake.session import work_dir

TILE = 512
#: Characters whose shingles are taken apart into single bits at a time.
BITS_OF = 1 << 18
#: Fingerprints sharing a pair of blocks that one task compares; more are dealt out as pairs of parts.
GROUP = 16_384


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of so many words, A-Z in lower case, one blank between words.

    Words are split at ASCII white space. A shorter text is one run; a text
    without words has none.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    runs = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False)) if len(found) > words else [b" ".join(found)]
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), dtype=np.uint64)


def fingerprint(text: str = "text", words: int = 3) -> Column:
    """SimHash of each text as a long: a bit is set if it is in over half of the shingle hashes.

    Null and empty texts have fingerprint 0.
    """

    def run(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), dtype=np.uint64)
        for start, end in pieces(texts, BITS_OF):
            hashes = [shingle_hashes(t, words) if t else np.empty(0, dtype=np.uint64) for t in texts.iloc[start:end]]
            counts = np.array([len(h) for h in hashes])
            if not counts.any():
                continue
            some = counts > 0
            bits = np.unpackbits(np.concatenate(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            sums = np.add.reduceat(bits, offsets(counts[some])[:-1], axis=0, dtype=np.int32)
            majority = np.packbits(sums * 2 > counts[some, None], axis=1, bitorder="little")
            out[start:end][some] = np.ascontiguousarray(majority).view(np.uint64).ravel()
        return pd.Series(out.view(np.int64))

    run.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "long")(F.col(text))


def _block_masks(radius: int) -> list[int]:
    """Masks of every pair out of ``radius + 2`` blocks of the 64 bits, as signed longs."""
    bounds = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that join all fingerprints within the radius, directly or over others: a, b.

    ``prints`` has distinct longs in ``fingerprint``. Each pair of tiles yields
    a star for each set of fingerprints that its matches connect, not every
    match, so a large group of near copies costs rows in proportion to its size.
    """
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(_block_masks(radius))])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > GROUP).select("key", F.ceil(F.col("count") / GROUP).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint", F.lit("part")), F.coalesce("parts", F.lit(1)))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    cells = keyed.join(large, "key", "left").withColumn("part", part).withColumn("other", others)
    cell = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    cells = cells.select(cell.alias("cell"), F.bit_count("fingerprint").alias("bits"), "fingerprint")
    tiled = cells.repartition("cell").sortWithinPartitions("cell", "bits")
    return tiled.mapInPandas(lambda batches: _compare(batches, radius), "a long, b long").distinct()


def _compare(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Compare each tile with itself and with the earlier tiles of its cell."""
    cell, earlier = None, []
    for batch in batches:
        out = []
        for start in range(0, len(batch), TILE):
            cells, bits, prints = (batch[c].to_numpy()[start : start + TILE] for c in ("cell", "bits", "fingerprint"))
            prints = prints.view(np.uint64)
            out.append(_stars(prints, prints, radius))
            if cells[0] == cell:
                head = cells == cell
                earlier = [x for x in earlier if bits[0] - x[0] <= radius]
                out += [_stars(x, prints[head], radius) for _, x in earlier]
            if cells[-1] != cell:
                cell, earlier = cells[-1], []
            tail = cells == cell
            earlier.append((bits[-1], prints[tail]))
        yield pd.DataFrame(np.concatenate(out), columns=["a", "b"])


def _stars(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links from a member to each other member of every set that matches connect."""
    i, j = np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)
    nodes = np.concatenate([left, right])
    j = j + len(left)
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before, least = label.copy(), np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
    links = np.stack([nodes, nodes[label]], axis=1)
    return links[links[:, 0] != links[:, 1]].view(np.int64)


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked at ``radius`` or fewer differing bits.

    Returns one row for each row of ``docs``: the id under its name,
    ``text_hash`` (XXH64 of the text), ``fingerprint`` (long), ``component_id``
    (smallest id of the group; null if none has an id) and ``first_hash``
    (text hash of the group's first document, by id and then by hash).
    Repeated rows stay repeated. Texts that are null, empty or blank have
    fingerprint 0 and are grouped like any other.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "simhash")
    ids = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), fingerprint(text, words).alias("fingerprint"))
    ids.write.parquet(path)
    ids = spark.read.parquet(path)
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "text_hash")).alias("first")
    prints = ids.groupBy("fingerprint").agg(first).checkpoint()
    roots = connected_components(near_links(prints, radius), "a", "b").withColumnRenamed("node", "fingerprint")
    tops = roots.select("root").distinct().select("root", F.col("root").alias("fingerprint"))
    linked = roots.select("root", "fingerprint").union(tops).join(prints, "fingerprint")
    groups = linked.groupBy("root").agg(F.min("first").alias("group_first"))
    linked = linked.select("fingerprint", "root").join(groups, "root").drop("root")
    named = prints.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("group_first", "first").alias("first"))
    return ids.join(named, "fingerprint").select(
        F.col("id").alias(doc_id), "text_hash", "fingerprint", F.col("first.id").alias("component_id"), F.col("first.text_hash").alias("first_hash")
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of ``simhash_groups``: the first by id and then by text hash."""
    groups = simhash_groups(docs, doc_id, text, words, radius)
    own_id, own_hash = free_name(docs, "own_id"), free_name(docs, "own_hash")
    key = {own_id: F.coalesce(F.col(doc_id).cast("string"), F.lit("")), own_hash: F.xxhash64(text)}
    first = F.col(doc_id).eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash"))
    kept = groups.where(first).select(key[own_id].alias(own_id), F.col("text_hash").alias(own_hash)).distinct()
    return docs.withColumns(key).join(kept, [*key]).dropDuplicates([*key]).drop(*key)
