"""Repair conversations so that their turns follow one another as they should.

Roles must read as ``(s?(ua)+)?``: perhaps a system turn, then user and
assistant in turn. A repair keeps, relabels or deletes turns and inserts empty
ones. The cheapest is found by parsing spans of turns with a weighted grammar
in Chomsky normal form. Its symbols are pairs of places in the pattern, (p, q)
for whatever leads from p to q, and its rules are (p, q) -> (p, r) (r, q).
Every span has a cell with the cheapest repair for each symbol. As each of
these rules holds wherever a span is divided, a span needs one division only,
and cells are combined from single turns upwards, doubling the span.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitylake.session import work_dir

#: The pattern: where each role leads from each place, and the places where a conversation may end.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")
#: What each edit costs; a truncated turn that stays costs ``STUMP`` more.
RELABEL, DELETE, INSERT, STUMP = 1, 2, 5, 5
#: Turns that are parsed together before their cell is combined with others: 2 to this power.
SPAN_BITS = 10
BLANKS = " \t\n\x0b\f\r"

Cell = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: least cost, then the least audit."""
    out: Cell = {}
    for (p, middle), (cost, audit) in left.items():
        for q in range(4):
            if more := right.get((middle, q)):
                found = (cost + more[0], audit + more[1])
                out[p, q] = min(found, out.get((p, q), found))
    return out


@cache
def insertions() -> Cell:
    """The cell of an empty span: every way of inserting turns."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    one = {**cell, **{(p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role in NAMES}}
    while (longer := combined(cell, one)) != cell:
        cell = longer
    return cell


@cache
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn: its role's initial and its fault (b blank, d duplicate, t truncated, - none)."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in "bd":
        extra = STUMP if fault == "t" else 0
        for (p, wanted), q in NEXT.items():
            if wanted in (role, *NAMES):
                cell[p, q] = (extra, "K") if wanted == role else (extra + RELABEL, "R")
    return combined(combined(insertions(), cell), insertions())


def parse(cells: list[Cell]) -> Cell:
    """The cell of all spans together, combined pairwise until one is left."""
    while len(cells) > 1:
        pairs = zip(cells[::2], cells[1::2], strict=False)
        cells = [*(combined(a, b) for a, b in pairs), *cells[len(cells) & ~1 :]]
    return cells[0] if cells else insertions()


@lru_cache(maxsize=50_000)
def span_cell(turns: str) -> Cell:
    """The cell of a run of turns, each written as role and fault."""
    return parse([turn_cell(*turns[i : i + 2]) for i in range(0, len(turns), 2)])


def cheapest(cell: Cell) -> tuple[int, str]:
    return min(cell[0, q] for q in ENDS if (0, q) in cell)


def _breaks(roles: str) -> int:
    """Neighbouring roles that may not follow one another."""
    return sum(pair not in LEGAL for pair in map("".join, zip(roles, roles[1:], strict=False)))


def edited(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Apply edits to turns (role, text) in order; gives edit, role and text of each turn that is there afterwards."""
    place = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = next(NAMES[r] for r in NAMES if (place, r) in NEXT)
        place = NEXT[place, role[0]]
        yield edit, role, text


class ConversationRepair:
    """Faults of conversations and their cheapest repair.

    Turns are taken by number, nulls first, and those of the same number by
    role and a hash of their text. A null role or text counts as one blank. A
    turn's fault is the first of these: it is blank; an earlier turn has the
    same role and text; it ends without a full stop, exclamation or question
    mark. Blank turns and duplicates must go. Rows without conversation id are
    one conversation.
    """

    def __init__(self, turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        self.spark, self.conv_id = turns.sparkSession, conv_id
        self.id_type = turns.select(conv_id).dtypes[0][1]
        said = F.coalesce(F.col(text), F.lit(" "))
        self.turns = turns.select(
            self._key(F.col(conv_id)), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"), said.alias("text"), F.md5(said).alias("hash")
        )

    def _key(self, conv_id: Column) -> Column:
        """The id as text that is never null."""
        return F.coalesce(F.concat(F.lit("="), conv_id.cast("string")), F.lit("")).alias("conv")

    def _named(self, rows: DataFrame) -> DataFrame:
        name = F.when(F.col("conv") != "", F.expr("substring(conv, 2)")).cast(self.id_type)
        return rows.select(name.alias(self.conv_id), *[c for c in rows.columns if c != "conv"])

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(self.spark, name)
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def judged(self) -> DataFrame:
        """Each different turn once: conv, turn, role, hash, ``n`` (how often it is there) and ``fault`` of the first of them."""
        last = F.right(F.rtrim(F.col("text"), F.lit(BLANKS)), F.lit(1))
        kind = F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t").alias("kind")
        kinds = self._stored(self.turns.groupBy("conv", "turn", "role", "hash", kind).agg(F.count("*").alias("n")), "turn-kinds")
        place = F.coalesce("turn", F.lit(-(1 << 63)))
        again = kinds.where("kind != 'b'").groupBy("conv", "role", "hash").agg(F.min(place).alias("first"), F.count("*").alias("turns"))
        again = self._stored(again.where("turns > 1").drop("turns"), "repeated-turns")
        fault = F.when(place > F.col("first"), "d").otherwise(F.col("kind")).alias("fault")
        return kinds.join(again, ["conv", "role", "hash"], "left").select("conv", "turn", "role", "hash", "n", fault)

    @cached_property
    def repairs(self) -> DataFrame:
        """The cheapest repair of each conversation: conv, illegal, cost, audit."""
        order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("hash")]
        initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
        later = F.when(F.col("fault") == "b", "b").otherwise("d")
        code = F.concat(initial, "fault", F.expr("repeat(concat(initial, later), cast(n - 1 as int))"))
        placed = self.judged.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({"initial": initial, "later": later})
        placed = placed.select("conv", F.monotonically_increasing_id().alias("at"), code.alias("code"))
        runs = placed.groupBy("conv", F.shiftright("at", SPAN_BITS).alias("span")).agg(F.sort_array(F.collect_list(F.struct("at", "code"))).alias("run"))
        spans = runs.select("conv", "span", _span_cells(F.array_join("run.code", "")).alias("cell")).select("conv", F.struct("span", "cell.*").alias("span"))
        whole = spans.groupBy("conv").agg(F.sort_array(F.collect_list("span")).alias("spans"))
        return self._stored(whole.select("conv", _whole_repairs("spans").alias("repair")).select("conv", "repair.*"), "repairs")

    def repaired_turns(self) -> DataFrame:
        """The turns after the repair: the conversation's id, ``place`` (from 0), ``edit`` (K kept, R relabelled, I inserted), ``role``, ``text``.

        A conversation's turns stand together in one partition, in order.
        """
        return self._named(self._edited())

    def _edited(self) -> DataFrame:
        audits = self.repairs.select("conv", F.lit(0).alias("step"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("hash"))
        rows = audits.union(self.turns.select("conv", F.lit(1), "turn", "role", "text", "hash")).repartition("conv")
        rows = rows.sortWithinPartitions("conv", "step", F.col("turn").asc_nulls_first(), "role", "hash").select("conv", "step", "role", "text")
        return rows.mapInPandas(_apply_edits, "conv string, place long, edit string, role string, text string")

    def summary(self, conversations: DataFrame | None = None) -> DataFrame:
        """For each conversation: its id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.

        ``gaps`` are numbers missing between the first and the last turn, and
        ``illegal`` neighbouring roles that may not follow one another. The
        digest is that of the repaired turns as ``role:text``, joined by line
        feeds. Ids in ``conversations`` that have no turns get zeros.
        """
        fault, n = F.col("fault"), F.col("n")
        width = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
        counts = self.judged.groupBy("conv").agg(
            F.coalesce(width, F.lit(0)).alias("gaps"),
            F.sum(F.when(fault == "b", n).otherwise(0)).alias("blank"),
            F.sum(F.when(fault == "d", n).when(fault != "b", n - 1).otherwise(0)).alias("duplicate"),
            F.sum((fault == "t").cast("long")).alias("truncated"),
        )
        digests = self._edited().mapInPandas(_digests, "conv string, repaired_sha256 string")
        found = counts.join(self.repairs, "conv").join(digests, "conv", "left")
        if conversations is not None:
            found = conversations.select(self._key(F.col(self.conv_id))).distinct().join(found, "conv", "left")
        numbers = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
        empty = {"audit": F.coalesce("audit", F.lit("")), "repaired_sha256": F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest()))}
        return self._named(found.withColumns({**numbers, **empty}).select("conv", *numbers, *empty))


def _span_cells(turns: Column) -> Column:
    """Cells of spans as lists, with their roles' first and last and the breaks between them."""

    def run(turns: pd.Series) -> pd.DataFrame:
        out = []
        for value in turns:
            cell, roles = span_cell(value), value[::2]
            out.append(([4 * p + q for p, q in cell], *map(list, zip(*cell.values(), strict=True)), _breaks(roles), roles[0], roles[-1]))
        return pd.DataFrame(out, columns=["symbols", "costs", "audits", "illegal", "first", "last"])

    run.__annotations__ = {"turns": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(run, "symbols array<int>, costs array<long>, audits array<string>, illegal long, first string, last string")(turns)


def _whole_repairs(spans: str) -> Column:
    """Combine the spans of each conversation."""

    def run(spans: pd.Series) -> pd.DataFrame:
        out = []
        for own in spans:
            cells = [{divmod(s, 4): x for s, *x in zip(r["symbols"], r["costs"], r["audits"], strict=True)} for r in own]
            cells = [{symbol: tuple(x) for symbol, x in cell.items()} for cell in cells]
            between = sum(_breaks(a["last"] + b["first"]) for a, b in zip(own, own[1:], strict=False))
            out.append((between + sum(r["illegal"] for r in own), *cheapest(parse(cells))))
        return pd.DataFrame(out, columns=["illegal", "cost", "audit"])

    run.__annotations__ = {"spans": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(run, "illegal long, cost long, audit string")(spans)


def _rows(batches: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c] for c in columns), strict=True)


def _apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each conversation's audit comes first, then its turns; nothing but the audit is kept in memory."""
    rows, out, size = _rows(batches, "conv", "step", "role", "text"), [], 0
    for conv, _, _, audit in rows:
        own = ((role, text) for _, _, role, text in rows)
        for place, (edit, role, text) in enumerate(edited(audit, own)):
            out.append((conv, place, edit, role, text))
            size += len(text) + 100
            if size > 1 << 22:
                yield pd.DataFrame(out, columns=["conv", "place", "edit", "role", "text"])
                out, size = [], 0
    if out:
        yield pd.DataFrame(out, columns=["conv", "place", "edit", "role", "text"])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's turns, which arrive together and in order."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        out = []
        for conv, place, role, text in zip(batch["conv"], batch["place"], batch["role"], batch["text"], strict=True):
            if place == 0:
                if current is not None:
                    out.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            digest.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
        yield pd.DataFrame(out, columns=["conv", "repaired_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv", "repaired_sha256"])
