"""Conversation repair against a trial of every sequence of edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest

from activitylake.llm import conversation_repair
from activitylake.llm.conversation_repair import ConversationRepair, cheapest, span_cell

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


@cache
def _every_way(turns: str) -> tuple[int, str]:
    """Least (cost, audit) over all edits of a few turns, each written as role and fault."""
    found = []
    gaps = [[""] + ["".join(x) for n in (1, 2) for x in product("ua", repeat=n)]] * (len(turns) // 2 + 1)
    edits = []
    for role, fault in zip(turns[::2], turns[1::2], strict=True):
        stump = 5 * (fault == "t")
        edits.append([("D", "", 2)] + ([] if fault in "bd" else [("K", role, stump), ("R", "u", 1 + stump), ("R", "a", 1 + stump)]))
    for inserted in product(*gaps):
        for chosen in product(*edits):
            roles = inserted[0] + "".join(c[1] + i for c, i in zip(chosen, inserted[1:], strict=True))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(inserted[0]) + "".join(c[0] + "I" * len(i) for c, i in zip(chosen, inserted[1:], strict=True))
                found.append((sum(c[2] for c in chosen) + 5 * audit.count("I"), audit))
    return min(found)


def test_cells_match_every_sequence_of_edits():
    kinds = ["s-", "u-", "a-", "--", "ut", "ab", "ud"]
    few = ["".join(t) for n in range(3) for t in product(kinds, repeat=n)]
    more = ["".join(t) for t in product(kinds, repeat=3)]
    for turns in [*few, *random.Random(1).sample(more, 40)]:
        assert cheapest(span_cell(turns)) == _every_way(turns), turns


def _expected(rows):
    """Summary of one conversation's turns by a plain walk."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t")
        seen.add((role, text))
    roles = "".join(r[1][0] if r[1][0] in "sua" else "-" for r in rows)
    cost, audit = cheapest(span_cell("".join(map("".join, zip(roles, faults, strict=True)))))
    numbers = {r[0] for r in rows if r[0] is not None}
    kept, left, place = [], iter(rows), "a"
    for edit in audit:
        _, role, text = (0, "", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else "assistant" if place == "u" else "user"
            place = role[0]
            kept.append(f"{role}:{text}")
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *map(faults.count, "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("bits", [10, 1])
def test_summary_matches_a_plain_walk(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "SPAN_BITS", bits)
    rng = random.Random(4)
    texts = ["Hello.", "Well?", "No end", "é!\n ", "", " \t", None, "A.", "B.", "C.", "D.", "E."]
    rows = [
        (None if conv == 40 else conv << 55, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None]), rng.choice(texts))
        for conv in range(41)
        for _ in range(rng.choice([1, 3, 8, 40]))
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    asked = spark.createDataFrame([*{(r[0],) for r in rows}, (7,), (7,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in ConversationRepair(frame).summary(asked).collect()}
    want = {conv: _expected([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert found == {**want, 7: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_repaired_turns_follow_the_pattern(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 3, "tool", "Yes."), (1, 4, "user", "And"), (2, 0, "user", "")]
    repair = ConversationRepair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = [tuple(r) for r in repair.repaired_turns().orderBy("conv_id", "place").collect()]
    assert found == [(1, 0, "K", "system", "Be brief."), (1, 1, "K", "user", "Hi!"), (1, 2, "R", "assistant", "Yes.")]
    assert ConversationRepair(repair.turns.limit(0).withColumnRenamed("conv", "conv_id")).summary().count() == 0
