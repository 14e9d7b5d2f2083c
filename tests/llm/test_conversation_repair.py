"""Cheapest repairs, against a search over all edits in order of cost and audit."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from recordlens.llm.conversation_repair import cheapest_edits, repair_turns, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def brute(turns: list[tuple]) -> tuple:
    """Faults, cost, audit and hash of one conversation of (turn, role, text) rows."""
    rows = sorted(((-1 if t is None else t, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    faults, seen = [], set()
    for _, role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return tuple(faults.count(f) for f in ("blank", "duplicate", "truncated")) + (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        new = [("I", 3, i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles, lines))
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                new += [("K", more, i + 1, rows[i][1], rows[i][2])] + [("R", 3 + more, i + 1, role, rows[i][2]) for role in ("user", "assistant")]
        for edit, price, to, role, text in new:
            if role and re.fullmatch("(s?(ua)*u?)?", roles + role[0]):
                heapq.heappush(heap, (cost + price, audit + edit, to, roles + role[0], (*lines, f"{role}:{text}")))


def test_equals_search_of_all_edits(spark):
    """Turns are made up, with every kind of fault and odd roles."""
    rng = random.Random(4)
    conversations = {c: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                          rng.choice(["Yes.", "No!", "Why? ", "and then", " \t", "", None, f"Say {rng.random()}."])) for _ in range(rng.randrange(1, 12))]
                     for c in range(150)}
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256)
           for r in summarize_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()}
    assert got == {c: brute(turns) for c, turns in conversations.items()}


def test_sound_conversation_stays(spark):
    rows = [(1, 5, "assistant", "Hello.", ""), (1, 4, "user", "Hi!", ""), (1, 1, "system", "Be kind.", "")]
    steps = repair_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(s.turn, s.edit, s.role, s.text) for s in steps] == [(1, "K", "system", "Be kind."), (4, "K", "user", "Hi!"), (5, "K", "assistant", "Hello.")]
    assert [(r.gaps, r.illegal) for r in summarize_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()] == [(2, 0)]


def test_long_conversation_takes_checkpoints():
    """A made-up conversation of 200,000 turns in which every fifth assistant turn is missing."""
    user, assistant = 8, 12
    codes = bytes(code for i in range(100000) for code in ((user, assistant) if i % 5 else (user,)))
    audit = "".join(edits for edits, _ in cheapest_edits(codes))
    assert audit.count("I") == 20000 and set(audit) == {"K", "I"}


def test_empty_table_and_no_conversation_id(spark):
    assert summarize_repairs(repair_turns(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [(None, 1, "user", "Hi.", ""), (None, 2, "assistant", "Hello.", "")]
    assert [(r.conv_id, r.audit) for r in summarize_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()] == [(None, "KK")]
