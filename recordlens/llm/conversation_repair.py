"""Repairs the turn structure of conversations with the fewest and cheapest edits.

A sound conversation is a system turn at most, then user and assistant turns in
alternation, a user turn first and an assistant turn last. Four edits make one:
keep a turn (free), give it the role that is due (3), delete it (4) or insert an
empty turn (3). Blank and repeated turns must go; a truncated turn that stays
costs 3. Of the cheapest edits those are taken whose initials (K, R, D, I) come
first in ASCII.

What comes next decides what is cheapest now, so costs are computed backwards.
Only one vector of costs is kept for about every square root of n turns; the
vectors between are computed again, a block at a time, on the walk forwards that
writes the edits. A conversation of any length thus takes a byte a turn. Texts
stay in a written table meanwhile and are joined to their edits by row number, so
no task needs the texts of one conversation at once.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from recordlens.llm.text import bound_batches
from recordlens.session import work_folder

#: Anything but ASCII white space.
SOLID = r"[^\x20\x09-\x0D]"
#: What each edit costs, and what an unfinished text that stays adds.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3

# How far a conversation has come: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_FAULTS = ("none", "blank", "duplicate", "truncated")
_INITIALS = "sua"
_ROWS_AT_ONCE = 20000


def _code(initial: str, fault: str) -> int:
    """A turn as one byte: all that its edits depend on."""
    return 4 * (_INITIALS.find(initial) if initial else -1) + 4 + _FAULTS.index(fault)


@cache
def _edits(code: int, at: int) -> tuple[tuple[str, int, int], ...]:
    """The edits of a turn that follows state ``at``: initial, cost and the state after, in ASCII order."""
    role, fault = code // 4 - 1, _FAULTS[code % 4]
    edits = [("D", COSTS["D"], at)]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED_COST if fault == "truncated" else 0
        if role == _DUE[at] - _SYSTEM or role == 0 and at == _START:
            edits.append(("K", COSTS["K"] + more, role + _SYSTEM))
        edits.append(("R", COSTS["R"] + more, _DUE[at]))
    return tuple(edits)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(len(costs)):
        costs = [min(cost, COSTS["I"] + costs[_DUE[at]]) for at, cost in enumerate(costs)]
    return tuple(costs)


#: Costs of ending in each state; only the first and the last may end a conversation as they are.
_END = _with_inserts([0, 99, 99, 0])


@cache
def _step(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    return _with_inserts([min(cost + after[to] for _, cost, to in _edits(code, at)) for at in range(4)])


def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from before a turn to the end, by state, given those from after it."""
    least = min(after)  # the differences are few, so each is worked out once
    return tuple([least + x for x in _step(code, tuple([x - least for x in after]))])


def cheapest_edits(codes: bytes) -> Iterator[tuple[str, str]]:
    """Each turn's edits with the initials of the roles they set: inserts before it, its own, and after the last turn those that end it."""
    every = math.isqrt(len(codes)) + 1
    checkpoints, costs = {}, _END
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % every == 0 or i + 1 == len(codes):
            checkpoints[i + 1] = costs
        costs = _before(codes[i], costs)
    at = _START
    for first in range(0, len(codes), every):
        last = min(first + every, len(codes))
        block = [checkpoints[last]]
        for i in range(last - 1, first - 1, -1):
            block.append(_before(codes[i], block[-1]))
        for i in range(first, last):
            now, after, edits, roles = block.pop(), block[-1], "", ""
            while edits[-1:] in ("", "I"):
                cheapest = [e for e in _edits(codes[i], at) if e[1] + after[e[2]] == now[at]]
                if now[_DUE[at]] + COSTS["I"] == now[at]:
                    cheapest.append(("I", COSTS["I"], _DUE[at]))
                edit, _, at = min(cheapest)
                edits, roles = edits + edit, roles + "-sua"[at]
            while i + 1 == len(codes) and at not in (_START, _ASSISTANT):
                at = _DUE[at]
                edits, roles = edits + "I", roles + "-sua"[at]
            yield edits, roles


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, _ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _conversations(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[Iterator[tuple]]:
    """The rows of each conversation of a sorted stream, without its id."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *columns))))
    for _, conversation in groupby(rows, itemgetter(0)):
        yield conversation


_EDITED = pa.schema([("row", pa.int64()), ("place", pa.int64()), ("fault", pa.string()), ("illegal", pa.bool_()), ("edits", pa.string()), ("roles", pa.string())])


def _find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of all turns of a sorted stream of conversations."""

    def edited() -> Iterator[tuple]:
        for conversation in _conversations(batches, "row", "initial", "fault"):
            numbers, codes = array("q"), bytearray()
            initials = array("w")
            for _, row, initial, fault in conversation:
                numbers.append(row)
                codes.append(_code(initial, fault))
                initials.append(initial or "-")
            for i, (edits, roles) in enumerate(cheapest_edits(bytes(codes))):
                yield numbers[i], i, _FAULTS[codes[i] % 4], i > 0 and initials[i - 1] + initials[i] not in ("su", "ua", "au"), edits, roles
    yield from _batches(edited(), _EDITED)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations with the edits that mend them.

    ``turns`` has conv_id, turn, role and text; NULL in the last two reads as one
    space. A conversation's rows are taken by turn, NULL first, ties by role and
    text; rows with a NULL conv_id are one conversation. One row per input row
    and insert: conv_id, place and step (order), turn, fault (none, blank,
    duplicate, truncated), illegal (the role can't follow the one before), edit
    (K, R, D or I), role and text after the edit. Inserts have neither turn nor
    fault. Other columns are dropped; an empty table gives no rows.
    """
    spark = turns.sparkSession
    bound_batches(spark)
    path = work_folder(spark, "numbered-turns")
    read = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns.select("conv_id", F.col("turn").cast("long"), *read, F.monotonically_increasing_id().alias("row")).write.parquet(path)
    numbered = spark.read.parquet(path)

    text = F.col("text")
    fault = (F.when(~text.rlike(SOLID), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("none"))
    order = [F.asc_nulls_first("turn"), "role", "opening", "same", "row"]
    copies = Window.partitionBy("conv_id", "same").orderBy(*order)
    # Without the texts a long conversation is a stream of short rows.
    keys = (numbered.select("conv_id", "turn", "role", F.substring("text", 1, 50).alias("opening"), F.xxhash64("role", "text").alias("same"), "row", fault.alias("fault"))
            .repartition("conv_id")
            .withColumn("fault", F.when((F.col("fault") != "blank") & (F.row_number().over(copies) > 1), "duplicate").otherwise(F.col("fault")))
            .sortWithinPartitions("conv_id", *order).select("conv_id", "row", F.substring("role", 1, 1).alias("initial"), "fault"))
    edits = keys.mapInArrow(_find_edits, "row long, place long, fault string, illegal boolean, edits string, roles string")
    step = F.posexplode(F.split("edits", "")).alias("step", "edit")
    steps = edits.join(numbered, "row").select("*", step).withColumn("set", F.substring("roles", F.col("step") + 1, F.lit(1)))
    own = F.col("edit") != "I"
    return steps.select(
        "conv_id", "place", "step", F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("fault")).alias("fault"),
        (own & F.col("illegal")).alias("illegal"), "edit",
        F.when(F.col("edit").isin("K", "D"), F.col("role")).when(F.col("set") == "u", "user").otherwise("assistant").alias("role"),
        F.when(own, text).otherwise("").alias("text"))


def summarize_repairs(steps: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`.

    gaps (turn numbers missing between the least and the greatest), turns with
    each fault, illegal roles, cost, audit (the edits' initials in order) and
    repaired_sha256 (of the mended turns as ``role:text`` lines). Texts are
    hashed as they stream by.
    """
    key = steps.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(key)), *((c, pa.int64()) for c in ("gaps", *_FAULTS[1:], "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summaries() -> Iterator[tuple]:
            for conversation in _conversations(batches, "turn", "fault", "illegal", "edit", "role", "text"):
                counts, audit, digest, lines = dict.fromkeys(("illegal", "cost", *_FAULTS), 0), bytearray(), hashlib.sha256(), 0
                first = last = None
                distinct = 0
                for conv, turn, fault, illegal, edit, role, text in conversation:
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                    if fault:
                        counts[fault] += 1
                    counts["illegal"] += illegal
                    counts["cost"] += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
                    audit += edit.encode()
                    if edit != "D":
                        digest.update(f"{chr(10) * (lines > 0)}{role}:{text}".encode())
                        lines += 1
                gaps = last - first + 1 - distinct if distinct else 0
                yield conv, gaps, *(counts[c] for c in (*_FAULTS[1:], "illegal", "cost")), audit.decode(), digest.hexdigest()
        yield from _batches(summaries(), schema)

    fields = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in list(schema)[1:])
    return (steps.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .mapInArrow(run, f"conv_id {key.simpleString()}, {fields}"))
