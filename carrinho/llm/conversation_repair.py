"""Repair of the order of turns in conversations, with the fewest and cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user
and assistant turns by turns, ending with the assistant. The edits form a
lattice: a node says how many turns are dealt with and which role may follow,
and an edge keeps, re-roles or deletes the next turn, or inserts an empty one.
Two Dijkstra searches, from the start and from the end, meet in the middle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_BLANK = " \t\n\v\f\r"
_TOGETHER = 1_000  # conversations in a batch of results
_BATCH_CHARS = 8 << 20

# The repaired conversation so far: nothing, a system turn, up to a user turn, up to an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_WHOLE = (_NOTHING, _ASSISTANT)
_ALLOWED = {_NOTHING: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}
#: What an inserted or re-roled turn becomes, and where it leads.
_NEW = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_INSERTS = tuple(("I", 3, before, after) for before, after in _NEW.items())


@cache
def _edits(initial: str, unwanted: bool, truncated: bool) -> tuple[tuple[str, int, int, int], ...]:
    """(edit, cost, state before, state after) of every way to deal with a turn."""
    edits = [("D", 4, state, state) for state in _ALLOWED]
    if not unwanted:
        extra = 3 if truncated else 0
        edits += [("K", extra, state, roles[initial]) for state, roles in _ALLOWED.items() if initial in roles]
        edits += [("R", 3 + extra, state, after) for state, after in _NEW.items()]
    return tuple(edits)


def cheapest_audit(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of several such audits, the one that sorts first.

    A turn is the initial of its role, whether it must go, and whether it is truncated.
    """
    if not turns:
        return 0, ""
    edits = [_edits(*turn) for turn in turns]
    start, ends = (0, _NOTHING), [(len(turns), state) for state in _WHOLE]

    def onward(node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        at, state = node
        yield from ((edit, cost, (at, after)) for edit, cost, before, after in _INSERTS if before == state)
        if at < len(turns):
            yield from ((edit, cost, (at + 1, after)) for edit, cost, before, after in edits[at] if before == state)

    def backward(node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        at, state = node
        yield from ((edit, cost, (at, before)) for edit, cost, before, after in _INSERTS if after == state)
        if at:
            yield from ((edit, cost, (at - 1, before)) for edit, cost, before, after in edits[at - 1] if after == state)

    behind, ahead = {start: 0}, dict.fromkeys(ends, 0)  # cost from the start, and to the end
    searches = [(behind, [(0, start)], onward, ahead), (ahead, [(0, end) for end in ends], backward, behind)]
    cheapest = math.inf
    # Going on while the sum equals the cheapest cost finds every node where equally cheap ways meet.
    while all(heap for _, heap, _, _ in searches) and sum(heap[0][0] for _, heap, _, _ in searches) <= cheapest:
        costs, heap, steps, others = min(searches, key=lambda search: search[1][0][0])
        cost, node = heappop(heap)
        if cost > costs[node]:
            continue
        for _, more, other in steps(node):
            if cost + more < costs.get(other, math.inf):
                costs[other] = cost + more
                heappush(heap, (cost + more, other))
                cheapest = min(cheapest, cost + more + others.get(other, math.inf))

    # Nodes of the first search that lead to a meeting point at the cheapest cost.
    leading = {node for node, cost in behind.items() if cost + ahead.get(node, math.inf) == cheapest}
    waiting = list(leading)
    while waiting:
        node = waiting.pop()
        for _, cost, before in backward(node):
            if before not in leading and behind.get(before) == behind[node] - cost:
                leading.add(before)
                waiting.append(before)

    # An edit leads from a node to one other, and no cheapest audit begins another: take the first edit each time.
    audit, spent, node = [], 0, start
    while spent + ahead.get(node, math.inf) != cheapest or node not in ends:
        edit, cost, node = min(
            (edit, cost, after)
            for edit, cost, after in onward(node)
            if spent + cost + ahead.get(after, math.inf) == cheapest
            or (after in leading and behind[after] == spent + cost)
        )
        audit.append(edit)
        spent += cost
    return cheapest, "".join(audit)


def _repaired(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns that an audit leaves, as role and text."""
    rest, state, out = iter(turns), _NOTHING, []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "K":
            state = _ALLOWED[state][role[:1]]
        else:
            state = _NEW[state]
            role = _ROLES[state]
        out.append({"role": role, "text": text})
    return out


def _repair(rows: Iterable[tuple[int | None, str | None, str | None]]) -> dict[str, object]:
    """Faults, cheapest edits and repaired turns of one conversation, whose rows come in order."""
    turns, marks, numbers, seen = [], [], set(), set()
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for number, role, text in rows:
        turn = (role or "", text or "")
        said = turn[1].rstrip(_BLANK)
        fault = "blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
        seen.add(turn)
        turns.append(turn)
        marks.append((turn[0][:1], fault in ("blank", "duplicate"), fault == "truncated"))
        if number is not None:
            numbers.add(number)
    cost, audit = cheapest_audit(marks)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **faults,
        "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marks, marks[1:])),
        "cost": cost,
        "audit": audit,
        "turns": _repaired(turns, audit),
    }


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id") -> DataFrame:
    """Find the faults of conversations and repair them; one row per conversation.

    ``rows`` has the columns ``id``, ``turn``, ``role`` and ``text``; rows of
    one turn are taken by role and text. Returns

    * ``gaps``: numbers missing among the turns; null ones are ignored;
    * ``blank``, ``duplicate``, ``truncated``: rows by their first fault: no
      text, role and text as in an earlier row, no full stop, question or
      exclamation mark at the end;
    * ``illegal``: neighbours whose roles do not follow one another;
    * ``cost`` and ``audit``: the cheapest edits in order, by initial: Keep,
      Rerole (3), Delete (4), Insert (3). Blank and duplicate rows must go, and
      a truncated row that stays adds 3;
    * ``turns``: role and text of the repaired conversation.

    A null text counts as blank and a null role as unknown. Rows with a null
    id are one conversation. Ids in ``conversations`` without rows are empty
    conversations. A task holds one conversation at a time.
    """
    turns = ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))
    counts = [StructField(c, LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = StructType([rows.schema[id], *counts, StructField("audit", StringType()), StructField("turns", turns)])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, done, size = to_arrow_schema(schema), [], 0
        cells = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for key, group in groupby(cells, key=lambda row: row[0]):
            done.append({id: key, **_repair(row[1:] for row in group)})
            size += sum(len(turn["text"]) for turn in done[-1]["turns"])
            if len(done) == _TOGETHER or size > _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist(done, arrow)

    columns = [id, "turn", "role", "text"]
    repaired = rows.select(columns).repartition(id).sortWithinPartitions(columns).mapInArrow(repair, schema)
    if conversations is None:
        return repaired
    known = conversations.select(F.col(id).alias("_id")).distinct()
    empty = {field.name: F.lit(0) for field in counts} | {"audit": F.lit(""), "turns": F.array().cast(turns)}
    return known.join(repaired, F.col("_id").eqNullSafe(F.col(id)), "left").select(
        F.col("_id").alias(id), *[F.coalesce(name, value).alias(name) for name, value in empty.items()]
    )


def with_digest(repaired: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``repaired_sha256``, the digest of its lines ``role:text``."""
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.concat_ws("\n", lines), 256)).drop("turns")
