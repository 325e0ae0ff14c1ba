"""Repair of conversations whose turns do not alternate, at the least cost, and their rendering.

A conversation may open with a system turn; then user and assistant take
turns, the user first.  A turn that does not fit can be merged into the one
before it, take another role, or get an empty turn put before it.  Dynamic
programming over the automaton of legal turns finds the cheapest repair.

Turns are sorted across the cluster, so one conversation may lie in several
partitions.  What a part of a conversation does to the cheapest costs is a
small table from entry to exit state; joining the tables of the parts tells
each part where it has to begin and end.  No task ever holds more than its
partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from courtline.llm.shared import settled

ROLES = ("system", "user", "assistant")
# States: nothing said yet, or the role that spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
UNSET = 0
FAR = 1 << 60


@dataclass(frozen=True)
class Costs:
    """Prices of the repairs; a missing role is cheaper to fill than a given one is to change."""

    merge: int = 2
    relabel: int = 3
    fill: int = 1
    insert: int = 4


def steps(costs: Costs) -> dict[int, list[list[tuple[int, int]]]]:
    """For each label: ``[before][after]`` gives (cost, inserted role or 0)."""
    table = {}
    for label in (UNSET, SYSTEM, USER, ASSISTANT):
        rows = [[(FAR, 0)] * 4 for _ in range(4)]
        for before in range(4):
            for role in (SYSTEM, USER, ASSISTANT):
                named = 0 if role == label else costs.fill if label == UNSET else costs.relabel
                options = [(named, 0)] if role in NEXT[before] else []
                options += [(named + costs.merge, 0)] if role == before else []
                options += [(named + costs.insert, new) for new in NEXT[before] if role in NEXT[new]]
                rows[before][role] = min(options, default=(FAR, 0))
        table[label] = rows
    return table


def repair(labels: list[int], table: dict, entry: int, leave: int | None) -> list[tuple[int, int, int]]:
    """The cheapest (role, cost, inserted role) of each turn between two states; any last state if None."""
    best, paths = [0 if s == entry else FAR for s in range(4)], []
    for label in labels:
        rows, new, back = table[label], [FAR] * 4, [0] * 4
        for after in (SYSTEM, USER, ASSISTANT):
            new[after], back[after] = min((best[b] + rows[b][after][0], b) for b in range(4))
        paths.append(back)
        best = new
    state = leave if leave is not None else min(range(4), key=lambda s: (best[s], s))
    out = []
    for label, back in zip(reversed(labels), reversed(paths)):
        cost, inserted = table[label][back[state]][state]
        out.append((state, cost, inserted))
        state = back[state]
    return out[::-1]


def passage(labels: list[int], table: dict) -> list[list[int]]:
    """Cheapest cost from each entry state to each exit state."""
    found = []
    for entry in range(4):
        best = [0 if s == entry else FAR for s in range(4)]
        for label in labels:
            rows = table[label]
            best = [FAR, *(min(FAR, *(best[b] + rows[b][after][0] for b in range(4))) for after in (1, 2, 3))]
        found.append(best)
    return found


def _conversations(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """(conversation, rows) in the order of the partition."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    return groupby(rows, key=lambda row: row[0])


def _edges(table: dict) -> Callable:
    """The first and the last conversation of the partition, which others may share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for conversation, rows in _conversations(batches, ["conv", "label", "part"]):
            labels, part = [], 0
            for _, label, part in rows:
                labels.append(label)
            last = (part, conversation, labels)
            first = first or last
        for part, conversation, labels in [first] * (first is not None) + [last] * (last is not first):
            costs = [c for row in passage(labels, table) for c in row]
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "conv": repr(conversation), "turns": len(labels), "costs": costs}],
                schema=pa.schema([("part", pa.int32()), ("conv", pa.string()), ("turns", pa.int64()),
                                  ("costs", pa.list_(pa.int64()))]))
    return run


def joined(parts: list[list[int]]) -> list[tuple[int, int]]:
    """(entry, exit) state of each part of one conversation on its cheapest way."""
    best, paths = [0, FAR, FAR, FAR], []
    for costs in parts:
        ways = [min((best[b] + costs[4 * b + after], b) for b in range(4)) for after in range(4)]
        paths.append([b for _, b in ways])
        best = [min(FAR, cost) for cost, _ in ways]
    state = min(range(4), key=lambda s: (best[s], s))
    out = []
    for back in reversed(paths):
        out.append((back[state], state))
        state = back[state]
    return out[::-1]


def _shared(edges: list) -> dict[tuple[int, str], tuple[int, int, int, bool]]:
    """For conversations in several partitions: entry, exit, turns before and whether the part is the last."""
    found = {}
    for conversation, rows in groupby(sorted(edges, key=lambda r: (r["conv"], r["part"])), key=lambda r: r["conv"]):
        rows = list(rows)
        if len(rows) > 1:
            turns = 0
            for row, (entry, leave) in zip(rows, joined([r["costs"] for r in rows])):
                found[row["part"], conversation] = (entry, leave, turns, row is rows[-1])
                turns += row["turns"]
    return found


def _rendered(table: dict, shared: dict, conv_type: pa.DataType) -> Callable:
    schema = pa.schema([("conv", conv_type), ("position", pa.int64()), ("role", pa.string()),
                        ("given_role", pa.string()), ("action", pa.string()), ("inserted", pa.string()),
                        ("cost", pa.int64()), ("rendered", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conversation, rows in _conversations(batches, ["conv", "label", "part", "role", "text"]):
            rows = list(rows)
            entry, leave, position, ends = shared.get((rows[0][2], repr(conversation)), (START, None, 0, True))
            before = entry
            for i, (row, (state, cost, inserted)) in enumerate(
                    zip(rows, repair([r[1] for r in rows], table, entry, leave))):
                merged = state == before and not inserted
                opening = "\n" if merged else "<|end|>\n" * (before != START)
                if inserted:
                    opening += f"<|{ROLES[inserted - 1]}|>\n<|end|>\n"
                if not merged:
                    opening += f"<|{ROLES[state - 1]}|>\n"
                action = "relabel" if state != row[1] else "keep"
                out.append((conversation, position + i, ROLES[state - 1], row[3],
                            "merge" if merged and action == "keep" else "relabel and merge" if merged else action,
                            ROLES[inserted - 1] if inserted else None, cost,
                            opening + (row[4] or "") + "<|end|>\n" * (ends and i == len(rows) - 1)))
                before = state
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return run


def repaired_turns(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text", costs: Costs = Costs()) -> DataFrame:
    """One row per given turn: what became of it, and its part of the rendered conversation.

    Columns: the conversation's id, ``position`` (from 0), ``role``,
    ``given_role``, ``action`` (keep, relabel, merge, relabel and merge),
    ``inserted`` (role of an empty turn put before it), ``cost`` and
    ``rendered``.  The ``rendered`` texts of a conversation, joined in the order
    of ``position``, are its chat format.  Turns are ordered by their number,
    then role and text; a null number comes first.  Roles match in any case;
    null and unknown roles are filled in.  Null texts are empty.  Turns with a
    null conversation form one conversation.
    """
    role = F.lower(F.trim(F.col(role_column)))
    label = F.coalesce(F.when(role == "system", SYSTEM).when(role == "user", USER)
                       .when(role == "assistant", ASSISTANT), F.lit(UNSET))
    rows = turns.select(F.col(conversation_column).alias("conv"), F.col(turn_column).alias("turn"),
                        F.col(role_column).alias("role"), F.col(text_column).alias("text"), label.alias("label"))
    order = ["conv", "turn", "role", "text"]
    # The checkpoint fixes which partition holds which turns for both passes.
    placed = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("part", F.spark_partition_id()))
    table = steps(costs)
    edges = placed.select("conv", "label", "part").mapInArrow(
        _edges(table), "part int, conv string, turns long, costs array<long>").collect()
    kind = placed.schema["conv"].dataType
    result = placed.select("conv", "label", "part", "role", "text").mapInArrow(
        _rendered(table, _shared(edges), to_arrow_type(kind)),
        f"conv {kind.simpleString()}, position long, role string, given_role string, action string, "
        "inserted string, cost long, rendered string")
    return result.withColumnRenamed("conv", conversation_column)
