"""Repairing conversations whose turns are missing, repeated, cut off or in the wrong order.

The cheapest repair is found as a lightest derivation. An item says that the rest of a conversation, from
some turn on, can be put in order after a given role. Each edit derives an item from the one that it leaves to
be done, at a cost. Items wait on an agenda and are final when popped, lightest first, until that of the
whole conversation is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.groups import whole_groups

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

# The role that may follow each one, by initials, so that roles read (s?(ua)+)?; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
LAST = ("", "a")
ROLES = {"u": "user", "a": "assistant"}  # what a turn may be changed to, or inserted as

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}  # keep, change the role, delete, insert
TRUNCATED_COST = 3  # of leaving a truncated turn in
SHORT = 16

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, turns array<struct<role: string, text: string>>")
COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def lightest_repair(turns: tuple[tuple[str, bool, bool], ...]) -> tuple[int, str, list[str]]:
    """Cost, edits and resulting roles (both as initials) of the cheapest repair.

    Each turn is given by its role's initial, whether it must go, and whether it is truncated. Among repairs of
    equal cost, the edits that come first in ASCII order win. The edits that can derive one item all differ in
    their letter, so the first letter decides, and no longer text needs comparing.

    An item's weight is its cost, then the number of turns it covers, then its edits. No edit makes an item
    lighter than the one it is derived from: a free one covers another turn. So the first derivation popped for
    an item is its lightest.
    """
    end = len(turns)
    agenda = [(0, 0, "", end, before, None) for before in LAST]
    final: dict[tuple[int, str], tuple[str, str, tuple[int, str] | None]] = {}
    goal, total = (0, ""), 0
    while goal not in final:
        cost, covered, edit, at, before, rest = heappop(agenda)
        if (at, before) in final:
            continue
        final[at, before], total = (edit, rest), cost
        for earlier, roles in FOLLOWS.items():  # what leads to this item: a turn of role `before` after `earlier`
            if before in roles and before in ROLES:
                heappush(agenda, (cost + COSTS["I"], covered, "I", at, earlier, (at, before)))
        if at:
            initial, must_go, truncated = turns[at - 1]
            heappush(agenda, (cost + COSTS["D"], covered + 1, "D", at - 1, before, (at, before)))
            for earlier, roles in FOLLOWS.items():
                if before and before in roles and not must_go:
                    extra = cost + TRUNCATED_COST * truncated
                    if initial == before:
                        heappush(agenda, (extra, covered + 1, "K", at - 1, earlier, (at, before)))
                    if before in ROLES:
                        heappush(agenda, (extra + COSTS["R"], covered + 1, "R", at - 1, earlier, (at, before)))
    edits, roles, item = [], [], goal
    while (step := final[item])[1]:
        edits.append(step[0])
        item = step[1]
        roles.append("" if step[0] == "D" else item[1])
    return total, "".join(edits), roles


known_repair = lru_cache(maxsize=50_000)(lightest_repair)  # short conversations often look alike


def repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Faults and cheapest repair of one conversation, from the number, role and text of its turns in order."""
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, kinds = set(), []
    for _, role, text in turns:
        written = text.rstrip(WHITE_SPACE)
        fault = ("blank" if not written else "duplicate" if (role, text) in seen
                 else "truncated" if not written.endswith(SENTENCE_ENDS) else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        kinds.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, *_), (b, *_) in zip(kinds, kinds[1:]))
    cost, audit, roles = (known_repair if len(kinds) <= SHORT else lightest_repair)(tuple(kinds))
    result, left = [], iter(turns)
    for edit, role in zip(audit, roles):
        if edit == "I":
            result.append((ROLES[role], ""))
            continue
        _, old_role, text = next(left)
        if edit != "D":
            result.append((old_role if edit == "K" else ROLES[role], text))
    return gaps, *counts.values(), illegal, cost, audit, result


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, given as a row per turn (``conv_id, turn, role, text``).

    A turn is blank if it has nothing but white space, else a duplicate if role and text occurred before, else
    truncated if it doesn't end a sentence. Blank and duplicate turns are deleted. Roles are made to alternate, from
    user to assistant, after at most one system turn, by keeping turns, changing their role, deleting them or
    inserting empty ones, at the ``COSTS`` above; leaving a truncated turn costs ``TRUNCATED_COST``.

    Returns for each id: ``gaps``, the turn numbers missing between the least and greatest; how many turns are
    ``blank``, ``duplicate`` and ``truncated``; ``illegal``, the neighbouring turns whose roles may not follow each
    other; the repair's ``cost``; ``audit``, the initials of its edits; and the repaired ``turns``.

    Turns are sorted by number, those without one first, then by role and text, so repeated rows are neighbours.
    A null role or text is one space. Rows without an id are one conversation. An empty table gives no rows, and
    other columns are ignored. A conversation must fit in the memory of one task.
    """
    blank = F.lit(" ")
    turns = rows.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), "conv_id", "turn",
                        F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    in_order = turns.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
    return in_order.mapInArrow(_repair_sorted, REPAIRED)


def _repair_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "key"):
        columns = [table.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")]
        done, start = [], 0
        ids = columns[0]
        for end in range(1, len(ids) + 1):
            if end == len(ids) or ids[end] != ids[start]:
                done.append((ids[start], *repair([*zip(*(c[start:end] for c in columns[1:]))])))
                start = end
        *values, repaired = zip(*done)
        said = [turn for turns in repaired for turn in turns]
        parts = [pa.array([turn[i] for turn in said], pa.string()) for i in (0, 1)]
        flat = pa.StructArray.from_arrays(parts, ["role", "text"])
        offsets = pa.array([0, *accumulate(map(len, repaired))], pa.int32())
        arrays = [pa.array(v, pa.string() if name == "audit" else pa.int64()) for name, v in zip(COLUMNS, values)]
        yield pa.RecordBatch.from_arrays([*arrays, pa.ListArray.from_arrays(offsets, flat)], names=[*COLUMNS, "turns"])
