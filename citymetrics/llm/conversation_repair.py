"""Repair the structure of damaged conversations at the least cost.

A whole conversation is an optional system turn followed by one or more pairs of a
user and an assistant turn, or has no turns at all.  Turns can be kept, given the
other speaker's role, deleted, or inserted empty; each edit has a cost, and the
cheapest list of edits that gives a whole conversation is found by depth-first branch
and bound.  Ties go to the list whose letters come first in ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from citymetrics.llm.rows import WHITE, schema_with

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Added for a truncated turn that is not deleted.
TRUNCATED_COST = 1
#: How far above the lower bound the search first looks for a repair.
FIRST_SLACK = 6
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"

# States: nothing yet, after the system turn, after a user's, after an assistant's.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
#: Role that must follow each state; the system turn may also follow EMPTY.
NEXT = {EMPTY: "user", OPENED: "user", ASKED: "assistant", ANSWERED: "user"}
AFTER = {"user": ASKED, "assistant": ANSWERED}
LEGAL_PAIRS = {"su", "ua", "au"}

REPAIRED = (
    "turns array<struct<role string, text string>>, audit string, cost long, "
    "blank long, duplicate long, truncated long, illegal long, gaps long"
)


def _kept(state: int, initial: str) -> int | None:
    """State after keeping a turn whose role has this initial, None if it may not stand there."""
    if state == EMPTY and initial == "s":
        return OPENED
    return AFTER[NEXT[state]] if initial == NEXT[state][0] else None


def _lower_bounds(initials: str, faults: list[str]) -> list[int]:
    """For every suffix of the turns, a cost that no repair of it can fall below.

    Blank and duplicate turns must go, truncated ones cost at least one each, and so do
    roles that fit nowhere (misfits).  Two counts tell how far the speakers are from
    taking turns, and the greater one holds.  A run of k turns of one speaker needs
    k // 2 edits.  Two speaking turns with m misfits between them are at odds if they
    don't alternate once every misfit is given a speaker; an edit settles at most one
    such pair for each unit that it costs beyond the misfits.  Pairs around a truncated
    misfit are left out, as deleting it costs no more than keeping it.
    """
    bounds, forced, misfits, system, between, run, runs, odds, last, free = [0], 0, 0, 0, 0, 0, 0, 0, "", False
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault in (BLANK, DUPLICATE):
            forced += COSTS[DELETE]
        else:
            forced += TRUNCATED_COST * (fault == TRUNCATED)
            if initial in ("u", "a"):
                run = run + 1 if initial == last and not between else 1
                runs += run % 2 == 0
                odds += last != "" and not free and (initial == last) == (between % 2 == 0)
                last, between, free = initial, 0, False
            else:
                misfits, between = misfits + 1, between + 1
                system, free = system or initial == "s", free or fault == TRUNCATED
        # One system turn may be right where it is.
        bounds.append(forced + COSTS[REROLE] * (misfits - system) + max(COSTS[REROLE] * runs, odds - system))
    return bounds[::-1]


def _search(initials: str, faults: list[str], bounds: list[int], best: int) -> tuple[int, str] | None:
    """The cheapest edits if they cost less than ``best``, the incumbent's cost.

    The search keeps its own stack and tries edits in ASCII order, so it meets
    complete lists in that order and only a cheaper one can replace the incumbent.  A
    branch ends when its cost and the lower bound of what follows reach the incumbent,
    or when its node (turn and state) was reached before at no greater cost.
    """
    incumbent, reached, path = None, {}, []
    stack = [(0, EMPTY, 0, 0, "")]
    while stack:
        at, state, cost, depth, letter = stack.pop()
        node = at * 4 + state
        if cost + bounds[at] >= best or reached.get(node, best) <= cost:
            continue
        reached[node] = cost
        del path[depth:]
        path.append(letter)
        if at == len(initials) and state in (EMPTY, ANSWERED):
            best, incumbent = cost, (cost, "".join(path))
            continue
        turned = AFTER[NEXT[state]]
        # Pushed in reverse, so that the first letter is popped first.
        if at < len(initials) and faults[at] not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST * (faults[at] == TRUNCATED)
            stack.append((at + 1, turned, cost + COSTS[REROLE] + extra, depth + 1, REROLE))
            kept = _kept(state, initials[at])
            if kept is not None:
                stack.append((at + 1, kept, cost + extra, depth + 1, KEEP))
        stack.append((at, turned, cost + COSTS[INSERT], depth + 1, INSERT))
        if at < len(initials):
            stack.append((at + 1, state, cost + COSTS[DELETE], depth + 1, DELETE))
    return incumbent


def cheapest_edits(initials: str, faults: list[str]) -> tuple[int, str]:
    """Least cost, and the letters of the first such list of edits in ASCII order.

    ``initials`` holds the first letter of every turn's role (any other character for
    none), ``faults`` the turn's first fault or SOUND.  The first incumbent is a guess
    just above the lower bound; where nothing beats it, the search starts again with
    twice the slack.
    """
    bounds, slack = _lower_bounds(initials, faults), FIRST_SLACK
    while (found := _search(initials, faults, bounds, bounds[0] + slack)) is None:
        slack *= 2
    return found


def _faults(rows: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, said before, or broken off."""
    found, seen = [], set()
    for row in rows:
        last = row[1].encode("utf-8", "surrogatepass").rstrip(WHITE)[-1:]
        found.append(BLANK if not last else DUPLICATE if row in seen else SOUND if last in b".!?" else TRUNCATED)
        seen.add(row)
    return found


def _apply(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns that a list of edits leaves."""
    turns, state, left = [], EMPTY, iter(rows)
    for letter in audit:
        role, text = (NEXT[state], "") if letter == INSERT else next(left)
        if letter != DELETE:
            role = role if letter == KEEP else NEXT[state]
            state = _kept(state, role[:1])
            turns.append({"role": role, "text": text})
    return turns


def repair(turns: list[tuple[int | None, str, str]]) -> dict[str, object]:
    """Repair one conversation, given as (turn, role, text) in order; see ``repair_conversations``."""
    rows = [row[1:] for row in turns]
    faults, initials = _faults(rows), "".join([role[:1] or " " for role, _ in rows])
    cost, audit = cheapest_edits(initials, faults)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    return {
        "turns": _apply(rows, audit),
        "audit": audit,
        "cost": cost,
        **{kind: faults.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
    }


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of the turns (conv_id, turn, role, text), repaired.

    Returns ``turns`` (role and text of the repaired conversation), ``audit`` (one
    letter for each edit: D, I, K, R), ``cost``, the number of ``blank``,
    ``duplicate`` and ``truncated`` turns (each counted under its first fault),
    ``illegal`` (neighbours that may not follow each other) and ``gaps`` (numbers
    missing between the first and last turn).  Turns are taken by number, missing
    numbers first, then by role and text.  A missing role or text counts as empty,
    repeated rows are duplicates, and turns without a conv_id form one conversation.

    Turns are sorted by Spark and read one conversation after the other, so a task
    holds a single conversation, which like any row must stay below 2 GB.  Search and
    memory grow with its length.
    """
    keys = ["conv_id", "turn", "role", "text"]
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("conv_id").sortWithinPartitions(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        found: list[dict[str, object]] = []
        held = 0
        for key, group in groupby(turns, itemgetter(0)):
            found.append({"conv_id": key, **repair([row[1:] for row in group])})
            held += len(found[-1]["audit"])
            if held > 2_000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)

    repaired = schema_with(conversations.select("conv_id"), REPAIRED)
    schema = to_arrow_schema(repaired)
    return rows.mapInArrow(run, repaired)
