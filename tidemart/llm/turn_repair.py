"""Repair of the turn structure of logged conversations.

A sound conversation alternates between user and assistant, perhaps after one system turn, and ends
with the assistant: its roles' initials are ``ua``, ``uaua`` and so on, or one of these after ``s``.
Turns are aligned with such a string of every feasible length by edit distance (Wagner and Fischer).
All lengths share one table, filled from the end, since the string of each length ends like the longer
ones. The cost of one plain repair bounds the table to a band around its diagonal (Ukkonen), and of the
cheapest alignments the one whose audit sorts first is taken.

A turn in the middle of nine that alternate soundly is kept by every cheapest repair: to leave out four
in a row costs more than to keep them and mend the ends. Long conversations are cut there, so that their
cost grows with their length and not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_ROLE, DELETE, INSERT, KEEP_TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: Turns on both sides of one that is settled.
MARGIN = 4

_OTHER = {"u": "a", "a": "u"}
_FAR = 1 << 40
_SOUND_RUN = re.compile("u?(?:au){4,}a?")
_ENDS_SENTENCE = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")
_WORD = re.compile(r"[^\x20\x09-\x0D]")

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


def _plain_cost(turns: str, before: str, last: str) -> int:
    """Cost of a repair that deletes what must go and gives every other turn the role that comes next."""
    cost, expected = 0, _OTHER[before]
    for turn in turns:
        if turn == "x":
            cost += DELETE
        else:
            cost += CHANGE_ROLE * (turn.lower() != expected) + KEEP_TRUNCATED * turn.isupper()
            expected = _OTHER[expected]
    return cost + INSERT * (expected == last)


@lru_cache(maxsize=1 << 14)
def align(turns: str, before: str = "a", last: str = "a", opening: bool = True) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of ``turns`` that follows ``before`` and ends with ``last``.

    Each turn is the initial of its role (``u``, ``a``, ``s``, or ``o`` for any other), in upper case if it is
    truncated, or ``x`` if it must be deleted. A system turn may come first where ``opening`` holds. The audit
    has one of K, R, D and I (keep, change role, delete, insert) for each edit.
    """
    n, bound = len(turns), _plain_cost(turns, before, last)
    drift = np.arange(-(bound // DELETE), bound // INSERT + 1)  # insertions less deletions still to come
    costs = np.where(drift >= 0, INSERT * drift, _FAR)
    moves, after_system = [b""] * n, {}
    for i in range(n - 1, -1, -1):
        turn = turns[i]
        if opening and turn in "sS" and DELETE * i <= bound:
            after_system[i] = costs
        delete = np.append(costs[1:], _FAR) + DELETE
        keep = np.full(len(drift), _FAR)
        if turn != "x":
            odd = (n - i + drift) % 2 == 1
            keep = costs + np.where(odd == (turn.lower() == last), 0, CHANGE_ROLE) + KEEP_TRUNCATED * turn.isupper()
            if turn.lower() not in _OTHER:
                keep = costs + CHANGE_ROLE + KEEP_TRUNCATED * turn.isupper()
        costs = np.minimum.accumulate(np.minimum(delete, keep) - INSERT * drift) + INSERT * drift
        insert = np.append(_FAR, costs[:-1]) + INSERT
        moves[i] = np.where(costs == delete, ord("D"), np.where(costs == insert, ord("I"), ord("K"))).astype(np.uint8).tobytes()

    def audit(i: int, place: int) -> str:
        edits = []
        while i < n:
            edit = chr(moves[i][place])
            if edit == "K":
                role = last if (n - i + int(drift[place])) % 2 else _OTHER[last]
                edit = "K" if turns[i].lower() == role else "R"
            edits.append(edit)
            i += edit != "I"
            place += (edit == "D") - (edit == "I")
        return "".join(edits) + "I" * int(drift[place])

    starts = [(int(costs[k]), "", 0, k) for k in np.flatnonzero(((n + drift) % 2 == 0) == (before == last))]
    for i, row in after_system.items():
        left = n - i - 1 + drift
        starts += [(int(row[k]) + DELETE * i + KEEP_TRUNCATED * (turns[i] == "S"), "D" * i + "K", i + 1, k)
                   for k in np.flatnonzero((left > 0) & ((left % 2 == 0) == (last == "a")))]
    least = min(start[0] for start in starts)
    return least, min(first + audit(i, k) for cost, first, i, k in starts if cost == least)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation, its settled turns kept as they are."""
    cost, audit, begin, before = 0, [], 0, "a"
    for run in _SOUND_RUN.finditer(turns.lower()):
        first, end = run.start() + MARGIN, run.end() - MARGIN
        if first < end:
            last = turns[first].lower()
            more, edits = align(turns[begin:first + 1], before, last, begin == 0)
            cost += more + KEEP_TRUNCATED * sum(map(str.isupper, turns[first + 1:end]))
            audit += [edits, "K" * (end - first - 1)]
            begin, before = end, turns[end - 1].lower()
    more, edits = align(turns[begin:], before, "a", begin == 0)
    return cost + more, "".join([*audit, edits])


def _apply(audit: str, turns: list[dict]) -> list[dict]:
    """The repaired turns."""
    out, rest, before = [], iter(turns), "a"
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(rest)
        if edit != "D":
            before = turn["role"][0] if edit == "K" else "a" if before == "u" else "u"
            out.append({"role": turn["role"] if edit == "K" else ROLES[before], "text": turn["text"]})
    return out


def _repair_one(turns: list[dict]) -> tuple:
    """Counts, cost, audit and repaired turns of one conversation."""
    kinds, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        kind, fault = role[0] if role[:1] in ("u", "a", "s") else "o", None
        if not _WORD.search(text):
            kind, fault = "x", "blank"
        elif (role, text) in seen:
            kind, fault = "x", "duplicate"
        elif not _ENDS_SENTENCE.search(text):
            kind, fault = kind.upper(), "truncated"
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        kinds.append(kind)
    initials = [(turn["role"] or "")[:1] for turn in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {turn["turn"] for turn in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = cheapest_repair("".join(kinds))
    return gaps, *faults.values(), illegal, cost, audit, _apply(audit, turns)


def repair(turns: DataFrame) -> DataFrame:
    """Mend the conversations of ``turns (conv_id, turn, role, text)``, one row for each.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns with
    that first fault), ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit`` of
    the cheapest repair, and the ``repaired`` turns.

    Turns are ordered by number, NULL first, then by role and text. A NULL text is blank, a NULL role is one that
    has to change, and rows with a NULL conv_id form a conversation of their own. Repeated rows are duplicates
    within their conversation. Other columns are ignored. A conversation is one row of the result, so it has to
    fit into one; a stretch of n turns without nine sound ones in a row takes up to n * n bytes.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            columns = list(zip(*(_repair_one(turns.as_py()) for turns in batch.column(1))))
            if columns:
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), *(pa.array(column, pa.int64()) for column in columns[:6]),
                    pa.array(columns[6], pa.string()), pa.array(columns[7], kind)],
                    ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])

    said = F.struct(*(F.col(name).cast(kind).alias(name)
                      for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))))
    return (turns.groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
            .mapInArrow(repaired, RESULT))
