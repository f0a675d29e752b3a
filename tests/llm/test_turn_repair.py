"""Repair of conversations against a search over all repairs, on invented turns."""

from __future__ import annotations

import random
from functools import lru_cache

from tidemart.llm import turn_repair


def _searched(turns):
    """Cheapest cost and least audit over the states of the role grammar."""
    @lru_cache(maxsize=None)
    def best(i, before, inserted):
        found = [(0, "")] if i == len(turns) and before in ("", "a") else []
        if inserted < 3:
            for role in "u" if before in ("", "s", "a") else "a":
                cost, audit = best(i, role, inserted + 1)
                found.append((cost + 2, "I" + audit))
        if i < len(turns):
            turn, more = turns[i].lower(), turns[i].isupper()
            cost, audit = best(i + 1, before, 0)
            found.append((cost + 3, "D" + audit))
            if turn != "x":
                following = {"": "us", "s": "u", "a": "u", "u": "a"}[before]
                for role in following:
                    if turn == role or role != "s":
                        cost, audit = best(i + 1, role, 0)
                        found.append((cost + more + 2 * (turn != role), ("K" if turn == role else "R") + audit))
        return min(found, default=(1 << 30, ""))
    return best(0, "", 0)


def test_cheapest_repair_equals_search():
    rng = random.Random(5)
    for trial in range(3000):
        turns = list("ua" * rng.randint(0, 20))
        if rng.random() < 0.5:
            turns.insert(0, "s")
        for _ in range(rng.randint(0, 8)):
            at = rng.randint(0, len(turns))
            turns[at:at + rng.randint(0, 2)] = rng.choices("uasoxUASO", k=rng.randint(0, 3))
        turns = "".join(turns)
        assert turn_repair.cheapest_repair(turns) == _searched(turns), turns
    for turns in ("x" * 30, "s" * 12, "U" * 40, "AU" * 30, "uA" * 30 + "s" + "ua" * 9):
        assert turn_repair.cheapest_repair(turns) == _searched(turns), turns


def test_conversations_are_mended(spark):
    # Made-up conversations: sound, with a gap and a copy, cut off, odd values.
    rows = [(1, 0, "user", "Hi?", "n"), (1, 1, "assistant", "Hello.", "n"),
            (2, 0, "system", "Be kind.", "n"), (2, 1, "user", "Go.", "n"), (2, 1, "user", "Go.", "n"), (2, 5, "assistant", "Gone", "n"),
            (3, None, None, None, "n"), (None, 0, "user", "Lost.", "n"), (4, 0, "tool", "x " * 20_000 + "!\n", "n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in turn_repair.repair(turns).collect()}
    assert {c: tuple(r)[1:8] for c, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 0, 1, 1, 1, 4, "KKDK"), 3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "KI"), 4: (0, 0, 0, 0, 0, 3, "D")}
    assert [tuple(t) for t in got[2].repaired] == [("system", "Be kind."), ("user", "Go."), ("assistant", "Gone")]
    assert [tuple(t) for t in got[None].repaired] == [("user", "Lost."), ("assistant", "")]
    assert turn_repair.repair(turns.limit(0)).count() == 0
