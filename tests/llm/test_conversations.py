"""Repaired conversations against a plain recursive search. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache
from itertools import groupby

import pytest

from playmart.llm.conversations import repair_report

SCHEMA = "conv_id int, turn int, role string, text string, position string"


def _repair(turns):
    """(faults, cost, audit, repaired text) of one conversation's (turn, role, text) rows, in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = (text or "").strip(" \t\n\x0b\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen
                      else "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))

    def follows(after, role):
        return {"s": after == "", "u": after != "u", "a": after == "u"}.get((role or "")[:1], False)

    @lru_cache(maxsize=None)
    def best(at, after, inserted):
        options = [(0, "", "")] if at == len(turns) and after in ("", "a") else []
        speaker = "assistant" if after == "u" else "user"

        def add(letter, more, text, *rest):
            cost, audit, lines = best(*rest)
            options.append((cost + more, letter + audit, text + lines))

        if inserted < 3:
            add("I", 3, f"\n{speaker}:", at, speaker[0], inserted + 1)
        if at < len(turns):
            _, role, text = turns[at]
            add("D", 4, "", at + 1, after, 0)
            if faults[at] in (None, "truncated"):
                more = 3 if faults[at] else 0
                add("R", 3 + more, f"\n{speaker}:{text}", at + 1, speaker[0], 0)
                if follows(after, role):
                    add("K", more, f"\n{role}:{text}", at + 1, role[0], 0)
        return min(options, default=(10**9, "", ""))

    cost, audit, lines = best(0, "", 0)
    return faults, cost, audit, lines[1:]


def _expected(rows):
    found = {}
    order = sorted(rows, key=lambda r: [(x is not None, x or 0) if i < 2 else (x is not None, x or "") for i, x in enumerate(r[:4])])
    for conv_id, own in groupby(order, lambda r: r[0]):
        turns = [r[1:4] for r in own]
        faults, cost, audit, text = _repair(turns)
        numbers = [t for t, _, _ in turns if t is not None]
        pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(turns, turns[1:])]
        found[conv_id] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
                          *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                          sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())
    return found


def _table():
    rng = random.Random(4)
    rows = []
    for conv_id, length in enumerate([1, 1, 2, 3, *[6] * 30, 60, 25]):
        for turn in range(length):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice([None, "", " \n", "Well", "So?", "Yes."]) if rng.random() < 0.3 else f"Line {turn}" + rng.choice(["", ".", "! \t"])
            rows += [(conv_id, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2]), role, text, "x")] * rng.choice([1] * 9 + [3])
    return rows + [(None, 1, "user", "Hi.", None), (None, 2, "user", "Ho.", None), (77, None, None, None, None)]


@pytest.mark.parametrize("stretch", [2, 7, 512])
def test_cheapest_repair(spark, stretch):
    rows = _table()
    report = repair_report(spark.createDataFrame(rows, SCHEMA), stretch)
    assert report.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == _expected(rows)


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
