"""Conversation repair against a search over all edits. All chat turns are made up and damaged on purpose."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from airwaves.llm import repair

ROWS = "conv_id long, turn long, role string, text string, at long, kind string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        said = re.sub(r"[ \t-\r]+\Z", "", text)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Dijkstra over (cost, audit) with whole repaired conversations as labels."""
    found, done, queue = faults(rows), set(), [(0, "", 0, "", ())]
    while queue:
        cost, audit, i, last, kept = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, kept
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 3, audit + "I", i, due[0], (*kept, f"{due}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, kept))
            if found[i] not in ("blank", "duplicate"):
                more = cost + 3 * (found[i] == "truncated")
                heapq.heappush(queue, (more + 3, audit + "R", i + 1, due[0], (*kept, f"{due}:{text}")))
                if role[:1] == due[0] or (role[:1], last) == ("s", ""):
                    heapq.heappush(queue, (more, audit + "K", i + 1, role[:1], (*kept, f"{role}:{text}")))


def expected(rows):
    rows = sorted([(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows], key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, kept = cheapest(rows)
    counts = [faults(rows).count(f) for f in ("blank", "duplicate", "truncated")]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("block", [3, 64, 1 << 14])
def test_repairs_equal_the_search(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(block)
    roles, texts = ["user", "assistant"] * 4 + ["system", "tool", None, ""], ["Hi.", "Yes!", "So \n", "Why? ", "é", "", "\t", None, "No", "One.", "Two.", "Three."]
    made = {}
    for conv in range(150):
        n = 200 if conv == 7 else rng.randint(1, 9)
        made[conv] = [(rng.choice([i, i, i, i + 1, None]), rng.choice(roles), rng.choice(texts) if conv != 7 or i % 3 else f"{i}.") for i in range(n)]
    rows = [(conv, *r, 0, "x") for conv, turns in made.items() for r in turns]
    rng.shuffle(rows)
    lost = spark.createDataFrame([(-1,), (3,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair.summarise(repair.repair(spark.createDataFrame(rows, ROWS), lost)).collect()}
    assert got.keys() == made.keys() | {-1}
    assert got.pop(-1) == expected([])
    for conv, summary in got.items():
        assert summary == expected(made[conv]), made[conv]


def test_null_conversations_and_empty_tables(spark):
    df = spark.createDataFrame([(None, 0, "user", "Hi.", 0, "x")], ROWS)
    assert [tuple(r)[:8] for r in repair.summarise(repair.repair(df)).collect()] == [(None, 0, 0, 0, 0, 0, 3, "KI")]
    assert repair.summarise(repair.repair(df.limit(0))).count() == 0
