"""Replaying message events and rendering. All chat turns are made up."""

from __future__ import annotations

import random

from airwaves.llm import chat

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string, turns string"


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 10, 1, "delta", "user", "Hel"),
        (1, 10, 2, "delta", "user", "lo"),
        (1, 11, 3, "delta", "assistant", "Go aw"),
        (1, 11, 4, "regenerate", "assistant", None),
        (1, 11, 5, "delta", "assistant", "Hi"),
        (1, 10, 6, "edit", "user", "Good day"),
        (1, 11, 7, "delta", "assistant", " there"),
        (1, 12, 8, "shrug", None, "lost"),
        (2, 10, 9, "edit", "user", "a"),
        (2, 10, 10, "edit", "user", "b"),
        (2, 10, 11, "delta", "user", None),
        (None, 1, 1, "delta", "user", "x"),
    ]
    random.Random(1).shuffle(log)
    events = spark.createDataFrame([(*e, "clash") for e in log], EVENTS)
    got = {}
    for r in sorted(chat.final_messages(events).collect(), key=lambda r: r["place"]):
        got.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert got == {1: [("user", "Good day"), ("assistant", "Hi there"), ("", "")], 2: [("user", "b")], None: [("user", "x")]}
    assert chat.describe(chat.render(chat.final_messages(events.limit(0)))).count() == 0


def test_rendering_is_reversible_for_any_text(spark):
    rng = random.Random(2)
    pieces = ["<|", "<", "|", "\\", "<|end|>", "<|start|>", "user\n", "\n", "é😀", "<\\|", ">"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(600)]
    roles = [rng.choice(["user", "assistant", "odd\nrole<|end|>\\n", ""]) for _ in texts]
    rows = [(i % 40, i, role, text) for i, (role, text) in enumerate(zip(roles, texts))]
    rendered = chat.render(spark.createDataFrame(rows, "conv_id long, place long, role string, text string")).collect()
    assert len(rendered) == 40
    for r in rendered:
        turns = [(role, text) for conv, _, role, text in rows if conv == r["conv_id"]]
        assert chat.read_turns(r["formatted"]) == turns
        learned = [chat.unescape(r["formatted"][s["start"] : s["end"]]) for s in r["loss_spans"]]
        assert learned == [text for role, text in turns if role == "assistant"]


def test_a_long_conversation_is_whole(spark):
    rows = spark.range(20_000).selectExpr("1L as conv_id", "id as place", "'assistant' as role", "repeat('ab', 20) as text")
    got = chat.describe(chat.render(rows)).first()
    assert got["n_turns"] == 20_000 and got["loss_chars"] == 800_000
