"""Conversation repair against a search over all edits. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerline.llm import conversation_repair as repair

GRAMMAR = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """The least (cost, initials, result) over all edits of (role, text, fault) turns."""
    best = [(4 * len(turns), "D" * len(turns), [])]  # deleting everything is always right

    def go(rest, cost, audit, done, inserted):
        roles = "".join(x[0][:1] or "?" for x in done)
        if cost > best[0][0] or not re.fullmatch(r"(s?(ua)*u?)?", roles):
            return
        if not rest and GRAMMAR.fullmatch(roles):
            best[0] = min(best[0], (cost, audit, done))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(rest, cost + 3, audit + "I", [*done, (role, "")], inserted + 1)
        if rest:
            role, text, fault = rest[0]
            go(rest[1:], cost + 4, audit + "D", done, 0)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                go(rest[1:], cost + extra, audit + "K", [*done, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(rest[1:], cost + extra + 3, audit + "R", [*done, (new, text)], 0)

    go(turns, 0, "", [], 0)
    return best[0]


def plain_report(turns):
    """What the report says of the turns (turn, role, text) of one conversation."""
    turns = sorted(
        ((t is not None, t or 0), " " if r is None else r, " " if x is None else x) for t, r, x in turns
    )
    seen, judged = set(), []
    for _, role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        if not shown:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = [t[1] for t, _, _ in turns if t[0]]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [x[2] for x in judged]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:], strict=False)]
    cost, audit, result = cheapest(judged)
    text = "\n".join(f"{role}:{text}" for role, text in result)
    return (
        gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
        sum(x not in ("su", "ua", "au") for x in pairs),
        cost, audit, hashlib.sha256(text.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", None, "é.", "line\nbreak."]
    found = {}
    for conv_id in range(150):
        numbers = [draw.choice([*range(6), None]) for _ in range(draw.randint(1, 5))]
        found[conv_id] = [(x, draw.choice(roles), draw.choice(texts)) for x in numbers]
    found[500] = [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Hello.")]
    return found


def test_report_equals_all_edits_tried(spark, conversations):
    rows = [(i, *turn, "x") for i, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")
    ids = spark.createDataFrame([(i,) for i in [*conversations, 999]], "conv_id long")
    got = {x[0]: tuple(x[1:]) for x in repair.repair_report(turns, ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: plain_report(x) for i, x in conversations.items()}


def test_repaired_turns_are_in_order(spark, conversations):
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {}
    for x in sorted(repair.repair_conversations(turns).collect()):
        found.setdefault(x["conv_id"], []).append(x)
        assert (x["edit"] == "insert") <= (x["old_turn"] is None and x["text"] == "")
    for turns in found.values():
        assert [x["turn"] for x in turns] == list(range(len(turns)))
        assert GRAMMAR.fullmatch("".join(x["role"][:1] for x in turns))


def test_long_conversation_and_no_conversation(spark):
    turns = spark.range(30_000).selectExpr(
        "null conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text"
    )
    report = repair.repair_report(turns, turns).collect()
    assert [(x["conv_id"], x["cost"], x["audit"]) for x in report] == [(None, 0, "K" * 30_000)]
    nothing = turns.limit(0)
    assert repair.repair_report(nothing, nothing).count() == 0
    assert repair.repair_conversations(nothing).count() == 0
