"""Conversation repair against a search of all edits. All chat turns are made up for the tests."""

import random
import re
from hashlib import md5

import pytest

from wattline.llm import conversations
from wattline.llm.conversations import cheapest_edits, repair_conversations

COMPLETE = re.compile(r"(s?(ua)+)?\Z")


def _all_edits(roles, faults):
    """Every sequence of edits that costs no more than deleting all messages and gives a complete conversation."""
    found = []

    def go(at, made, cost, audit):
        if cost > 2 * len(roles):
            return
        if at == len(roles) and COMPLETE.match(made):
            found.append((cost, audit))
        for role in "ua":
            go(at, made + role, cost + 5, audit + "I")
        if at < len(roles):
            go(at + 1, made, cost + 2, audit + "D")
            if faults[at] not in "bd":
                extra = 5 if faults[at] == "t" else 0
                go(at + 1, made + roles[at], cost + extra, audit + "K")
                for role in "ua":
                    go(at + 1, made + role, cost + 1 + extra, audit + "R")

    go(0, "", 0, "")
    return min(found)


def test_cheapest_edits_equal_a_full_search():
    chance = random.Random(3)
    for _ in range(400):
        count = chance.randrange(6)
        roles, faults = ("".join(chance.choices(signs, k=count)) for signs in ("suuaaa-", "....tbd"))
        assert cheapest_edits(roles, faults) == _all_edits(roles, faults), (roles, faults)


def _plain_report(rows):
    """Faults and edits of one conversation's messages (turn, role, text), in plain Python."""
    rows = sorted(rows, key=lambda r: [(v is not None, v if v is not None else 0) for v in r[:2]] + [md5((r[2] or "").encode()).hexdigest()])
    seen, faults = set(), ""
    for _, role, text in rows:
        last = (text or "").strip(" \t\n\v\f\r")[-1:]
        faults += "b" if not last else "d" if (role, text) in seen else "." if last in ".!?" else "t"
        seen.add((role, text))
    roles = "".join((r or "-")[0] if (r or "-")[0] in "sua" else "-" for _, r, _ in rows)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit = cheapest_edits(roles, faults)
    kept, at = [], 0
    for edit in audit:
        if edit in "RI":
            role = "assistant" if kept and kept[-1][0][0] == "u" else "user"
        if edit != "D":
            kept.append((rows[at][1] if edit == "K" else role, "" if edit == "I" else rows[at][2] or ""))
        at += edit != "I"
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit), kept


def _conversations():
    chance = random.Random(11)
    texts = ["Fine.", "Fine.", "What now?", "It stops", " \n", "", None, "Größe!", "x" * 50_000 + "."]
    made = {}
    for number in [*range(40), None]:
        roles = chance.choices(["user", "assistant", "system", None, "tool"], [8, 8, 2, 1, 1], k=chance.randrange(1, 9))
        made[number] = [(turn if chance.random() > 0.1 else None, role, chance.choice(texts)) for turn, role in enumerate(roles)]
    made[99] = [(turn, chance.choice(["user", "assistant"]), chance.choice([f"Turn {turn}.", "Again.", f"Turn {turn}"])) for turn in range(150)]
    return made


@pytest.mark.parametrize("block_bits", [10, 3])
def test_repairs_equal_plain_python(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    made = _conversations()
    rows = [(number, *row, "own") for number, messages in made.items() for row in messages]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number string")
    report, repaired = repair_conversations(messages)
    assert report.columns == ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    found = {r[0]: tuple(r[1:]) for r in report.collect()}
    kept = {}
    for row in repaired.orderBy("conversation", "position").collect():
        kept.setdefault(row["conversation"], []).append((row["role"], row["text"]))
    for number, messages in made.items():
        expected, lines = _plain_report(messages)
        assert found[number] == expected and kept.get(number, []) == lines, number
    assert set(found) == set(made)


def test_no_messages(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and repaired.count() == 0
