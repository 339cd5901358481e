"""Conversation repair against an exhaustive search over short conversations."""

import hashlib
import itertools
import random
import re

import pytest

from keyline.llm import conversation_repair as repair

PATTERN = re.compile("(s?(ua)+)?")


def every_repair(turns):
    """(cost, edits) of all repairs with at most two inserts in a row, by trying every choice."""
    gaps = ["", "u", "a", "ua", "au", "uu", "aa"]
    for before in itertools.product(gaps, repeat=len(turns) + 1):
        for choice in itertools.product("Kua-", repeat=len(turns)):
            if any(gone and c != "-" for (_, gone, _), c in zip(turns, choice)):
                continue
            roles, edits, cost = before[0], "I" * len(before[0]), 3 * len("".join(before))
            for (initial, _, cut), c, behind in zip(turns, choice, before[1:]):
                roles += {"K": initial, "-": ""}.get(c, c) + behind
                edits += {"K": "K", "-": "D"}.get(c, "R") + "I" * len(behind)
                cost += {"K": 0, "-": 4}.get(c, 3) + 3 * (cut and c != "-")
            if PATTERN.fullmatch(roles):
                yield cost, edits


def test_cheapest_edits_equal_exhaustive_search():
    rng = random.Random(5)
    for turns in [[], *([(i, False, True)] for i in "suax")] + [
            [(rng.choice("suax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(n)] for n in (2, 3) for _ in range(25)]:
        assert repair.cheapest_edits(turns) == min(every_repair(turns)), turns


@pytest.mark.parametrize("kind", ["mixed", "same"])
def test_blocks_do_not_change_the_result(monkeypatch, kind):
    rng = random.Random(6)
    turns = [(rng.choice("suua") if kind == "mixed" else "u", rng.random() < 0.1, rng.random() < 0.1) for _ in range(40)]
    found = repair.cheapest_edits(turns)
    monkeypatch.setattr(repair, "BLOCK_TURNS", 7)
    assert repair.cheapest_edits(turns) == found


#: Invented chats: (conv_id, turn, role, text).
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Cut off"), (2, 4, "user", " \t\n"),
    (3, None, None, None), (3, None, "user", None), (4, 5, "tool", "x."), (None, 1, "user", "No id."), (None, 2, "assistant", "Yes. \n"),
]


def run(spark, rows):
    messages = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, audit string, position int")
    reports = repair.repair_reports(messages).checkpoint()
    repaired = repair.repaired_messages(messages, reports)
    digests = {r.conv_id: r.sha256 for r in repair.message_digests(repaired).collect()}
    return {r.conv_id: tuple(r)[1:] for r in reports.collect()}, repaired.collect(), digests


def test_reports_and_repaired_messages(spark):
    reports, repaired, digests = run(spark, CHATS)
    assert reports == {  # turns, gaps, blank, duplicate, truncated, illegal, cost, edits
        1: (3, 0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 2, 1, 1, 1, 1, 11, "KDKD"), 3: (2, 0, 2, 0, 0, 1, 8, "DD"),
        4: (1, 0, 0, 0, 0, 0, 4, "D"), None: (2, 0, 0, 0, 0, 0, 0, "KK")}
    lines = {}
    for conv_id, position, role, text in repaired:
        assert position == len(lines.setdefault(conv_id, []))
        lines[conv_id].append(f"{role}:{text}")
    assert lines[2] == ["user:One?", "assistant:Cut off"] and set(lines) == {1, 2, None}
    assert digests == {i: hashlib.sha256("\n".join(some).encode()).hexdigest() for i, some in lines.items()}


def test_long_conversation_and_no_rows(spark):
    reports, repaired, _ = run(spark, [(9, i, "user", f"Question {i}." * (2000 if i == 3 else 1)) for i in range(3001)])
    assert reports[9][-2:] == (3 * 1501, reports[9][-1]) and len(repaired) % 2 == 0
    assert run(spark, []) == ({}, [], {})
