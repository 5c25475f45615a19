"""Conversation repair compared with a search over all edits. All messages are made up for these tests."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict

import pytest

from loanrisk.llm import conversations

PATTERN = re.compile(r"(s?(ua)+)?")


def faults_of(messages: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in messages:
        end = text.rstrip(" \t\n\x0b\f\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def plain_repair(messages: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Try edits in the order of their cost and text until the roles fit."""
    faults = faults_of(messages)
    queue = [(0, "", 0, ())]
    while True:
        cost, edits, at, left = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in left)  # an empty role fits nowhere
        if at == len(messages) and PATTERN.fullmatch(initials):
            return cost, edits, list(left)
        if not any(PATTERN.fullmatch(initials + rest) for rest in ("", "a", "ua", "sua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", at, (*left, (role, ""))))
        if at < len(messages):
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, left))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, (*left, messages[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, (*left, (role, messages[at][1]))))


def sample(rng: random.Random) -> list[tuple[str, str]]:
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", " "]
    texts = ["Yes.", "No!", "Why?", "so", "and then\n", "", " \t", "Fine. "]
    return [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Number {i}.") for i in range(rng.randint(1, 6))]


def frame(spark, found: list[list[tuple[str, str]]]):
    rows = [(i, turn, role, text, 0) for i, messages in enumerate(found) for turn, (role, text) in enumerate(messages)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int").repartition(5)


def repaired(spark, rows):
    audits = conversations.audit_conversations(rows)
    left = defaultdict(list)
    for r in sorted(conversations.repaired_messages(rows, audits).collect()):
        left[r.conv_id].append((r.role, r.text))
    return {r.conv_id: r for r in audits.collect()}, left


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(8)
    tables = [sample(rng) for _ in range(250)]
    audits, left = repaired(spark, frame(spark, tables))
    for i, messages in enumerate(tables):
        faults, initials = faults_of(messages), [role[:1] for role, _ in messages]
        cost, edits, kept = plain_repair(messages)
        assert (audits[i].cost, audits[i].audit, left[i]) == (cost, edits, kept)
        assert [audits[i].blank, audits[i].duplicate, audits[i].truncated] == [faults.count(f) for f in conversations.FAULTS[1:]]
        assert audits[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_rules_change_no_result():
    rng = random.Random(9)
    single = conversations.rule_transfers([])
    for _ in range(300):
        symbols = "".join(rng.choices(list(conversations.SYMBOLS), k=rng.randint(1, 40)))
        rules, packed = [], symbols
        for i in range(12):
            if len(packed) > 1:
                at = rng.randrange(len(packed) - 1)
                rules.append(packed[at : at + 2])
                packed = packed.replace(rules[-1], chr(conversations.FIRST_RULE + i))
        assert conversations.cheapest_repair(packed, conversations.rule_transfers(rules)) == conversations.cheapest_repair(symbols, single)


def test_long_conversations_and_missing_values(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(9000) if i != 4500]
    odd = [(2, None, None, "No turn."), (2, 3, "assistant", None), (2, 3, "assistant", "Yes."), (2, 7, "user", "Why"), (3, None, None, None)]
    rows = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string").repartition(4)
    audits, left = repaired(spark, rows)
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert audits[1].gaps == 1 and audits[1].illegal == 1 and audits[1].cost == 2 and len(audits[1].audit) == 8999
    assert [t for _, t in left[1]][:3] == ["Line 0.", "Line 1.", "Line 2."] and len(left[1]) == 8998
    assert (audits[2].gaps, audits[2].blank, audits[2].truncated, audits[2].audit) == (3, 1, 1, "RDKD")
    assert left[2] == [("user", "No turn."), ("assistant", "Yes.")]
    assert (audits[3].gaps, audits[3].cost, audits[3].audit, left[3]) == (0, 2, "D", [])


@pytest.mark.parametrize("rows", [0])
def test_no_conversations(spark, rows):
    audits, left = repaired(spark, frame(spark, []))
    assert len(audits) == len(left) == rows
