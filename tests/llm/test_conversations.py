"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from tagtrail.llm import conversations
from tagtrail.llm.conversations import conversation_report, repair_conversations

BLANKS = " \t\n\v\f\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest_edits(turns):
    """Cost, letters and repaired turns by trying edits in the order of their cost and letters."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, letters, i, place, kept = heapq.heappop(queue)
        if i == len(turns) and place in ("", "a"):
            return cost, letters, kept
        for role in ("user", "assistant"):
            if (place, role[0]) in NEXT and letters[-6:] != "I" * 6:
                heapq.heappush(queue, (cost + 2, letters + "I", i, role[0], (*kept, (role, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(queue, (cost + 3, letters + "D", i + 1, place, kept))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                for new, letter, price in [(role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)]:
                    if (place, (new or " ")[0]) in NEXT:
                        heapq.heappush(queue, (cost + price + more, letters + letter, i + 1, new[0], (*kept, (new, text))))


def expected_report(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, turns = set(), []
    for _, role, text in rows:
        said = (text or "").strip(BLANKS)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, letters, kept = cheapest_edits(turns)
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [(role or " ")[0] for role, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return (gaps, *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest)


def test_repair_equals_a_search_over_all_edits(spark):
    pick = random.Random(3)
    rows = []
    for conversation in [None, *range(150)]:
        for turn in range(pick.randrange(1, 9)):
            number = pick.choice([turn, turn, turn, turn + 1, None])
            role = pick.choice(["system", "user", "assistant", "user", "assistant", None, "", "tool"])
            rows.append((conversation, number, role, pick.choice(["Tea.", "No!", "and", "", " \t", None, "x\ny?"]), "kept"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(4)
    found = {r[0]: tuple(r[1:]) for r in conversation_report(repair_conversations(turns)).collect()}
    by_conversation = defaultdict(list)
    for row in rows:
        by_conversation[row[0]].append(row[1:4])
    assert found == {c: expected_report(r) for c, r in by_conversation.items()}


def test_spilled_items_read_from_both_ends(monkeypatch):
    monkeypatch.setattr(conversations, "MEMORY_CHARS", 100)
    for n in (0, 5, 11, 95):
        items = conversations.Spill()
        for i in range(n):
            items.append(i, 10)
        assert list(items) == list(range(n)) and list(reversed(items)) == list(range(n))[::-1]
        assert len(items.starts) == n // 11


def test_long_conversation_and_none(spark):
    turns = spark.range(30_000).selectExpr("7L as conv_id", "int(id) as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    repaired = repair_conversations(turns)
    assert repaired.where("edit = 'K'").count() == 30_000 and repaired.count() == 30_000
    assert conversation_report(repair_conversations(turns.where("turn < 0"))).count() == 0
