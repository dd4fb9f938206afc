"""Shared lines against a direct version over made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

from tagtrail.llm.shared_lines import drop_shared_lines

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def expected(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=repr)


def test_shared_lines_equal_a_direct_count(spark, odd_texts, no_docs):
    pick = random.Random(8)
    lines = ["All rights reserved by us.", "ALL rights reserved by us. \t", "É" * 20, "é" * 20, "x" * 19, " " * 30, "", "short", "\r" + "q" * 20]
    lines += [f"a line of its own, number {i}" for i in range(30)]
    rows = [(i, "\n".join(pick.choice(lines) for _ in range(pick.randrange(1, 9)))) for i in range(80)]
    rows += [(i + 100, t) for i, t in enumerate(odd_texts)] + [(None, lines[0]), (5, rows[6][1]), rows[7], rows[7], (900, "\n".join(lines * 300))]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, places string").repartition(5)
    found = sorted(map(tuple, drop_shared_lines(docs).collect()), key=repr)
    assert found == expected(rows)
    assert sum(r[2] for r in found) > 50
    assert drop_shared_lines(no_docs).count() == 0
