"""Periodic runs against a search over all periods and places."""

from __future__ import annotations

import random
import re

import numpy as np

from tagtrail.llm import periodic_runs as pr
from tagtrail.llm import textbytes as tb
from tagtrail.llm.periodic_runs import periodic_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_over_all_periods(spark, odd_texts, no_docs):
    pick = random.Random(11)
    texts = []
    for size in (1, 11, 12, 13, 40, 90):
        for letters in ("a", "ab", "abc", "abcdefgh"):
            words = [pick.choice(letters) for _ in range(size)]
            unit = [pick.choice("xyz") for _ in range(pick.randrange(1, 9))]
            texts += [" ".join(words), "\n".join(words + unit * pick.randrange(2, 9)) + " ", " ".join((unit * 9)[:40] + words + unit * 4)]
    texts += odd_texts
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert sum(len(r.runs) for r in found.values()) > 50
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        assert (found[i].n_words, found[i].collapsed) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert periodic_runs(no_docs).count() == 0


def test_agreement_of_all_pairs_of_places():
    pick = np.random.RandomState(4)
    symbols = np.append(pick.randint(0, 2, 150), 9).astype(np.uint64)
    symbols[30:90] = symbols[30]
    left, right = (x.ravel() for x in np.meshgrid(np.arange(151), np.arange(151)))
    left, right = left[left != right], right[left != right]
    expected = []
    for a, b in zip(left, right):
        n = 0
        while symbols[a + n] == symbols[b + n]:
            n += 1
        expected.append(n)
    assert pr.Grammar(tb.mix(symbols)).agreement(left, right).tolist() == expected
