"""Operators on documents against plain Python versions of the same rules, over odd made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtrail.config import ARROW_ROWS, small_arrow_batches
from tagtrail.llm import bpe, identifiers, near_duplicates
from tagtrail.llm.bpe import WORD_BPE_FILE, WordBpe, default_vocabulary, encode_decode
from tagtrail.llm.identifiers import disguised_spans, find_identifiers, mask_identifiers, mask_spans, plain_spans
from tagtrail.llm.language_model import PRIOR, score_texts
from tagtrail.llm.mixing import mix_sources, source_rates
from tagtrail.llm.near_duplicates import documents_in_pairs, frequency_classes, frequency_table, near_duplicate_groups, pairs_within_reach, signatures
from tagtrail.llm.packing import packed
from tagtrail.llm.quality import fit, fit_quality, score_quality
from tagtrail.llm.repeated_text import remove_repeated_text
from tagtrail.llm.repetition import repetition_rules
from tagtrail.llm.stages import drop_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def test_tokens_equal_the_library(odd_docs, odd_texts, no_docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE))
    library.no_truncation()
    library.no_padding()
    found = {r.doc_id: r for r in encode_decode(odd_docs).collect()}
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids)
        assert found[i].token_ids == " ".join(map(str, ids))
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_decode(no_docs).count() == 0


def test_repetition_equals_window_counts(odd_docs, odd_texts, no_docs):
    found = {r.doc_id: r for r in repetition_rules(odd_docs).collect()}
    for i, text in enumerate(odd_texts):
        tokens = WORD.findall(text or "")
        windows = Counter(tuple(tokens[a : a + 8]) for a in range(len(tokens) - 7))
        repeated = {a + b for a in range(len(tokens) - 7) if windows[tuple(tokens[a : a + 8])] > 1 for b in range(8)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(tokens), len(repeated))
        assert found[i].word_chars == sum(map(len, tokens))
        if found[i].base_failed:
            assert not found[i].kept
    assert found[6].longest_repeat == 2999
    assert repetition_rules(no_docs).count() == 0


def test_pieces_in_use_are_encoded_once(monkeypatch):
    with open(default_vocabulary(), encoding="utf-8") as source:
        encoder, fresh = (WordBpe(content) for content in [source.read()] * 2)
    encoded, encode = [], encoder.encode_pieces
    monkeypatch.setattr(encoder, "encode_pieces", lambda pieces: encoded.extend(pieces) or encode(pieces))
    texts = ["tea oak", "tea, oak.", "tea oak ship run"]
    expected = fresh.encode_texts(texts)
    monkeypatch.setattr(bpe, "KEPT_CHUNKS", 6)
    assert [encoder.encode_texts([text])[0] for text in texts] == expected
    assert max(Counter(encoded).values()) == 1


def test_common_shingles_stand_out_where_many_share_a_counter():
    counts = np.random.RandomState(3).poisson(400, 100_000)
    counts[:50] += 300
    common = frequency_classes(counts) > 0
    assert common[:50].all() and common[50:].mean() < 0.01


def test_arrow_batches_are_small_for_a_while(spark):
    before = spark.conf.get(ARROW_ROWS)
    rows = spark.range(0, 100, 1, 1)
    with small_arrow_batches(spark, 30):
        sizes = [r.id for r in rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"id": [b.num_rows]}) for b in batches), "id long").collect()]
    assert sizes == [30, 30, 30, 10] and spark.conf.get(ARROW_ROWS) == before


def test_near_duplicate_groups_equal_all_comparisons(odd_docs, odd_texts, no_docs):
    sets = []
    for text in odd_texts:
        w = words(text)
        sets.append({tuple(w)} if 0 < len(w) < 5 else {tuple(w[a : a + 5]) for a in range(len(w) - 4)})
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(odd_docs).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_duplicate_groups(no_docs).count() == 0


def test_only_texts_that_may_be_similar_move_to_be_compared(spark):
    pick = random.Random(3)
    texts, pairs, similar, unlike = [], [], set(), set()
    for size in [6, 60, 66, 120, 130, 250, 500, 1000, 2050] * 4:
        own = [f"w{pick.randrange(10**9)}" for _ in range(size)]
        for changed in (own[: size * 4 // 5], own + own[:9], own[: size * 77 // 100], [f"v{pick.randrange(10**9)}" for _ in own]):
            a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (own, changed))
            if not a or not b or 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
                continue
            pairs.append((len(texts), len(texts) + 1))
            texts += [" ".join(own), " ".join(changed)]
            if 4 * len(a & b) >= 3 * len(a | b):
                similar.add(pairs[-1])
            elif not a & b and size >= 60:
                unlike.add(pairs[-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = signatures(docs, frequency_classes(frequency_table(docs)))
    near = pairs_within_reach(signed, spark.createDataFrame(pairs, "a long, b long"))
    found = {tuple(r) for r in near.collect()}
    assert len(similar) > 60 and len(unlike) == 32
    assert similar <= found and not unlike & found
    assert {r.doc_id for r in documents_in_pairs(docs, near).collect()} == {i for pair in found for i in pair}


def test_every_text_of_a_repeated_id_links(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a0x")), (500, "")]
    for i in range(4):
        rows += [(i, text(f"a{i}x")), (i, text(f"b{i}x")), (i + 100, text(f"a{i}x") + " end"), (i + 200, text(f"b{i}x") + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=repr)
    assert found == sorted([(i, None if i is None else i if i == 500 else i % 100) for i, _ in rows], key=repr)


def test_only_near_duplicates_leave_whatever_their_ids(spark, odd_docs):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [
        (None, text("a")), (None, text("b")), (None, text("b") + " end"), (None, text("c")), (None, None),
        (7, text("c") + " end"), (7, text("d")), (7, text("e")), (7, text("e")), (3, text("e") + " end"), (9, text("f")),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()]
    one_of_b = [r for r in kept if r in rows[1:3]]
    assert len(one_of_b) == 1
    assert sorted(kept, key=repr) == sorted([rows[0], *one_of_b, rows[4], rows[5], rows[6], rows[9], rows[10]], key=repr)
    # With an id for each row, the smallest of each group stays.
    groups = near_duplicate_groups(odd_docs).where("doc_id = component_id").select("doc_id")
    assert sorted(drop_near_duplicates(spark, odd_docs, "").select("doc_id").collect()) == sorted(groups.collect())


def test_dropping_near_duplicates_compares_no_unlike_texts(spark, monkeypatch):
    moved = []
    monkeypatch.setattr(near_duplicates, "packed", lambda docs: moved.append(docs.count()) or packed(docs))
    rows = [(i, "all of them begin like this " + " ".join(f"{i}w{j}" for j in range(20))) for i in range(30)]
    docs = spark.createDataFrame([*rows, (30, rows[4][1] + " end")], "doc_id long, text string")
    assert sorted(tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()) == rows
    assert max(moved) == 2


def test_repeated_text_equals_a_search_of_every_string(odd_docs, odd_texts, no_docs):
    seen, expected = set(), {}
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = True
            seen.add(data[a : a + 100])
        kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        expected[i] = (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    found = remove_repeated_text(odd_docs).select("doc_id", "n_bytes", "n_removed", F.sha2("kept", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert remove_repeated_text(no_docs).count() == 0


def test_passages_barely_long_enough_are_found_wherever_they_lie(spark):
    """Made-up letters: passages of 90 to 130 bytes, cut from one text and set between other letters."""
    pick = random.Random(11)
    letters = lambda n: "".join(pick.choice("abcdefgh") for _ in range(n))
    source = letters(3000)
    texts = [source]
    for _ in range(300):
        start, length = pick.randrange(2800), pick.randrange(90, 131)
        texts.append(letters(pick.randrange(60)) + source[start : start + length] + letters(pick.randrange(60)))
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        gone = set()
        for start in range(len(text) - 99):
            if text[start : start + 100] in seen:
                gone.update(range(start, start + 100))
            seen.add(text[start : start + 100])
        expected[i] = len(gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    assert {r.doc_id: r.n_removed for r in remove_repeated_text(docs).collect()} == expected


def test_scores_equal_direct_counts(odd_docs, odd_texts, no_docs):
    tokens = [[*words(t), None] for t in odd_texts]
    learned = [t for i, t in enumerate(tokens) if i % 3]
    single = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([None, *t], t))
    total = single.total()
    found = {r.doc_id: r for r in score_texts(odd_docs, F.col("doc_id") % 3 != 0).collect()}
    for i, text in enumerate(tokens):
        chances = [(single[w] + 1) / (total + len(single) + 1) for w in text]
        score = sum(math.log10((pairs[h, w] + PRIOR * p) / (single[h] + PRIOR)) for h, w, p in zip([None, *text], text, chances))
        assert (found[i].n_tokens, found[i].train_tokens) == (len(text), total)
        assert math.isclose(found[i].base_score, sum(map(math.log10, chances)), rel_tol=1e-9)
        assert math.isclose(found[i].score, score, rel_tol=1e-9)
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_disguised_identifiers_map_back_to_the_source():
    # All identifiers here are made up for the test.
    cases = {
        "write john dot doe at example dot com now": ("email", "john dot doe at example dot com"),
        "x jоhn.doe@example.com": ("email", "jоhn.doe@example.com"),
        "call plus one six five five one two three four five six seven now": ("phone", "plus one six five five one two three four five six seven"),
        "on ４１１１ １１１１ １１１１ １１１１.": ("card", "４１１１ １１１１ １１１１ １１１１"),
        "host one nine two dot one six eight dot zero dot one is": ("ip", "one nine two dot one six eight dot zero dot one"),
    }
    for text, (kind, source) in cases.items():
        assert [(k, text[a:b]) for k, a, b in disguised_spans(text, plain_spans(text))] == [(kind, source)]
    for clean in ["look at example.com please", "Привет мир", "one or two of three", "a (at) b"]:
        assert disguised_spans(clean, plain_spans(clean)) == []
    assert mask_spans("to a@b.org.", [("email", 3, 10)]) == "to <email>."


def test_every_disguise_passes_the_check_for_disguises(monkeypatch):
    # All identifiers here are made up for the test.
    cases = {
        "call plus 49 170 1234567": "plus 49 170 1234567",
        "call +49 170 555 one two three.": "+49 170 555 one two three",
        "call (+49 170 555 one two three)": "+49 170 555 one two three",
        "call +49 170 555 \u017fix two three": "+49 170 555 \u017fix two three",
    }
    for text, source in cases.items():
        assert [(k, text[a:b]) for k, a, b in disguised_spans(text, plain_spans(text))] == [("phone", source)]
    pick = random.Random(3)
    parts = [
        "plus", "Plus", "+", "49", "170 1234567", "one", "Two", "fünf", "\u017fix", "s\u0131x", "S\u0130X", "seven", "dot", "(dot", "at", "[at]", "@", "&#64;",
        "&COMMAT;", "&Period;", "joe", "example", "com", "192.168", "о", "\u200b", "“", "(", ")", ".", ",", "-", "_", "4111 1111 1111",
    ]
    texts = ["".join(pick.choice(parts) + pick.choice(["", " ", " ", " ", "\n"]) for _ in range(pick.randrange(3, 14))) for _ in range(40000)]
    checked = [disguised_spans(t, plain_spans(t)) for t in texts]
    monkeypatch.setattr(identifiers, "_may_be_disguised", lambda text: True)
    assert checked == [disguised_spans(t, plain_spans(t)) for t in texts]
    assert any(checked)


def test_identifiers_in_documents(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "a@b.org 1.2.3.4 1.2.3.400 +1 (555) 123-4567 or 4111 1111 1111 1111"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_identifiers(docs).collect()}
    assert found == {1: ["email", "ip", "card", "phone"], 2: []}
    masked = {r.doc_id: r.text for r in mask_identifiers(docs).collect()}
    assert masked == {1: "<email> <ip> 1.2.3.400 <phone> or <card>", 2: None}
    assert mask_identifiers(odd_docs).columns == odd_docs.columns
    assert find_identifiers(no_docs).count() == 0


def test_additive_model_learns_an_interaction():
    values = np.random.RandomState(2).uniform(-1, 1, (4000, 15))
    labels = (values[:, 0] * values[:, 1] > 0).astype(float)
    model = fit(values[:3000], labels[:3000])
    assert ((model.scores(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.8


def test_quality_scores_every_row(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scores = [r.score for r in score_quality(odd_docs, fit_quality(odd_docs, labels)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert score_quality(no_docs, fit_quality(no_docs, labels)).count() == 0


def test_mixing_reaches_the_weights(spark, no_docs):
    rows = [(i, "t", "big" if i % 10 else None) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    counts = defaultdict(int, {r.source: r["count"] for r in mixed.groupBy("source").count().collect()})
    assert abs(counts["big"] - 3000) < 250 and abs(counts[None] - 3000) < 250
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(map(tuple, mix_sources(docs, weights).collect()), key=repr)
    assert source_rates(docs, weights.limit(0)).agg(F.max("rate")).first()[0] == 0
    assert mix_sources(no_docs.withColumn("source", F.lit("a"))).count() == 0
