"""Log-probabilities of texts under a smoothed word n-gram model learned from the same corpus.

A word's probability depends on the word before it. It follows from counts with a Dirichlet prior, so that
the words after each history add up to one:

    p(w | h) = (count(h w) + PRIOR * p(w)) / (count(h) + PRIOR),   p(w) = (count(w) + 1) / (N + V + 1)

The model grows with the corpus, so no task holds all of it. Texts are dealt into chunks. Each chunk sends
the distinct n-grams of its texts, with their training counts, to the shards that add these up, and gets
back the totals that differ from its own. It looks up the counts of each word and pair of its texts in these
and sums the logarithms by text. The scores are those of a weighted automaton with the last word as its state
and a failure arc to the empty history; no states or arcs are built.
N-grams travel as sorted 64-bit hashes, packed by chunk and shard; there is no row for an empty pair of
these, so rows never outnumber the n-grams themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.config import run_folder
from tagtrail.llm import textbytes as tb
from tagtrail.llm.packing import pack, unpack

PRIOR = 50.0
# Text in a chunk; a worker needs about thirty times this.
CHUNK_BYTES = 5_000_000
END = np.uint64(0x5851F42D4C957F2D)

_PARTS = "n int, shard int, chunk int, grams binary, counts binary"
_RESULT = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as the bytes of their steps, place by place, so that equal bytes lie together."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)


def pack_counts(values: np.ndarray) -> bytes:
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_counts(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T).view(np.int64).ravel()


class Chunk:
    """Tokens of some texts in reading order, each text closed by an end, and their distinct n-grams."""

    def __init__(self, packed: pa.ChunkedArray, learn: np.ndarray):
        parts: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        texts = pa.array([unpack(p).decode("utf-8", "replace") for p in packed], pa.large_string())
        for group in tb.groups(texts):
            group = group.lower()
            found = tb.words(group)
            stops = np.cumsum(found.counts)
            parts.append(np.insert(tb.word_hashes(group, found), stops, END))
            sizes.append(found.counts + 1)
        self.tokens = np.concatenate(parts)
        self.sizes = np.concatenate(sizes)
        text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.text, weights = text, learn[text]
        # The end of the text before stands for the start of a text.
        before = np.append(END, self.tokens[:-1])
        self.before = before
        self.grams: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for n, keys in ((1, self.tokens), (2, tb.mix(before * np.uint64(0x9E3779B97F4A7C15) + self.tokens))):
            distinct, place = np.unique(keys, return_inverse=True)
            self.grams[n] = distinct, place, np.bincount(place, weights, len(distinct)).astype(np.int64)


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of hashes."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _parts(rows: list[tuple[int, int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    n, shard, chunk, grams, counts = zip(*rows) if rows else ([], [], [], [], [])
    return pa.table({
        "n": pa.array(n, pa.int32()), "shard": pa.array(shard, pa.int32()), "chunk": pa.array(chunk, pa.int32()),
        "grams": pa.array(map(pack_sorted, grams), pa.binary()), "counts": pa.array(map(pack_counts, counts), pa.binary()),
    })


def _sum_shard(parts: pa.Table) -> pa.Table:
    """Totals of one shard. Chunk -1 gets the number of distinct n-grams and the sum of their counts."""
    n, shard = parts["n"][0].as_py(), parts["shard"][0].as_py()
    grams = [unpack_sorted(p.as_py()) for p in parts["grams"]]
    counts = [unpack_counts(p.as_py()) for p in parts["counts"]]
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
    rows = [(n, shard, -1, np.array([0], np.uint64), np.array([(totals > 0).sum(), totals.sum()]))]
    stop = 0
    for chunk, own, seen in zip(parts["chunk"].to_pylist(), grams, counts):
        start, stop = stop, stop + len(own)
        total = totals[place[start:stop]]
        news = total != seen
        if news.any():
            rows.append((n, shard, chunk, own[news], total[news]))
    return _parts(rows)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id, text``) by the model of the rows where ``learn`` is true.

    Returns ``doc_id, n_tokens`` (words and the end of the text), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 by single words) and ``score`` (log10 by word pairs). Words are
    lower-cased in A to Z. Null texts are empty: their one token is the end. Rows for which ``learn`` is null are
    not learned from. Without training rows every token has probability one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(size // CHUNK_BYTES) + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pack(batch.column(3))], names=["doc_id", "learn", "chunk", "packed"])

    chunk = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)).cast("int")
    dealt = docs.select("doc_id", "learn", chunk.alias("chunk"), "text").mapInArrow(packed, "doc_id long, learn boolean, chunk int, packed binary")

    def count(table: pa.Table) -> pa.Table:
        number = table["chunk"][0].as_py()
        rows = []
        for n, (grams, _, counts) in Chunk(table["packed"], table["learn"].to_numpy()).grams.items():
            cuts = np.searchsorted(_shard_of(grams, chunks), np.arange(chunks + 1))
            rows += [(n, s, number, grams[a:b], counts[a:b]) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return _parts(rows)

    root = run_folder(spark, "language_model")
    counted = dealt.groupBy("chunk").applyInArrow(count, _PARTS)
    counted.groupBy("n", "shard").applyInArrow(_sum_shard, _PARTS).write.parquet(f"{root}/totals")
    totals = spark.read.parquet(f"{root}/totals")

    def two_numbers(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in table:
            numbers = np.array([unpack_counts(c) for c in batch.column(0).to_pylist()]).reshape(-1, 2).sum(axis=0)
            yield pa.RecordBatch.from_pydict({"types": pa.array(numbers[:1]), "tokens": pa.array(numbers[1:])})

    sums = totals.where("n = 1 and chunk = -1").select("counts").mapInArrow(two_numbers, "types long, tokens long").agg(F.sum("types"), F.sum("tokens")).first()
    types, tokens = (int(x or 0) for x in sums)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64()), "n_known": pa.array([], pa.int64()), "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})
        part = Chunk(texts["packed"], texts["learn"].to_numpy())
        for n, grams, counts in zip(answers["n"].to_pylist(), answers["grams"], answers["counts"]):
            part.grams[n][2][np.searchsorted(part.grams[n][0], unpack_sorted(grams.as_py()))] = unpack_counts(counts.as_py())
        words, word, seen = part.grams[1]
        single = (seen + 1) / (tokens + types + 1)
        chance = single[word]
        # How often the word before each token was seen; every text begins after an end.
        ends = int(seen[np.searchsorted(words, END)])
        history = np.append(ends, seen[word[:-1]])
        _, pair, together = part.grams[2]
        arcs = (together[pair] + PRIOR * chance) / (history + PRIOR)
        total = lambda values: np.bincount(part.text, values, len(part.sizes))
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": pa.array(part.sizes.astype(np.int64)), "n_known": pa.array(total(seen[word] > 0).astype(np.int64)),
            "base_score": pa.array(total(np.log10(chance))), "score": pa.array(total(np.log10(arcs))),
        })

    scored = dealt.groupBy("chunk").cogroup(totals.where("chunk >= 0").groupBy("chunk")).applyInArrow(score, _RESULT)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
