"""Quality classifier: an additive model with pairwise interactions over plain text features.

Each feature has a lookup table over its value bins, and a few feature pairs have a table over a coarse
grid. Boosting goes through the features in turn and adds to each table a shallow tree fitted to the
current gradients, so that no feature takes over what another explains. Then the pairs with the most
left to explain are boosted likewise. A score is the sum of one table entry per feature and pair, so
thousands of texts are scored by a few array look-ups.

The model is fitted on a bounded sample of labelled texts; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.llm import textbytes as tb
from tagtrail.llm.rows import map_texts

# Labelled texts used for fitting, at most; those with the smallest hash of their id are taken.
FIT_ROWS = 12_000
BINS = 32
COARSE_BINS = 8
PAIRS = 8
ROUNDS = 150
PAIR_ROUNDS = 60
LEARNING_RATE = 0.15
THRESHOLD = 0.3

FEATURES = [
    "log_words", "word_length", "word_length_spread", "upper", "digits", "symbols", "marks", "stops",
    "non_ascii", "words_per_line", "distinct_words", "next_word_equal", "short_words", "wordless_tokens", "capitalised",
]

_CLASSES = np.zeros(256, dtype=np.uint8)
_CLASSES[65:91] = 1
_CLASSES[97:123] = 2
_CLASSES[48:58] = 3
_CLASSES[list(b"#*$%&|<>^~_=\\/{}[]@+`")] = 4
_CLASSES[list(b"!?;:\"'()-")] = 5
_CLASSES[list(b".,")] = 6
_CLASSES[128:] = 7


def text_features(group: tb.Group) -> np.ndarray:
    """One row of FEATURES per text; all zero for texts without words."""
    found, size = tb.words(group), group.size
    kinds = _CLASSES[group.data]
    letters = np.append(0, np.cumsum((group.data & 0xC0) != 0x80))
    chars = np.maximum(np.diff(letters[group.offsets]), 1)

    def share(kind: int) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(kinds == kind))[group.offsets]) / chars

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(found.text, values, size) / np.maximum(found.counts, 1)

    lengths = (letters[found.ends] - letters[found.starts]).astype(np.float64)
    average = mean(lengths)
    keys = tb.mix(tb.word_hashes(group, found) + found.text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    repeats = np.append(False, keys[1:] == keys[:-1])
    lines = np.diff(np.append(0, np.cumsum(group.data == 10))[group.offsets]) + 1
    opening = kinds[found.starts]
    table = np.column_stack([
        np.log1p(found.counts), average, np.sqrt(np.maximum(mean(lengths**2) - average**2, 0)),
        share(1), share(3), share(4), share(5), share(6), share(7),
        np.log1p(found.counts / lines), np.bincount(found.text[first], minlength=size) / np.maximum(found.counts, 1),
        mean(repeats), mean(lengths <= 3), mean((opening != 1) & (opening != 2) & (opening != 7)), mean(opening == 1),
    ])
    table[found.counts == 0] = 0
    return table


def column_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    for group in tb.groups(column):
        yield group.first, group.first + group.size, text_features(group)


@dataclass
class AdditiveModel:
    """Lookup tables over feature bins; all arrays are small, whatever the data."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(features)
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        coarse = _coarse(bins, self.edges)
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bins of each feature merged to COARSE_BINS at most."""
    return bins * COARSE_BINS // np.array([len(e) + 1 for e in edges])


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin: a tree of the given depth over bins in order."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + 1) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(g), _leaf(g[-1], w[-1]))


def _grid_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of the best tree with one cut on either axis of a grid, and its gain."""
    g, w = np.cumsum(np.cumsum(gradient, 0), 1), np.cumsum(np.cumsum(weight, 0), 1)
    quarters = lambda s: (s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1], s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1])
    gain = sum(a**2 / (b + 1) for a, b in zip(quarters(g), quarters(w)))
    row, col = np.unravel_index(np.argmax(gain), gain.shape)
    values = np.empty_like(gradient)
    for rows in (slice(None, row + 1), slice(row + 1, None)):
        for cols in (slice(None, col + 1), slice(col + 1, None)):
            values[rows, cols] = _leaf(gradient[rows, cols].sum(), weight[rows, cols].sum())
    return values, float(gain[row, col])


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to 0/1 labels. Without rows, every score is one half; with one class, near it."""
    count = features.shape[1]
    labels = labels.astype(np.float64)
    if not len(labels):
        return AdditiveModel(0.0, [np.zeros(0)] * count, [np.zeros(1)] * count, [], [])
    rate = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(features[:, i], np.arange(1, BINS) / BINS)) for i in range(count)]
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, [np.zeros(len(e) + 1) for e in edges], [], [])
    bins = model.bins(features)
    total = np.full(len(labels), model.base)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            g, w = gradients()
            step = LEARNING_RATE * _tree(np.bincount(bins[:, i], g, len(table)), np.bincount(bins[:, i], w, len(table)))
            table += step
            total += step[bins[:, i]]

    coarse = _coarse(bins, edges)

    def grids(i: int, j: int) -> tuple[np.ndarray, float]:
        cell = coarse[:, i] * COARSE_BINS + coarse[:, j]
        g, w = gradients()
        shape = (COARSE_BINS, COARSE_BINS)
        return _grid_tree(np.bincount(cell, g, COARSE_BINS**2).reshape(shape), np.bincount(cell, w, COARSE_BINS**2).reshape(shape))

    gains = {pair: grids(*pair)[1] for pair in combinations(range(count), 2)}
    model.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]
    model.pair_tables = [np.zeros((COARSE_BINS, COARSE_BINS)) for _ in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = LEARNING_RATE * grids(i, j)[0]
            table += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on at most ``fit_rows`` labelled documents.

    ``usable`` limits the labels learned from. Null labels and null ids are left out. Of rows that repeat
    an id, one counts. The features of the
    sample, ``fit_rows`` rows of numbers, come to the driver.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        known = known.where(usable)
    labelled = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    # The sample has a fixed bound, so the documents are filtered where they are read.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def run(column: pa.Array) -> Iterator[tuple[int, int, dict[str, pa.Array]]]:
        for start, stop, table in column_features(column):
            yield start, stop, {"features": pa.array(list(table), pa.list_(pa.float64()))}

    rows = map_texts(texts, "text", run, "features array<double>", ["doc_id", "label"]).dropDuplicates(["doc_id"]).toPandas()
    features = np.array(rows["features"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit(features, rows["label"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", keep: list[str] | None = None, score: str = "score") -> DataFrame:
    """Adds ``score`` (0 to 1, higher: label 1 likelier) for every whole text to the columns ``keep``.

    Null texts count as empty; these and texts without words all get the same score.
    """

    def run(column: pa.Array) -> Iterator[tuple[int, int, dict[str, pa.Array]]]:
        for start, stop, table in column_features(column):
            yield start, stop, {score: pa.array(model.scores(table))}

    return map_texts(docs, text, run, f"`{score}` double", keep)
