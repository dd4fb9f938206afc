"""Periodic runs in texts: stretches of words that repeat with a fixed period, as in stuck or looping text.

A run agrees with itself one period later over a stretch of words, so some point of a grid finer than the
stretch lies in it. Over all periods up to half the text, these grids have a harmonic sum of points. Points
where the text does not agree with itself one period later fall out at once. For the others, the exact length of
the agreement in both directions comes from a run-length grammar of the words, built by recompression: equal
neighbours merge into blocks and neighbours of two random kinds merge into pairs, in turns, until one symbol is
left. Equal stretches get equal symbols but for their ends, so two places are compared by climbing the levels
while their symbols agree and stepping down where they differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtrail.llm import textbytes as tb
from tagtrail.llm.rows import map_texts

MIN_LENGTH = 12
MIN_PERIODS = 2
# Grid points handled at once.
CHUNK = 500_000

COLUMNS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass
class Level:
    """Symbols of one level, the number of the symbol above each, and the first one below each of the next level."""

    symbols: np.ndarray
    in_blocks: bool
    up: np.ndarray
    down: np.ndarray


class Grammar:
    """Levels of a sequence, the last symbol of which occurs nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        while len(symbols) > 1:
            number = len(self.levels)
            in_blocks = number % 2 == 0
            if in_blocks:
                inner = symbols[1:] == symbols[:-1]
            else:
                # The first and the second symbol of a pair are of different kinds, dealt anew on each level.
                second = (tb.mix(symbols + np.uint64(number)) & np.uint64(1)).astype(bool)
                inner = ~second[:-1] & second[1:]
            opens = np.append(True, ~inner)
            down = np.append(np.flatnonzero(opens), len(symbols))
            self.levels.append(Level(symbols, in_blocks, np.cumsum(opens) - 1, down))
            first, size = symbols[down[:-1]], np.diff(down).astype(np.uint64)
            merged = tb.mix(first + np.uint64(number)) * np.uint64(3) + tb.mix(symbols[down[1:] - 1] ^ size)
            symbols = np.where(size == 1, first, tb.mix(merged))

    def agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols in a row are equal from each place of ``left`` and of ``right`` on; no two may be one."""
        differ = []
        query, a, b = np.arange(len(left)), left, right
        # Up: what agrees is left behind, until both places begin a symbol of the next level.
        for level in self.levels:
            if not len(query):
                break
            equal = level.symbols[a] == level.symbols[b]
            if level.in_blocks:
                rest_a, rest_b = level.down[level.up[a] + 1] - a, level.down[level.up[b] + 1] - b
                step, stop = np.where(equal, np.minimum(rest_a, rest_b), 0), ~equal | (rest_a != rest_b)
            else:
                inside = (level.down[level.up[a]] != a) | (level.down[level.up[b]] != b)
                step, stop = inside & equal, inside & ~equal
            a, b = a + step, b + step
            differ.append((query[stop], a[stop], b[stop]))
            query, a, b = query[~stop], level.up[a[~stop]], level.up[b[~stop]]
        # Down: two different symbols agree in their equal beginnings at most.
        query, a, b = (np.zeros(0, np.int64) for _ in range(3))
        for level, found in zip(reversed(self.levels[: len(differ)]), reversed(differ)):
            rest_a, rest_b = level.down[a + 1] - level.down[a], level.down[b + 1] - level.down[b]
            a, b = level.down[a], level.down[b]
            first_part = np.minimum(rest_a, rest_b) if level.in_blocks else 1
            step = first_part * (level.symbols[a] == level.symbols[b])
            query, a, b = (np.append(x, y) for x, y in zip((query, a + step, b + step), found))
        length = np.zeros(len(left), dtype=np.int64)
        length[query] = a - left[query]
        return length


def grid_points(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of the grids of texts with so many words each, lying one after another, in chunks."""
    firsts = np.cumsum(sizes) - sizes
    periods = np.where(sizes >= MIN_LENGTH, sizes // MIN_PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(1, len(text) + 1) - np.repeat(np.cumsum(periods) - periods, periods)
    # A run agrees with itself one period later over this many words at least.
    step = np.maximum(MIN_LENGTH - period, (MIN_PERIODS - 1) * period)
    points = (sizes[text] - period - 1) // step + 1
    total = np.cumsum(points)
    start = 0
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + CHUNK)))
        some = slice(start, stop)
        of = np.repeat(np.arange(start, stop), points[some])
        nth = np.arange(len(of)) - np.repeat(np.cumsum(points[some]) - points[some], points[some])
        yield firsts[text[of]] + nth * step[of], period[of]
        start = stop


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, length and period (rows) of all runs in texts whose ``words`` lie one text after another."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    # A mark of its own before and after each text ends all agreement there.
    place_of = np.arange(len(words)) + text + 1
    grammars = []
    found = [np.zeros((3, 0), dtype=np.int64)]
    for place, period in grid_points(sizes):
        agrees = words[place] == words[place + period]
        place, period = place[agrees], period[agrees]
        later = np.minimum(place + period + 1, len(words) - 1)
        earlier = np.maximum(place - 1, 0)
        longer = (words[later - period] == words[later]) | (words[earlier] == words[earlier + period])
        place, period = place[longer], period[longer]
        if not len(place):
            continue
        if not grammars:
            symbols = tb.mix(np.arange(len(words) + len(sizes) + 1, dtype=np.uint64))
            symbols[place_of] = words
            grammars = [Grammar(symbols), Grammar(symbols[::-1])]
        a, b, last = place_of[place], place_of[place + period], len(words) + len(sizes)
        before = grammars[1].agreement(last - a, last - b) - 1
        length = before + grammars[0].agreement(a, b) + period
        whole = length >= np.maximum(MIN_LENGTH, MIN_PERIODS * period)
        found.append(np.unique(np.stack([place - before, length, period])[:, whole], axis=1))
    runs = np.concatenate(found, axis=1)
    # A run is found with multiples of its period, too; the smallest counts.
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    first = np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[: runs.shape[1]]
    runs = runs[:, first]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def without_repeats(group: tb.Group, found: tb.Words, runs: np.ndarray) -> pa.Array:
    """Each text without the words that lie behind the first period of a run, the others joined by one space."""
    start, length, period = runs
    steps = np.zeros(len(found.starts) + 1, dtype=np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
    edges = np.zeros(len(group.data) + 1, dtype=np.int8)
    edges[found.starts[kept]] = 1
    edges[found.ends[kept]] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    # The byte after a word becomes the space before the next one.
    spaces = found.ends[kept[:-1]][found.text[kept[1:]] == found.text[kept[:-1]]]
    data = group.data.copy()
    data[spaces] = 0x20
    stays[spaces] = True
    offsets = np.append(0, np.cumsum(stays))[group.offsets]
    return pa.StringArray.from_buffers(group.size, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[stays]))


def periodic_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """All periodic runs of every whole text, and the text with each run cut to its first period.

    A run is a longest stretch of at least 12 words in which words one period apart are equal and which holds two
    periods or more. Adds to the columns ``keep`` (all but the text unless given) ``n_words``, ``runs`` (``start``
    as a word number from 0, ``length`` and smallest ``period`` in words, by start and period) and ``collapsed``,
    the remaining words joined by one space. Null texts count as empty.
    """

    def run(column: pa.Array) -> Iterator[tuple[int, int, dict[str, pa.Array]]]:
        for group in tb.groups(column):
            found = tb.words(group)
            runs = find_runs(tb.word_hashes(group, found), found.counts)
            firsts = np.append(0, np.cumsum(found.counts))
            owner = found.text[runs[0]]
            parts = [pa.array(x) for x in (runs[0] - firsts[owner], runs[1], runs[2])]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(group.size + 1)), pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"])
            )
            yield group.first, group.first + group.size, {
                "n_words": pa.array(found.counts.astype(np.int64)), "runs": lists, "collapsed": without_repeats(group, found, runs),
            }

    return map_texts(docs, text, run, COLUMNS, keep)
