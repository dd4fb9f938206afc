"""Word statistics of texts and repetition found with suffix arrays.

The suffixes of every text, taken at word starts, are sorted by prefix doubling. The longest common
prefix (LCP) of neighbouring suffixes bounds the intervals of suffixes that share a repeated
substring: the longest repeat that begins at a word is the larger LCP with its two neighbours. The
union of these repeats gives the covered part of a text. Texts of one group are sorted together,
since suffixes of different texts never share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm import textbytes as tb
from tagtrail.llm.rows import map_texts

# Words of a window whose second occurrence marks repetition in the basic rules.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Repeated substrings count from this many words on.
MIN_REPEAT = 4
MAX_COVERED = 0.4
MAX_LONGEST = 100

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_fraction double, longest_repeat long"
)


def dense(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def suffix_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Length in words of the longest substring that starts at each word and occurs again in its text.

    ``words`` are word hashes in reading order; ``text`` numbers the text of each word.
    """
    n = len(words)
    longest = np.zeros(n, dtype=np.int64)
    if n < 2:
        return longest
    text_ends = np.searchsorted(text, text, side="right")
    # Ranks equal mean: the same text and the same first 2**level words.
    rank = dense(tb.mix(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    levels, width = [rank], 1
    order = np.argsort(rank, kind="stable")
    tied = _tied(rank[order])
    while tied.any():
        # Suffixes with a rank of their own stay in place; only the others are sorted on.
        slots = np.flatnonzero(tied)
        suffixes = order[slots]
        following = suffixes + width
        inside = following < text_ends[suffixes]
        second = np.where(inside, rank[np.minimum(following, n - 1)] + 1, 0)
        by = np.argsort(rank[suffixes].astype(np.int64) * (n + 1) + second, kind="stable")
        order[slots] = suffixes = suffixes[by]
        first, second = rank[suffixes], second[by]
        opens = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
        # A text that ends inside the longer prefix has its whole suffix compared already.
        opens |= second == 0
        rank = _slot_ranks(rank, order, slots, opens, len(levels) == 1)
        levels.append(rank)
        width *= 2
        tied = np.zeros(n, dtype=bool)
        tied[slots] = _tied(rank[suffixes])
    return _longest(levels, order, text_ends)


def _tied(ranks_in_order: np.ndarray) -> np.ndarray:
    same = ranks_in_order[1:] == ranks_in_order[:-1]
    return np.append(same, False) | np.append(False, same)


def _slot_ranks(rank: np.ndarray, order: np.ndarray, slots: np.ndarray, opens: np.ndarray, first: bool) -> np.ndarray:
    """New ranks: the first slot of each group of equal prefixes in the suffix order."""
    renewed = rank.copy()
    if first:
        ordered = rank[order]
        begins = np.append(True, ordered[1:] != ordered[:-1])
        renewed[order] = np.maximum.accumulate(np.where(begins, np.arange(len(rank)), 0))
    renewed[order[slots]] = np.maximum.accumulate(np.where(opens, slots, 0))
    return renewed


def _longest(levels: list[np.ndarray], order: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """The larger LCP of each suffix with its neighbours, found by descending the levels of equal ranks."""
    n = len(order)
    left, right = order[:-1], order[1:]
    at = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[at], right[at]
    shared = np.zeros(len(at), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        a, b = left + shared, right + shared
        inside = (a < text_ends[left]) & (b < text_ends[right])
        equal = inside & (ranks[np.minimum(a, n - 1)] == ranks[np.minimum(b, n - 1)])
        shared += equal * (1 << level)
    longest = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest, left, shared)
    np.maximum.at(longest, right, shared)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in the union of the spans."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return np.cumsum(steps[:n]) > 0


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text of bytes."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def _repeated_lines(group: tb.Group, found: tb.Words, sums: np.ndarray) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(group.data == 10)
    starts = np.unique(np.concatenate([group.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(group.data)]
    ends = np.append(starts[1:], len(group.data))
    ends = ends - (group.data[ends - 1] == 10) if len(ends) else ends
    has_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    text = np.searchsorted(group.offsets, starts, side="right") - 1
    keys = tb.mix(tb.span_hashes(sums, starts, ends) + text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=group.size) - np.bincount(text[first], minlength=group.size)


def measure(group: tb.Group) -> dict[str, np.ndarray]:
    """The word statistics and repetition of each text of a group."""
    found = tb.words(group)
    sums = tb.prefix_sums(group.data)
    hashes = tb.span_hashes(sums, found.starts, found.ends)
    letters = np.append(0, np.cumsum((group.data & 0xC0) != 0x80))
    chars = letters[found.ends] - letters[found.starts]
    longest = suffix_repeats(hashes, found.text)
    n, size = len(hashes), group.size

    windows = np.flatnonzero(longest >= WINDOW)
    in_window = covered(windows, np.full(len(windows), WINDOW), n)
    repeats = np.flatnonzero(longest >= MIN_REPEAT)
    in_repeat = covered(repeats, longest[repeats], n)
    word_chars = np.bincount(found.text, chars, size).astype(np.int64)
    longest_of = np.zeros(size, dtype=np.int64)
    np.maximum.at(longest_of, found.text, longest)
    return {
        "n_words": found.counts,
        "word_chars": word_chars,
        "n_symbols": _per_text(_SYMBOL[group.data], group.offsets),
        "n_dup_lines": _repeated_lines(group, found, sums),
        "n_repeat_words": np.bincount(found.text, in_window, size).astype(np.int64),
        "covered_fraction": np.bincount(found.text, chars * in_repeat, size) / np.maximum(word_chars, 1),
        "longest_repeat": longest_of,
    }


def repetition_rules(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Statistics of every whole text and the verdict of the repetition rules.

    Adds to the columns ``keep`` (all but the text unless given): ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in 8-word windows that occur at
    least twice), ``covered_fraction`` (share of word characters in repeats of 4 words or more),
    ``longest_repeat`` (words), ``base_failed`` and ``kept``. Null texts count as empty; texts with fewer
    than 20 words fail the basic rules. Repeats that touch or overlap count as repeats, too.
    """

    def run(column: pa.Array) -> Iterator[tuple[int, int, dict[str, pa.Array]]]:
        for group in tb.groups(column):
            yield group.first, group.first + group.size, {k: pa.array(v) for k, v in measure(group).items()}

    measured = map_texts(docs, text, run, COLUMNS, keep)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    repetitive = (F.col("covered_fraction") > MAX_COVERED) | (F.col("longest_repeat") > MAX_LONGEST)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive)
