"""Vectorised word and byte work over the UTF-8 bytes of many texts at once.

The operators of this package receive texts as Arrow columns. Their bytes already lie one text
after another in memory, so word boundaries, word hashes and window hashes of thousands of texts
take a few array operations instead of a Python step per word.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this many bytes; one longer text makes a group of its own.
GROUP_BYTES = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# An odd multiplier has an inverse modulo 2**64, which takes a prefix sum back to any start.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(20261).randint(1, 1 << 62, 256).astype(np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` at least; kept between calls up to the usual size."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, GROUP_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * GROUP_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Group:
    """Some consecutive texts of a column: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Group":
        """The same texts with A to Z in lower case; all other characters stay."""
        return Group(self.first, _LOWER[self.data], self.offsets)


def groups(column: pa.Array | pa.ChunkedArray, group_bytes: int = GROUP_BYTES) -> Iterator[Group]:
    """The texts of an Arrow string column in groups; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + group_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        start = offsets[first]
        yield Group(first, data[start : offsets[last]], offsets[first : last + 1] - start)
        first = last


@dataclass
class Words:
    """Words in reading order: byte spans in the group, and the text each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    counts: np.ndarray


def words(group: Group) -> Words:
    solid = ~_SPACE[group.data]
    n = len(solid)
    opens = np.zeros(n + 1, dtype=bool)
    opens[:n] = solid
    opens[1:n] &= ~solid[:-1]
    cuts = group.offsets[:-1][np.diff(group.offsets) > 0]
    opens[cuts] = solid[cuts]
    closes = np.zeros(n + 1, dtype=bool)
    closes[1:] = solid
    closes[1:n] &= ~solid[1:]
    ends_of_texts = group.offsets[1:][np.diff(group.offsets) > 0]
    closes[ends_of_texts] = solid[ends_of_texts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    first_word = np.searchsorted(starts, group.offsets)
    counts = np.diff(first_word)
    return Words(starts, ends, np.repeat(np.arange(group.size), counts), counts)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes, from which the hash of any span follows."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they lie."""
    back = _power(_BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(group: Group, found: Words) -> np.ndarray:
    return span_hashes(prefix_sums(group.data), found.starts, found.ends)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values (runs may cross texts; callers drop those)."""
    if len(values) < width:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(values) - width + 1, dtype=np.uint64)
    for step in range(width):
        total *= np.uint64(_BASE)
        total += values[step : step + len(total)]
    return mix(total)
