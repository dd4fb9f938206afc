"""Byte-pair encoding and decoding with a public vocabulary file.

The vocabulary is a ``tokenizers`` JSON file of the kind whose words end in a suffix mark: texts are
put in NFC and lower case, white space only separates, and each piece of letters, single digit or run
of other characters is encoded on its own. Token ids equal those of the ``tokenizers`` library with
``add_special_tokens=False``.

Each piece starts as one symbol per byte. A segment tree over the ranks of neighbouring pairs has the
leftmost pair of lowest rank at its root. Merging that pair changes two pair ranks and removes one;
each change climbs the tree in a logarithmic number of steps. This goes on until no pair can merge.
The trees of many pieces are updated together as rows of one array. Pieces recur, so each worker keeps
the results of recent ones, and when these are too many, of those in use.
"""

from __future__ import annotations

import gc
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tagtrail.llm.rows import map_texts

WORD_BPE_FILE = "word_bpe_49k.json"

# Recent chunks whose encoding a worker keeps, and cells of the trees updated at once.
KEPT_CHUNKS = 400_000
TREE_CELLS = 400_000
# Characters of text whose chunks are looked up together.
SLICE_CHARS = 2_000_000

_NONE = np.iinfo(np.int64).max
# Separators for str.split() that the vocabulary treats as ordinary characters.
_CONTROL_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACES = r"\t-\r \x85\xa0  -     　"
_WHITE_SPACE = regex.compile(f"[{_SPACES}]+")


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    names = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [names[b] for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pieces = regex.compile(split.replace(r"\s", _SPACES))
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, number in [*ids.items(), *self.special.items()]:
            self.tokens[number] = token
        self._names = pa.array(map(str, range(self.size))), pa.array(self.tokens)
        characters = _byte_characters()
        self._inner = np.array([ids[c] for c in characters], dtype=np.int64)
        self._last = np.array([ids[c + suffix] for c in characters], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        codes = np.array([ids[a] * self.size + ids[b] for a, b in pairs], dtype=np.int64)
        self._merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        # A pair listed twice keeps its later rank, as when a mapping is filled in file order.
        order = np.lexsort((np.arange(len(codes)), codes))
        last = np.append(codes[order][1:] != codes[order][:-1], True)
        self._codes, self._ranks = codes[order][last], order[last]
        # Ids and tokens of recent chunks, joined by spaces. Plain strings keep the garbage collector idle.
        self._chunk_ids: dict[str, str] = {}
        self._chunk_tokens: dict[str, str] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; -1 where the pair never merges."""
        code = left * self.size + right
        at = np.minimum(np.searchsorted(self._codes, code), len(self._codes) - 1)
        return np.where((left >= 0) & (right >= 0) & (self._codes[at] == code), self._ranks[at], -1)

    def encode_pieces(self, pieces: list[str]) -> tuple[list[str], list[str]]:
        """For each piece (not empty) its token ids joined by spaces, and likewise its tokens."""
        encoded = [p.encode("utf-8", "replace") for p in pieces]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        out = np.empty((2, len(pieces)), dtype=object)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            step = max(1, TREE_CELLS // width)
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                symbols = self._merge([encoded[i] for i in part], lengths[part], width)
                left = symbols >= 0
                stops = pa.array(np.append(0, np.cumsum(left.sum(axis=1))), pa.int32())
                for texts, names in zip(out, self._names):
                    joined = pc.binary_join(pa.ListArray.from_arrays(stops, names.take(pa.array(symbols[left]))), " ")
                    texts[part] = joined.to_numpy(zero_copy_only=False)
        return out[0].tolist(), out[1].tolist()

    def _merge(self, pieces: list[bytes], lengths: np.ndarray, width: int) -> np.ndarray:
        """Merge all pieces of one width class; returns their symbols, -1 where none is left.

        Column ``width`` of the position arrays stands for "no neighbour".
        """
        n = len(pieces)
        symbols = np.full((n, width + 1), -1, dtype=np.int64)
        filled = np.arange(width + 1) < lengths[:, None]
        symbols[filled] = self._inner[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        last_bytes = np.fromiter((p[-1] for p in pieces), dtype=np.int64, count=n)
        symbols[np.arange(n), lengths - 1] = self._last[last_bytes]
        following = np.broadcast_to(np.arange(1, width + 2), (n, width + 1)).copy()
        following[np.arange(n), lengths - 1] = width
        following[:, width] = width
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).copy()
        before[:, 0] = width

        def keys(left, right, position):
            rank = self._rank(left, right)
            return np.where(rank >= 0, rank * width + position, _NONE)

        tree = np.full((n, 2 * width), _NONE, dtype=np.int64)
        tree[:, width:] = keys(symbols[:, :-1], symbols[:, 1:], np.arange(width))
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2

        def update(rows, position, value):
            node = position + width
            tree[rows, node] = value
            while width > 1 and node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            best = tree[rows, 1]
            here = best % width
            merged = self._merged[best // width]
            gone = following[rows, here]
            after = following[rows, gone]
            symbols[rows, here] = merged
            symbols[rows, gone] = -1
            following[rows, here] = after
            before[rows, after] = here
            update(rows, gone, _NONE)
            update(rows, here, keys(merged, symbols[rows, after], here))
            previous = before[rows, here]
            has = previous < width
            if has.any():
                some, at = rows[has], previous[has]
                update(some, at, keys(symbols[some, at], merged[has], at))
            rows = rows[tree[rows, 1] != _NONE]
        return symbols

    def _learn(self, chunks: set[str]) -> None:
        """Make sure that the encodings of these chunks (texts without white space) are at hand."""
        new = list(chunks - self._chunk_ids.keys())
        if len(self._chunk_ids) + len(new) > KEPT_CHUNKS:
            used = chunks & self._chunk_ids.keys()
            self._chunk_ids = {c: self._chunk_ids[c] for c in used}
            self._chunk_tokens = {c: self._chunk_tokens[c] for c in used}
        ids, tokens = self._chunk_ids, self._chunk_tokens
        found = [[c] if c in self.special else self._pieces.findall(c) for c in new]
        for special in self.special.keys() & chunks:
            ids[special], tokens[special] = str(self.special[special]), special
        # A piece is a chunk like others where it stands alone, so both are kept together.
        pieces = list(set(chain.from_iterable(found)) - ids.keys())
        for known, texts in zip((ids, tokens), self.encode_pieces(pieces)):
            known.update(zip(pieces, texts))
        for chunk, parts in zip(new, found):
            if len(parts) > 1:
                ids[chunk] = " ".join([ids[p] for p in parts])
                tokens[chunk] = " ".join([tokens[p] for p in parts])

    def _chunks_of(self, text: str) -> list[str]:
        """Normalised chunks between white space; special tokens stay whole."""
        if self._special_pattern and "<|" in text:
            out = []
            for part in self._special_pattern.split(text):
                out += [part] if part in self.special else self._plain_chunks(part)
            return out
        return self._plain_chunks(text)

    @staticmethod
    def _plain_chunks(text: str) -> list[str]:
        if not text.isascii():
            # Lower-casing goes character by character, without the rule for a final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if _CONTROL_SEPARATORS.search(text):
            return [c for c in _WHITE_SPACE.split(text) if c]
        return text.split()

    def encode_texts(self, texts: list[str]) -> list[tuple[str, str, int]]:
        """For each text: its ids joined by spaces, the decoded tokens joined by spaces, and their number."""
        out: list[tuple[str, str, int]] = []
        start = 0
        while start < len(texts):
            stop, chars = start, 0
            while stop < len(texts) and (stop == start or chars + len(texts[stop]) <= SLICE_CHARS):
                chars += len(texts[stop])
                stop += 1
            split = [self._chunks_of(t) for t in texts[start:stop]]
            # The many short-lived lists of pieces hold no cycles; collecting among them costs more than the work.
            gc.disable()
            try:
                self._learn(set().union(*split))
            finally:
                gc.enable()
            for chunks in split:
                ids = " ".join(map(self._chunk_ids.__getitem__, chunks))
                out.append((ids, " ".join(map(self._chunk_tokens.__getitem__, chunks)), ids.count(" ") + 1 if ids else 0))
            start = stop
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by spaces, special tokens included."""
        return " ".join(self.tokens[i] for i in ids)


@lru_cache(maxsize=2)
def _loaded(vocabulary_json: str) -> WordBpe:
    return WordBpe(vocabulary_json)


def encode_decode(docs: DataFrame, vocabulary: str | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Returns the columns ``keep`` (all but the text unless given) and ``n_tokens``, ``token_ids`` (decimal
    ids joined by one space) and ``decoded``. Null and empty texts have no tokens and empty strings.
    Repeated rows are encoded each. ``vocabulary`` is the path of a vocabulary file on the driver; its
    content goes to the workers with the code.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as source:
        content = docs.sparkSession.sparkContext.broadcast(source.read())  # one vocabulary file, about 2 MB

    def encode(column: pa.Array) -> Iterator[tuple[int, int, dict[str, pa.Array]]]:
        encoder = _loaded(content.value)
        values = column.to_pylist()
        start = 0
        while start < len(values):
            stop, chars = start, 0
            while stop < len(values) and (stop == start or chars + len(values[stop] or "") <= SLICE_CHARS):
                chars += len(values[stop] or "")
                stop += 1
            found = encoder.encode_texts([v or "" for v in values[start:stop]])
            yield start, stop, {
                "n_tokens": pa.array([x[2] for x in found], pa.int64()),
                "token_ids": pa.array([x[0] for x in found], pa.string()),
                "decoded": pa.array([x[1] for x in found], pa.string()),
            }
            start = stop

    return map_texts(docs, text, encode, "n_tokens long, token_ids string, decoded string", keep)
