"""Repeated passages across documents: remove every byte that a string seen earlier covers.

A byte goes if it lies in a string of 100 bytes that also starts earlier, in a document with a smaller id
or further up in the same one. Sorting all suffixes of a corpus would move many times its size. As in
induced sorting, only a sample of suffixes is sorted, and the rest follows from it:

1. Every 100-byte window picks the 32-byte string of lowest hash in it as its anchor, so equal windows have
   equal anchors at the same offset. An anchor serves a run of windows, together its region (on average
   one anchor for 35 bytes).
2. Spark sorts the anchors, spilling to disk as needed. Of equal regions, all but the first are repeats.
3. Where regions differ around the same anchor, equal windows may hide at their edges. Such a window reaches
   at least 34 bytes beyond the anchor on one side, so only regions that also agree there come into question.
   For the first occurrence of each of these, the single windows are sorted in the same way.

Strings are compared by 64-bit hashes. Of regions that recur within one group of texts, only the earliest
is compared with other groups, so a passage that a third of all documents share stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.config import run_folder
from tagtrail.llm import textbytes as tb
from tagtrail.llm.packing import packed, unpack

LENGTH = 100
ANCHOR = 32
# Every window reaches this far beyond its anchor on the left or on the right.
REACH = (LENGTH - ANCHOR) // 2

# A place holds the start, the length and whether it is known as a repeat in one number: rows of places are
# most of what is shuffled, and fewer fields make them smaller.
_PLACES = "gram long, region long, doc_id long, place long"
_WINDOWS = "gram long, doc_id long, place long"
_LENGTH_STEP, _START_STEP = 2, 1024


def window_anchors(data: np.ndarray, sums: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Position of the anchor of the window at each of ``starts``."""
    places = np.arange(len(data) - ANCHOR + 1)
    keys = tb.span_hashes(sums, places, places + ANCHOR) & np.uint64(0xFFFFFFFF00000000)
    keys |= places.astype(np.uint64)
    span, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= span:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    keys = np.minimum(keys[: len(keys) - (span - width)], keys[span - width :])
    return (keys[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _window_starts(group: tb.Group) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows that lie within one text, and their texts."""
    counts = np.maximum(np.diff(group.offsets) - LENGTH + 1, 0)
    text = np.repeat(np.arange(group.size), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return group.offsets[text] + within, text


def _later(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which places come after the first one (by id and start) with the same key."""
    order = np.lexsort((starts, ids, keys))
    keys, places = keys[order], np.column_stack([ids, starts])[order]
    opens = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    first = np.repeat(places[opens], np.diff(np.append(opens, len(keys))), axis=0)
    later = np.empty(len(keys), dtype=bool)
    later[order] = (places != first).any(axis=1)
    return later


def _places(gram, region, ids, starts, lengths) -> dict[str, np.ndarray]:
    later = _later(region, ids, starts) if len(region) else np.zeros(0, dtype=bool)
    # Known repeats need no comparison; a key of their own spreads them.
    gram = np.where(later, tb.mix(ids.astype(np.uint64) + starts.astype(np.uint64)), gram)
    return {"gram": gram.view(np.int64), "doc_id": ids, "place": starts * _START_STEP + lengths * _LENGTH_STEP + later}


def _region_keys(sums: np.ndarray, first: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of regions; the two upper bytes stand for the bytes left and right of the anchor.

    Each of these covers the anchor and REACH bytes beside it, and is 0 if no window of the region has them.
    """

    def side(inside: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        value = np.zeros(len(at), dtype=np.uint64)
        value[inside] = tb.span_hashes(sums, start[inside], stop[inside]) % np.uint64(255) + np.uint64(1)
        return value

    left = side(at - first >= REACH, at - REACH, at + ANCHOR)
    right = side(at - (end - LENGTH) <= REACH, at, at + ANCHOR + REACH)
    whole = tb.span_hashes(sums, first, end) & np.uint64((1 << 48) - 1)
    return left << np.uint64(56) | right << np.uint64(48) | whole


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_ids = batch.column(0).to_numpy(zero_copy_only=False)
        for group in tb.groups(batch.column(1)):
            starts, text = _window_starts(group)
            if not len(starts):
                continue
            sums = tb.prefix_sums(group.data)
            anchors = window_anchors(group.data, sums, starts)
            opens = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])))
            closes = np.append(opens[1:], len(starts)) - 1
            first, end, at = starts[opens], starts[closes] + LENGTH, anchors[opens]
            region = _region_keys(sums, first, end, at)
            ids, places = all_ids[group.first + text[opens]], first - group.offsets[text[opens]]
            rows = _places(tb.span_hashes(sums, at, at + ANCHOR), region, ids, places, end - first)
            yield pa.RecordBatch.from_pydict({"gram": rows.pop("gram"), "region": region.view(np.int64), **rows})


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of the given regions (columns: id, packed text, starts and lengths of regions)."""
    for batch in batches:
        for doc_id, text, regions in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            data = np.frombuffer(unpack(text), dtype=np.uint8)
            sums = tb.prefix_sums(data)
            starts = np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["length"] - LENGTH + 1) for r in regions]))
            starts = starts[starts + LENGTH <= len(data)]
            hashes = tb.span_hashes(sums, starts, starts + LENGTH)
            yield pa.RecordBatch.from_pydict(_places(hashes, hashes, np.full(len(starts), doc_id), starts, np.full(len(starts), LENGTH)))


def _span() -> list[F.Column]:
    start, length = F.floor(F.col("place") / _START_STEP), F.floor(F.col("place") % _START_STEP / _LENGTH_STEP)
    return [F.col("doc_id"), start.alias("start"), length.alias("length")]


def _comes_later(*keys: str) -> F.Column:
    """Whether a place is a known repeat or follows another one with the same keys."""
    at = F.struct(*_span()[:2])
    before = F.lag(at).over(Window.partitionBy(*keys).orderBy("doc_id", "place"))
    return (F.col("place") % _LENGTH_STEP == 1) | F.coalesce(before != at, F.lit(False))


def _judged_regions(places: DataFrame) -> DataFrame:
    """Regions that are ``repeated``, or ``contested``: the first of their kind, but others may share windows."""

    def others(side: str) -> F.Column:
        same_side = Window.partitionBy("gram", side)
        return (F.col(side) != 0) & (F.min("region").over(same_side) != F.max("region").over(same_side))

    sides = places.repartition("gram").withColumns({
        "left": F.shiftrightunsigned("region", 56), "right": F.shiftrightunsigned("region", 48).bitwiseAND(F.lit(255)),
    })
    seen = sides.withColumn("others", others("right")).withColumn("others", F.col("others") | others("left"))
    judged = seen.withColumn("repeated", _comes_later("gram", "left", "region"))
    return judged.where("repeated or others").select(*_span(), "repeated", (~F.col("repeated")).alias("contested"))


def _repeated_windows(places: DataFrame) -> DataFrame:
    return places.withColumn("repeated", _comes_later("gram")).where("repeated").select(*_span())


def _runs(spans: list[dict] | None, size: int) -> np.ndarray:
    """Which bytes of a text the spans cover."""
    steps = np.zeros(size + 1, dtype=np.int64)
    if spans:
        starts = np.minimum([s["start"] for s in spans], size)
        np.add.at(steps, starts, 1)
        np.add.at(steps, np.minimum(starts + [s["length"] for s in spans], size), -1)
    return np.cumsum(steps[:size]) > 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
            data = np.frombuffer(unpack(text), dtype=np.uint8)
            gone = _runs(spans, len(data))
            rows.append((len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` holds the remaining UTF-8 bytes, ``n_spans`` counts the maximal runs removed. Null texts are
    empty. Texts under 100 bytes and rows with a null id stay whole. Rows that repeat an id count as one
    place: they do not make each other repeats.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "repeated_text")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = docs.where(F.col("doc_id").isNotNull())
    _judged_regions(known.mapInArrow(_anchors, _PLACES)).write.parquet(f"{root}/regions")
    regions = spark.read.parquet(f"{root}/regions")

    span = F.struct("start", "length")
    contested = regions.where("contested").groupBy("doc_id").agg(F.collect_list(span).alias("regions"))
    windows = packed(known).join(contested, "doc_id").mapInArrow(_single_windows, _WINDOWS)
    repeated = regions.where("repeated").select("doc_id", "start", "length").union(_repeated_windows(windows))
    # A document has fewer spans than bytes.
    spans = repeated.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    return packed(docs).join(spans, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
