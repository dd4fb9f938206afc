"""Near-duplicate vectors: cosine links found by counting collisions of one-dimensional projections.

Every table splits the space into cells by the signs of a few random projections. Within a cell, vectors
are sorted along a random line, and each vector looks at the window around its own position on that and
further lines. A pair is compared in full if it falls into each other's window on enough lines. The number
of tables, the window and the needed count follow from the wanted recall for a pair right at the threshold;
closer pairs are found with higher probability.

A pair counts only in the first table in which both vectors share a cell, so link counts need no list of
pairs. Crowded cells are split into blocks that meet two by two. Each block returns one row per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.config import materialize
from tagtrail.operators.graphs import component_labels

MIN_COSINE = 0.95
# Chance to miss a pair at the threshold, split between cells and windows.
MISS = 0.01
LINES = 16
# Half the width of a window, in standard deviations of the distance of a pair at the threshold.
WINDOW = 2.0
CELL_ROWS = 256
BLOCK_ROWS = 2048
SEED = 11


def plan(rows: int, cosine: float = MIN_COSINE) -> tuple[int, int]:
    """Signs per cell and number of tables for so many vectors."""
    signs = max(1, math.ceil(math.log2(max(rows, 1) / CELL_ROWS)))
    same_cell = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, max(1, math.ceil(math.log(MISS / 2) / math.log(1 - same_cell)))


def needed_collisions(lines: int = LINES, miss: float = MISS / 2) -> int:
    """The largest count that a pair at the threshold reaches but for a chance of ``miss``."""
    hit = math.erf(WINDOW / math.sqrt(2))
    below = 0.0
    for count in range(lines + 1):
        below += math.comb(lines, count) * hit**count * (1 - hit) ** (lines - count)
        if below > miss:
            return count
    return lines


def directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.RandomState(seed).standard_normal((size, count))


def _local_groups(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest row number connected with each row over the links."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, left, low[right])
        np.minimum.at(new, right, low[left])
        np.minimum.at(new, low, new)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def cell_links(table: pa.Table, cosine: float) -> pa.Table:
    """Links within one block, or between two, of a cell: per vector their number and its group."""
    order = np.argsort(table["vec_id"].to_numpy(), kind="stable")
    ids = table["vec_id"].to_numpy()[order]
    vectors = np.array(table["vector"].combine_chunks().flatten()).reshape(len(ids), -1)[order]
    cells = np.array(table["cells"].combine_chunks().flatten()).reshape(len(ids), -1)[order]
    number, own = table["number"][0].as_py(), table["own_block"].to_numpy()[order]
    across = table["block"][0].as_py() != table["other_block"][0].as_py()
    places = vectors @ directions(vectors.shape[1], LINES, SEED)
    reach = WINDOW * math.sqrt(2 - 2 * cosine)
    needed = needed_collisions()
    by_place = np.argsort(places[:, 0], kind="stable")
    along = places[by_place, 0]
    lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(ids), 128):
        queries = by_place[start : start + 128]
        low = start
        # Twice the window on the sorted line, which next to no pair exceeds: one line alone decides nothing.
        high = np.searchsorted(along, places[queries[-1], 0] + 2 * reach, side="right")
        others = by_place[low:high]
        hits = np.zeros((len(queries), len(others)), dtype=np.int8)
        for line in range(LINES):
            hits += np.abs(places[queries, line][:, None] - places[others, line]) <= reach
        i, j = np.nonzero(hits >= needed)
        later = low + j > start + i
        i, j = queries[i[later]], others[j[later]]
        fits = (cells[i, :number] != cells[j, :number]).all(axis=1)
        if across:
            fits &= own[i] != own[j]
        i, j = i[fits], j[fits]
        linked = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= cosine
        lefts.append(i[linked])
        rights.append(j[linked])
    left, right = np.concatenate(lefts), np.concatenate(rights)
    counts = np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
    linked = counts > 0
    return pa.table({"vec_id": ids[linked], "links": counts[linked], "near": ids[_local_groups(len(ids), left, right)][linked]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Two vectors link at a cosine of at least ``cosine``, computed in double precision. Null and zero vectors
    and those with null or non-finite components link with nothing, and so do vectors of different lengths.
    Rows that repeat an id count as one vector, the largest. Rows with a null id have no links and a null
    component, and are not kept.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select("vec_id", values.alias("vector")).where(F.col("vec_id").isNotNull() & finite & (F.size(values) > 0))
    valid = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    signs, tables = plan(valid.count(), cosine)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = np.array(lists.value_lengths())
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                points = np.array(lists.take(pa.array(rows)).flatten()).reshape(len(rows), size)
                # Scaled first, so that squares of very large or small numbers stay in range.
                points = points / np.maximum(np.abs(points).max(axis=1), np.finfo(float).tiny)[:, None]
                norms = np.sqrt((points**2).sum(axis=1))
                rows, points = rows[norms > 0], points[norms > 0] / norms[norms > 0, None]
                bits = points @ directions(size, signs * tables, SEED + 1) > 0
                cells = (bits.reshape(len(rows), tables, signs) << np.arange(signs)).sum(axis=2)
                ids = batch.column(0).take(pa.array(rows))
                stops = lambda width: pa.array(np.arange(len(rows) + 1) * width, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.ListArray.from_arrays(stops(size), pa.array(points.ravel())), pa.ListArray.from_arrays(stops(tables), pa.array(cells.ravel()))],
                    names=["vec_id", "vector", "cells"],
                )

    dealt = valid.select(F.col("vec_id").cast("long"), "vector").mapInArrow(deal, "vec_id long, vector array<double>, cells array<long>")
    placed = dealt.select("*", F.size("vector").alias("size"), F.posexplode("cells").alias("number", "cell"))
    cell = ["size", "number", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    paired = (
        placed.join(blocks, cell).withColumn("own_block", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("block", F.least("own_block", "with")).withColumn("other_block", F.greatest("own_block", "with"))
        .drop("with", "blocks")
    )

    def links(table: pa.Table) -> pa.Table:
        return cell_links(table, cosine)

    found = materialize(paired.groupBy(*cell, "block", "other_block").applyInArrow(links, "vec_id long, links long, near long"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = component_labels(found.select(F.col("vec_id").alias("node")), found.select(F.col("vec_id").alias("src"), F.col("near").alias("dst")))
    linked = counts.join(groups.select(F.col("node").alias("vec_id"), "component"), "vec_id")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
