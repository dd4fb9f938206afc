"""Near-duplicate documents: an exact Jaccard join on sets of word shingles, up to connected groups.

Two documents link when their shingle sets have a Jaccard similarity of at least 3/4. The result is the
connected groups of the links, which needs only links that join different groups:

1. Documents with equal sets are one class; from here on, its smallest id stands for it.
2. Each set is ordered with frequent shingles last (by a count over all documents in a table of fixed
   size). Similar sets share a shingle within their first quarter, so only these go into the index lists.
3. Answers of a set are derived from those of a highly similar one: each set is first compared with the
   set that it meets most often at the head of, or just before it in, its lists. A set linked to another
   belongs to the same group and needs no comparison with the rest of that group.
4. Whatever lists still hold several groups are joined across groups, skipping blocks of sizes and
   positions in the sets that cannot reach the threshold. Two sets meet at the first entry that they
   share, and not again in the lists after it. The pairs that remain are compared in full.

Before a comparison in full, small sketches of both sets rule out the pairs that differ in too many
shingles. Only texts of the pairs left over move between tasks.

Steps 3 and 4 together lose no link between different groups, whatever the order of comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.config import materialize, run_folder, small_arrow_batches
from tagtrail.llm import textbytes as tb
from tagtrail.llm.packing import packed, unpack, unpacked_size
from tagtrail.llm.rows import map_texts
from tagtrail.operators.graphs import component_labels

SHINGLE_WORDS = 5
# The threshold as a fraction, so that comparisons stay in whole numbers.
SHARED, OF = 3, 4
# Counters of the frequency table, and how many times the spread by chance a frequent one is above the usual count.
COUNTERS = 1 << 22
COUNTER_BLOCKS = 16
FREQUENT = 3
# How many list entries before a shared one are looked at for an earlier meeting of two sets.
EARLIER = 4
# Sketches have a bit for each shingle at least, in words of this many bits.
WORD_BITS = 64
# Places, a prime number of them, where the ids of documents to compare leave a mark (4 MB of bits, whatever the data).
MARKS = (1 << 25) - 39
# The column of row numbers.
ROW = "_row_"


def shingle_sets(group: tb.Group) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and the text of each, by text.

    Texts with fewer words than a shingle have one shingle of all their words.
    """
    group = group.lower()
    found = tb.words(group)
    words = tb.word_hashes(group, found)
    hashes = tb.window_hashes(words, SHINGLE_WORDS)
    text = found.text[: len(hashes)]
    whole = text == found.text[SHINGLE_WORDS - 1 :][: len(hashes)]
    hashes, text = hashes[whole], text[whole]
    firsts = np.cumsum(found.counts) - found.counts
    short = [
        (tb.window_hashes(words[firsts[i] : firsts[i] + found.counts[i]], int(found.counts[i]))[0] ^ np.uint64(found.counts[i]), i)
        for i in np.flatnonzero((found.counts > 0) & (found.counts < SHINGLE_WORDS))
    ]
    if short:
        hashes = np.append(hashes, np.array([h for h, _ in short], dtype=np.uint64))
        text = np.append(text, np.array([i for _, i in short], dtype=text.dtype))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
    return hashes[first], text[first]


def frequency_table(docs: DataFrame) -> np.ndarray:
    """Counts of documents by shingle, hashed to COUNTERS counters (32 MB, whatever the data)."""
    block = COUNTERS // COUNTER_BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for group in tb.groups(batch.column(0)):
                hashes, _ = shingle_sets(group)
                np.add.at(counts, (hashes % np.uint64(COUNTERS)).astype(np.int64), 1)
        if counts.any():
            yield blocks_of({i: counts[i * block : (i + 1) * block] for i in range(COUNTER_BLOCKS)})

    def blocks_of(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        # Counts of one task are small numbers, which take little room between tasks when compressed.
        packed_counts = [pa.compress(b.tobytes(), codec="zstd", asbytes=True) for b in blocks.values()]
        return pa.RecordBatch.from_pydict({"block": pa.array(list(blocks), pa.int32()), "counts": pa.array(packed_counts, pa.binary())})

    def read(counts: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(counts, decompressed_size=8 * block, codec="zstd"), dtype=np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[number] = sums.get(number, 0) + read(counts)
        if sums:
            yield blocks_of(sums)

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "block int, counts binary")
    sums = parts.repartition(COUNTER_BLOCKS, "block").mapInArrow(add, "block int, counts binary")
    total = np.zeros(COUNTERS, dtype=np.int64)
    for row in sums.collect():
        total[row["block"] * block : (row["block"] + 1) * block] = read(row["counts"])
    return total


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    """0 for ordinary counters, and one more for each doubling beyond FREQUENT times the spread by chance.

    Many rare shingles share a counter, and their number varies by about its square root. What a common shingle
    adds grows in step with the documents, so it stands out the more, the more documents there are.
    """
    usual = max(float(np.median(counts)), 1.0)
    beyond = (counts - usual) / (FREQUENT * np.sqrt(usual))
    return np.ceil(np.log2(np.maximum(beyond, 1.0))).astype(np.uint8)


def parity_sketches(hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Bits that tell, for each text, whether an odd number of its shingles falls on them.

    A shingle that only one of two sets has changes one bit, so sets differ in at least as many shingles
    as their sketches do in bits. The number of words is a power of two that follows the size of the set.
    """
    words = 1 << np.ceil(np.log2(np.maximum(sizes / WORD_BITS, 1))).astype(np.int64)
    stops = np.append(0, np.cumsum(words))
    bits = (hashes % (words[text] * WORD_BITS).astype(np.uint64)).astype(np.int64) + stops[text] * WORD_BITS
    odd = (np.bincount(bits, minlength=stops[-1] * WORD_BITS) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.packbits(odd, bitorder="little").view(np.int64)))


def signatures(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, two sums that tell sets apart, the leading quarter of each ordered set, and its sketch."""
    # The classes are one table of fixed size.
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def run(column: pa.Array) -> Iterator[tuple[int, int, dict[str, pa.Array]]]:
        for group in tb.groups(column):
            hashes, text = shingle_sets(group)
            sizes = np.bincount(text, minlength=group.size)
            stops = np.append(0, np.cumsum(sizes))

            def sums(salt: int) -> np.ndarray:
                return np.diff(np.append(np.uint64(0), np.cumsum(tb.mix(hashes ^ np.uint64(salt)), dtype=np.uint64))[stops]).view(np.int64)

            order = np.lexsort((hashes, shared.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)], text))
            place = np.arange(len(hashes)) - stops[:-1][text]
            leading = np.where(sizes > 0, sizes - (sizes * SHARED + OF - 1) // OF + 1, 0)
            in_prefix = place < leading[text]
            prefix = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(leading)), pa.int32()), pa.array(hashes[order][in_prefix].view(np.int64)))
            yield group.first, group.first + group.size, {
                "n_shingles": pa.array(sizes.astype(np.int64)), "sum1": pa.array(sums(1)), "sum2": pa.array(sums(2)), "prefix": prefix,
                "sketch": parity_sketches(hashes, text, sizes),
            }

    return map_texts(docs, "text", run, "n_shingles long, sum1 long, sum2 long, prefix array<long>, sketch array<long>", ["doc_id"])


def _pair_runs(left: pa.Array, right: pa.Array) -> Iterator[tuple[int, int]]:
    """First and last row + 1 of runs of packed pairs with about GROUP_BYTES of text each."""
    start, size = 0, 0
    for row, pair in enumerate(zip(left, right)):
        own = sum(map(unpacked_size, pair))
        if row > start and size + own > tb.GROUP_BYTES:
            yield start, row
            start, size = row, 0
        size += own
    if start < len(left):
        yield start, len(left)


def are_similar(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Whether the shingle sets of each pair of packed texts reach the threshold."""
    n = len(left)
    texts = pa.array([unpack(p).decode("utf-8", "replace") for side in (left, right) for p in side], pa.large_string())
    hashes, text = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for group in tb.groups(texts):
        found, owner = shingle_sets(group)
        hashes.append(found)
        text.append(owner + group.first)
    shingles, pair = np.concatenate(hashes), np.concatenate(text) % n
    order = np.lexsort((shingles, pair))
    shingles, pair = shingles[order], pair[order]
    # Each side holds a shingle once, so equal neighbours are one shared shingle.
    twice = (shingles[1:] == shingles[:-1]) & (pair[1:] == pair[:-1])
    shared = np.bincount(pair[1:][twice], minlength=n)
    union = np.bincount(pair, minlength=n) - shared
    return (OF * shared >= SHARED * union) & (shared > 0)


def pairs_within_reach(signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of similar sizes without those whose sketches in ``signed`` differ too much for the threshold."""

    def halved(sketch: Column, other: Column) -> Column:
        # Sets of similar size have sketches of equal length, or one of twice the length; its halves are laid together.
        half = F.size(other)
        folded = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > half, folded).otherwise(sketch)

    left = signed.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("left"))
    right = signed.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("right"))
    unlike = F.zip_with(halved(F.col("left"), F.col("right")), halved(F.col("right"), F.col("left")), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(unlike, F.lit(0), lambda total, bits: total + bits)
    both = pairs.join(left, "a").join(right, "b")
    return both.where((OF + SHARED) * differing <= (OF - SHARED) * (F.col("n") + F.col("m"))).select("a", "b")


def documents_in_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``docs`` without most of those that are in none of the ``pairs`` (a, b), found without moving any text."""

    def placed(rows: DataFrame) -> DataFrame:
        place = f"pmod(doc_id, {MARKS})"
        return rows.selectExpr("*", f"{place} div {WORD_BITS} as word", f"shiftleft(1L, cast({place} % {WORD_BITS} as int)) as bit")

    marks = placed(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))).groupBy("word").agg(F.bit_or("bit").alias("marks"))
    # The table of marks never has more than MARKS / WORD_BITS rows.
    return placed(docs).join(F.broadcast(marks), "word").where(F.col("marks").bitwiseAND(F.col("bit")) != 0).select(*docs.columns)


def similar_pairs(docs: DataFrame, signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) of ``docs`` that have similar enough shingle sets.

    Compressed texts take less room between tasks than their sets, so the sets are made where pairs meet.
    """
    pairs = materialize(pairs_within_reach(signed, pairs))
    texts = packed(documents_in_pairs(docs, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _pair_runs(batch.column(2), batch.column(3)):
                rows = batch.slice(start, stop - start)
                yield rows.select(["a", "b"]).filter(pa.array(are_similar(rows.column(2), rows.column(3))))

    left = texts.select(F.col("doc_id").alias("a"), F.col("packed").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("packed").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return both.mapInArrow(run, "a long, b long")


def _sizes_fit(n: str, m: str):
    return (OF * F.col(n) >= SHARED * F.col(m)) & (OF * F.col(m) >= SHARED * F.col(n))


def _index_lists(entries: DataFrame) -> DataFrame:
    """List entries that are not alone in their list, with the first set of the list and the one before."""
    in_order = Window.partitionBy("shingle").orderBy("doc_id")
    lists = entries.select(
        "*", F.first("doc_id").over(in_order).alias("head"), F.first("n").over(in_order).alias("head_n"),
        F.lag("doc_id").over(in_order).alias("previous"), F.lag("n").over(in_order).alias("previous_n"), F.lead("doc_id").over(in_order).alias("next"),
    ).where(F.col("previous").isNotNull() | F.col("next").isNotNull())
    return lists.select(
        "doc_id", "n", "place", "shingle", F.when(_sizes_fit("n", "head_n"), F.col("head")).alias("head"),
        F.when(_sizes_fit("n", "previous_n"), F.col("previous")).alias("previous"),
    )


def _likely_partners(lists: DataFrame) -> DataFrame:
    """For each set the one that it meets most often first in, or just before it in, its lists."""
    met = lists.select(F.col("doc_id").alias("a"), F.explode(F.array("head", "previous")).alias("b")).where("a != b")
    times = met.groupBy("a", "b").agg(F.count("*").alias("times"))
    return times.groupBy("a").agg(F.max(F.struct("times", F.negative("b").alias("b"))).alias("best")).select("a", F.negative("best.b").alias("b"))


def _pairs_across(lists: DataFrame) -> DataFrame:
    """Pairs of sets in different groups whose list entries allow enough shared shingles.

    A pair meets at the first entry that both sets have, since nothing that they share comes before it. Later entries
    are passed over where one of the entries just before is shared too.
    """
    one_list = Window.partitionBy("shingle")
    rows = lists.select("*", F.min("group").over(one_list).alias("low"), F.max("group").over(one_list).alias("high")).where("low < high")
    before = Window.partitionBy("doc_id").orderBy("place").rowsBetween(-EARLIER, -1)
    rows = rows.withColumn("earlier", F.collect_list("shingle").over(before))
    # Sizes fall into blocks by factors of 4/3; the smaller set of a pair looks into its own block and the next.
    def block(size: Column) -> Column:
        return F.floor(F.log(size) / F.log(F.lit(OF / SHARED))).cast("int")

    blocks = F.sequence(block(F.col("n")), block(F.floor(F.col("n") * OF / SHARED)))
    left = rows.select("shingle", F.col("doc_id").alias("a"), "n", "place", F.col("group").alias("g"), "earlier", F.explode(blocks).alias("block"))
    right = rows.select("shingle", F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("place").alias("position"), F.col("group").alias("h"), F.col("earlier").alias("others"), block(F.col("n")).alias("block"))
    needed = F.ceil(F.lit(SHARED) * (F.col("n") + F.col("m")) / F.lit(SHARED + OF))
    in_order = (F.col("n") < F.col("m")) | ((F.col("n") == F.col("m")) & (F.col("a") < F.col("b")))
    from_here = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("position"))
    first = (from_here >= needed) & ~F.arrays_overlap("earlier", "others")
    met = left.join(right, ["shingle", "block"]).where(in_order & (F.col("g") != F.col("h")) & _sizes_fit("n", "m") & first)
    return met.select("a", "b").distinct()


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in column ``ROW``, written once so that the numbers stay."""
    path = run_folder(docs.sparkSession, "numbered_rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``; others are ignored).

    ``component_id`` is the smallest id reachable over links, the document itself included. Words are
    lower-cased in A to Z. Documents without words link with nothing, and null texts have no words. Rows
    with a null id get a null component. Rows that repeat an id share the component.
    """
    with small_arrow_batches(docs.sparkSession):
        return _groups_of_rows(docs.select("doc_id", "text"))


def _groups_of_rows(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicate_groups` of ``docs`` with the columns ``doc_id, text`` alone."""
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return _groups_of_single_rows(docs)
    # Each row is compared by its own text; then the groups that share an id become one.
    rows = numbered_rows(docs)
    number = F.when(F.col("doc_id").isNotNull(), F.col(ROW))
    found = _groups_of_single_rows(rows.select(number.alias("doc_id"), "text")).toDF(ROW, "n_shingles", "group")
    found = materialize(found.join(rows.select(ROW, "doc_id"), ROW, "left").select("doc_id", "n_shingles", "group"))
    members = found.where(F.col("doc_id").isNotNull()).select("doc_id", "group").distinct()
    firsts = members.groupBy("group").agg(F.min("doc_id").alias("first"))
    edges = members.join(firsts, "group").select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))
    whole = component_labels(members.select(F.col("doc_id").alias("node")), edges).toDF("doc_id", "component_id")
    return found.select("doc_id", "n_shingles").join(whole, "doc_id", "left")


def _groups_of_single_rows(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicate_groups` of ``docs`` in which no two rows have the same id."""
    root = run_folder(docs.sparkSession, "near_duplicates")
    signed = materialize(signatures(docs, frequency_classes(frequency_table(docs))))
    known = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    same = ["n_shingles", "sum1", "sum2"]
    classes = known.groupBy(*same).agg(F.min("doc_id").alias("first"))
    members = materialize(known.select("doc_id", *same).join(classes, same).select("doc_id", "first"))
    # Copies shrink to one row before they move.
    sets = known.groupBy(*same).agg(F.min(F.struct("doc_id", "prefix")).alias("set"))
    entries = sets.select("set.doc_id", F.col("n_shingles").alias("n"), F.posexplode("set.prefix").alias("place", "shingle"))
    _index_lists(entries).write.parquet(f"{root}/lists")
    lists = docs.sparkSession.read.parquet(f"{root}/lists")

    nodes = lists.select(F.col("doc_id").alias("node")).distinct()
    links = materialize(similar_pairs(docs, signed, _likely_partners(lists)))
    groups = component_labels(nodes, links.toDF("src", "dst")).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    more = similar_pairs(docs, signed, _pairs_across(lists.drop("head", "previous").join(groups, "doc_id")))

    edges = links.union(more).union(members.select("doc_id", "first").where(F.col("doc_id") != F.col("first"))).toDF("src", "dst")
    whole = component_labels(members.select(F.col("doc_id").alias("node")), edges).select(F.col("node").alias("doc_id"), "component")
    return signed.select("doc_id", "n_shingles").join(whole, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
