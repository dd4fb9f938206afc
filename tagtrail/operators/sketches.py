"""Approximate counts in bounded memory.

* Distinct counts use HyperLogLog sketches (Spark's ``hll_sketch_agg``):
  each keyword set or event is sketched once and groups union the sketches
  of their members, so no group ever expands member lists row by row.
* Heavy guests use Misra-Gries summaries (Agarwal et al., "Mergeable
  Summaries", 2012): every partition keeps at most ``capacity`` counters,
  summaries merge by addition, and the total of the decrements bounds the
  error of every estimate.
* Daily keyword mentions use a Count-Min sketch (Cormode and Muthukrishnan,
  2005) stored as rows ``(day, row, bucket, total)``; its size per day is at
  most ``depth x width`` cells whatever the number of keywords.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.config import materialize
from tagtrail.operators.ranking import top_n

# log2 of the number of HLL buckets: a relative standard error near 1.6%.
HLL_LG_K = 12


def sketch_value(col: str) -> F.Column:
    """The value fed to a sketch: prefixed, because the sketch library skips empty strings."""
    return F.concat(F.lit("v:"), F.col(col))


def sketch_keyword_sets(keyword_latest: DataFrame) -> DataFrame:
    """tags_id, sketch: one HLL sketch of the keywords of each set."""
    exploded = keyword_latest.select("tags_id", F.explode("keywords").alias("keyword"))
    return exploded.groupBy("tags_id").agg(F.hll_sketch_agg(sketch_value("keyword"), HLL_LG_K).alias("sketch"))


def approx_distinct_keywords_by_day_city(
    log: DataFrame, keyword_latest: DataFrame, city_latest: DataFrame
) -> DataFrame:
    """day, city, keywords_estimate: estimated size of each day-city keyword union.

    Groups are those of the keywords-by-day-and-city report; groups without
    keywords estimate exactly 0.
    """
    combos = log.select("day", "city_id", "tags_id").distinct()
    named = combos.join(city_latest, "city_id", "left").join(sketch_keyword_sets(keyword_latest), "tags_id", "left")
    unions = named.groupBy("day", "city").agg(F.hll_union_agg("sketch", True).alias("u"))
    estimate = F.coalesce(F.hll_sketch_estimate("u"), F.lit(0)).cast("double")
    return unions.select("day", "city", estimate.alias("keywords_estimate"))


def approx_distinct_guests_by_keyword(hits: DataFrame, attendance: DataFrame) -> DataFrame:
    """keyword, guests_estimate: estimated distinct non-null guest ids over each keyword's events.

    Keywords appear when at least one of their events lists a guest entry.
    """
    per_event = attendance.groupBy("event_id").agg(F.hll_sketch_agg(sketch_value("attendee_id"), HLL_LG_K).alias("sketch"))
    joined = hits.select("keyword", "event_id").distinct().join(per_event, "event_id")
    unions = joined.groupBy("keyword").agg(F.hll_union_agg("sketch", True).alias("u"))
    return unions.select("keyword", F.hll_sketch_estimate("u").cast("double").alias("guests_estimate"))


def misra_gries_summarizer(keys: list[str], capacity: int):
    """A ``mapInPandas`` function summarizing weighted rows ``keys + [w]`` of one partition.

    It keeps at most ``capacity`` counters and yields them (``kind='item'``)
    plus one row with the partition's total decrement (``kind='decrement'``).
    The function is self-contained (it needs only pandas), so executors can
    run it without this package installed.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        decrement = 0
        for batch in batches:
            counted = batch.groupby(keys, dropna=False, sort=False)["w"].sum().reset_index().rename(columns={"w": "c"})
            if summary is not None:
                counted = pd.concat([summary, counted], ignore_index=True)
                counted = counted.groupby(keys, dropna=False, sort=False)["c"].sum().reset_index()
            summary = counted
            if len(summary) > capacity:
                cut = summary["c"].nlargest(capacity + 1).iloc[-1]
                decrement += int(cut)
                summary["c"] = summary["c"] - cut
                summary = summary[summary["c"] > 0]
        if summary is None:
            summary = pd.DataFrame({**{k: pd.Series([], dtype=object) for k in keys}, "c": pd.Series([], dtype="int64")})
        items = summary.assign(kind="item")
        mark = pd.DataFrame({**{k: [None] for k in keys}, "c": [decrement], "kind": ["decrement"]})
        yield pd.concat([items, mark], ignore_index=True).astype({"c": "int64"})

    return summarize


def approx_top_guests(weighted: DataFrame, n: int = 20, capacity: int = 2000) -> DataFrame:
    """rank, attendee_id, attendee_name, occurrences_estimate for the n heaviest guests.

    ``weighted`` holds ``attendee_id, attendee_name, w``. Estimates are the
    merged counters plus the total decrement, so they never fall below the
    exact count and exceed it by at most ``N / (capacity + 1)``.
    """
    keys = ["attendee_id", "attendee_name"]
    schema = "attendee_id string, attendee_name string, c bigint, kind string"
    # Counters and decrements belong together, so both come from one run of the summaries.
    summaries = materialize(weighted.select(*keys, "w").mapInPandas(misra_gries_summarizer(keys, capacity), schema))
    decrement = summaries.where(F.col("kind") == "decrement").agg(F.sum("c")).scalar()
    merged = summaries.where(F.col("kind") == "item").groupBy(*keys).agg(F.sum("c").alias("c"))
    estimated = merged.select(*keys, (F.col("c") + decrement).alias("occurrences_estimate"))
    order = [F.desc("occurrences_estimate"), F.asc_nulls_first("attendee_id"), F.asc_nulls_first("attendee_name")]
    return top_n(estimated, order, n).select("rank", *keys, "occurrences_estimate")


def count_min_estimates(items: DataFrame, group: str, key: str, weight: str, depth: int = 6, width: int = 16384) -> DataFrame:
    """``group, key, estimate`` for every distinct (group, key) of ``items``, from a Count-Min sketch.

    The sketch holds per group and row the weight total of each bucket; an
    estimate is the smallest of its ``depth`` buckets, so it never falls
    below the true total and exceeds it by about ``total / width`` at most
    in each row, with independent rows making larger errors unlikely.
    """
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    hashed = items.select(group, key, weight, rows)
    bucket = F.pmod(F.xxhash64(F.col("row"), F.col(key)), F.lit(width)).alias("bucket")
    cells = hashed.select(group, key, "row", bucket, weight)
    sketch = cells.groupBy(group, "row", "bucket").agg(F.sum(weight).alias("total"))
    keys = cells.select(group, key, "row", "bucket").distinct()
    looked_up = keys.join(sketch, [group, "row", "bucket"])
    return looked_up.groupBy(group, key).agg(F.min("total").alias("estimate"))
