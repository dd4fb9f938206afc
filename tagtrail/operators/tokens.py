"""Description word histograms, their merge per group and the top words.

Words keep case and punctuation and there is no stop list. Counts are
aggregated as ``(group, token, n)`` rows, so partial aggregation merges
histograms before the shuffle, and the top-k cut happens only after merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.config import materialize
from tagtrail.functions.text import description_words, search_terms

GROUP = ["keyword", "day", "city"]
TOKEN_ENTRY = "array<struct<token:string,n:bigint>>"


def word_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, token, n: words of each row's ``description`` added up per key."""
    words = df.select(*keys, F.explode(description_words(F.col("description"))).alias("token"))
    return words.groupBy(*keys, "token").agg(F.count("*").alias("n"))


def event_token_counts(catalogue: DataFrame) -> DataFrame:
    """event_id, token, n: the word histogram of each catalogue description."""
    return word_counts(catalogue, ["event_id"])


def merge_token_counts(hits: DataFrame) -> DataFrame:
    """keyword, day, city, token, n: histograms of a group's hits added word by word."""
    return word_counts(hits, GROUP)


def merge_event_token_counts(hits: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Same as :func:`merge_token_counts` when each event has one description.

    Each event is tokenized once and its histogram joined to its hits by
    ``event_id``, so an event found by many keywords is not re-split.
    """
    joined = hits.select(*GROUP, "event_id").join(token_counts, "event_id")
    return joined.groupBy(*GROUP, "token").agg(F.sum("n").alias("n"))


def top_tokens(merged: DataFrame, k: int = 10, group: list[str] | None = None) -> DataFrame:
    """``group``, rank, token, n: the k most frequent words per group, ties by token.

    The filter on ``row_number`` lets Spark cut each partition to k rows per
    group before the shuffle (``WindowGroupLimit``).
    """
    group = group or GROUP
    order = Window.partitionBy(*group).orderBy(F.desc("n"), F.asc("token"))
    ranked = merged.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(*group, "rank", "token", "n")


def keyword_event_report(visitors: DataFrame, top: DataFrame) -> DataFrame:
    """keyword, day, city, total_visitors, top_tokens (ordered list of token and n).

    Groups whose events have no words keep an empty list.
    """
    folded = top.groupBy(*GROUP).agg(F.array_sort(F.collect_list(F.struct("rank", "token", "n"))).alias("t"))
    entries = F.transform("t", lambda e: F.struct(e["token"].alias("token"), e["n"].alias("n")))
    return visitors.join(folded, GROUP, "left").select(
        *GROUP,
        "total_visitors",
        F.coalesce(entries, F.array().cast(TOKEN_ENTRY)).alias("top_tokens"),
    )


def report_as_map(report: DataFrame) -> DataFrame:
    """The report with its top words as a token-to-count map."""
    return report.select(
        *GROUP,
        "total_visitors",
        F.map_from_entries("top_tokens").cast("map<string,bigint>").alias("token_map"),
    )


def global_top_tokens(token_counts: DataFrame, k: int = 100) -> DataFrame:
    """rank, token, n: the k most frequent words over the given event histograms."""
    totals = token_counts.groupBy("token").agg(F.sum("n").alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc("token"))
    ranked = totals.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("rank", "token", "n")


def distinctive_words(hits: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """keyword, rank, term, events, score: the k terms that set a keyword's events apart from the other found events.

    ``hits`` has distinct ``keyword, event_id``. Terms are those of the search, once per event. ``score`` is the number
    of the keyword's events that hold the term, times the logarithm of all found events over those that hold it.
    """
    found = catalogue.join(hits.select("event_id").distinct(), "event_id", "left_semi")
    terms = materialize(found.select("event_id", search_terms(F.col("description")).alias("terms")).where(F.size("terms") > 0))
    opened = terms.select("event_id", F.explode("terms").alias("term"))
    found_in = opened.groupBy("term").agg(F.count("*").alias("df"))
    counts = hits.select("keyword", "event_id").join(opened, "event_id").groupBy("keyword", "term").agg(F.count("*").alias("events"))
    score = F.round(F.col("events") * F.ln(terms.agg(F.count("*")).scalar() / F.col("df")), 6)
    scored = counts.join(found_in, "term").withColumn("score", score)
    order = Window.partitionBy("keyword").orderBy(F.desc("score"), F.asc("term"))
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("keyword", "rank", "term", "events", "score")
