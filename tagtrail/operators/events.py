"""Events found for keywords: hits from recorded pages or term search, and their keys.

A *hit* is one (keyword, event) pair. The report groups hits by keyword and
by the **event's** day and city; the log contributes only the keyword list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.dates import utc_day
from tagtrail.functions.text import ASCII_SPACE, search_terms

HIT_FIELDS = ["name", "description", "attending_count", "start_time"]
HIT_COLUMNS = ["keyword", "event_id", *HIT_FIELDS, "day", "city"]


def event_city(city) -> F.Column:
    """City key: the stored city, ``'unknown'`` when place, location or city is null."""
    return F.coalesce(city, F.lit("unknown"))


def with_event_keys(events: DataFrame, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Replace the raw ``city`` by the city key and add the ``day`` key of the start time."""
    return events.withColumn("day", utc_day(F.col("start_time"), pattern)).withColumn(
        "city", event_city(F.col("city"))
    )


def catalogue_events(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows with the raw city flattened out of ``place``."""
    return catalogue.select(
        "event_id", *HIT_FIELDS, F.col("place.location.city").alias("city")
    )


def derive_event_day(catalogue: DataFrame, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """event_id, day: start time in UTC with ``pattern``; 1990-01-01 when missing."""
    return catalogue.select("event_id", utc_day(F.col("start_time"), pattern).alias("day"))


def default_event_city(catalogue: DataFrame) -> DataFrame:
    """event_id, city: the stored city as is, or 'unknown'."""
    return catalogue.select("event_id", event_city(F.col("place.location.city")).alias("city"))


def latest_page_hits(found: DataFrame, keywords: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per (keyword, event_id) of a log keyword, from its latest fetch.

    ``found`` is the flattened search pages. Keywords match exactly and
    case-sensitively; the result keeps ``fetched_at`` and the raw ``city``.
    ``fields`` narrows the carried event fields (default: all), so a job that
    needs no description does not shuffle it (Parquet still reads each event
    struct whole, since skipping null events needs the struct).
    """
    fields = HIT_FIELDS if fields is None else fields
    relevant = found.where(F.col("event_id").isNotNull()).join(keywords, "keyword", "left_semi")
    latest = F.max_by(F.struct("fetched_at", *fields, "city"), F.col("fetched_at")).alias("h")
    return relevant.groupBy("keyword", "event_id").agg(latest).select("keyword", "event_id", "h.*")


def hits_from_pages(found: DataFrame, keywords: DataFrame, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """keyword, event_id, name, description, attending_count, start_time, day, city."""
    return with_event_keys(latest_page_hits(found, keywords), pattern).select(*HIT_COLUMNS)


def search_events(keywords: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue events whose name and description hold every term of a keyword.

    Planned like an inverted-index intersection, never as a scan of keywords
    against events and never as every (keyword, event) pair sharing some
    term, which a common term would blow up:

    1. each event is exploded to its distinct (event_id, term) rows and each
       term's event count is aggregated;
    2. each keyword keeps its rarest term; a keyword with a term no event
       holds is dropped, as is a keyword without terms;
    3. candidates are the events holding that rarest term (equi-join on term);
    4. each candidate's keyword terms are checked against the event's terms
       with an equi-join on (event_id, term), and the pair matches when all
       of them are found.

    Columns: keyword, event_id, name, description, attending_count, start_time, city.
    """
    keyword_terms = keywords.select("keyword", F.explode(search_terms(F.col("keyword"))).alias("term"))
    text = F.concat_ws(" ", F.col("name"), F.col("description"))
    event_terms = catalogue.select("event_id", F.explode(search_terms(text)).alias("term"))
    frequency = event_terms.groupBy("term").agg(F.count("*").alias("events"))
    rarest = (
        keyword_terms.join(frequency, "term", "left")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("terms"),
            F.count("events").alias("held"),
            F.min_by("term", F.struct("events", "term")).alias("term"),
        )
        .where(F.col("held") == F.col("terms"))
        .select("keyword", "term")
    )
    candidates = rarest.join(event_terms, "term").select("keyword", "event_id")
    checks = candidates.select(
        "keyword", "event_id", F.explode(search_terms(F.col("keyword"))).alias("term")
    ).join(event_terms, ["event_id", "term"], "left_semi")
    found = checks.groupBy("keyword", "event_id").agg(F.count("*").alias("found"))
    matches = found.where(F.col("found") == F.size(search_terms(F.col("keyword"))))
    return matches.select("keyword", "event_id").join(catalogue_events(catalogue), "event_id").select(
        "keyword", "event_id", *HIT_FIELDS, "city"
    )


def hits_from_search(keywords: DataFrame, catalogue: DataFrame, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Search hits with the event day and city keys the report groups by."""
    return with_event_keys(search_events(keywords, catalogue), pattern).select(*HIT_COLUMNS)


def events_by_keyword(keywords: DataFrame, hits: DataFrame) -> DataFrame:
    """keyword, events: each keyword's hits nested and sorted by event_id; empty when none."""
    nested = hits.select(
        "keyword",
        F.struct("event_id", "name", "attending_count", "day", "city").alias("event"),
    )
    joined = keywords.join(nested, "keyword", "left")
    return joined.groupBy("keyword").agg(F.array_sort(F.collect_list("event")).alias("events"))


def flatten_events_by_keyword(nested: DataFrame) -> DataFrame:
    """Inverse of :func:`events_by_keyword`: one row per keyword and event; empty lists vanish."""
    return nested.select("keyword", F.inline("events"))


def visitors_by_keyword_day_city(hits: DataFrame) -> DataFrame:
    """keyword, day, city, total_visitors: declared counts summed in 64 bits, null as 0."""
    return hits.groupBy("keyword", "day", "city").agg(
        F.sum(F.coalesce(F.col("attending_count"), F.lit(0).cast("bigint"))).alias("total_visitors")
    )


def keyword_visitor_totals(hits: DataFrame) -> DataFrame:
    """keyword, events, total_visitors over all days and cities."""
    return hits.groupBy("keyword").agg(
        F.count("*").alias("events"),
        F.sum(F.coalesce(F.col("attending_count"), F.lit(0).cast("bigint"))).alias("total_visitors"),
    )


def city_event_visitors(page_hits: DataFrame, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """day, city, events, total_visitors counting each found event once.

    ``page_hits`` comes from :func:`latest_page_hits`; an event found under
    several keywords takes the fields of its latest fetch.
    """
    latest = F.max_by(F.struct("start_time", "city", "attending_count"), F.col("fetched_at")).alias("e")
    per_event = page_hits.groupBy("event_id").agg(latest).select("event_id", "e.*")
    keyed = with_event_keys(per_event, pattern)
    return keyed.groupBy("day", "city").agg(
        F.count("*").alias("events"),
        F.sum(F.coalesce(F.col("attending_count"), F.lit(0).cast("bigint"))).alias("total_visitors"),
    )


def search_vs_recorded(keywords: DataFrame, searched: DataFrame, recorded: DataFrame) -> DataFrame:
    """keyword, both, search_only, pages_only: overlap of the two hit sets per keyword."""
    s = searched.select("keyword", "event_id", F.lit(True).alias("in_s")).distinct()
    p = recorded.select("keyword", "event_id", F.lit(True).alias("in_p")).distinct()
    both = s.join(p, ["keyword", "event_id"], "full_outer")
    counts = both.groupBy("keyword").agg(
        F.count(F.when(F.col("in_s") & F.col("in_p"), 1)).alias("both"),
        F.count(F.when(F.col("in_s") & F.col("in_p").isNull(), 1)).alias("search_only"),
        F.count(F.when(F.col("in_p") & F.col("in_s").isNull(), 1)).alias("pages_only"),
    )
    zero = F.lit(0).cast("bigint")
    return keywords.join(counts, "keyword", "left").select(
        "keyword",
        F.coalesce("both", zero).alias("both"),
        F.coalesce("search_only", zero).alias("search_only"),
        F.coalesce("pages_only", zero).alias("pages_only"),
    )


def upcoming_local_events(traffic: DataFrame, hits: DataFrame, days: int = 7) -> DataFrame:
    """day, city, keyword, event_id, name, days_ahead, attending_count: found events near the traffic of a day.

    ``traffic`` has distinct ``day`` (yyyyMMdd), ``city`` and ``keyword``. An event belongs to the traffic of its
    keyword in its city on its UTC start day and the ``days - 1`` days before. Event cities are cut at their
    first white space, as the city dictionary does. Each event is dealt to the days it belongs to, so that day, city and
    keyword are all keys of one join, and a common keyword does not meet all of its events.
    """
    start = F.date_from_unix_date(F.floor(F.unix_seconds("start_time") / 86400).cast("int"))
    placed = hits.where(F.col("start_time").isNotNull() & (F.col("city") != "unknown")).select(
        "keyword", "event_id", "name", "attending_count", F.split("city", ASCII_SPACE)[0].alias("city"),
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda ahead: F.date_sub(start, ahead))).alias("days_ahead", "date"),
    )
    dated = traffic.where(F.col("day").rlike("^[0-9]{8}$")).withColumn("date", F.try_to_date("day", "yyyyMMdd"))
    return dated.join(placed, ["date", "city", "keyword"]).select(
        "day", "city", "keyword", "event_id", "name", "days_ahead", "attending_count"
    )
