"""Impression log: parsing, enrichment and the log-side reports.

Log ids are located from the end of a line, because the user agent before
them may hold any number of tokens. Reports that do not need single lines
first reduce the log to distinct ``(day, city_id, tags_id)`` combinations or
to distinct-line counts per combination; partial aggregation then collapses
the hot keyword-set ids and cities before anything is shuffled, and the
dictionary lookups run on that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.config import materialize
from tagtrail.functions.text import integer_text, keep_valid, line_digest, split_fields


def classify_log_lines(lines: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """Every log line with its parsed fields and a reject ``reason`` (null when valid).

    ``more`` names further columns, made from the array ``f`` of the line's tokens.

    Reasons, first failing test first: ``too_few_tokens`` (under 15),
    ``bad_timestamp`` (token 1 under 8 characters), ``bad_city_id`` (15th
    token from the end), ``bad_keyword_set_id`` (2nd token from the end).
    """
    # The fields come out of a one-row generator so that filters on the
    # validity test are not pushed below it, which would repeat the split
    # once per use of a field.
    fields = lines.select(
        "source_file", "line_no", "line", F.explode(F.array(split_fields(F.col("line")))).alias("f")
    )
    stamp = F.try_element_at("f", F.lit(2))
    city_id = integer_text(F.try_element_at("f", F.lit(-15)), 32)
    tags_id = integer_text(F.try_element_at("f", F.lit(-2)), 64)
    reason = (
        F.when(F.size("f") < 15, F.lit("too_few_tokens"))
        .when(F.length(stamp) < 8, F.lit("bad_timestamp"))
        .when(city_id.isNull(), F.lit("bad_city_id"))
        .when(tags_id.isNull(), F.lit("bad_keyword_set_id"))
    )
    return fields.select(
        "source_file",
        "line_no",
        "line",
        F.substring(stamp, 1, 8).alias("day"),
        city_id.alias("city_id"),
        tags_id.alias("tags_id"),
        reason.alias("reason"),
        *[column.alias(name) for name, column in (more or {}).items()],
    )


def parse_log_lines(
    lines: DataFrame, keep_line: bool = False, on_malformed: str = "drop", more: dict[str, Column] | None = None
) -> DataFrame:
    """Valid log lines: source_file, line_no, day, city_id, tags_id (plus ``line`` and ``more`` on request).

    The day is the first 8 characters of token 1 and is never checked as a
    date. Malformed lines are set aside (``on_malformed='drop'``) or stop
    the job (``'fail'``).
    """
    cols = ["source_file", "line_no", "day", "city_id", "tags_id"] + (["line"] if keep_line else []) + list(more or {})
    return keep_valid(classify_log_lines(lines, more), on_malformed).select(*cols)


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Malformed log lines: source, source_file, line_no, line, reason."""
    c = classify_log_lines(lines)
    return c.where(F.col("reason").isNotNull()).select(
        F.lit("log").alias("source"), "source_file", "line_no", "line", "reason"
    )


def enrich_log(log: DataFrame, keyword_latest: DataFrame, city_latest: DataFrame) -> DataFrame:
    """Each parsed line with its keyword set and city name; unknown ids give nulls.

    Both lookups are many-to-one left joins on tables with one row per id,
    so a line is never lost or repeated.
    """
    return log.join(keyword_latest, "tags_id", "left").join(city_latest, "city_id", "left")


def keywords_by_day_city(log: DataFrame, keyword_latest: DataFrame, city_latest: DataFrame, *also_by: str) -> DataFrame:
    """day, city, keywords: union of the lines' keyword sets per log day and city name.

    Columns of ``log`` named in ``also_by`` divide the groups further and come first in the result.
    Lines without keywords still form their group (with an empty array); a
    null city is its own group. Sets are exploded before ``collect_set`` so a
    group never buffers duplicates.
    """
    combos = log.select(*also_by, "day", "city_id", "tags_id").distinct()
    named = combos.join(city_latest, "city_id", "left").join(keyword_latest, "tags_id", "left")
    pairs = named.select(*also_by, "day", "city", F.explode_outer("keywords").alias("keyword"))
    return pairs.groupBy(*also_by, "day", "city").agg(F.array_sort(F.collect_set("keyword")).alias("keywords"))


def referenced_keyword_sets(log: DataFrame, keyword_latest: DataFrame) -> DataFrame:
    """Dictionary sets whose id occurs on at least one valid log line."""
    return keyword_latest.join(log.select("tags_id").distinct(), "tags_id", "left_semi")


def distinct_keywords(log: DataFrame, keyword_latest: DataFrame) -> DataFrame:
    """keyword: the distinct keywords the log refers to; unreferenced entries are left out."""
    used = referenced_keyword_sets(log, keyword_latest)
    return used.select(F.explode("keywords").alias("keyword")).distinct()


def distinct_line_counts(log_with_lines: DataFrame, keys: list[str]) -> DataFrame:
    """Number of distinct line texts per group of ``keys`` (a line's text fixes its day and ids)."""
    return log_with_lines.groupBy(*keys).agg(
        F.count_distinct(*line_digest(F.col("line"))).alias("lines")
    )


def keyword_mentions(line_counts: DataFrame, keyword_latest: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct-line mentions per ``keys`` and keyword, from counts per ``keys`` and tags_id.

    Each distinct line has exactly one keyword-set id, so summing the counts
    of the sets that hold a keyword counts every line once.
    """
    per_set = line_counts.join(keyword_latest, "tags_id", "inner")
    exploded = per_set.select(*keys, F.explode("keywords").alias("keyword"), "lines")
    return exploded.groupBy(*keys, "keyword").agg(F.sum("lines").alias("lines"))


def keyword_mentions_by_day(log_with_lines: DataFrame, keyword_latest: DataFrame) -> DataFrame:
    """day, keyword, lines: distinct line texts of the day whose set holds the keyword."""
    counts = distinct_line_counts(log_with_lines, ["day", "tags_id"])
    return keyword_mentions(counts, keyword_latest, ["day"])


def trending_keywords(
    log_with_lines: DataFrame, keyword_latest: DataFrame, days: int = 7, rise: int = 2, min_lines: int = 10
) -> DataFrame:
    """day, keyword, lines, lift: keywords whose share of the day's lines rose against the days before.

    Shares are distinct lines with the keyword over all distinct lines, of the day and of the ``days``
    calendar days before it taken together. A row needs ``min_lines`` lines and ``rise`` times the earlier
    share. ``lift`` is the share over the earlier share, null when the keyword had no lines then. Days that
    are no dates, and days without any lines in the days before, give no rows.
    """
    # Days since 1970 are plain numbers, over which windows can range.
    number = F.unix_date(F.try_to_date(F.col("day"), "yyyyMMdd"))
    counts = materialize(distinct_line_counts(log_with_lines, ["day", "tags_id"]))
    counts = counts.withColumn("date", number).where(F.col("date").isNotNull())
    totals = counts.groupBy("date").agg(F.sum("lines").alias("all_lines"))
    after = F.explode(F.sequence(F.col("date") + 1, F.col("date") + days))
    earlier = totals.select(after.alias("date"), "all_lines").groupBy("date").agg(F.sum("all_lines").alias("all_before"))
    before = Window.partitionBy("keyword").orderBy("date").rangeBetween(-days, -1)
    mentions = keyword_mentions(counts, keyword_latest, ["day", "date"]).withColumn(
        "before", F.coalesce(F.sum("lines").over(before), F.lit(0))
    )
    shares = mentions.join(totals.join(earlier, "date"), "date")
    # Products of counts stay exact as decimals.
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("lines", "all_lines", "before", "all_before")}
    risen = exact["lines"] * exact["all_before"] >= (F.col("before") * rise).cast("decimal(18,0)") * exact["all_lines"]
    lift = (F.col("lines") / F.col("all_lines")) / (F.col("before") / F.col("all_before"))
    return shares.where((F.col("lines") >= min_lines) & risen).select(
        "day", "keyword", "lines", F.when(F.col("before") > 0, lift).alias("lift")
    )


def top_keywords_per_city(
    log_with_lines: DataFrame, keyword_latest: DataFrame, city_latest: DataFrame, k: int = 10
) -> DataFrame:
    """city, rank, keyword, mentions: the k most mentioned keywords of each city name."""
    counts = distinct_line_counts(log_with_lines, ["city_id", "tags_id"])
    named = counts.join(city_latest, "city_id", "left").drop("city_id")
    mentions = keyword_mentions(named, keyword_latest, ["city"]).withColumnRenamed("lines", "mentions")
    order = Window.partitionBy("city").orderBy(F.desc("mentions"), F.asc("keyword"))
    ranked = mentions.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("city", "rank", "keyword", "mentions")


def new_keywords_by_day(log: DataFrame, keyword_latest: DataFrame) -> DataFrame:
    """keyword, first_day: the smallest log day whose lines carry the keyword."""
    first = log.groupBy("tags_id").agg(F.min("day").alias("first_day"))
    per_set = first.join(keyword_latest, "tags_id", "inner")
    return (
        per_set.select(F.explode("keywords").alias("keyword"), "first_day")
        .groupBy("keyword")
        .agg(F.min("first_day").alias("first_day"))
    )


def log_lines_by_day_city(log_with_lines: DataFrame, city_latest: DataFrame) -> DataFrame:
    """day, city, lines, keyword_sets: distinct line texts and distinct set ids per day and city name."""
    counts = distinct_line_counts(log_with_lines, ["day", "city_id", "tags_id"])
    named = counts.join(city_latest, "city_id", "left")
    return named.groupBy("day", "city").agg(
        F.sum("lines").alias("lines"), F.count_distinct("tags_id").alias("keyword_sets")
    )


def unknown_reference_lines(log: DataFrame, keyword_latest: DataFrame, city_latest: DataFrame) -> DataFrame:
    """day, lines, unknown_keyword_set, unknown_city: every valid line counts, repeats included."""
    combos = log.groupBy("day", "tags_id", "city_id").agg(F.count("*").alias("n"))
    known_sets = keyword_latest.select("tags_id", F.lit(True).alias("known_set"))
    known_cities = city_latest.select("city_id", F.lit(True).alias("known_city"))
    flagged = combos.join(known_sets, "tags_id", "left").join(known_cities, "city_id", "left")
    return flagged.groupBy("day").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("known_set").isNull(), F.col("n")).otherwise(0)).alias("unknown_keyword_set"),
        F.sum(F.when(F.col("known_city").isNull(), F.col("n")).otherwise(0)).alias("unknown_city"),
    )


def arrival_day(source_file) -> F.Column:
    """The arrival day of a log file: the segment after ``bidlog`` in its path, null if there is none."""
    day = F.regexp_extract(source_file, "(?:^|/)bidlog/([^/]+)/", 1)
    return F.when(day != "", day)


def late_log_lines(log: DataFrame) -> DataFrame:
    """source_file, line_no, day, arrival_day, days_late for lines filed after their own day."""
    arrived = arrival_day(F.col("source_file"))
    dated = log.select(
        "source_file",
        "line_no",
        "day",
        arrived.alias("arrival_day"),
        F.try_to_date(F.col("day"), "yyyyMMdd").alias("d"),
        F.try_to_date(arrived, "yyyyMMdd").alias("a"),
    )
    return dated.where(F.col("d") < F.col("a")).select(
        "source_file", "line_no", "day", "arrival_day", F.datediff("a", "d").alias("days_late")
    )


def repeated_log_lines(lines: DataFrame) -> DataFrame:
    """line, copies, first_file, first_line_no for texts occurring at two or more places.

    Copies are first found by digest, which shuffles 16 bytes per line; only
    lines whose digest repeats are then grouped by their full text.
    """
    keyed = lines.select("source_file", "line_no", "line", *line_digest(F.col("line")))
    repeated = keyed.groupBy("d1", "d2").count().where(F.col("count") >= 2).select("d1", "d2")
    candidates = keyed.join(repeated, ["d1", "d2"], "left_semi")
    first = F.min(F.struct("source_file", "line_no"))
    return candidates.groupBy("line").agg(F.count("*").alias("copies"), first.alias("first")).where(
        F.col("copies") >= 2
    ).select("line", "copies", F.col("first.source_file").alias("first_file"), F.col("first.line_no").alias("first_line_no"))


def traffic_event_coverage(
    log_with_lines: DataFrame, keyword_latest: DataFrame, hit_keywords: DataFrame
) -> DataFrame:
    """day, lines, covered: distinct line texts per day, and those carrying a keyword that found an event."""
    counts = distinct_line_counts(log_with_lines, ["day", "tags_id"])
    exploded = keyword_latest.select("tags_id", F.explode("keywords").alias("keyword"))
    covered_sets = exploded.join(hit_keywords, "keyword", "left_semi").select("tags_id").distinct()
    flagged = counts.join(covered_sets.withColumn("covered", F.lit(True)), "tags_id", "left")
    return flagged.groupBy("day").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("covered"), F.col("lines")).otherwise(0)).alias("covered"),
    )


def city_word(city) -> F.Column:
    """First word of a city name (after leading ASCII whitespace), the form the city dictionary keeps."""
    return F.regexp_extract(city, "^[ \\t\\n\\x0B\\f\\r]*([^ \\t\\n\\x0B\\f\\r]*)", 1)


def keyword_local_events(
    log_with_lines: DataFrame, keyword_latest: DataFrame, city_latest: DataFrame, hits: DataFrame
) -> DataFrame:
    """keyword, city, traffic_lines, local_events, local_visitors.

    For each keyword and traffic city: distinct log lines from that city
    carrying the keyword, and how many of the keyword's found events (with
    their declared visitors) take place in a city of that name. Event cities
    are compared by their first word, as the dictionary shortens city names.
    Both sides are aggregated before they meet, so the join is small.
    """
    counts = distinct_line_counts(log_with_lines, ["city_id", "tags_id"])
    named = counts.join(city_latest, "city_id", "inner").drop("city_id")
    traffic = keyword_mentions(named, keyword_latest, ["city"]).withColumnRenamed("lines", "traffic_lines")
    local = hits.select("keyword", "attending_count", city_word(F.col("city")).alias("city")).groupBy(
        "keyword", "city"
    ).agg(
        F.count("*").alias("local_events"),
        F.sum(F.coalesce(F.col("attending_count"), F.lit(0).cast("bigint"))).alias("local_visitors"),
    )
    zero = F.lit(0).cast("bigint")
    return traffic.join(local, ["keyword", "city"], "left").select(
        "keyword",
        "city",
        "traffic_lines",
        F.coalesce("local_events", zero).alias("local_events"),
        F.coalesce("local_visitors", zero).alias("local_visitors"),
    )


def traffic_keywords(log: DataFrame, keyword_latest: DataFrame, city_latest: DataFrame, keywords: DataFrame) -> DataFrame:
    """day, city, keyword: the distinct combinations in the traffic of named cities, for the given ``keywords`` only."""
    wanted = keyword_latest.select("tags_id", F.explode("keywords").alias("keyword")).join(keywords, "keyword", "left_semi")
    named = log.select("day", "city_id", "tags_id").distinct().join(city_latest, "city_id").where(F.col("city").isNotNull())
    # Ids that share a city name become one before the sets are opened.
    return named.select("day", "city", "tags_id").distinct().join(wanted, "tags_id").select("day", "city", "keyword").distinct()


def advertiser_keyword_spend(lines: DataFrame, keyword_latest: DataFrame) -> DataFrame:
    """day, advertiser_id, keyword, lines, paid: distinct log lines of an advertiser that carry a keyword, and their price.

    The price is the third token from the end, or 0 where that is no number of 64 bits. A line counts in full under
    each of its keywords. Lines are told apart by digest and added up per keyword set before the sets are opened.
    ``paid`` is null where it exceeds 64 bits.
    """
    price = F.try_element_at("f", F.lit(-3))
    paid = F.coalesce(F.when(price.rlike("^[0-9]+$"), price.try_cast("bigint")), F.lit(0))
    parsed = parse_log_lines(lines, keep_line=True, more={"advertiser_id": F.try_element_at("f", F.lit(-1)), "paid": paid})
    keys = ["day", "advertiser_id", "tags_id"]
    once = parsed.select(*keys, "paid", *line_digest(F.col("line"))).distinct()
    per_set = once.groupBy(*keys).agg(F.count("*").alias("lines"), F.try_sum("paid").alias("paid"))
    opened = per_set.join(keyword_latest, "tags_id").select("day", "advertiser_id", F.explode("keywords").alias("keyword"), "lines", "paid")
    return opened.groupBy("day", "advertiser_id", "keyword").agg(F.sum("lines").alias("lines"), F.try_sum("paid").alias("paid"))
