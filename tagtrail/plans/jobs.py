"""Batch jobs over a folder of input tables.

Each job takes ``(spark, folder)``, where ``folder`` holds ``bid_log_lines``,
``keyword_dict_lines``, ``city_dict_lines``, ``event_catalogue``,
``event_pages`` and ``attendee_pages`` as parquet, and returns a DataFrame.
Jobs on raw responses take a folder of their text files as ``responses``, or
else read the table ``api_response_lines``.
Jobs that write take an optional ``output`` folder; by default they write
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.config import materialize, run_folder
from tagtrail.functions.dates import LEGACY_DAY_PATTERN
from tagtrail.operators import attendees, dictionaries, events, fetches, graphs, history, impressions, log, models, search_order, sketches, tokens
from tagtrail.operators.ranking import rank_all, top_n
from tagtrail.plans import incremental, reports
from tagtrail.plans.inputs import Inputs, ResponseInputs
from tagtrail.plans.sinks import event_report_lines, keyword_report_lines, register_view, write_table, write_text
from tagtrail.sources.pages import read_attendee_pages as flatten_attendee_pages
from tagtrail.sources.pages import read_event_pages as flatten_event_pages
from tagtrail.sources.tables import TableFolder, TextFolders

# --- end-to-end reports -------------------------------------------------------


def daily_city_keywords_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Distinct keywords per log day and city name, written as a table."""
    out = output or run_folder(spark, "daily_city_keywords_report")
    return write_table(reports.keywords_by_day_city(Inputs(spark, folder)), out)


def keywords_report_from_text_files(spark: SparkSession, log: str, keywords: str, cities: str, output: str | None = None) -> DataFrame:
    """The distinct keywords per log day and city name, from folders of raw text files.

    ``output`` gets the ``report`` and, beside it, the ``malformed_lines`` with their place and the reason.
    """
    out = output or run_folder(spark, "keywords_report_from_text_files")
    inp = Inputs(spark, "", tables=TextFolders(spark, "", log, keywords, cities))
    write_table(malformed_lines(inp.tables), f"{out}/malformed_lines")
    return write_table(reports.keywords_by_day_city(inp), f"{out}/report")


def keyword_event_report_from_pages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Visitors and top ten words per keyword, event day and city from recorded pages, written as a table."""
    out = output or run_folder(spark, "keyword_event_report_from_pages")
    return write_table(reports.event_report_from_pages(Inputs(spark, folder)), out)


def keyword_event_report_from_catalogue(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The same report with hits from term search over the catalogue, written as a table."""
    out = output or run_folder(spark, "keyword_event_report_from_catalogue")
    return write_table(reports.event_report_from_search(Inputs(spark, folder)), out)


def legacy_day_pattern_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """The page-based report keyed by the old day pattern (year, minute, day of month)."""
    return reports.event_report_from_pages(Inputs(spark, folder, LEGACY_DAY_PATTERN))


def keyword_event_report_map(spark: SparkSession, folder: str) -> DataFrame:
    """The page-based report with top words as a word-to-count map."""
    return tokens.report_as_map(reports.event_report_from_pages(Inputs(spark, folder)))


def top_attendees_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 guests occurring most often over all hits, each hit counted separately."""
    inp = Inputs(spark, folder)
    return reports.top_attendees(inp.hits_with([]), inp.attendance)


def all_attendee_counts_view(spark: SparkSession, folder: str, view: str = "allAttendees") -> DataFrame:
    """Every guest's occurrence count, registered as SQL view ``view``."""
    inp = Inputs(spark, folder)
    return register_view(attendees.attendee_counts(inp.hits_with([]), inp.attendance), view)


def full_report_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All three reports from one reading of the inputs; returns each report's written row count."""
    out = output or run_folder(spark, "full_report_run")
    return reports.full_run(Inputs(spark, folder), out)


def keyword_report_text_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The keywords-by-day-and-city report written as text lines."""
    out = output or run_folder(spark, "keyword_report_text_export")
    return write_text(keyword_report_lines(reports.keywords_by_day_city(Inputs(spark, folder))), out)


def event_report_text_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The keyword-event report written as text lines."""
    out = output or run_folder(spark, "event_report_text_export")
    report = reports.event_report_from_pages(Inputs(spark, folder))
    return write_text(event_report_lines(report), out)


def malformed_lines(t: TableFolder) -> DataFrame:
    """source, source_file, line_no, line, reason of the lines of the log and both dictionaries that are rejected."""
    cols = ["source", "source_file", "line_no", "line", "reason"]
    rejected_dicts = [
        dictionaries.classify_keyword_dictionary(t.keyword_dict_lines).withColumn("source", F.lit("keyword_dict")),
        dictionaries.classify_city_dictionary(t.city_dict_lines).withColumn("source", F.lit("city_dict")),
    ]
    result = log.rejected_log_lines(t.log_lines)
    for d in rejected_dicts:
        result = result.unionByName(d.where(F.col("reason").isNotNull()).select(*cols))
    return result


def quarantine_malformed_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every rejected line of the log and both dictionaries with its reason, written as a table."""
    return write_table(malformed_lines(Inputs(spark, folder).tables), output or run_folder(spark, "quarantine_malformed_lines"))


# --- raw responses ------------------------------------------------------------


def event_report_from_responses(spark: SparkSession, folder: str, responses: str | None = None, output: str | None = None) -> DataFrame:
    """The keyword-event report from raw search responses, with the unusable lines written beside it."""
    out = output or run_folder(spark, "event_report_from_responses")
    inp = ResponseInputs(spark, folder, responses)
    write_table(inp.stored.unusable, f"{out}/unusable_lines")
    return write_table(reports.event_report_from_pages(inp), f"{out}/report")


def guest_counts_from_responses(spark: SparkSession, folder: str, responses: str | None = None, output: str | None = None) -> DataFrame:
    """Every guest's place and occurrences over all hits from raw responses, with the unusable lines beside them."""
    out = output or run_folder(spark, "guest_counts_from_responses")
    inp = ResponseInputs(spark, folder, responses)
    write_table(inp.stored.unusable, f"{out}/unusable_lines")
    counts = attendees.attendee_counts(inp.hits_with([]), inp.attendance)
    ranked = rank_all(counts, attendees.guest_order()).select("rank", "attendee_id", "attendee_name", "occurrences")
    return write_table(ranked, f"{out}/guest_counts")


def place_visitors(spark: SparkSession, folder: str, responses: str | None = None, output: str | None = None) -> DataFrame:
    """Who visits each place and how often, from raw responses, with the unusable lines written beside it."""
    out = output or run_folder(spark, "place_visitors")
    inp = ResponseInputs(spark, folder, responses)
    write_table(inp.stored.unusable, f"{out}/unusable_lines")
    hits = events.latest_page_hits(inp.found_events, inp.keywords, ["place"])
    return write_table(attendees.place_visitors(hits, inp.attendance), f"{out}/place_visitors")


def event_history(spark: SparkSession, folder: str, responses: str | None = None, output: str | None = None) -> DataFrame:
    """Each event's versions of date, city and visitors over the catalogue, recorded pages and raw responses."""
    out = output or run_folder(spark, "event_history")
    inp, raw = Inputs(spark, folder), ResponseInputs(spark, folder, responses)
    write_table(raw.stored.unusable, f"{out}/unusable_lines")
    catalogue = inp.tables.event_catalogue.select(
        "event_id", F.col("updated_time").alias("seen_at"), "attending_count", "start_time", F.col("place.location.city").alias("city")
    )
    found = [pages.select("event_id", F.col("fetched_at").alias("seen_at"), *history.STATE) for pages in (inp.found_events, raw.stored.timed_events())]
    return write_table(history.event_versions(catalogue.union(found[0]).union(found[1])), f"{out}/event_history")


def fetch_worklist(spark: SparkSession, folder: str, responses: str | None = None, output: str | None = None) -> DataFrame:
    """Every search page of a log keyword, and guest-list page of an event found for one, that no response holds."""
    inp = ResponseInputs(spark, folder, responses)
    searches, guests = (pages.where(F.col("page_no").isNotNull()) for pages in (inp.stored.searches, inp.stored.guest_lists))
    found = inp.found_events.where(F.col("page_no").isNotNull()).join(inp.keywords, "keyword", "left_semi")

    def missing(kind: str, subjects: DataFrame, pages: DataFrame, key: str) -> DataFrame:
        pages = pages.select(F.col(key).alias("subject"), "page_no", "more")
        return fetches.missing_pages(subjects.toDF("subject"), pages).select(F.lit(kind).alias("kind"), "subject", "page_no")

    worklist = missing("search", inp.keywords, searches, "keyword").unionByName(
        missing("guests", found.select("event_id").distinct(), guests, "event_id")
    )
    return write_table(worklist, output or run_folder(spark, "fetch_worklist"))


def ranked_event_search(spark: SparkSession, folder: str, responses: str | None = None, output: str | None = None) -> DataFrame:
    """Catalogue events of every log keyword in the order the search service would give them.

    The order is learned from recorded searches. ``output`` gets the model (``model``, a Spark ML model for
    later runs) and its share of pairs in order on keywords kept out of learning (``quality``).
    """
    out = output or run_folder(spark, "ranked_event_search")
    inp = ResponseInputs(spark, folder, responses)
    matches = events.search_events(inp.keywords, inp.tables.event_catalogue)
    features = materialize(search_order.match_features(matches))
    pairs = materialize(search_order.ordered_pairs(features, inp.found_events))
    write_table(search_order.order_quality(pairs), f"{out}/quality")
    model = search_order.fit_order(pairs)
    if model:
        model.write().overwrite().save(f"{out}/model")
    return search_order.rank_matches(features, model)


# --- parsing and lookups ------------------------------------------------------


def drop_dictionary_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).tables
    return dictionaries.labelled_headerless(t.keyword_dict_lines, t.city_dict_lines)


def parse_keyword_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return dictionaries.parse_keyword_dictionary(Inputs(spark, folder).tables.keyword_dict_lines)


def keyword_dictionary_latest(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).keyword_latest


def parse_city_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return dictionaries.parse_city_dictionary(Inputs(spark, folder).tables.city_dict_lines)


def city_dictionary_latest(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).city_latest


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).log


def enriched_log(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).enriched.select(
        "source_file", "line_no", "day", "city_id", "tags_id", "keywords", "city"
    )


def distinct_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).keywords


def read_event_pages(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_event_pages(Inputs(spark, folder).tables.event_pages)


def read_attendee_pages(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_attendee_pages(Inputs(spark, folder).tables.attendee_pages)


# --- hits and their reports ---------------------------------------------------


def hits_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).hits


def hits_from_search(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).search_hits


def search_events(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return events.search_events(inp.keywords, inp.tables.event_catalogue)


def derive_event_day(spark: SparkSession, folder: str, pattern: str = "yyyy-MM-dd") -> DataFrame:
    return events.derive_event_day(Inputs(spark, folder).tables.event_catalogue, pattern)


def default_event_city(spark: SparkSession, folder: str) -> DataFrame:
    return events.default_event_city(Inputs(spark, folder).tables.event_catalogue)


def event_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.event_token_counts(Inputs(spark, folder).tables.event_catalogue)


def visitors_by_keyword_day_city(spark: SparkSession, folder: str) -> DataFrame:
    return events.visitors_by_keyword_day_city(Inputs(spark, folder).hits_with(["attending_count", "start_time"]))


def merge_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.merge_token_counts(Inputs(spark, folder).hits)


def top_tokens(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return tokens.top_tokens(tokens.merge_token_counts(Inputs(spark, folder).hits), k).select(
        "keyword", "day", "city", "rank", "token", "n"
    )


def events_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return events.events_by_keyword(inp.keywords, inp.hits_with(["name", "attending_count", "start_time"]))


def events_by_keyword_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return events.flatten_events_by_keyword(events_by_keyword(spark, folder))


def keyword_visitor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    totals = events.keyword_visitor_totals(Inputs(spark, folder).hits_with(["attending_count", "start_time"]))
    order = [F.desc("total_visitors"), F.asc("keyword")]
    return rank_all(totals, order).select("keyword", "events", "total_visitors", "rank")


def city_event_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return events.city_event_visitors(Inputs(spark, folder).page_hits)


def global_top_tokens(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    inp = Inputs(spark, folder)
    found = inp.tables.event_catalogue.join(inp.hits_with([]).select("event_id"), "event_id", "left_semi")
    return tokens.global_top_tokens(tokens.event_token_counts(found), k)


def upcoming_local_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events found for a keyword that take place near its traffic within a week, per log day, city and keyword."""
    inp = Inputs(spark, folder)
    hits = materialize(inp.hits_with(["name", "attending_count", "start_time"]))
    traffic = log.traffic_keywords(inp.log, inp.keyword_latest, inp.city_latest, hits.select("keyword").distinct())
    return events.upcoming_local_events(traffic, hits)


def distinctive_event_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each keyword's events apart from the other events found."""
    inp = Inputs(spark, folder)
    return tokens.distinctive_words(materialize(inp.hits_with([])), inp.tables.event_catalogue)


def search_vs_recorded_hits(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    searched = events.search_events(inp.keywords, inp.tables.event_catalogue)
    return events.search_vs_recorded(inp.keywords, searched, inp.hits_with([]))


# --- guests -------------------------------------------------------------------


def join_attendees(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return attendees.join_attendees(inp.hits_with([]), inp.attendance)


def sort_attendees(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    counts = attendees.attendee_counts(inp.hits_with([]), inp.attendance)
    return rank_all(counts, attendees.guest_order()).select("rank", "attendee_id", "attendee_name", "occurrences")


def top_attendees_by_name(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    inp = Inputs(spark, folder)
    by_name = attendees.attendees_by_name(attendees.attendee_counts(inp.hits_with([]), inp.attendance))
    order = [F.desc("occurrences"), F.asc_nulls_first("attendee_name")]
    return top_n(by_name, order, n).select("rank", "attendee_name", "occurrences", "ids")


def attendees_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return attendees.attendees_per_keyword(inp.hits_with([]), inp.attendance)


def attendee_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return attendees.attendee_name_collisions(Inputs(spark, folder).attendance)


def guest_city_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Guests listed on one day at events in different cities, which are likely false entries."""
    inp = Inputs(spark, folder)
    return attendees.guest_city_clashes(inp.attendance, inp.tables.event_catalogue)


def guest_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many guests first seen in a week attend events again in each later week."""
    tables = Inputs(spark, folder).tables
    return history.guest_retention(tables.attendee_pages, tables.event_catalogue)


def event_attendance_gap(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return attendees.event_attendance_gap(inp.tables.event_catalogue, inp.attendance)


# --- data quality and traffic -------------------------------------------------


def duplicate_dictionary_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).tables
    return dictionaries.duplicate_dictionary_ids(t.keyword_dict_lines, t.city_dict_lines)


def city_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return dictionaries.city_name_collisions(Inputs(spark, folder).city_latest)


def unknown_reference_lines(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return log.unknown_reference_lines(inp.log, inp.keyword_latest, inp.city_latest)


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return log.late_log_lines(Inputs(spark, folder).log)


def repeated_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return log.repeated_log_lines(Inputs(spark, folder).tables.log_lines)


def repeated_pages(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).tables

    def repeats(pages: DataFrame, source: str, subject: str) -> DataFrame:
        counted = pages.groupBy(*pages.columns).agg(F.count("*").alias("copies"))
        return counted.where(F.col("copies") >= 2).select(
            F.lit(source).alias("source"), F.col(subject).alias("subject"), "page_no", "fetched_at", "copies"
        )

    return repeats(t.event_pages, "event", "keyword").unionByName(repeats(t.attendee_pages, "attendee", "event_id"))


def log_lines_by_day_city(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return log.log_lines_by_day_city(inp.log_with_lines, inp.city_latest)


def keyword_mentions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return log.keyword_mentions_by_day(inp.log_with_lines, inp.keyword_latest)


def trending_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords whose share of a day's traffic at least doubled against the week before."""
    inp = Inputs(spark, folder)
    return log.trending_keywords(inp.log_with_lines, inp.keyword_latest)


def impression_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The log as a typed table of impressions, with all other lines written beside it."""
    out = output or run_folder(spark, "impression_table")
    lines = Inputs(spark, folder).tables.log_lines
    write_table(impressions.lines_without_impression(lines), f"{out}/other_lines")
    return write_table(impressions.impressions(lines), f"{out}/impressions")


def advertiser_keyword_spend(spark: SparkSession, folder: str) -> DataFrame:
    """What each advertiser paid per log day for impressions carrying each keyword."""
    inp = Inputs(spark, folder)
    return log.advertiser_keyword_spend(inp.tables.log_lines, inp.keyword_latest)


def new_keywords_by_day(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return log.new_keywords_by_day(inp.log, inp.keyword_latest)


def top_keywords_per_city(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return log.top_keywords_per_city(inp.log_with_lines, inp.keyword_latest, inp.city_latest)


def keyword_traffic_event_coverage(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    hit_keywords = inp.hits_with([]).select("keyword").distinct()
    return log.traffic_event_coverage(inp.log_with_lines, inp.keyword_latest, hit_keywords)


# --- incremental maintenance --------------------------------------------------


def incremental_daily_keywords_merge(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the log one arrival day at a time into a stored keywords-by-day-and-city table."""
    root = output or run_folder(spark, "incremental_daily_keywords_merge")
    inp = Inputs(spark, folder)
    return incremental.merge_arrival_days(
        spark, inp.tables.log_lines, materialize(inp.keyword_latest), materialize(inp.city_latest), root
    )


def hits_upsert_from_pages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Upsert the folder's search pages, as one delivery, into a stored hits table."""
    root = output or run_folder(spark, "hits_upsert_from_pages")
    inp = Inputs(spark, folder)
    stored = incremental.upsert_hits(spark, inp.tables.event_pages, materialize(inp.keywords), root)
    return incremental.stored_hits_view(stored)


# --- approximate counts and graphs --------------------------------------------


def approx_distinct_keywords_by_day_city(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return sketches.approx_distinct_keywords_by_day_city(inp.log, inp.keyword_latest, inp.city_latest)


def approx_distinct_guests_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return sketches.approx_distinct_guests_by_keyword(inp.hits_with([]), inp.attendance)


def approx_top_attendees(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    inp = Inputs(spark, folder)
    weighted = inp.attendance.join(attendees.hit_weights(inp.hits_with([])), "event_id")
    return sketches.approx_top_guests(weighted, n).select("attendee_id", "attendee_name", "occurrences_estimate")


def approx_keyword_mentions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    per_set = log.distinct_line_counts(inp.log_with_lines, ["day", "tags_id"]).join(inp.keyword_latest, "tags_id")
    items = per_set.select("day", F.explode("keywords").alias("keyword"), "lines")
    estimates = sketches.count_min_estimates(items, "day", "keyword", "lines")
    return estimates.select("day", "keyword", F.col("estimate").alias("lines_estimate"))


def keyword_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    used = log.referenced_keyword_sets(inp.log, inp.keyword_latest)
    return graphs.keyword_cooccurrence_components(used, inp.keywords)


def event_co_attendance_components(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.event_co_attendance_components(Inputs(spark, folder).attendance)


# --- learned estimates --------------------------------------------------------


def visitor_count_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted visitor counts for catalogue events that declare none."""
    return models.impute_visitor_counts(Inputs(spark, folder).tables.event_catalogue)


def keyword_event_relevance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Events likely to match log keywords that were never searched, scored by a model of recorded searches."""
    inp = Inputs(spark, folder)
    return models.score_unsearched_keywords(inp.found_events, inp.tables.event_catalogue, inp.keywords)


def keyword_local_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword and traffic city: the traffic, and the keyword's found events held in that city."""
    inp = Inputs(spark, folder)
    hits = inp.hits_with(["attending_count"])
    return log.keyword_local_events(inp.log_with_lines, inp.keyword_latest, inp.city_latest, hits)


def visitor_count_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the visitor model (RMSE of log counts) beside predicting the mean."""
    return models.evaluate_visitor_model(Inputs(spark, folder).tables.event_catalogue)


def keyword_event_relevance_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out area under the ROC curve of the relevance model, splitting by searched keyword."""
    inp = Inputs(spark, folder)
    return models.evaluate_relevance_model(inp.found_events, inp.tables.event_catalogue)
