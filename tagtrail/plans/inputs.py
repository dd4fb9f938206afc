"""The parsed inputs shared by the jobs, built lazily from a folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagtrail.config import materialize, run_folder
from tagtrail.operators import dictionaries as dicts
from tagtrail.operators import events, log
from tagtrail.sources.pages import read_attendee_pages, read_event_pages
from tagtrail.sources.responses import StoredResponses
from tagtrail.sources.tables import TableFolder, read_text_lines


class Inputs:
    """Parsed log, dictionaries, hits and guest entries over one folder of tables.

    Every property is a lazy DataFrame; nothing runs until a job acts on it.
    Jobs that feed several outputs from one intermediate result persist it
    themselves (see :mod:`tagtrail.plans.reports`).
    """

    def __init__(self, spark: SparkSession, folder: str, day_pattern: str = "yyyy-MM-dd", tables: TableFolder | None = None):
        self.spark = spark
        self.tables = tables or TableFolder(spark, folder)
        self.day_pattern = day_pattern

    @cached_property
    def keyword_latest(self) -> DataFrame:
        return dicts.keyword_dictionary_latest(self.tables.keyword_dict_lines)

    @cached_property
    def city_latest(self) -> DataFrame:
        return dicts.city_dictionary_latest(self.tables.city_dict_lines)

    @cached_property
    def log(self) -> DataFrame:
        return log.parse_log_lines(self.tables.log_lines)

    @cached_property
    def log_with_lines(self) -> DataFrame:
        return log.parse_log_lines(self.tables.log_lines, keep_line=True)

    @cached_property
    def enriched(self) -> DataFrame:
        return log.enrich_log(self.log, self.keyword_latest, self.city_latest)

    @cached_property
    def log_combos(self) -> DataFrame:
        """Distinct (day, city_id, tags_id) of valid log lines: all that the reports need of the log."""
        return self.log.select("day", "city_id", "tags_id").distinct()

    def share_log_combos(self) -> None:
        """Materialize the log combinations once, so jobs producing several reports read the log once."""
        self.__dict__["log_combos"] = materialize(self.log_combos)
        self.__dict__["log_source"] = self.__dict__["log_combos"]

    @cached_property
    def log_source(self) -> DataFrame:
        """Where log-derived lookups start: the parsed log, or the shared combinations once materialized."""
        return self.log

    @cached_property
    def keywords(self) -> DataFrame:
        """The distinct keywords the log refers to, written once to the checkpoint folder.

        Many jobs use the list in more than one branch (to find hits and to
        join against them); writing it once keeps the log to a single parse
        per job. The list is bounded by the keyword dictionary.
        """
        return materialize(log.distinct_keywords(self.log_source, self.keyword_latest))

    @cached_property
    def found_events(self) -> DataFrame:
        return read_event_pages(self.tables.event_pages)

    @cached_property
    def page_hits(self) -> DataFrame:
        """Latest fetch per (keyword, event) with fetched_at and the raw city."""
        return events.latest_page_hits(self.found_events, self.keywords)

    @cached_property
    def hits(self) -> DataFrame:
        return events.with_event_keys(self.page_hits, self.day_pattern).select(*events.HIT_COLUMNS)

    def hits_with(self, fields: list[str]) -> DataFrame:
        """Hits carrying only the given event fields besides keys, day and city."""
        carried = fields if "start_time" in fields else [*fields, "start_time"]
        narrow = events.latest_page_hits(self.found_events, self.keywords, carried)
        return events.with_event_keys(narrow, self.day_pattern).select("keyword", "event_id", *fields, "day", "city")

    @cached_property
    def search_hits(self) -> DataFrame:
        return events.hits_from_search(self.keywords, self.tables.event_catalogue, self.day_pattern)

    @cached_property
    def attendance(self) -> DataFrame:
        return read_attendee_pages(self.tables.attendee_pages)


class ResponseInputs(Inputs):
    """Inputs whose events and guests come from raw responses instead of recorded pages.

    ``responses`` is a folder of files with one JSON response per line. Without it, the lines come from the table
    ``api_response_lines`` of ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, responses: str | None = None):
        super().__init__(spark, folder)
        self.responses = responses

    @cached_property
    def stored(self) -> StoredResponses:
        """The responses, parsed once and sorted by kind under the checkpoint folder."""
        lines = read_text_lines(self.spark, self.responses) if self.responses else self.tables.read("api_response_lines")
        return StoredResponses.write(lines, run_folder(self.spark, "responses"))

    @cached_property
    def found_events(self) -> DataFrame:
        return self.stored.found_events()

    @cached_property
    def attendance(self) -> DataFrame:
        return self.stored.guest_entries()
