"""Input tables, text files and recorded pages."""

from tagtrail.sources.pages import distinct_pages, read_attendee_pages, read_event_pages
from tagtrail.sources.tables import TableFolder, read_json_pages, read_text_lines

__all__ = [
    "TableFolder",
    "distinct_pages",
    "read_attendee_pages",
    "read_event_pages",
    "read_json_pages",
    "read_text_lines",
]
