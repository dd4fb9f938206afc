"""Column expressions shared by the operators: tokenizing, validation, terms, day keys."""

from tagtrail.functions.text import (
    description_words,
    integer_text,
    keyword_set,
    line_digest,
    search_terms,
    split_fields,
)
from tagtrail.functions.dates import DEFAULT_DAY, LEGACY_DAY_PATTERN, utc_day

__all__ = [
    "DEFAULT_DAY",
    "LEGACY_DAY_PATTERN",
    "description_words",
    "integer_text",
    "keyword_set",
    "line_digest",
    "search_terms",
    "split_fields",
    "utc_day",
]
