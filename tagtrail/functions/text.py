"""Text rules as JVM-side column expressions (no Python UDFs).

Two tokenizers exist on purpose: field and word splitting keep case and
punctuation, while search terms are folded to lower case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The field separators of log and dictionary lines: space, tab, line feed,
# vertical tab, form feed and carriage return.
ASCII_SPACE_CHARS = " \t\n\x0b\f\r"
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"

# A search term is a maximal run of Unicode letters and decimal digits.
TERM_PATTERN = "[\\p{L}\\p{Nd}]+"

# A description is blank unless it holds a character that Java does not count
# as whitespace (U+0009-000D, U+001C-001F, U+2028, U+2029 and the space
# separators other than U+00A0, U+2007 and U+202F).
NON_BLANK_PATTERN = "\\P{javaWhitespace}"


def empty_strings() -> Column:
    """An empty array of strings."""
    return F.array().cast("array<string>")


def split_fields(text: Column) -> Column:
    """Split at runs of ASCII whitespace after dropping trailing ones.

    A leading run gives an empty first field, so ``" a b"`` yields
    ``["", "a", "b"]``; an empty text yields ``[""]``. The trailing run is
    cut by a character trim rather than a regular expression: the log parse
    runs it on every line.
    """
    stripped = F.rtrim(text, F.lit(ASCII_SPACE_CHARS))
    return F.split(stripped, ASCII_SPACE + "+")


def integer_text(token: Column, bits: int = 64) -> Column:
    """The value of an optional sign plus ASCII digits; null when malformed or out of range."""
    target = {32: "int", 64: "bigint"}[bits]
    return F.when(token.rlike("^[+-]?[0-9]+$"), token.try_cast(target))


def keyword_set(token: Column) -> Column:
    """A comma list as a set: trailing empty pieces removed, distinct, sorted by code point.

    ``"a,,b,"`` gives ``["", "a", "b"]`` and ``","`` gives ``[]``.
    """
    trimmed = F.rtrim(token, F.lit(","))
    pieces = F.array_sort(F.array_distinct(F.split(trimmed, ",")))
    return F.when(trimmed == "", empty_strings()).otherwise(pieces)


def description_words(text: Column) -> Column:
    """Words of a description: case and punctuation kept; empty for null or blank text."""
    return F.when(text.rlike(NON_BLANK_PATTERN), split_fields(text)).otherwise(empty_strings())


def search_terms(text: Column) -> Column:
    """Distinct lower-cased letter-and-digit runs of a text; empty for null."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.array_distinct(F.transform(runs, lambda term: F.lower(term)))


def line_digest(text: Column) -> list[Column]:
    """A 128-bit identity of a line as two 64-bit hashes (``d1``, ``d2``) with different seeds.

    Counting distinct lines by this pair shuffles two fixed-width longs
    instead of the full text, and fixed-width keys keep the aggregation on
    Spark's hash path. Two different lines sharing both hashes is vanishingly
    unlikely at any realistic line count.
    """
    return [F.xxhash64(text).alias("d1"), F.xxhash64(F.lit("line"), text).alias("d2")]


def keep_valid(classified, on_malformed: str = "drop"):
    """Rows whose ``reason`` is null; malformed rows are dropped or, with ``'fail'``, stop the job.

    With ``'fail'`` the first malformed row met raises an error naming its
    file, line number and reason.
    """
    if on_malformed == "drop":
        return classified.where(F.col("reason").isNull())
    if on_malformed != "fail":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    message = F.concat(
        F.lit("malformed line "), F.col("source_file"), F.lit(":"), F.col("line_no").cast("string"),
        F.lit(" ("), F.col("reason"), F.lit(")"),
    )
    return classified.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
