"""Keyword-set and city dictionaries: header removal, parsing, latest line per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.text import integer_text, keep_valid, keyword_set, split_fields

FILE_ORDER = ("source_file", "line_no")


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop every line equal to the table's header, wherever it recurs.

    The header is the line of the first row in file order (smallest file,
    then smallest line number). It is computed as a scalar subquery, so the
    comparison stays a plain filter and nothing is joined or collected.
    """
    header = lines.agg(F.min_by("line", F.struct(*FILE_ORDER))).scalar()
    return lines.where(F.col("line") != header)


def _classified(lines: DataFrame, id_bits: int) -> DataFrame:
    # A one-row generator keeps the validity filter from being pushed below
    # the split, which would repeat the split once per use of a field.
    fields = lines.select(*FILE_ORDER, "line", F.explode(F.array(split_fields(F.col("line")))).alias("f"))
    token_id = integer_text(F.try_element_at("f", F.lit(1)), id_bits)
    reason = F.when(F.size("f") < 2, F.lit("too_few_tokens")).when(token_id.isNull(), F.lit("bad_id"))
    return fields.select(
        *FILE_ORDER,
        "line",
        token_id.alias("id"),
        F.try_element_at("f", F.lit(2)).alias("value"),
        reason.alias("reason"),
    )


def classify_keyword_dictionary(lines: DataFrame) -> DataFrame:
    """Non-header keyword dictionary lines with ``tags_id``, ``keywords`` and a reject ``reason``."""
    c = _classified(drop_header_lines(lines), 64)
    return c.select(
        *FILE_ORDER,
        "line",
        F.col("id").alias("tags_id"),
        keyword_set(F.col("value")).alias("keywords"),
        "reason",
    )


def classify_city_dictionary(lines: DataFrame) -> DataFrame:
    """Non-header city dictionary lines with ``city_id``, ``city`` and a reject ``reason``."""
    c = _classified(drop_header_lines(lines), 32)
    return c.select(
        *FILE_ORDER,
        "line",
        F.col("id").alias("city_id"),
        F.col("value").alias("city"),
        "reason",
    )


def parse_keyword_dictionary(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Valid keyword dictionary lines: source_file, line_no, tags_id, keywords.

    Token 0 is the id, token 1 a comma list turned into a sorted set; later
    tokens are ignored. Malformed lines are set aside (``on_malformed='drop'``,
    see :func:`classify_keyword_dictionary`) or stop the job (``'fail'``).
    """
    c = classify_keyword_dictionary(lines)
    return keep_valid(c, on_malformed).select(*FILE_ORDER, "tags_id", "keywords")


def parse_city_dictionary(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Valid city dictionary lines: source_file, line_no, city_id, city (token 1 only)."""
    c = classify_city_dictionary(lines)
    return keep_valid(c, on_malformed).select(*FILE_ORDER, "city_id", "city")


def latest_per_id(parsed: DataFrame, id_col: str, value_cols: list[str]) -> DataFrame:
    """One row per id from its latest line in file order, so lookups never multiply rows."""
    latest = F.max_by(F.struct(*value_cols), F.struct(*FILE_ORDER)).alias("v")
    return parsed.groupBy(id_col).agg(latest).select(id_col, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def keyword_dictionary_latest(lines: DataFrame) -> DataFrame:
    """tags_id, keywords: the later dictionary line wins for a repeated id."""
    return latest_per_id(parse_keyword_dictionary(lines), "tags_id", ["keywords"])


def city_dictionary_latest(lines: DataFrame) -> DataFrame:
    """city_id, city: the later dictionary line wins for a repeated id."""
    return latest_per_id(parse_city_dictionary(lines), "city_id", ["city"])


def duplicate_ids(parsed: DataFrame, dictionary: str, id_col: str) -> DataFrame:
    """Ids defined on two or more valid lines, with the winning line."""
    winner = F.max(F.struct(*FILE_ORDER))
    stats = parsed.groupBy(id_col).agg(F.count("*").alias("lines"), winner.alias("w"))
    return stats.where(F.col("lines") >= 2).select(
        F.lit(dictionary).alias("dictionary"),
        F.col(id_col).cast("bigint").alias("id"),
        "lines",
        F.col("w.source_file").alias("winner_file"),
        F.col("w.line_no").alias("winner_line_no"),
    )


def duplicate_dictionary_ids(keyword_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """dictionary, id, lines, winner_file, winner_line_no over both dictionaries."""
    return duplicate_ids(parse_keyword_dictionary(keyword_lines), "keyword", "tags_id").unionByName(
        duplicate_ids(parse_city_dictionary(city_lines), "city", "city_id")
    )


def city_name_collisions(city_latest: DataFrame) -> DataFrame:
    """City names held by several ids; those ids merge in the day-city report."""
    return (
        city_latest.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.array_sort(F.collect_list("city_id")).alias("city_ids"), F.count("*").alias("ids"))
        .where(F.col("ids") >= 2)
    )


def labelled_headerless(keyword_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """Both dictionaries without their header lines: dictionary, source_file, line_no, line."""
    return drop_header_lines(keyword_lines).select(
        F.lit("keyword").alias("dictionary"), *FILE_ORDER, "line"
    ).unionByName(drop_header_lines(city_lines).select(F.lit("city").alias("dictionary"), *FILE_ORDER, "line"))
