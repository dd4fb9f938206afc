"""The typed impression table: every field of a log line under its own name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.text import line_digest
from tagtrail.operators.log import classify_log_lines

# Four tokens before the user agent, one of it at least, and 17 after it.
LEAST_TOKENS = 22
STAMP = "yyyyMMddHHmmss.SSSZ"

COLUMNS = [
    "bid_id", "day", "shown_at", "log_type", "visitor_id", "user_agent", "ip", "region_id", "city_id", "exchange", "domain", "url",
    "anonymous_url_id", "slot_id", "width", "height", "visibility", "format", "floor_price", "creative_id", "paid", "tags_id", "advertiser_id",
]


def _token(place: int) -> Column:
    """Token ``place`` of the line, counted from 1, or from the end where negative."""
    return F.try_element_at("f", F.lit(place))


def _number(token: Column, kind: str) -> Column:
    return F.when(token.rlike("^[0-9]+$"), token.try_cast(kind))


def _named(token: Column) -> Column:
    return F.when(token != "null", token)


def _fields() -> dict[str, Column]:
    stamp = _token(2)
    return {
        "tokens": F.size("f"), "bid_id": _token(1), "log_type": _token(3), "visitor_id": _named(_token(4)),
        "shown_at": F.when(stamp.rlike("^[0-9]{17}$"), F.try_to_timestamp(F.concat(F.left(stamp, F.lit(14)), F.lit("."), F.right(stamp, F.lit(3)), F.lit("+0000")), F.lit(STAMP))),
        "user_agent": F.array_join(F.slice("f", 5, F.greatest(F.size("f") - (LEAST_TOKENS - 1), F.lit(0))), " "),
        "ip": _token(-17), "region_id": _number(_token(-16), "int"), "exchange": _token(-14), "domain": _token(-13), "url": _token(-12),
        "anonymous_url_id": _named(_token(-11)), "slot_id": _token(-10), "width": _number(_token(-9), "int"), "height": _number(_token(-8), "int"),
        "visibility": _token(-7), "format": _token(-6), "floor_price": _number(_token(-5), "bigint"), "creative_id": _token(-4),
        "paid": _number(_token(-3), "bigint"), "advertiser_id": _token(-1),
    }


def impressions(lines: DataFrame) -> DataFrame:
    """``COLUMNS`` of each distinct valid line with all fields; numbers that are none, and 'null' ids, are null."""
    whole = classify_log_lines(lines, _fields()).where(F.col("reason").isNull() & (F.col("tokens") >= LEAST_TOKENS))
    return whole.select(*COLUMNS, *line_digest(F.col("line"))).dropDuplicates(["d1", "d2"]).select(*COLUMNS)


def lines_without_impression(lines: DataFrame) -> DataFrame:
    """source_file, line_no, line, reason of all other lines."""
    found = classify_log_lines(lines, {"tokens": F.size("f")})
    reason = F.coalesce("reason", F.when(F.col("tokens") < LEAST_TOKENS, F.lit("missing_fields")))
    return found.select("source_file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
