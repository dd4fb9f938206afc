"""Day keys of event start times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day of events without a start time.
DEFAULT_DAY = "1990-01-01"

# The day pattern of earlier outputs: year, minute of the hour, day of month.
LEGACY_DAY_PATTERN = "yyyy-mm-dd"


def utc_day(ts: Column, pattern: str = "yyyy-MM-dd", default: str = DEFAULT_DAY) -> Column:
    """Render a timestamp in UTC with ``pattern``, whatever the session time zone.

    The key comes from the seconds since 1970, so it does not depend on where the
    job runs or on clock changes there. ``pattern`` holds date fields and ``mm``,
    the minute. Null timestamps give ``default``.
    """
    minutes = F.floor(F.unix_micros(ts) / F.lit(60_000_000))
    day = F.date_from_unix_date(F.floor(minutes / 1440).cast("int"))
    minute = F.lpad(F.pmod(minutes, F.lit(60)).cast("string"), 2, "0")
    dated = [F.date_format(day, piece) if piece else F.lit("") for piece in pattern.split("mm")]
    rendered = dated[0]
    for piece in dated[1:]:
        rendered = F.concat(rendered, minute, piece)
    return F.coalesce(F.when(ts.isNotNull(), rendered), F.lit(default))
