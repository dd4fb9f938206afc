"""Resolve "not modified" records of web archives to the response they confirm.

A crawler that asks again for a page it knows may get status 304 without a body. Each such record is joined
to the latest earlier full response of the same canonical URL. Validators must agree: the entity tag if both
have one, else the modification date. The record then stands for the stored response, with its headers updated
by those that a 304 may change.

The as-of join looks in the record's own period first and takes the last response of earlier periods
otherwise, so a URL that a third of all records name is spread over its periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body; a 304 leaves them alone.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]
TRACKING = "^(utm_[a-z]+|fbclid|gclid)(=|$)"
PERIOD = "day"


def canonical_url(url: str) -> Column:
    """Host in lower case without default port, path without a closing slash, sorted query without tracking.

    Scheme and fragment do not count. Texts that are no URL with a host stay as they are.
    """
    parts = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)\??([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^[^@]*@|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(url, parts, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.when(host == "", F.col(url)).otherwise(F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def header(headers: str, name: str) -> Column:
    """Value of the first header of this name (in lower case), null if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _merged(stored: str, newer: str) -> Column:
    """Stored headers, replaced by newer ones of the same name where a 304 may change them."""
    allowed = F.filter(newer, lambda h: ~F.coalesce(F.lower(h["name"]), F.lit("")).isin(BODY_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    kept = F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False)))
    return F.concat(F.coalesce(kept, F.array()), F.coalesce(allowed, F.array()))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for every record of status 304.

    ``records`` has ``record_id, url, fetched_at, status, headers`` (a list of name and value) and ``body``.
    Returns ``record_id, url, fetched_at, response_id, outcome, headers, body``. Outcomes: ``confirmed``,
    ``unchecked`` (no validator on both sides), ``changed`` (validators differ) and ``no response``; the last
    two have neither headers nor body. Of responses fetched at the same instant, the one with the larger id counts
    as later, and a response counts as earlier than a 304 of its instant. Records without a URL or time find no
    response. Rows that repeat a response id count as one.
    """
    known = records.select("record_id", "url", "fetched_at", "status", "headers", canonical_url("url").alias("page")).withColumn(
        "period", F.date_trunc(PERIOD, "fetched_at")
    )
    etag, modified = F.regexp_replace(header("headers", "etag"), "^W/", ""), header("headers", "last-modified")
    tagged = known.withColumn("etag", etag).withColumn("modified", modified)
    dated = F.col("page").isNotNull() & F.col("fetched_at").isNotNull()
    small = tagged.where(((F.col("status") == 200) & dated) | (F.col("status") == 304)).select(
        "*", F.when(F.col("status") == 200, F.struct("fetched_at", "record_id")).alias("full")
    )
    in_period = Window.partitionBy("page", "period").orderBy("fetched_at", "status", "record_id")
    asked = small.withColumn("near", F.last("full", ignorenulls=True).over(in_period)).where("status = 304")

    # The last response of each period, and from it the last one before each period.
    ends = small.groupBy("page", "period").agg(F.max("full").alias("latest"))
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ends.withColumn("far", F.last("latest", ignorenulls=True).over(before)).where("far is not null").select("page", "period", "far")
    found = asked.join(earlier, ["page", "period"], "left").withColumn("response_id", F.when(dated, F.coalesce("near", "far")["record_id"]))

    stored = F.struct(etag.alias("etag"), modified.alias("modified"), "headers")
    # One whole record for each id, so that headers and body belong together.
    full = records.where("status = 200").select(F.col("record_id").alias("response_id"), stored.alias("stored"), "body").dropDuplicates(["response_id"])
    both = found.join(full, "response_id", "left")
    same = F.coalesce(F.col("etag") == F.col("stored.etag"), F.col("modified") == F.col("stored.modified"))
    outcome = F.when(F.col("stored").isNull(), "no response").when(same, "confirmed").when(same.isNull(), "unchecked").otherwise("changed")
    resolved = both.withColumn("outcome", outcome).withColumn("stored_headers", F.col("stored.headers"))
    usable = F.col("outcome").isin("confirmed", "unchecked")
    return resolved.select(
        "record_id", "url", "fetched_at", "response_id", "outcome",
        F.when(usable, _merged("stored_headers", "headers")).alias("headers"), F.when(usable, F.col("body")).alias("body"),
    )
