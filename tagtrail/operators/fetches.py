"""Which pages of the search service are still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_pages(subjects: DataFrame, pages: DataFrame) -> DataFrame:
    """subject, page_no of every page that a subject should have and does not.

    ``subjects`` lists each ``subject`` once. ``pages`` has ``subject, page_no, more``, where ``more`` tells that
    another page follows. A subject should have all pages from 0 to its last known one, and the next one if every
    fetch of the last one says that it follows. Gaps are found between neighbouring pages, so a subject with
    many pages needs no list of them.
    """
    known = pages.where(F.col("page_no") >= 0).groupBy("subject", "page_no").agg(F.every("more").alias("more"))
    known = known.join(subjects, "subject", "left_semi")
    in_order = Window.partitionBy("subject").orderBy("page_no")
    before = F.coalesce(F.lag("page_no").over(in_order), F.lit(-1))
    placed = known.select("subject", "page_no", "more", before.alias("before"), F.lead("page_no").over(in_order).isNull().alias("last"))
    gaps = placed.where(F.col("page_no") - F.col("before") > 1).select(
        "subject", F.explode(F.sequence(F.col("before") + 1, F.col("page_no") - 1)).alias("page_no")
    )
    following = placed.where(F.col("last") & F.col("more")).select("subject", (F.col("page_no") + 1).alias("page_no"))
    never = subjects.select("subject").join(known.select("subject"), "subject", "left_anti").select("subject", F.lit(0).alias("page_no"))
    return gaps.unionByName(following).unionByName(never)
