"""Writing reports: tables, text lines and SQL views.

Every write overwrites its target, so rerunning a job after a failure
replaces a partial output instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a parquet table at ``path`` (overwriting) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text(lines: DataFrame, path: str) -> DataFrame:
    """Write the ``line`` column as text files in folder ``path`` and return the lines read back.

    A carriage return or line feed within a value is written as a space, so every row stays one line.
    """
    lines.select(F.regexp_replace("line", r"\r\n|\r|\n", " ").alias("line")).write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path).select(F.col("value").alias("line"))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as temporary view ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def keyword_report_lines(report: DataFrame) -> DataFrame:
    """One text line per day-city row: the city ('null' when missing), the day, each keyword and a space."""
    words = F.array_join(F.transform("keywords", lambda k: F.concat(k, F.lit(" "))), "")
    return report.select(
        F.concat(
            F.lit("City : "),
            F.coalesce(F.col("city"), F.lit("null")),
            F.lit(" and date : "),
            F.col("day"),
            F.lit(" have next tags: "),
            words,
        ).alias("line")
    )


def event_report_lines(report: DataFrame) -> DataFrame:
    """One text line per keyword-event row: group key, visitor total and 'token n | ' per top word."""
    entries = F.array_join(
        F.transform(
            "top_tokens",
            lambda e: F.concat(e["token"], F.lit(" "), e["n"].cast("string"), F.lit(" | ")),
        ),
        "",
    )
    return report.select(
        F.concat(
            F.lit("KEYWORD : "),
            F.col("keyword"),
            F.lit(" DAY : "),
            F.col("day"),
            F.lit(" CITY : "),
            F.col("city"),
            F.lit(" TOTAL_AMOUNT_OF_VISITORS : "),
            F.col("total_visitors").cast("string"),
            F.lit(" TOKEN_MAP : "),
            entries,
        ).alias("line")
    )


def row_count_table(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """A small table of report name and written row count."""
    return spark.createDataFrame(list(counts.items()), "report string, row_count bigint")
