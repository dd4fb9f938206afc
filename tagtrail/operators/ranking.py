"""Positions in a total order, computed without funnelling all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.config import materialize


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows of a total order with their 1-based position.

    A ``row_number`` filter over an unpartitioned window: Spark limits every
    partition to n rows before the single-partition exchange, so only
    ``n x partitions`` rows move.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.where(F.col(rank_col) <= n)


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in a total order.

    The rows are range-partitioned and sorted by ``order`` and written to the
    checkpoint folder, which fixes which range each partition holds. Each
    row's position is then the number of rows in earlier partitions plus its
    place within its own partition; only one count per partition is
    aggregated and joined back. ``order`` must be a total order (unique keys).
    """
    ordered = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_seq", F.monotonically_increasing_id()
    )
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # The offsets table has one row per partition, so broadcasting it is bounded.
    joined = placed.join(F.broadcast(offsets), "_part")
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    position = (F.col("_offset") + local + F.lit(1)).cast("bigint")
    return joined.withColumn(rank_col, position).drop("_part", "_seq", "_offset")
