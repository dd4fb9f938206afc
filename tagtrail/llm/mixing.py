"""Mix sources to target weights by Poisson replication.

Every document of a source gets a number of copies drawn from a Poisson distribution whose mean is the
repetition rate that the source needs: its target share of the output over the documents it has. The
draw inverts the distribution at a number hashed from the document and the seed, so a rerun, or a task
repeated after a loss, gives the same copies. Documents are exploded by their count and dealt out in
hashed order, which shuffles all sources together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tagtrail.config import run_folder

# Without weights of one's own, a source weighs its number of documents to this power.
SMOOTHING = 0.7


def smoothed_weights(counts: DataFrame, power: float = SMOOTHING) -> DataFrame:
    """``source, weight`` that lift small sources: the document count to a power below one."""
    return counts.select("source", F.pow(F.col("n_docs").cast("double"), F.lit(power)).alias("weight"))


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_steps(rates: pd.Series) -> pd.Series:
    """Cumulative Poisson probabilities of 0, 1, 2 ... copies, up to where the rest rounds to nothing."""

    def steps(rate: float) -> np.ndarray:
        if not rate > 0:
            return np.ones(1)
        last = int(rate + 12 * np.sqrt(rate) + 40)
        counts = np.arange(last + 1)
        log_factorials = np.append(0.0, np.cumsum(np.log(np.arange(1, last + 1))))
        return np.minimum(np.cumsum(np.exp(counts * np.log(rate) - rate - log_factorials)), 1.0)

    return rates.map(steps)


def hashed_unit(*columns: Column | str, seed: int) -> Column:
    """A number from 0 up to 1 that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, total: float | None = None) -> DataFrame:
    """``source, n_docs, rate``: the mean number of copies each source's documents need.

    ``weights`` has ``source, weight``; sources without a weight or with one below zero get none. The copies
    number ``total`` on average, or as many as there are documents. Null is a source of its own.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n_docs"))
    weights = (smoothed_weights(counts) if weights is None else weights).select("source", "weight").groupBy("source").agg(F.max("weight").alias("weight"))
    joined = counts.alias("c").join(weights.alias("w"), F.col("c.source").eqNullSafe(F.col("w.source")), "left")
    weighted = joined.select("c.source", "n_docs", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double").alias("weight"))
    sums = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n_docs").alias("all_docs"))
    wanted = F.col("all_docs") if total is None else F.lit(float(total))
    # One row of totals joins every source.
    rate = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * wanted / F.col("n_docs")).otherwise(0.0)
    return weighted.join(F.broadcast(sums)).select("source", "n_docs", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: float | None = None, seed: int = 17, copy: str = "copy") -> DataFrame:
    """Documents repeated to the target weights of their sources, in hashed order.

    Keeps all columns of ``docs`` and adds ``copy`` (0 for the first). Rows repeated in ``docs`` draw the same
    count. Empty input gives no rows; null ids and texts are values like others.
    """
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "source_rates")
    # Written, the rates have a known size. As they are few, Spark sends them to the documents, which then move only once.
    source_rates(docs, weights, total).select(F.col("source").alias("_source"), poisson_steps("rate").alias("_steps")).write.parquet(path)
    steps = spark.read.parquet(path)
    counted = (
        docs.drop(copy).withColumn("_print", F.xxhash64("doc_id", "text")).withColumn("_draw", hashed_unit("_print", seed=seed))
        .join(steps, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", F.size(F.filter("_steps", lambda step: step <= F.col("_draw"))))
        .where(F.col("_copies") > 0)
        .drop("_source", "_steps", "_draw")
    )
    copies = counted.withColumn(copy, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))).drop("_copies")
    place = F.xxhash64(F.lit(seed + 1), "_print", copy)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = copies.withColumn("_place", place).drop("_print")
    return placed.repartition(partitions, "_place").sortWithinPartitions("_place").drop("_place")
