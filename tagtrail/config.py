"""Session settings and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; the
library reads it from the session and never picks a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed ones (the log has a few
# very hot keyword-set ids and one city holding about a quarter of the lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings that the session has not set itself."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def small_arrow_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """While it lasts, actions hand ``rows`` rows at most to Python at once.

    For whole texts, since Spark holds each batch outside its heap, and twice while the batch grows.
    """
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` first, then from the SparkContext.
    Raises when neither is set: callers must configure a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tagtrail/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return it with its lineage cut.

    Used where one result feeds several later steps (so the inputs are read
    once and every consumer sees the same rows) and before global orderings
    whose partition layout must stay fixed.
    """
    return df.checkpoint(eager=True)
