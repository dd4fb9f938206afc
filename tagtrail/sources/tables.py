"""Readers of the input tables, in batch or as streams, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tagtrail.sources.schemas import TABLE_SCHEMAS, TEXT_LINES

# Files that one micro-batch of a stream takes at most.
FILES_PER_BATCH = 1000


class TableFolder:
    """The six input tables stored as ``<folder>/<name>.parquet``.

    Each read names its schema, so scans read only the columns and nested
    fields a plan uses and never sample files to infer types.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """The table as a file stream: files already there and any that arrive later.

        ``name`` may be a single parquet file or a folder of parquet files.
        """
        reader = (
            self.spark.readStream.schema(TABLE_SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch)
        )
        if self._is_folder(self.path(name)):
            return reader.parquet(self.path(name))
        # A file source watches folders; a single file is selected by name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.folder)

    def _is_folder(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    @property
    def log_lines(self) -> DataFrame:
        return self.read("bid_log_lines")

    @property
    def keyword_dict_lines(self) -> DataFrame:
        return self.read("keyword_dict_lines")

    @property
    def city_dict_lines(self) -> DataFrame:
        return self.read("city_dict_lines")

    @property
    def event_catalogue(self) -> DataFrame:
        return self.read("event_catalogue")

    @property
    def event_pages(self) -> DataFrame:
        return self.read("event_pages")

    @property
    def attendee_pages(self) -> DataFrame:
        return self.read("attendee_pages")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``(source_file, line_no, line)``.

    ``line_no`` orders the lines of a file (it grows along the file, also when
    the file is read in several splits) but is not a 1-based count.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    # Within one split the ids grow in file order; splits of a file are ordered by offset.
    ordered = (F.col("block_start") * F.lit(1 << 20)) + (F.col("seq") % F.lit(1 << 33))
    return raw.select("source_file", ordered.alias("line_no"), "line").select(
        *[F.col(f.name).cast(f.dataType) for f in TEXT_LINES.fields]
    )


def _json_lines(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """``line, page``: each text line and its page, null where the line is no JSON with the page's subject and data."""
    schema = TABLE_SCHEMAS[{"event": "event_pages", "attendee": "attendee_pages"}[kind]]
    marked = StructType([*schema.fields, StructField("_malformed", StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}
    page = F.from_json("value", marked, options)
    whole = page["_malformed"].isNull() & page[schema.fieldNames()[0]].isNotNull() & page["data"].isNotNull()
    return spark.read.text(path).where(F.trim("value") != "").select(F.col("value").alias("line"), F.when(whole, page).alias("page"))


def read_json_pages(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Exported search (``kind='event'``) or guest-list (``kind='attendee'``) pages in JSON lines.

    Lines that hold no valid page are left to :func:`malformed_json_pages`.
    """
    return _json_lines(spark, path, kind).where(F.col("page").isNotNull()).select("page.*").drop("_malformed")


def malformed_json_pages(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """``line``: the text of every line that :func:`read_json_pages` sets aside."""
    return _json_lines(spark, path, kind).where(F.col("page").isNull()).select("line")


class TextFolders(TableFolder):
    """The log and the dictionaries as folders of text files, everything else as tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, log: str, keywords: str, cities: str):
        super().__init__(spark, folder)
        self.text_paths = {"bid_log_lines": log, "keyword_dict_lines": keywords, "city_dict_lines": cities}

    def read(self, name: str) -> DataFrame:
        return read_text_lines(self.spark, self.text_paths[name]) if name in self.text_paths else super().read(name)
