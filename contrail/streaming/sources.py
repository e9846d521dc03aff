"""Streaming inputs: the file manifest, the quality log, and where lines come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.sources.csv_landing import read_landed_csv
from contrail.sources.feed import feed_lines

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("feed", T.StringType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pipeline_stage", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("check_value", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("severity", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("checked_at", T.TimestampNTZType()),
    ]
)


def manifest_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New manifest rows as they are appended to the Parquet folder ``path``
    (oldest files first)."""
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New quality-log rows as they are appended to the Parquet folder ``path``."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class TableLineSource:
    """Lines held in a table with a ``source_file`` column."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def lines_for(self, files: DataFrame) -> DataFrame:
        """Lines of the manifest rows ``files``."""
        return feed_lines(self.lines, files)


class CsvLineSource:
    """Lines read from the landed CSV files themselves, each with its own header."""

    def __init__(self, spark: SparkSession, landing_root: str, multi_line: bool = True):
        self.spark = spark
        self.landing_root = landing_root
        self.multi_line = multi_line

    def lines_for(self, files: DataFrame) -> DataFrame:
        names = [row["file_name"] for row in files.select("file_name").collect()]  # of one batch
        return read_landed_csv(self.spark, self.landing_root, names=names, multi_line=self.multi_line)
