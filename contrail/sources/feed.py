"""The departure feed: a manifest of delivered files and the lines they hold."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import REQUIRED_COLUMNS

BRONZE_SCHEMA = ", ".join(f"{c} string" for c in (*REQUIRED_COLUMNS, "source_file")) + ", bronze_loaded_at timestamp"


def manifest(files: DataFrame) -> DataFrame:
    """The file manifest with ``delivered_at`` as a zoned timestamp (UTC wall clock)."""
    return files.select(
        "file_name",
        F.col("delivered_at").cast("timestamp").alias("delivered_at"),
        "header",
        "feed",
    )


def feed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the delivered files: rows of ``lines`` whose ``source_file`` names a
    file of the manifest ``files``.

    The manifest side is one name per file, for thousands of lines each, so it is
    always broadcast: a sort-merge join would shuffle every line.
    """
    names = files.select(F.col("file_name").alias("source_file"))
    return lines.join(F.broadcast(names), "source_file", "left_semi")


def bronze_projection(lines: DataFrame, loaded_at) -> DataFrame:
    """The eight required columns as text in fixed order, the source file and the
    load time; extra columns such as ``gate`` and ``remarks`` are dropped. Values
    are kept exactly as read."""
    cols = [F.col(c).cast("string").alias(c) for c in REQUIRED_COLUMNS]
    loaded = loaded_at if not isinstance(loaded_at, datetime) else F.lit(loaded_at)
    return lines.select(
        *cols,
        F.col("source_file").cast("string").alias("source_file"),
        loaded.cast("timestamp").alias("bronze_loaded_at"),
    )


def logical_run_time(spark: SparkSession, files: DataFrame) -> datetime:
    """The logical time of a run over ``files``: when the latest file landed.

    Using it as the run time makes a rerun over the same deliveries reproduce the
    same tables, load times and run ids. Falls back to the wall clock for an empty
    manifest.
    """
    row = files.agg(F.max(F.col("delivered_at").cast("timestamp")).alias("t")).first()
    t = row["t"] if row is not None else None
    if t is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if t.tzinfo is None:
        # Spark hands zoned timestamps back in the Python process's local zone.
        t = t.astimezone()
    return t.astimezone(timezone.utc)
