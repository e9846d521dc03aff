"""Read landed departure CSV files, each with its own header.

Files of one feed differ in column order and in optional extra columns, so no schema fits all
of them. The files are therefore read once with numbered columns, as many as the widest header
has, and each file's own header line tells which number holds which name. That takes one scan
whatever the number of layouts, and no list of files on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import REQUIRED_COLUMNS


def _source_file(root: str) -> Column:
    """The name below ``root`` of the file a row comes from. Spark gives its address, in which
    signs such as spaces are coded."""
    address = "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
    path = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), address, "")
    below = re.sub(address, "", root).strip("/")
    return F.substring(F.ltrim(path, F.lit("/")), len(below) + 2, 2**31 - 1)


def landed_headers(spark: SparkSession, landing_root: str, names: Sequence[str] | None = None) -> DataFrame:
    """``file_name`` and ``header``, the column names of its first line, of every file below
    ``landing_root``, or of the files ``names`` there. A file without any line is left out."""
    lines = _reader(spark).text(_paths(landing_root, names))
    first = lines.filter("_metadata.file_block_start = 0").select(
        _source_file(landing_root).alias("file_name"), "value", F.monotonically_increasing_id().alias("at")
    )
    fields = F.split(F.regexp_replace(F.min_by("value", "at"), "^﻿|\r$", ""), ",", -1)
    return first.groupBy("file_name").agg(F.transform(fields, lambda name: F.btrim(name, F.lit('"'))).alias("header"))


def read_landed_csv(
    spark: SparkSession,
    landing_root: str,
    headers: DataFrame | None = None,
    names: Sequence[str] | None = None,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    multi_line: bool = True,
) -> DataFrame:
    """One row per line of the files below ``landing_root``, or of the files ``names`` there:
    ``columns`` as text, found by name, and ``source_file``, the file's name below the root.

    Text is kept as it is; an empty field, quoted or not, is NULL, and so is a column that the
    file lacks. ``headers`` is what ``landed_headers`` gives, read here if missing.
    ``multi_line`` allows line breaks inside quotes at the cost of reading each file in one task.
    """
    if headers is None:
        headers = landed_headers(spark, landing_root, names)
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    numbered = [f"c{k}" for k in range(width)]
    fields = (
        _reader(spark)
        .schema(", ".join(f"{name} string" for name in numbered))
        .options(header=True, enforceSchema=True, multiLine=multi_line, escape='"', mode="PERMISSIVE")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(_paths(landing_root, names))
        .select(F.array(*numbered).alias("fields"), _source_file(landing_root).alias("source_file"))
    )

    def named(name: str) -> Column:
        place = F.array_position("header", name).cast("int") - 1
        return F.nullif(F.get("fields", place), F.lit("")).alias(name)

    return fields.join(F.broadcast(headers), F.col("source_file") == F.col("file_name")).select(*map(named, columns), "source_file")


def _reader(spark: SparkSession):
    return spark.read.option("recursiveFileLookup", True)


def _paths(landing_root: str, names: Sequence[str] | None) -> list[str]:
    root = landing_root.rstrip("/")
    return [root] if names is None else [f"{root}/{name}" for name in names]
