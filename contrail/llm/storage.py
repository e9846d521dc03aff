"""Cutting lineage and numbering rows without gathering a group in one task."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: The characters between words.
WHITE_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share. A local session without one
    gets a new temporary folder; on a cluster no other machine would see that."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not re.match(r"local(\[|$)", context.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, so a lost executor costs no
    recomputation. Spark removes the files when the DataFrame is no longer used, if its
    cleaner is told to."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def keyed(rows: DataFrame) -> DataFrame:
    """``rows`` as two columns: ``row``, their ``row_key``, and ``values`` with all of theirs,
    so that helper columns beside them cannot clash with their names."""
    names = [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns]
    return rows.select(row_key(rows).alias("row"), F.struct(*names).alias("values"))


def row_key(rows: DataFrame) -> Column:
    """A key that tells rows apart even if they share a ``doc_id`` or have none. It sorts as
    the ids do. Rows that agree in all columns have one key; maps cannot be hashed and are
    left out."""
    names = [name for name, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    values = [F.col("`" + name.replace("`", "``") + "`") for name in names]
    return F.struct("doc_id", F.xxhash64(*values).alias("long"), F.hash(*values).alias("short"))


def numbered(rows: DataFrame, group: str, order: list[Column | str], into: str) -> DataFrame:
    """``rows`` with their position from 0 within ``group``, in the given order.

    Rows are sorted over all partitions by range, so a group of any size spreads
    over many tasks: each partition numbers its own rows, and the rows that earlier
    partitions hold of the same group are added from one count per partition and
    group. ``order`` must tell any two rows of a group apart, or the rows it cannot
    tell apart must be interchangeable.
    """
    part, before = "_part", "_before"
    by = [F.col(c) if isinstance(c, str) else c for c in order]
    spread = stored(rows.repartitionByRange(F.col(group), *by).withColumn(part, F.spark_partition_id()))
    counts = spread.groupBy(group, part).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group).alias("_group"), F.col(part).alias("_of"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias(before),
    )
    here = Window.partitionBy(group, part).orderBy(*by)
    return (
        spread.withColumn(into, F.row_number().over(here) - 1)
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col(part) == F.col("_of")))
        .withColumn(into, F.col(into).cast("long") + F.col(before))
        .drop("_group", "_of", part, before)
    )
