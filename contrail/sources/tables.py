"""Stored layers: overwrite and append by path or by catalog name.

Parquet is the default format. A Parquet overwrite deletes the old files before the
new ones are committed, so it is not atomic; use a transactional format (pass
``fmt``) where readers run concurrently with the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


class PathTables:
    """Tables stored at ``<root>/Tables/<name>``."""

    def __init__(self, root: str, fmt: str = "parquet"):
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/Tables/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format(self.fmt).load(self.path(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        try:
            self.read(spark, name).schema
            return True
        except AnalysisException:
            return False

    def overwrite(self, df: DataFrame, name: str) -> None:
        df.write.format(self.fmt).mode("overwrite").save(self.path(name))

    def append(self, df: DataFrame, name: str) -> None:
        df.write.format(self.fmt).mode("append").save(self.path(name))


class CatalogTables:
    """Managed tables in the session catalog, optionally in one database."""

    def __init__(self, database: str | None = None, fmt: str = "parquet"):
        self.database = database
        self.fmt = fmt

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.qualified(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(self.qualified(name))

    def overwrite(self, df: DataFrame, name: str) -> None:
        (
            df.write.format(self.fmt)
            .mode("overwrite")
            .option("overwriteSchema", "true")
            .saveAsTable(self.qualified(name))
        )

    def append(self, df: DataFrame, name: str) -> None:
        df.write.format(self.fmt).mode("append").saveAsTable(self.qualified(name))
