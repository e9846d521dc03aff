"""Numbered full snapshots of tables kept current by a streaming job.

A batch writes every table it changes to ``<root>/<table>/v=<batch>`` and then
appends its batch id to ``<root>/versions``; readers take the greatest committed
batch. A replayed batch rewrites its own folders and never the folder it reads
from, so foreachBatch stays idempotent without a transactional table format.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        # Appending no rows creates the versions log if it is missing and leaves an
        # existing one as it is.
        self._commit_rows([])

    def _path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:010d}"

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/versions")
        except AnalysisException:
            return None

    def committed_all(self, before: int | None = None) -> dict[str, int]:
        """Per table, the greatest committed batch (below ``before``). One small
        aggregation over the versions log."""
        v = self._versions()
        if v is None:
            return {}
        if before is not None:
            v = v.filter(F.col("version") < before)
        rows = v.groupBy("table").agg(F.max("version").alias("m")).collect()
        return {r["table"]: int(r["m"]) for r in rows}

    def committed(self, table: str, before: int | None = None) -> int | None:
        """The greatest committed batch that wrote ``table`` (below ``before``)."""
        return self.committed_all(before).get(table)

    def load(self, table: str, version: int | None) -> DataFrame | None:
        if version is None:
            return None
        return self.spark.read.format(self.fmt).load(self._path(table, version))

    def read(self, table: str, before: int | None = None) -> DataFrame | None:
        return self.load(table, self.committed(table, before))

    def write(self, df: DataFrame, table: str, version: int) -> DataFrame:
        """Write a snapshot and return it read back (lineage cut at the write)."""
        path = self._path(table, version)
        df.write.format(self.fmt).mode("overwrite").save(path)
        return self.spark.read.format(self.fmt).load(path)

    def _commit_rows(self, rows: list[tuple]) -> None:
        frame = self.spark.createDataFrame(rows, "table string, version long")
        frame.write.mode("append").parquet(f"{self.root}/versions")

    def commit(self, tables: list[str], version: int) -> None:
        self._commit_rows([(t, version) for t in tables])


PART = "part"


class PartitionedSnapshots:
    """A table kept as per-partition versions: a batch rewrites only the partitions
    it affects, under ``<root>/<table>/v=<batch>/part=<key>``, and records each
    rewritten key with its row count in ``<root>/part_versions`` (0 marks a
    partition left empty). The current table is the latest version of every key.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._log_rows([])

    def _log_rows(self, rows: list[tuple]) -> None:
        frame = self.spark.createDataFrame(rows, "table string, key string, version long, rows long")
        frame.write.mode("append").parquet(f"{self.root}/part_versions")

    def latest(self, table: str, before: int | None = None) -> dict[str, tuple[int, int]]:
        """Key -> latest version (below ``before``) and its rows, 0 for an empty partition.
        One small aggregation; the log has one row per rewritten partition."""
        log = self.spark.read.parquet(f"{self.root}/part_versions").filter(
            F.col("table") == table
        )
        if before is not None:
            log = log.filter(F.col("version") < before)
        latest = log.groupBy("key").agg(F.max(F.struct("version", "rows")).alias("v")).collect()
        return {r["key"]: (int(r["v"]["version"]), int(r["v"]["rows"])) for r in latest}

    def current(self, table: str, before: int | None = None) -> dict[str, int]:
        """Key -> latest version with rows (below ``before``)."""
        return {k: version for k, (version, rows) in self.latest(table, before).items() if rows > 0}

    def read(self, table: str, parts: dict[str, int], keys=None) -> DataFrame | None:
        """The table's rows in ``keys`` (all keys when None), from ``parts``."""
        chosen = parts if keys is None else {k: v for k, v in parts.items() if k in set(keys)}
        paths = [f"{self.root}/{table}/v={v:010d}/{PART}={k}" for k, v in sorted(chosen.items())]
        if not paths:
            return None
        return self.spark.read.format(self.fmt).load(paths)

    def write(self, df: DataFrame, key: F.Column, table: str, version: int,
              keys: list[str]) -> list[tuple]:
        """Write the rows of the affected ``keys`` partitioned by ``key``; return the
        versions log rows to commit (every affected key, with its row count)."""
        path = f"{self.root}/{table}/v={version:010d}"
        # Rebalance by key: AQE packs each partition's rows into files of about the
        # advisory size, splitting a large partition and merging small ones. Row
        # counts per affected key are observed on the write's final stage.
        obs = Observation(f"{table}_{version}_rows_{uuid.uuid4().hex}")
        names = {k: f"k{i}" for i, k in enumerate(keys)}
        counters = [F.count_if(F.col(PART) == F.lit(k)).alias(n) for k, n in names.items()]
        keyed = df.withColumn(PART, key).hint("rebalance", PART)
        if counters:
            keyed = keyed.observe(obs, *counters)
        keyed.write.format(self.fmt).mode("overwrite").partitionBy(PART).save(path)
        counts = obs.get if counters else {}
        return [(table, k, version, int(counts.get(n, 0))) for k, n in names.items()]

    def commit(self, rows: list[tuple]) -> None:
        self._log_rows(rows)
