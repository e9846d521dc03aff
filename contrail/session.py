"""Session settings for running the jobs at scale.

The heavy steps are one shuffle of cleaned lines by flight id (Silver) and the
map-side combined Gold aggregates. Partitions are sized from the input so each
task handles about ``target_partition_bytes`` and fits in executor memory; AQE
coalesces small shuffle partitions and splits skewed ones at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scale_conf(
    input_bytes: int,
    target_partition_bytes: int = 256 * MB,
) -> dict[str, str]:
    """Settings for an input of ``input_bytes`` (compressed Parquet or CSV).

    The initial shuffle partition count covers the input at the target size
    (cleaned lines expand to about twice their compressed size in a shuffle);
    AQE then merges partitions below the advisory size.
    """
    partitions = max(8, math.ceil(2 * input_bytes / target_partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        # Sides under this measured size are broadcast; larger ones sort-merge.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Apply runtime settings to an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark
