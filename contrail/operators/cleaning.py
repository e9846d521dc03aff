"""Per-row cleaning, version dedup and the key filter that turn Bronze into Silver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import FlightParams
from contrail.functions import (
    blank,
    delay_bucket,
    normalize_code,
    parse_int_text,
    parse_timestamp,
    strip_spaces,
)

# Raw Bronze text kept beside the cleaned values, only to break version ties.
RAW_TIE_COLUMNS = ("origin", "dest", "status", "scheduled_dep")
RAW = "raw_"

# Columns of a cleaned departure version (before the dedup).
CLEANED_COLUMNS = (
    "flight_id",
    "origin",
    "dest",
    "scheduled_dep_ts",
    "actual_dep_ts",
    "delay_min",
    "status",
    "pax_count",
    "source_file",
    "bronze_loaded_at",
) + tuple(RAW + c for c in RAW_TIE_COLUMNS)

SILVER_COLUMNS = (
    "flight_id",
    "origin",
    "dest",
    "scheduled_dep_ts",
    "actual_dep_ts",
    "delay_min",
    "status",
    "pax_count",
    "source_file",
    "bronze_loaded_at",
    "flight_date",
    "delay_flag",
    "delay_bucket",
    "silver_loaded_at",
)

KEY_COLUMNS = ("flight_id", "origin", "dest")

# Versions that one task sorts at a time, in about 250 MB.
VERSIONS_PER_TASK = 500_000


def clean_departures(bronze: DataFrame, params: FlightParams = FlightParams()) -> DataFrame:
    """Trim ids, normalize codes and statuses, parse times and numbers.

    A missing or unreadable delay becomes 0; unreadable passengers stay NULL.
    """
    pattern = params.timestamp_pattern
    return bronze.select(
        strip_spaces("flight_id").alias("flight_id"),
        normalize_code("origin").alias("origin"),
        normalize_code("dest").alias("dest"),
        parse_timestamp("scheduled_dep", pattern).alias("scheduled_dep_ts"),
        parse_timestamp("actual_dep", pattern).alias("actual_dep_ts"),
        F.coalesce(parse_int_text("delay_min"), F.lit(0)).alias("delay_min"),
        normalize_code("status").alias("status"),
        parse_int_text("pax_count").alias("pax_count"),
        F.col("source_file"),
        F.col("bronze_loaded_at"),
        *[F.col(c).alias(RAW + c) for c in RAW_TIE_COLUMNS],
    )


def version_order() -> list[Column]:
    """Best version first: latest actual departure, largest delay, most passengers
    (NULLs last), then smallest source file and raw text, so the winner never
    depends on row order or partitioning."""
    return [
        F.col("actual_dep_ts").desc_nulls_last(),
        F.col("delay_min").desc_nulls_last(),
        F.col("pax_count").desc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        *[F.col(RAW + c).asc_nulls_last() for c in RAW_TIE_COLUMNS],
    ]


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first by ``order``. NULL keys form one group.

    Planned as a top-1 window, which Spark limits per key on both sides of the
    shuffle, so a hot key sends at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def version_tasks(cleaned: DataFrame, versions: int) -> int:
    """How many tasks share ``versions`` by flight id: as many as the session shuffles to, or
    more where a task would get too many."""
    return max(versions // VERSIONS_PER_TASK + 1, int(cleaned.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def count_versions(lines: DataFrame) -> tuple[int, int]:
    """How many ``lines`` there are, and how many of them lack a flight id."""
    counts = lines.agg(F.count("*").alias("all"), F.count_if(blank("flight_id")).alias("nameless")).first()
    return counts["all"], counts["nameless"]


def flight_winners(cleaned: DataFrame, versions: int | None = None, nameless: int | None = None) -> DataFrame:
    """The best version of every trimmed flight id, before the key filter.

    Beyond what one task can sort, the versions, counted here if missing, are dealt out by id
    before they are sorted. A top-1 window alone would first sort all versions of an input
    split, which can hold many millions. Versions without an id share a group or two, however
    many they are. Unless ``nameless``, their number, is known to fit in one task, they are read
    apart and cut down to one per task first."""
    if versions is None:
        versions, nameless = count_versions(cleaned)
    if versions < VERSIONS_PER_TASK:
        return dedup_latest(cleaned, ["flight_id"], version_order())
    tasks = version_tasks(cleaned, versions)
    if nameless is not None and nameless < VERSIONS_PER_TASK:
        return dedup_latest(cleaned.repartition(tasks, "flight_id"), ["flight_id"], version_order())
    named = cleaned.filter(~blank("flight_id")).repartition(tasks, "flight_id")
    nameless = cleaned.filter(blank("flight_id")).repartition(versions // VERSIONS_PER_TASK + 1, *cleaned.columns)
    return dedup_latest(named, ["flight_id"], version_order()).unionByName(
        dedup_latest(nameless, ["flight_id"], version_order())
    )


def has_keys(cols: Sequence[str] = KEY_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~blank(c)
    return cond


def drop_missing_keys(df: DataFrame, cols: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows whose key columns are all present and non-empty. Runs after the dedup,
    so a winning version without an origin removes its flight."""
    return df.filter(has_keys(cols))


def missing_keys(df: DataFrame, cols: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows lacking at least one key column: the flights Silver drops."""
    return df.filter(~has_keys(cols))


def finish_silver(
    winners: DataFrame,
    loaded_at: datetime | Column,
    params: FlightParams = FlightParams(),
) -> DataFrame:
    """Key filter, then flight date, delay flag, bucket and load time."""
    loaded = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    limit = params.on_time_delay_threshold_minutes
    return (
        drop_missing_keys(winners)
        .withColumns(
            {
                "flight_date": F.to_date("scheduled_dep_ts"),
                "delay_flag": F.col("delay_min") > F.lit(limit),
                "delay_bucket": delay_bucket(
                    "status", "delay_min", limit, params.long_delay_minutes
                ),
                "silver_loaded_at": loaded.cast("timestamp"),
            }
        )
        .select(*SILVER_COLUMNS)
    )


def silver_flights(
    bronze: DataFrame,
    loaded_at: datetime | Column,
    params: FlightParams = FlightParams(),
    versions: int | None = None,
) -> DataFrame:
    """Bronze rows to one typed row per flight; ``versions`` as in ``flight_winners``."""
    return finish_silver(flight_winners(clean_departures(bronze, params), versions), loaded_at, params)


def rejected_flights(bronze: DataFrame, params: FlightParams = FlightParams()) -> DataFrame:
    """Dedup winners lacking an id, origin or destination, with their cleaned id,
    codes, scheduled time and source file."""
    winners = flight_winners(clean_departures(bronze, params))
    return missing_keys(winners).select(
        "flight_id", "origin", "dest", "scheduled_dep_ts", "source_file"
    )
