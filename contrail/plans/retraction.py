"""Taking faulty deliveries back out of the stored layers, as if they had never landed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import blank, strip_spaces
from contrail.operators.cleaning import silver_flights
from contrail.operators.restatements import COMPARED
from contrail.plans.stages import FlightJob

#: Stored list of the flights that the latest retraction changed.
CHANGES = "retracted_flights"


def _replace(job: FlightJob, rows: DataFrame, name: str) -> None:
    """Replaces a table by ``rows`` that derive from it. They are stored beside it first, so the
    table is not read while it is replaced, and a failure leaves a whole copy."""
    job.tables.overwrite(rows, f"{name}_staged")
    job.tables.overwrite(job.tables.read(job.spark, f"{name}_staged"), name)


def flight_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Flights whose Silver rows differ between two builds, with the columns that differ."""
    columns = (*COMPARED, "source_file")
    old, new = (rows.select(F.col("flight_id").alias(f"{side}_id"), F.struct(*columns).alias(side)) for rows, side in ((before, "old"), (after, "new")))
    change = (
        F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "restored")
        .when(~F.col("old").eqNullSafe(F.col("new")), "replaced")
    )
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns]))
    return (
        old.join(new, F.col("old_id") == F.col("new_id"), "full")
        .select(
            F.coalesce("old_id", "new_id").alias("flight_id"), change.alias("change"),
            F.when(change == "replaced", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            F.col("old.source_file").alias("source_file_before"), F.col("new.source_file").alias("source_file_after"),
        )
        .filter("change is not null")
    )


def retract(job: FlightJob, withdrawn: DataFrame, now: datetime) -> DataFrame:
    """Takes the files named in ``withdrawn(file_name)`` out of the job's tables and returns the
    flights that this changes.

    Only flights with a withdrawn line can change, and of these only those whose Silver row came
    from one, or that have none. Their best remaining version is looked for in Bronze; all other
    Silver rows stay. Both Gold tables are counted and scored anew from Silver, and checked."""
    spark, names = job.spark, job.names
    bronze, silver = job.tables.read(spark, names.bronze), job.tables.read(spark, names.silver)
    # Few names against all lines and flights, which then stay where they are.
    files = F.broadcast(withdrawn.select(F.col("file_name").alias("withdrawn")).distinct())
    named = F.col("source_file") == F.col("withdrawn")

    taken = bronze.join(files, named, "left_semi")
    unaffected = silver.join(files, named, "left_anti").select("flight_id")
    touched = (
        taken.select(strip_spaces("flight_id").alias("flight_id"))
        .filter(~blank("flight_id")).distinct()
        .join(unaffected, "flight_id", "left_anti").withColumnRenamed("flight_id", "touched")
    )
    remaining = bronze.join(files, named, "left_anti")
    versions = remaining.join(touched, strip_spaces("flight_id") == F.col("touched"), "left_semi")
    job.tables.overwrite(silver_flights(versions, now, job.params, taken.count()), f"{names.silver}_restored")
    restored = job.tables.read(spark, f"{names.silver}_restored")

    job.tables.overwrite(flight_changes(silver.join(files, named, "left_semi"), restored), CHANGES)
    _replace(job, silver.join(files, named, "left_anti").unionByName(restored), names.silver)
    _replace(job, remaining, names.bronze)
    job.run_gold(now)
    return job.tables.read(spark, CHANGES)
