"""Publishing the layers to the catalog tables that BI tools read."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from contrail.plans.stages import FlightJob

OUTCOMES = "table_name string, outcome string, rows_written long, column_names array<string>"


def publish(job: FlightJob, lines: DataFrame, files: DataFrame, now: datetime | None = None) -> DataFrame:
    """Runs the gated job and returns one row per table: ``replaced`` with its rows and columns,
    ``appended`` (the quality log, with this run's rows) or ``untouched``, because the run
    stopped before it."""
    run = job.run_gated(lines, files, now)
    names, rows = job.names, []
    for name, count in ((names.bronze, "bronze_rows"), (names.silver, "silver_rows"), (names.daily, "daily_rows"), (names.hourly, "hourly_rows")):
        written = run.rows(count)
        columns = None if written is None else job.tables.read(job.spark, name).columns
        rows.append((name, "untouched" if written is None else "replaced", written, columns))
    logged = sum(len(result.checks) for result in run.results)
    rows.append((names.quality_log, "appended", logged, job.quality_log().columns))
    return job.spark.createDataFrame(rows, OUTCOMES)
