"""Analysis of the quality log: latest runs, scorecards, alerts and history.

The log is append-only and dirty: a retry may append a stage's checks again,
identical or with a later ``checked_at``, and rows can arrive out of time order.
A check is ``(run_id, check_name)``; its row with the greatest ``checked_at``
counts (ties broken by the logged values, so the choice is deterministic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_VALUE_COLUMNS = (
    "pipeline_stage",
    "check_value",
    "threshold",
    "passed",
    "severity",
    "details",
    "checked_at",
)


def normalize_log(log: DataFrame) -> DataFrame:
    """Log rows with ``checked_at`` as a zoned timestamp."""
    return log.withColumn("checked_at", F.col("checked_at").cast("timestamp"))


def _failed_error(prefix: str = "") -> F.Column:
    return ~F.col(f"{prefix}passed") & (F.col(f"{prefix}severity") == F.lit("ERROR"))


def check_state(log: DataFrame) -> DataFrame:
    """Raw log rows in the shape of ``latest_check_rows``, one per row."""
    log = normalize_log(log)
    return log.select(
        "run_id",
        "check_name",
        *LOG_VALUE_COLUMNS,
        F.col("checked_at").alias("first_checked_at"),
        F.col("checked_at").alias("last_checked_at"),
        _failed_error().alias("ever_failed"),
    )


def combine_check_state(state: DataFrame) -> DataFrame:
    """Merge rows of the ``latest_check_rows`` shape by ``(run_id, check_name)``.
    Associative, so a stream can fold new log rows into stored state."""
    order = F.struct(
        "checked_at", "passed", "severity", "check_value", "threshold", "details", "pipeline_stage"
    )
    latest = F.max_by(F.struct(*LOG_VALUE_COLUMNS), order)
    return (
        state.groupBy("run_id", "check_name")
        .agg(
            latest.alias("v"),
            F.min("first_checked_at").alias("first_checked_at"),
            F.max("last_checked_at").alias("last_checked_at"),
            F.max("ever_failed").alias("ever_failed"),
        )
        .select("run_id", "check_name", "v.*", "first_checked_at", "last_checked_at", "ever_failed")
    )


def latest_check_rows(log: DataFrame) -> DataFrame:
    """One row per ``(run_id, check_name)``: the values of its latest row, plus
    ``first_checked_at``/``last_checked_at`` over its rows and ``ever_failed``
    (some row failed with severity ERROR). Aggregated, so retries of one check
    combine map-side."""
    return combine_check_state(check_state(log))


def latest_runs(log: DataFrame) -> DataFrame:
    """Per stage, the run whose rows have the greatest ``checked_at`` (ties: the
    greatest run id). One row per stage."""
    log = normalize_log(log)
    return log.groupBy("pipeline_stage").agg(
        F.max(F.struct("checked_at", "run_id"))["run_id"].alias("run_id")
    )


def latest_run_rows(latest_rows: DataFrame) -> DataFrame:
    """Of already-deduplicated check rows (``latest_check_rows``), those of each
    stage's latest run. The latest-run side has one row per stage; Spark
    broadcasts it at run time when it is small."""
    runs = latest_rows.groupBy("pipeline_stage").agg(
        F.max(F.struct("last_checked_at", "run_id"))["run_id"].alias("run_id")
    )
    return latest_rows.join(runs, ["pipeline_stage", "run_id"], "left_semi")


def latest_run_checks(log: DataFrame) -> DataFrame:
    """The counted check rows of each stage's latest run."""
    return latest_run_rows(latest_check_rows(log))


def quality_scorecard(log: DataFrame) -> DataFrame:
    """Passed and total checks of each stage's latest run, plus an overall row
    (``pipeline_stage`` NULL) that sums the stages."""
    return (
        latest_run_checks(log)
        .rollup("pipeline_stage")
        .agg(
            F.count_if(F.col("passed")).alias("passed_checks"),
            F.count(F.lit(1)).alias("total_checks"),
        )
        .select("pipeline_stage", "passed_checks", "total_checks")
    )


def check_unit(name: str | F.Column = "check_name") -> F.Column:
    """Display unit: ``percent`` for rates and differences, ``minutes`` for
    freshness, else ``count``."""
    n = F.lower(F.col(name) if isinstance(name, str) else name)
    return (
        F.when(n.contains("rate") | n.contains("difference"), F.lit("percent"))
        .when(n.contains("freshness"), F.lit("minutes"))
        .otherwise(F.lit("count"))
    )


def quality_report(log: DataFrame) -> DataFrame:
    """Checks of each stage's latest run with their unit; NaN and infinity kept."""
    return latest_run_checks(log).select(
        "pipeline_stage",
        "run_id",
        "check_name",
        "check_value",
        "threshold",
        "passed",
        check_unit().alias("unit"),
    )


ALERT_COLUMNS = (
    "pipeline_stage",
    "run_id",
    "check_name",
    "check_value",
    "threshold",
    "details",
    "checked_at",
)


def alerts_from_latest(latest_rows: DataFrame) -> DataFrame:
    """Alerts from already-deduplicated check rows (``latest_check_rows``)."""
    return latest_run_rows(latest_rows).filter(_failed_error()).select(*ALERT_COLUMNS)


def quality_alerts(log: DataFrame) -> DataFrame:
    """Failed ERROR checks of each stage's latest run; INFO checks never alert."""
    return alerts_from_latest(latest_check_rows(log))


def quality_failures_history(log: DataFrame) -> DataFrame:
    """Every check that failed with severity ERROR in some row, once per run and
    check, with the values of its latest row."""
    return (
        latest_check_rows(log)
        .filter("ever_failed")
        .select(
            "run_id",
            "pipeline_stage",
            "check_name",
            "check_value",
            "threshold",
            "details",
            "checked_at",
        )
    )


def stage_run_outcomes(log: DataFrame) -> DataFrame:
    """Per stage run: checks logged, failed ERROR checks, whether the gate passed,
    and the first and last check times of its rows."""
    return (
        latest_check_rows(log)
        .groupBy("run_id")
        .agg(
            F.max("pipeline_stage").alias("pipeline_stage"),
            F.count(F.lit(1)).alias("checks"),
            F.count_if(_failed_error()).alias("failed_errors"),
            F.min("first_checked_at").alias("first_checked_at"),
            F.max("last_checked_at").alias("last_checked_at"),
        )
        .select(
            "run_id",
            "pipeline_stage",
            "checks",
            "failed_errors",
            (F.col("failed_errors") == 0).alias("gate_passed"),
            "first_checked_at",
            "last_checked_at",
        )
    )
