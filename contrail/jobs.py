"""Ready-made jobs over a folder holding the feed tables.

Each function takes a ``SparkSession`` and the folder with ``departure_rows``,
``feed_files`` and ``check_history`` (Parquet) and returns a DataFrame. Report
queries build the layers lazily from the feed; jobs whose purpose is to store a
layer write it under a fresh folder inside the session's ``spark.checkpoint.dir``
(the cluster's shared folder) and return what they stored.

The run time of a job defaults to the logical time of the feed (when its latest
file landed), so reruns over the same deliveries give the same tables.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.config import FlightParams, TableNames
from contrail.operators import checklog, incidents, reports, restatements, versions
from contrail.operators import quality as Q
from contrail.operators.cleaning import rejected_flights as _rejected
from contrail.operators.cleaning import silver_flights
from contrail.operators.gold import (
    daily_route_performance,
    day_facts_of_hours,
    gold_hourly,
    hourly_of_hours,
    route_day_facts,
    route_hour_facts,
)
from contrail.plans.publish import publish
from contrail.plans.retraction import retract
from contrail.plans.schedule import scheduled_runs as run_schedule
from contrail.plans.stages import FlightJob
from contrail.sources.csv_landing import landed_headers, read_landed_csv
from contrail.sources.feed import bronze_projection, feed_lines, logical_run_time, manifest
from contrail.sources.tables import CatalogTables, PathTables

PARAMS = FlightParams()
NAMES = TableNames()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def workspace(spark: SparkSession, label: str) -> str:
    """A new folder for one job's tables under the session's checkpoint folder
    (``spark.checkpoint.dir``), else under its warehouse folder; both name shared
    storage on a cluster."""
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/contrail/{label}-{uuid.uuid4().hex}"


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Marks a job over a feed folder: the session reads the feed's zone-less
    times as UTC."""

    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str, *args, **kwargs) -> DataFrame:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return fn(spark, folder, *args, **kwargs)

    return run


@dataclass
class Layers:
    """The layers of one run, as lazy DataFrames."""

    now: datetime
    files: DataFrame
    bronze: DataFrame
    silver: DataFrame
    hours: DataFrame | None = None

    @property
    def facts(self) -> DataFrame:
        return route_day_facts(self.silver, PARAMS) if self.hours is None else day_facts_of_hours(self.hours)

    @property
    def daily(self) -> DataFrame:
        return daily_route_performance(self.facts, self.now, PARAMS)

    @property
    def hourly(self) -> DataFrame:
        return gold_hourly(self.silver, self.now) if self.hours is None else hourly_of_hours(self.hours, self.now)

    def counted(self, spark: SparkSession, label: str) -> "Layers":
        """The same layers with the flights counted once per hour and route. These few rows
        are stored in the shared checkpoint folder, and both Gold tables derive from them, for
        queries that use them several times."""
        tables = PathTables(workspace(spark, label))
        tables.overwrite(route_hour_facts(self.silver, PARAMS), "route_hours")
        return replace(self, hours=tables.read(spark, "route_hours"))


def layers(spark: SparkSession, folder: str) -> Layers:
    """Bronze and Silver over the feed in ``folder``, lazily, at the feed's logical
    run time; Gold tables and facts derive from Silver on demand."""
    files = manifest(read_table(spark, folder, "feed_files"))
    now = logical_run_time(spark, files)
    lines = read_table(spark, folder, "departure_rows")
    bronze = bronze_projection(feed_lines(lines, files), now)
    return Layers(now, files, bronze, silver_flights(bronze, now, PARAMS))


def _job(spark: SparkSession, label: str, tables: PathTables | CatalogTables | None = None) -> FlightJob:
    """The gated job on ``tables``, by default on new ones."""
    return FlightJob(spark, tables or PathTables(workspace(spark, label)), PARAMS, NAMES)


def _feed(spark: SparkSession, folder: str):
    files = manifest(read_table(spark, folder, "feed_files"))
    return read_table(spark, folder, "departure_rows"), files, logical_run_time(spark, files)


# Layer jobs ------------------------------------------------------------------


@job
def bronze_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivered line as text with lineage; check, log and gate."""
    lines, files, now = _feed(spark, folder)
    job = _job(spark, "bronze")
    result = job.run_bronze(lines, files, now)
    if not result.passed:
        raise Q.QualityGateError("bronze", result.failed)
    return job.tables.read(spark, NAMES.bronze)


def csv_ingestion(
    spark: SparkSession, landing_root: str, now: datetime, tables: PathTables | CatalogTables | None = None
) -> DataFrame:
    """Bronze from the CSV files below ``landing_root`` themselves, each read by its own
    header; checked, logged and gated. If a header lacks a required name, nothing is written."""
    headers = landed_headers(spark, landing_root).persist()
    job = _job(spark, "csv", tables)
    result = job.run_bronze(read_landed_csv(spark, landing_root, headers), headers, now)
    headers.unpersist()
    if not result.passed:
        raise Q.QualityGateError("bronze", result.failed)
    return job.tables.read(spark, NAMES.bronze)


@job
def silver_transformation(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, then one cleaned row per flight in Silver; each stage gated."""
    lines, files, now = _feed(spark, folder)
    job = _job(spark, "silver")
    bronze = job.run_bronze(lines, files, now)
    if not bronze.passed:
        raise Q.QualityGateError("bronze", bronze.failed)
    silver = job.run_silver(now)
    if not silver.passed:
        raise Q.QualityGateError("silver", silver.failed)
    return job.tables.read(spark, NAMES.silver)


@job
def gold_aggregation(
    spark: SparkSession, folder: str, raise_on_failure: bool = False
) -> DataFrame:
    """Build and store every layer; return the five Gold checks as logged. A failed
    Gold check is reported in the rows, or raised after logging when asked for;
    earlier gates always raise."""
    lines, files, now = _feed(spark, folder)
    job = _job(spark, "gold")
    run = job.run_gated(lines, files, now)
    if run.stopped_after in ("bronze", "silver") or (raise_on_failure and run.failed_checks):
        raise Q.QualityGateError(run.stopped_after or "gold", run.failed_checks)
    return job.checks_union(run).filter(F.col("pipeline_stage") == "gold").drop("pipeline_stage")


@job
def gold_daily_route_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: daily route performance, stored and read back."""
    lay = layers(spark, folder)
    tables = PathTables(workspace(spark, "daily"))
    tables.overwrite(lay.daily, NAMES.daily)
    return tables.read(spark, NAMES.daily)


@job
def gold_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume per route, stored and read back."""
    lay = layers(spark, folder)
    tables = PathTables(workspace(spark, "hourly"))
    tables.overwrite(lay.hourly, NAMES.hourly)
    return tables.read(spark, NAMES.hourly)


@job
def gated_layer_run(
    spark: SparkSession, folder: str, tables: PathTables | CatalogTables | None = None
) -> DataFrame:
    """Run every layer with gates; one row of counts and where the run stopped. Runs on the
    same ``tables`` replace the layers and share one quality log."""
    lines, files, now = _feed(spark, folder)
    job = _job(spark, "gated", tables)
    return job.gated_summary(job.run_gated(lines, files, now))


@job
def managed_table_publish(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Replace the layer tables of a catalog database, by default the current one, by a gated
    run; per table, what the run did to it."""
    lines, files, now = _feed(spark, folder)
    return publish(_job(spark, "publish", CatalogTables(database)), lines, files, now)


@job
def quality_checks_union(spark: SparkSession, folder: str) -> DataFrame:
    """All check rows of one gated run, tagged by stage."""
    lines, files, now = _feed(spark, folder)
    job = _job(spark, "checks")
    return job.checks_union(job.run_gated(lines, files, now))


@job
def quality_gate(spark: SparkSession, folder: str, raise_on_failure: bool = False) -> DataFrame:
    """The failed ERROR checks that stopped a gated run (empty when it passed), or one
    error that names them all when asked for."""
    lines, files, now = _feed(spark, folder)
    job = _job(spark, "gate")
    run = job.run_gated(lines, files, now, raise_on_failure=raise_on_failure)
    return Q.failed_errors(job.checks_union(run)).select("pipeline_stage", "check_name", "check_value", "threshold")


@job
def bronze_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The five Bronze checks over the landed lines and manifest headers."""
    lay = layers(spark, folder)
    return Q.bronze_quality_checks(lay.bronze, lay.files, PARAMS)


@job
def silver_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The nine Silver checks: retention, duplicates removed, NULL rates."""
    return Q.silver_quality_checks(layers(spark, folder).bronze, PARAMS)


@job
def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: required columns it lacks and extra columns it carries."""
    from contrail.operators.feedcheck import header_report

    return header_report(read_table(spark, folder, "feed_files"))


@job
def rejected_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Dedup winners without an id, origin or destination, dropped from Silver."""
    return _rejected(layers(spark, folder).bronze, PARAMS)


@job
def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every flight in delivery order, with the one that won."""
    lay = layers(spark, folder)
    return versions.version_history(lay.bronze, lay.files, PARAMS)


@job
def gold_restatements(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """Daily route figures that deliveries after ``as_of`` changed, by default those of the
    last 24 hours of the feed."""
    lay = layers(spark, folder)
    return restatements.gold_restatements(lay.bronze, lay.files, as_of or lay.now - timedelta(hours=24), PARAMS)


@job
def feed_line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, how many of its lines were kept, repeated, outdated, rejected or without an id."""
    lay = layers(spark, folder)
    return restatements.feed_line_outcomes(lay.bronze, lay.files, PARAMS)


@job
def watermark_losses(spark: SparkSession, folder: str, max_days: int = 30) -> DataFrame:
    """What an incremental load would lose that ignores late lines, per watermark in days."""
    lay = layers(spark, folder)
    return restatements.watermark_losses(lay.bronze, lay.files, max_days, PARAMS)


@job
def file_retraction(spark: SparkSession, folder: str, withdrawn: Sequence[str] | None = None) -> DataFrame:
    """Builds the layers, takes the files named ``withdrawn`` back out of them, by default those
    of the backup feed, and lists the flights that this changes."""
    lines, files, now = _feed(spark, folder)
    job = _job(spark, "retraction")
    job.run_ungated(lines, files, now)
    if withdrawn is None:
        named = files.filter("feed = 'ops-backup'").select("file_name")
    else:
        named = spark.createDataFrame([(name,) for name in withdrawn], "file_name string")
    return retract(job, named, now)


@job
def scheduled_runs(
    spark: SparkSession, folder: str, tables: PathTables | CatalogTables | None = None
) -> DataFrame:
    """The gated job at every full hour by which files have landed, over one set of tables."""
    lines, files, _ = _feed(spark, folder)
    return run_schedule(_job(spark, "schedule", tables), lines, files)


@job
def route_delay_percentiles(
    spark: SparkSession,
    folder: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Per route, exact delay quantiles of its operated flights, optionally in a date range."""
    return reports.route_delay_percentiles(layers(spark, folder).silver, first_date, last_date)


@job
def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every layer, ungated, plus flagged route-days."""
    lay = layers(spark, folder).counted(spark, "row-counts")
    return Q.one_row(
        lay.bronze.agg(F.count(F.lit(1)).alias("bronze_rows")),
        lay.hours.agg(F.coalesce(F.sum("scheduled_flights"), F.lit(0)).alias("silver_rows")),
        lay.daily.agg(
            F.count(F.lit(1)).alias("daily_rows"),
            F.count_if("delay_anomaly_flag").alias("anomaly_days"),
        ),
        lay.hourly.agg(F.count(F.lit(1)).alias("hourly_rows")),
    ).select("bronze_rows", "silver_rows", "daily_rows", "hourly_rows", "anomaly_days")


# Quality-log queries -----------------------------------------------------------


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "check_history")


@job
def quality_scorecard(spark, folder):
    """Passed and total checks of each stage's latest run, plus an overall row."""
    return checklog.quality_scorecard(_log(spark, folder))


@job
def quality_report(spark, folder):
    """Checks of each stage's latest run with value, threshold, pass flag and unit."""
    return checklog.quality_report(_log(spark, folder))


@job
def quality_alerts(spark, folder):
    """Failed ERROR checks of each stage's latest run."""
    return checklog.quality_alerts(_log(spark, folder))


@job
def quality_failures_history(spark, folder):
    """Every check that failed with severity ERROR, once per run and check."""
    return checklog.quality_failures_history(_log(spark, folder))


@job
def stage_run_outcomes(spark, folder):
    """Per stage run: checks logged, failed ERROR checks, gate outcome, check times."""
    return checklog.stage_run_outcomes(_log(spark, folder))


# Reports -----------------------------------------------------------------------


@job
def network_kpis(spark, folder):
    """Network totals and flight-weighted mean delay, on-time share, cancellation rate."""
    return reports.network_kpis(layers(spark, folder).facts)


@job
def route_summary(spark, folder):
    """Per route, totals and flight-weighted ratios over all its days."""
    return reports.route_summary(layers(spark, folder).facts)


@job
def network_trend(spark, folder):
    """Flight-weighted on-time share per date, in date order."""
    return reports.network_trend(layers(spark, folder).daily)


@job
def route_trends(spark, folder):
    """Per route, its date-ordered series of daily on-time shares."""
    return reports.route_trends(layers(spark, folder).daily)


@job
def data_coverage(spark, folder):
    """First and last date, number of dates and routes of the daily table."""
    return reports.data_coverage(layers(spark, folder).daily)


@job
def anomaly_count_by_route(spark, folder):
    """Flagged route-days per route."""
    return reports.anomaly_count_by_route(layers(spark, folder).daily)


@job
def anomaly_alerts(spark, folder):
    """All flagged route-days."""
    return reports.anomaly_alerts(layers(spark, folder).daily)


@job
def anomaly_search(spark, folder, q: str = "", route: str | None = None):
    """Flagged route-days whose date and route text contains ``q``."""
    return reports.anomaly_search(reports.anomaly_alerts(layers(spark, folder).daily), q, route)


@job
def report_slice(spark, folder, route=None, flight_date=None, origin=None):
    """Daily rows restricted to a route, date and origin."""
    return reports.report_slice(layers(spark, folder).daily, route, flight_date, origin)


@job
def hourly_slice(spark, folder, route=None, flight_date=None, origin=None):
    """Hourly rows restricted to a route, date and origin."""
    return reports.hourly_slice(layers(spark, folder).hourly, route, flight_date, origin)


@job
def measure_avg_delay(spark, folder):
    """Unweighted mean of the daily mean delays."""
    return reports.measure_avg_delay(layers(spark, folder).daily)


@job
def measure_on_time_pct(spark, folder):
    """Unweighted mean of the daily on-time shares."""
    return reports.measure_on_time_pct(layers(spark, folder).daily)


@job
def measure_cancellation_rate(spark, folder):
    """Unweighted mean of the daily cancellation rates."""
    return reports.measure_cancellation_rate(layers(spark, folder).daily)


@job
def measure_anomalous_days(spark, folder):
    """Number of flagged route-days."""
    return reports.measure_anomalous_days(layers(spark, folder).daily)


@job
def measure_passenger_throughput(spark, folder):
    """Total passengers of the hourly table."""
    return reports.measure_passenger_throughput(layers(spark, folder).hourly)


@job
def kpi_cards(spark, folder):
    """The four unweighted KPI cards in one row."""
    return reports.kpi_cards(layers(spark, folder).daily)


@job
def route_measures_unweighted(spark, folder):
    """Per route, the unweighted measures and flagged days."""
    return reports.route_measures_unweighted(layers(spark, folder).daily)


@job
def on_time_trend_unweighted(spark, folder, route: str | None = None):
    """Unweighted on-time share per date, optionally for one route."""
    return reports.on_time_trend_unweighted(layers(spark, folder).daily, route)


@job
def throughput_by_hour(spark, folder, flight_date=None, origin=None):
    """Passengers per scheduled hour, optionally for one date and origin."""
    return reports.throughput_by_hour(layers(spark, folder).hourly, flight_date, origin)


@job
def top_routes_weighted(spark, folder, k: int = 10):
    """The k routes with the highest flight-weighted mean delay."""
    return reports.top_routes_weighted(reports.route_summary(layers(spark, folder).facts), k)


@job
def top_routes_unweighted(spark, folder, k: int = 15):
    """The k routes with the highest unweighted mean daily delay."""
    return reports.top_routes_unweighted(layers(spark, folder).daily, k)


@job
def top_anomalies(spark, folder, k: int = 12):
    """The k flagged route-days with the largest absolute z-score."""
    return reports.top_anomalies(layers(spark, folder).daily, k)


@job
def calendar_join(spark, folder):
    """Every date of the span with daily and hourly totals summed to the date."""
    lay = layers(spark, folder).counted(spark, "calendar")
    return reports.calendar_join(lay.daily, lay.hourly)


@job
def route_report_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON report per route to a folder; return (route, report) as written."""
    lay = layers(spark, folder).counted(spark, "route-reports-hours")
    docs = reports.route_reports(lay.daily, lay.facts)
    out = workspace(spark, "route-reports")
    reports.write_route_reports(docs, out)
    return spark.read.text(out).select(
        F.get_json_object("value", "$.route").alias("route"), F.col("value").alias("report")
    )


@job
def network_report_json(
    spark: SparkSession, folder: str, tables: PathTables | CatalogTables | None = None
) -> DataFrame:
    """Write the network-wide JSON report, built from stored layer tables; return it as written.
    The layers are first built on ``tables``, whether or not their checks pass."""
    lines, files, now = _feed(spark, folder)
    job = _job(spark, "network-report", tables)
    run = job.run_ungated(lines, files, now)
    silver, daily = (job.tables.read(spark, name) for name in (NAMES.silver, NAMES.daily))
    rows = {name: run.rows(name) for name in ("bronze_rows", "silver_rows", "daily_rows", "hourly_rows")}
    report = reports.network_report(route_day_facts(silver, PARAMS), daily, job.checks_union(run), rows)
    out = workspace(spark, "network-report-json")
    report.write.text(out)
    return spark.read.text(out).withColumnRenamed("value", "report")


@job
def measure_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store both Gold tables, then the report page's measures for every choice of its slicers
    as a table; return it as written."""
    lay = layers(spark, folder).counted(spark, "cube-hours")
    tables = PathTables(workspace(spark, "cube"))
    tables.overwrite(lay.daily, NAMES.daily)
    tables.overwrite(lay.hourly, NAMES.hourly)
    cube = reports.measure_cube(tables.read(spark, NAMES.daily), tables.read(spark, NAMES.hourly))
    tables.overwrite(cube, "measure_cube")
    return tables.read(spark, "measure_cube")


@job
def airport_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """An airport's flagged route-days on consecutive dates, one row per incident."""
    return incidents.airport_incidents(layers(spark, folder).daily)


@job
def unread_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Formats of times and numbers that the cleaning cannot read."""
    from contrail.operators.feedcheck import unread_formats as formats

    lay = layers(spark, folder)
    return formats(lay.bronze, lay.files, PARAMS.timestamp_pattern)


@job
def delay_bucket_mix(spark, folder):
    """Flights per Silver delay bucket per route and date."""
    return reports.delay_bucket_mix(layers(spark, folder).silver)


@job
def feed_delivery_lag(spark, folder):
    """Per delivered file: how long after its flights' departures it landed."""
    from contrail.operators.feedcheck import delivery_lag

    lay = layers(spark, folder)
    return delivery_lag(lay.bronze, lay.files)
