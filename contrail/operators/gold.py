"""Gold aggregations: daily route performance with delay z-scores, hourly volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import CANCELLED, FlightParams
from contrail.functions import ratio_rounded, rounded_units, route_label

DAILY_KEYS = ("flight_date", "origin", "dest")
ROUTE_KEYS = ("origin", "dest")
HOURLY_KEYS = ("flight_date", "scheduled_dep_hour", "origin", "dest")

DAILY_COLUMNS = (
    "flight_date",
    "origin",
    "dest",
    "scheduled_flights",
    "operated_flights",
    "cancelled_flights",
    "passenger_count",
    "avg_delay_min",
    "on_time_flights",
    "route",
    "on_time_pct",
    "cancellation_rate",
    "delay_z_score",
    "delay_anomaly_flag",
    "gold_loaded_at",
)

HOURLY_COLUMNS = (
    "flight_date",
    "scheduled_dep_hour",
    "origin",
    "dest",
    "scheduled_flights",
    "passenger_throughput",
    "delayed_flights",
    "route",
    "gold_loaded_at",
)


def operated() -> Column:
    """Neither cancelled nor without a status."""
    return F.col("status").isNotNull() & (F.col("status") != F.lit(CANCELLED))


def _flight_counts(params: FlightParams) -> dict[str, Column]:
    limit = params.on_time_delay_threshold_minutes
    return {
        "scheduled_flights": F.count(F.lit(1)),
        "operated_flights": F.count_if(operated()),
        "cancelled_flights": F.count_if(F.col("status") == F.lit(CANCELLED)),
        "passenger_count": F.sum("pax_count").cast("long"),
        "delay_total": F.sum(F.when(operated(), F.col("delay_min"))).cast("long"),
        "on_time_flights": F.count_if(operated() & (F.col("delay_min") <= F.lit(limit))),
    }


def route_day_facts(
    silver: DataFrame, params: FlightParams = FlightParams(), within: Sequence[str] = ()
) -> DataFrame:
    """Per date and route: scheduled, operated, cancelled and on-time flights,
    passengers (cancelled included, NULL if all NULL) and the exact total delay of
    operated flights. A NULL date is its own group. Partially aggregated before the
    shuffle, so a hot route costs one row per map task. ``within`` names further columns
    to count apart."""
    counts = [count.alias(name) for name, count in _flight_counts(params).items()]
    return silver.groupBy(*within, *DAILY_KEYS).agg(*counts).withColumn("route", route_label())


def route_hour_facts(silver: DataFrame, params: FlightParams = FlightParams()) -> DataFrame:
    """The counts of ``route_day_facts`` and the delayed flights, per date, scheduled hour and
    route. Both Gold tables follow from these few rows, so that a report over both of them
    reads the flights once."""
    counts = [count.alias(name) for name, count in _flight_counts(params).items()]
    hours = silver.withColumn("scheduled_dep_hour", F.hour("scheduled_dep_ts"))
    return hours.groupBy(*HOURLY_KEYS).agg(*counts, F.count_if("delay_flag").alias("delayed_flights"))


def count_changes(moved: DataFrame, keys: Sequence[str], params: FlightParams = FlightParams()) -> DataFrame:
    """What flights that came (``change`` 1) and went (-1) add to the counts of their groups.
    ``known_passengers`` tells a sum of no passengers from one of NULLs."""
    counts = {
        **_flight_counts(params),
        "delayed_flights": F.count_if("delay_flag"),
        "known_passengers": F.count("pax_count"),
    }
    hours = moved.withColumn("scheduled_dep_hour", F.hour("scheduled_dep_ts"))
    grouped = hours.groupBy("change", *keys).agg(*[count.alias(name) for name, count in counts.items()])
    return grouped.select(*keys, *[(F.col("change") * F.col(name)).alias(name) for name in counts])


def apply_changes(counts: DataFrame, keys: Sequence[str], names: Sequence[str], passengers: str) -> DataFrame:
    """The sums of stored counts and their changes; groups left without flights are gone."""
    sums = counts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in names]).filter("scheduled_flights > 0")
    known = F.when(F.col("known_passengers") > 0, F.col(passengers))
    return sums.withColumns({passengers: known, "route": route_label()})


def day_facts_of_hours(hours: DataFrame) -> DataFrame:
    """``route_day_facts`` from ``route_hour_facts``."""
    names = _flight_counts(FlightParams())
    return hours.groupBy(*DAILY_KEYS).agg(*[F.sum(n).alias(n) for n in names]).withColumn("route", route_label())


def hourly_of_hours(hours: DataFrame, loaded_at: datetime | Column) -> DataFrame:
    """The hourly volume table from ``route_hour_facts``."""
    loaded = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    named = hours.withColumnRenamed("passenger_count", "passenger_throughput")
    return named.withColumns({"route": route_label(), "gold_loaded_at": loaded.cast("timestamp")}).select(*HOURLY_COLUMNS)


def zscore_from_units(units: str, keys: Sequence[str], places: int = 3) -> Column:
    """z-score of an integer-valued column within its ``keys`` partition, over all
    the partition's non-NULL values, with the sample standard deviation.

    Computed from exact integer sums, wide enough for any delay (n, S = sum x, Q = sum x^2):
    ``z = (n*x - S) / sqrt(n * (n*Q - S^2) / (n - 1))``, so the result does not
    depend on summation order. 0.0 when the value is NULL or the deviation is NULL
    or 0. Scale-free: the units cancel.
    """
    w = Window.partitionBy(*keys)
    x = F.col(units).cast("decimal(38,0)")
    return zscore(x, F.count(x).over(w), F.sum(x).over(w), F.sum(x * x).over(w), places)


def zscore(x: Column, n: Column, s: Column, q: Column, places: int = 3) -> Column:
    """The z-score of ``x`` from the number, sum and sum of squares of its group's values."""
    spread = n * q - s * s
    z = (n * x - s).cast("double") / F.sqrt(
        n.cast("double") * spread.cast("double") / (n - 1).cast("double")
    )
    return F.when(x.isNull() | (n < 2) | (spread <= 0), F.lit(0.0)).otherwise(
        F.round(z, places)
    )


def daily_rates(facts: DataFrame) -> DataFrame:
    """Route-day facts with the mean delay in exact cents and the on-time share
    and cancellation rate, each rounded half away from zero on the exact ratio."""
    return facts.withColumns(
        {
            "avg_delay_cents": rounded_units("delay_total", "operated_flights", 2),
            "on_time_pct": ratio_rounded("on_time_flights", "operated_flights", 4),
            "cancellation_rate": ratio_rounded("cancelled_flights", "scheduled_flights", 4),
        }
    )


def score_routes(
    rates: DataFrame,
    loaded_at: datetime | Column,
    params: FlightParams = FlightParams(),
    within: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """The route z-score of the rounded mean delay, the anomaly flag and the load
    time, over every row of each route. The window reshuffles only the daily rows
    (one per route-day), never flights. ``within`` names further columns to score apart, ``keep`` others to return."""
    loaded = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    z = zscore_from_units("avg_delay_cents", (*within, *ROUTE_KEYS))
    return (
        rates.withColumn("delay_z_score", z)
        .withColumns(
            {
                "avg_delay_min": F.col("avg_delay_cents") / F.lit(100.0),
                "delay_anomaly_flag": F.coalesce(
                    F.abs("delay_z_score") >= F.lit(params.z_score_threshold), F.lit(False)
                ),
                "gold_loaded_at": loaded.cast("timestamp"),
            }
        )
        .select(*within, *DAILY_COLUMNS, *keep)
    )


def daily_route_performance(
    facts: DataFrame,
    loaded_at: datetime | Column,
    params: FlightParams = FlightParams(),
) -> DataFrame:
    """Rates, route z-scores, anomaly flags and the load time from route-day facts."""
    return score_routes(daily_rates(facts), loaded_at, params)


def gold_daily(
    silver: DataFrame,
    loaded_at: datetime | Column,
    params: FlightParams = FlightParams(),
) -> DataFrame:
    """Silver flights to the daily route performance table."""
    return daily_route_performance(route_day_facts(silver, params), loaded_at, params)


def gold_hourly(silver: DataFrame, loaded_at: datetime | Column) -> DataFrame:
    """Per date, scheduled hour and route: flights, passengers and flagged delays
    (a cancelled flight with a delay over the limit counts). NULL scheduled times
    form a group with NULL date and hour."""
    loaded = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    return (
        silver.withColumn("scheduled_dep_hour", F.hour("scheduled_dep_ts"))
        .groupBy(*HOURLY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("scheduled_flights"),
            F.sum("pax_count").cast("long").alias("passenger_throughput"),
            F.count_if(F.col("delay_flag")).alias("delayed_flights"),
        )
        .withColumns({"route": route_label(), "gold_loaded_at": loaded.cast("timestamp")})
        .select(*HOURLY_COLUMNS)
    )
