"""Flagged route-days of one airport on consecutive dates, joined into one incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def airport_incidents(daily: DataFrame) -> DataFrame:
    """One row per longest run of consecutive dates on which some route from an airport is
    flagged: its dates, the flagged and all route-days in it, what the flagged ones sum up to,
    and their z-score furthest from 0 (the positive one of two equals).

    The routes of an airport and date are counted first, so that the search for runs sorts one
    row per airport and date."""
    flagged = F.col("delay_anomaly_flag")
    sums = ("scheduled_flights", "cancelled_flights", "passenger_count")
    z = F.struct(F.abs("delay_z_score").alias("size"), F.col("delay_z_score").alias("z"))
    days = (
        daily.filter(F.col("flight_date").isNotNull())
        .groupBy("origin", "flight_date")
        .agg(
            F.count_if(flagged).alias("anomaly_days"), F.count("*").alias("route_days"),
            F.collect_set(F.when(flagged, F.col("dest"))).alias("dests"), F.max(F.when(flagged, z)).alias("peak"),
            *[F.sum(F.when(flagged, F.coalesce(F.col(name), F.lit(0)))).alias(name) for name in sums],
        )
        .filter("anomaly_days > 0")
    )
    # Within a run, the date less its place in the airport's row of dates stays the same.
    place = F.row_number().over(Window.partitionBy("origin").orderBy("flight_date"))
    return (
        days.withColumn("run", F.date_sub("flight_date", place))
        .groupBy("origin", "run")
        .agg(
            F.min("flight_date").alias("first_date"), F.max("flight_date").alias("last_date"),
            F.sum("anomaly_days").alias("anomaly_days"), F.sum("route_days").alias("route_days"),
            F.size(F.array_distinct(F.flatten(F.collect_list("dests")))).cast("long").alias("routes"),
            *[F.sum(name).cast("long").alias(name) for name in sums], F.max("peak")["z"].alias("peak_z_score"),
        )
        .drop("run")
    )
