"""The delivered versions of each flight, to audit corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import FlightParams
from contrail.functions import blank
from contrail.operators.cleaning import clean_departures, version_order

VALUES = (
    "origin", "dest", "scheduled_dep_ts", "actual_dep_ts", "delay_min", "status", "pax_count",
)


def version_history(
    bronze: DataFrame, files: DataFrame, params: FlightParams = FlightParams()
) -> DataFrame:
    """One row per flight, file and distinct set of cleaned values: how many lines carry
    it, the place of its file among those that carry the flight, and whether it holds the
    line that the dedup keeps.

    Lines without an id identify no flight and are left out before the shuffle, so they
    never form one huge group.
    """
    best = Window.partitionBy("flight_id").orderBy(*version_order())
    deliveries = Window.partitionBy("flight_id").orderBy("delivered_at", "source_file")
    return (
        clean_departures(bronze, params)
        .where(~blank("flight_id"))
        .withColumn("best", F.row_number().over(best) == 1)
        .groupBy("flight_id", "source_file", *VALUES)
        .agg(F.count("*").alias("lines"), F.max("best").alias("is_winner"))
        .join(files.select(F.col("file_name").alias("source_file"), "delivered_at"), "source_file")
        .withColumn("delivery_no", F.dense_rank().over(deliveries).cast("long"))
        .select(
            "flight_id", "delivery_no", "delivered_at", "source_file", *VALUES, "lines", "is_winner"
        )
    )
