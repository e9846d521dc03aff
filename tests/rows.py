"""Small hand-written feeds for the tests. All flights, codes and files are made up."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from contrail.config import REQUIRED_COLUMNS

BRONZE_SCHEMA = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + (
    ", source_file string, bronze_loaded_at timestamp"
)
LOADED = datetime(2024, 3, 2, 6, 0, tzinfo=timezone.utc)

# Edge cases: bucket boundaries, padding and case, blank and bad values, several
# versions of one flight, a winner without origin, NULL and empty ids.
EDGE_ROWS = [
    ("E01", "AMS", "CDG", "2024-03-01 08:00:00", "2024-03-01 07:55:00", "-5", "ON_TIME", "100"),
    ("E02", "AMS", "CDG", "2024-03-01 08:30:00", "2024-03-01 08:45:00", "15", "ON_TIME", "100"),
    ("E03", "AMS", "CDG", "2024-03-01 09:00:00", "2024-03-01 09:16:00", "16", "DELAYED", "100"),
    ("E04", "AMS", "CDG", "2024-03-01 09:30:00", "2024-03-01 10:30:00", "60", "DELAYED", "100"),
    ("E05", "AMS", "CDG", "2024-03-01 23:30:00", "2024-03-02 00:31:00", "61", "DELAYED", "100"),
    ("E06", "AMS", "CDG", "2024-03-01 10:00:00", None, None, "CANCELLED", "100"),
    ("E07", " ams ", "cdg", "2024-03-01 11:00:00", "2024-03-01 11:40:00", None, " delayed", "100"),
    ("E08", "AMS", "CDG", "2024-03-01 12:00:00", "2024-03-01 12:05:00", "5", None, "100"),
    ("E09", "FRA", "LHR", "2024-03-01 06:00:00", "2024-03-01 06:10:00", "10", "ON_TIME", "80"),
    ("E09", "FRA", "LHR", "2024-03-01 06:00:00", "2024-03-01 06:20:00", "20", "DELAYED", "80"),
    ("E09", "FRA", "LHR", "2024-03-01 06:00:00", None, "99", "DELAYED", "80"),
    ("E10", "FRA", "LHR", "2024-03-01 07:00:00", "2024-03-01 07:05:00", "5", "ON_TIME", "80"),
    ("E10", None, "LHR", "2024-03-01 07:00:00", "2024-03-01 07:30:00", "30", "DELAYED", "80"),
    (None, "FRA", "LHR", "2024-03-01 14:00:00", "2024-03-01 14:00:00", "0", "ON_TIME", "80"),
    (None, "FRA", "MAD", "2024-03-01 15:00:00", "2024-03-01 15:00:00", "0", "ON_TIME", "80"),
    ("E11", "FRA", "MAD", "2024-03-01 13:00:00", None, "45", "CANCELLED", None),
    ("E12", "LHR", "MAD", "not a time", None, "12.7", "ON_TIME", "n/a"),
]


def bronze_frame(spark: SparkSession, rows, source_file: str = "f1.csv") -> DataFrame:
    data = [tuple(r) + (source_file, LOADED) for r in rows]
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def route_days(dest: str, delays: list[int], origin: str = "AAA") -> list[tuple]:
    """One operated flight per day on one route, with the given delays."""
    out = []
    for day, delay in enumerate(delays, start=1):
        sched = f"2024-04-{day:02d} 10:00:00"
        out.append(
            (f"Z{dest}{day:03d}", origin, dest, sched, sched, str(delay), "DELAYED", "100")
        )
    return out
