"""Header audit of the file manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.config import REQUIRED_COLUMNS


def header_report(files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file: required names its header lacks (sorted, case-sensitive, no
    trimming), extra names in header order with repeats, and whether it passed."""
    wanted = F.array(*[F.lit(c) for c in required])
    missing = F.array_sort(F.filter(wanted, lambda c: ~F.coalesce(F.array_contains(F.col("header"), c), F.lit(False))))
    extra = F.filter("header", lambda c: ~F.coalesce(F.array_contains(wanted, c), F.lit(False)))
    return files.select(
        "file_name",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size(missing) == 0).alias("passed"),
    )


LATE_HOURS = 24


def delivery_lag(
    bronze: DataFrame, files: DataFrame, pattern: str = "yyyy-MM-dd HH:mm:ss",
    late_hours: int = LATE_HOURS,
) -> DataFrame:
    """Per delivered file: its lines, the lines with a readable scheduled time, and
    the hours from those scheduled departures to the file's delivery (least,
    greatest, mean), plus the lines delivered more than ``late_hours`` after their
    departure.

    One pass over the lines: each line meets its file's delivery time (the
    manifest side is one row per file, broadcast when Spark measures it small),
    and the lags are summed as exact microsecond integers per file.
    """
    from contrail.functions import parse_timestamp

    m = files.select(
        "file_name", "feed", F.col("delivered_at").cast("timestamp").alias("delivered_at")
    )
    lag_us = F.unix_micros("delivered_at") - F.unix_micros(parse_timestamp("scheduled_dep", pattern))
    per_line = (
        bronze.select(F.col("source_file").alias("file_name"), "scheduled_dep")
        .join(m.select("file_name", "delivered_at"), "file_name")
        .select("file_name", lag_us.alias("lag_us"))
    )
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("lag_us").alias("dated_lines"),
        F.min("lag_us").alias("min_us"),
        F.max("lag_us").alias("max_us"),
        F.sum("lag_us").alias("sum_us"),
        F.count_if(F.col("lag_us") > F.lit(late_hours * 3_600_000_000)).alias("late_lines"),
    )
    hours = F.lit(3_600_000_000.0)
    return m.join(per_file, "file_name", "left").select(
        "file_name",
        "feed",
        "delivered_at",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("dated_lines", F.lit(0)).cast("long").alias("dated_lines"),
        (F.col("min_us") / hours).alias("min_lag_hours"),
        (F.col("max_us") / hours).alias("max_lag_hours"),
        (F.col("sum_us").cast("double") / (F.col("dated_lines") * hours)).alias("mean_lag_hours"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
    )


def unread_formats(bronze: DataFrame, files: DataFrame, pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Per column and format, the values in which the cleaning finds no time or number: lines,
    distinct flights, the smallest such value, and when the first and last of their files
    landed. In a format, each digit is written as 9.

    Lines with the same format of one flight and file are counted before the distinct flights
    are, so a format that all lines share stays small."""
    from contrail.functions import blank, parse_int_text, parse_timestamp, strip_spaces

    read = {name: parse_timestamp(name, pattern) for name in ("scheduled_dep", "actual_dep")}
    read |= {name: parse_int_text(name) for name in ("delay_min", "pax_count")}
    unread = F.array_compact(F.array(*[
        F.when(F.col(name).isNotNull() & value.isNull(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
        for name, value in read.items()
    ]))
    flight = F.when(~blank("flight_id"), strip_spaces("flight_id"))
    found = bronze.select("source_file", flight.alias("flight"), F.inline(unread)).withColumn("format", F.regexp_replace("value", "[0-9]", "9"))
    counted = found.groupBy("column_name", "format", "flight", "source_file").agg(F.count("*").alias("lines"), F.min("value").alias("example"))
    landed = files.select("file_name", F.col("delivered_at").cast("timestamp").alias("delivered_at"))
    return (
        counted.join(landed, F.col("source_file") == F.col("file_name"))
        .groupBy("column_name", "format")
        .agg(
            F.sum("lines").alias("lines"), F.count_distinct("flight").alias("flights"), F.min("example").alias("example"),
            F.min("delivered_at").alias("first_delivered_at"), F.max("delivered_at").alias("last_delivered_at"),
        )
    )
