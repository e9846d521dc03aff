"""Hand-made rows at the edges of the rules."""

import datetime as dt
from decimal import Decimal, getcontext

from pyspark.sql import functions as F

from contrail.functions.text import ISO_SECONDS_PATTERN, parse_timestamp
from contrail.operators.gold import zscore_from_units
from contrail.operators.reports import route_delay_percentiles
from contrail.operators.versions import version_history


def test_time_with_a_trailing_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2026-06-01 10:00:00",), ("2026-06-01 10:00:00\n",)], "t string")
    got = [r[0] for r in rows.select(parse_timestamp("t", ISO_SECONDS_PATTERN)).collect()]
    assert got[0] is not None and got[1] is None


def test_largest_delays_have_finite_scores(spark):
    delays = [2147483647 * 100, -2147483648 * 100, 0, 500, 700]
    rows = spark.createDataFrame([("A", d) for d in delays], "route string, cents long")
    got = {r[0]: r[1] for r in rows.select("cents", zscore_from_units("cents", ["route"])).collect()}
    getcontext().prec = 60
    mean = Decimal(sum(delays)) / len(delays)
    spread = (sum((d - mean) ** 2 for d in delays) / (len(delays) - 1)).sqrt()
    assert got == {d: round(float((d - mean) / spread), 3) for d in delays}


def test_delay_percentiles_interpolate_and_leave_out_cancelled(spark):
    day = dt.date(2026, 6, 1)
    rows = [("AAA", "BBB", "ON_TIME", d, day) for d in (-10, 0, 10, 20)]
    rows += [("AAA", "BBB", "CANCELLED", 900, day), ("AAA", "BBB", None, 900, day), ("CCC", "DDD", "DELAYED", 30, None)]
    silver = spark.createDataFrame(rows, "origin string, dest string, status string, delay_min int, flight_date date")
    got = {r["origin"]: r for r in route_delay_percentiles(silver).collect()}
    assert got["AAA"]["operated_flights"] == 4
    assert [round(got["AAA"][p], 9) for p in ("p50", "p90", "p95", "p99")] == [5, 17, 18.5, 19.7]
    assert [got["CCC"][p] for p in ("p50", "p99")] == [30, 30]
    assert [r["origin"] for r in route_delay_percentiles(silver, first_date=day).collect()] == ["AAA"]


def test_version_history_counts_lines_and_marks_one_winner(spark):
    def line(flight, actual, delay, file):
        return (flight, "AAA", "BBB", "2026-06-01 10:00:00", actual, delay, "DELAYED", "9", file, None)

    bronze = spark.createDataFrame(
        [
            line(" F1", "2026-06-01 10:05:00", "5", "one"), line("F1 ", "2026-06-01 10:05:00", "5", "one"),
            line("F1", "2026-06-01 10:09:00", "9", "two"), line("F1", "2026-06-01 10:05:00", "5", "three"),
            line("", "2026-06-01 10:05:00", "5", "one"), line(None, "2026-06-01 10:05:00", "5", "one"),
        ],
        "flight_id string, origin string, dest string, scheduled_dep string, actual_dep string, delay_min string,"
        " status string, pax_count string, source_file string, bronze_loaded_at timestamp",
    )
    files = spark.createDataFrame([("one", 3), ("two", 1), ("three", 2)], "file_name string, day int").select(
        "file_name", F.timestamp_seconds("day").alias("delivered_at")
    )
    got = {(r["source_file"], r["delivery_no"], r["lines"], r["is_winner"]) for r in version_history(bronze, files).collect()}
    assert got == {("two", 1, 1, True), ("three", 2, 1, False), ("one", 3, 2, False)}
