"""Restated figures and line outcomes on small made-up feeds, and the published tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators import reports, restatements
from contrail.operators.gold import daily_route_performance, route_day_facts
from contrail.sources import PathTables
from tests.rows import BRONZE_SCHEMA

FIRST, LATER = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3)


def line(flight, dest, date, delay, file, origin="AMS"):
    when = f"2024-03-{date:02d} 08:00:00" if date else "TBD"
    return flight, origin, dest, when, "2024-03-01 09:00:00", delay, "DELAYED", "10", file, FIRST


def made_up_feed(spark):
    """Two flights that later files change, one that they drop, and one without a date."""
    lines = [
        line("A", "CDG", 1, "5", "1.csv"), line("A", "CDG", 1, "50", "2.csv"), line("A", "CDG", 1, "50", "3.csv"),
        line("B", "MAD", 1, "5", "1.csv"), line("B", "MAD", 1, "9", "2.csv", origin=" "), line(" B ", "MAD", 1, "5", "2.csv"),
        line("C", "LHR", None, "5", "1.csv"), line("D", "LHR", None, "7", "2.csv"),
        line("E", "FRA", 2, "5", "1.csv"), line("E", "FRA", 2, "5", "1.csv"), line("E", "FRA", 2, "5", "2.csv"),
        line(None, "FRA", 2, "5", "2.csv"), line(" ", "FRA", 2, "5", "2.csv"),
    ]
    files = [("1.csv", FIRST), ("2.csv", LATER), ("3.csv", LATER), ("4.csv", LATER)]
    return spark.createDataFrame(lines, BRONZE_SCHEMA), spark.createDataFrame(files, "file_name string, delivered_at timestamp")


def test_restatements_of_a_made_up_feed(spark):
    bronze, files = made_up_feed(spark)
    got = {r["dest"]: r for r in restatements.gold_restatements(bronze, files, FIRST).collect()}
    assert {dest: r["change"] for dest, r in got.items()} == {"CDG": "changed", "MAD": "removed", "LHR": "changed"}
    assert (got["CDG"]["avg_delay_min_before"], got["CDG"]["avg_delay_min_after"]) == (5.0, 50.0)
    assert got["MAD"]["scheduled_flights_before"] == 1 and got["MAD"]["scheduled_flights_after"] is None
    assert got["LHR"]["flight_date"] is None and got["LHR"]["scheduled_flights_after"] == 2
    assert restatements.gold_restatements(bronze, files, LATER).count() == 0
    everything = restatements.gold_restatements(bronze, files, FIRST - dt.timedelta(1)).collect()
    assert sorted((r["dest"], r["change"]) for r in everything) == [(d, "added") for d in ("CDG", "FRA", "LHR")]


def test_every_line_has_one_outcome(spark):
    got = {r["file_name"]: tuple(r)[2:] for r in restatements.feed_line_outcomes(*made_up_feed(spark)).collect()}
    # lines, then those in Silver, repeated, outdated, rejected and without an id
    assert got == {"1.csv": (5, 2, 1, 2, 0, 0), "2.csv": (7, 2, 1, 1, 1, 2), "3.csv": (1, 0, 1, 0, 0, 0), "4.csv": (0,) * 6}


def test_runs_on_the_same_tables_share_one_log(spark, small_folder, scratch):
    tables = PathTables(f"{scratch}/lake")
    first, second = (jobs.gated_layer_run(spark, small_folder, tables).collect() for _ in range(2))
    assert first == second
    log = tables.read(spark, "quality_log")
    assert log.count() == 2 * log.dropDuplicates(["pipeline_stage", "check_name"]).count()
    assert tables.read(spark, "bronze_flights").count() == first[0]["bronze_rows"]


def test_network_report_agrees_with_the_reports(spark, small_folder, scratch):
    tables = PathTables(f"{scratch}/lake")
    (row,) = jobs.network_report_json(spark, small_folder, tables).collect()
    report = json.loads(row["report"])
    silver, daily = tables.read(spark, "silver_flights"), tables.read(spark, "gold_daily_route_performance")
    kpis = reports.network_kpis(route_day_facts(silver)).first()
    assert list(report["metrics"].values()) == [
        kpis[n] for n in ("scheduled_flights", "operated_flights", "cancelled_flights", "on_time_flights",
                          "passenger_count", "avg_delay_min", "on_time_pct", "cancellation_rate")
    ]
    cover = reports.data_coverage(daily).first()
    assert report["generatedAt"] == report["coverage"]["end"] == cover["last_date"].isoformat()
    assert report["coverage"]["days"] == cover["days"] == len(report["trend"])
    counts = jobs.layer_row_counts(spark, small_folder).first()
    assert list(report["pipeline"].values()) == list(counts)[:4] and len(report["anomalies"]) == counts["anomaly_days"]
    order = [(-abs(a["zScore"]), a["route"], a["date"] is None, a["date"] or "") for a in report["anomalies"]]
    assert order == sorted(order)
    layers = [c["layer"] for c in report["quality"]]
    assert layers == ["bronze"] * 5 + ["silver"] * 9 + ["gold"] * 5
    assert {c["name"]: c["type"] for c in report["quality"]}["silver_to_gold_freshness_minutes"] == "minutes"


def test_network_report_without_flights(spark):
    silver = spark.createDataFrame([], "flight_date date, origin string, dest string, status string, delay_min int, pax_count int")
    facts = route_day_facts(silver)
    checks = spark.createDataFrame([("gold", "x_rate", float("nan"), 1.0, True)], "pipeline_stage string, check_name string, check_value double, threshold double, passed boolean")
    rows = dict.fromkeys(("bronze_rows", "silver_rows", "daily_rows", "hourly_rows"), 0)
    report = json.loads(reports.network_report(facts, daily_route_performance(facts, F.lit(None)), checks, rows).first()[0])
    assert report["trend"] == report["anomalies"] == [] and report["coverage"] == {"start": None, "end": None, "days": 0}
    assert report["quality"][0]["actual"] is None and report["metrics"]["avgDelay"] is None
