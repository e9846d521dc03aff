"""Incremental jobs end equal to a full rebuild, whatever the batch split, and a
restart neither repeats nor loses files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from contrail.operators.checklog import quality_alerts
from contrail.operators.cleaning import silver_flights
from contrail.operators.gold import gold_daily, gold_hourly
from contrail.sources.feed import bronze_projection, feed_lines, manifest
from contrail.streaming import (
    AlertStream,
    IncrementalFlights,
    TableLineSource,
    log_stream,
    manifest_stream,
)
from tests.test_checklog import LOG, SCHEMA

HEADER = ["flight_id", "origin", "dest", "scheduled_dep", "actual_dep", "delay_min", "status",
          "pax_count"]
LINE_SCHEMA = ", ".join(f"{c} string" for c in HEADER) + ", source_file string"


def t(day, hh="08"):
    return f"2024-03-{day:02d} {hh}:00:00"


# Made-up deliveries in arrival order. f2 corrects A with a later departure but
# no origin (A must vanish), moves B to another destination, adds C; f3 re-sends
# f1 under a new name; f4 adds a late better version of C.
FILES = [
    ("f1.csv", [("A", "AMS", "CDG", t(1), t(1, "09"), "60", "DELAYED", "100"),
                ("B", "AMS", "CDG", t(1), t(1), "0", "ON_TIME", "90"),
                ("B", "AMS", "CDG", t(1), t(1), "0", "ON_TIME", "90"),
                ("D", "FRA", "LHR", t(2), t(2), "3", "ON_TIME", "50")]),
    ("f2.csv", [("A", None, "CDG", t(1), t(1, "10"), "120", "DELAYED", "100"),
                ("B", "AMS", "MAD", t(1), t(1, "09"), "60", "DELAYED", "90"),
                ("C", "FRA", "LHR", t(3), None, None, "CANCELLED", "70")]),
    ("f3_resend.csv", [("A", "AMS", "CDG", t(1), t(1, "09"), "60", "DELAYED", "100"),
                       ("D", "FRA", "LHR", t(2), t(2), "3", "ON_TIME", "50")]),
    ("f4.csv", [("C", "FRA", "LHR", t(3), t(3, "11"), "180", "DELAYED", "70"),
                (None, "FRA", "LHR", t(3), t(3), "1", "ON_TIME", "10")]),
]


def lines_frame(spark):
    rows = [r + (name,) for name, body in FILES for r in body]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def manifest_rows():
    return [(name, dt.datetime(2024, 3, 4, i), HEADER, "ops-primary")
            for i, (name, _) in enumerate(FILES)]


def drop(spark, folder, rows, start):
    schema = "file_name string, delivered_at timestamp_ntz, header array<string>, feed string"
    for k, row in enumerate(rows):
        path = f"{folder}/p{start + k:04d}"
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + (start + k) * 10,) * 2)


def full_rebuild(spark):
    files = manifest(spark.createDataFrame(
        manifest_rows(), "file_name string, delivered_at timestamp, header array<string>, "
        "feed string"))
    bronze = bronze_projection(feed_lines(lines_frame(spark), files), dt.datetime(2024, 3, 5))
    silver = silver_flights(bronze, dt.datetime(2024, 3, 5))
    return bronze, silver, gold_daily(silver, dt.datetime(2024, 3, 5)), gold_hourly(
        silver, dt.datetime(2024, 3, 5))


def same(a, b, drop_cols):
    a, b = a.drop(*drop_cols), b.drop(*drop_cols)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def run(spark, root, per_trigger):
    job = IncrementalFlights(spark, root, TableLineSource(lines_frame(spark)))
    job.start(manifest_stream(spark, f"{root}/drop/*", per_trigger)).awaitTermination()
    return job


def check_final(spark, job):
    bronze, silver, daily, hourly = full_rebuild(spark)
    assert same(job.bronze(), bronze, ["bronze_loaded_at"])
    assert same(job.silver(), silver, ["bronze_loaded_at", "silver_loaded_at"])
    assert same(job.daily(), daily, ["gold_loaded_at"])
    assert same(job.hourly(), hourly, ["gold_loaded_at"])


def test_batch_split_does_not_change_result(spark, scratch):
    for per_trigger in [1, 3]:
        root = f"{scratch}/split{per_trigger}"
        drop(spark, f"{root}/drop", manifest_rows(), 0)
        job = run(spark, root, per_trigger)
        check_final(spark, job)
        silver = {r["flight_id"]: r for r in job.silver().collect()}
        assert "A" not in silver and silver["B"]["dest"] == "MAD"
        assert silver["C"]["delay_min"] == 180
        routes = {r["route"] for r in job.daily().collect()}
        assert "AMS → CDG" not in routes


def test_restart_resumes(spark, scratch):
    root = f"{scratch}/restart"
    rows = manifest_rows()
    drop(spark, f"{root}/drop", rows[:2], 0)
    first = run(spark, root, 1)
    after_two = {r["flight_id"] for r in first.silver().collect()}
    assert after_two == {"B", "C", "D"}
    drop(spark, f"{root}/drop", rows[2:], 2)
    job = run(spark, root, 1)
    check_final(spark, job)
    per_file = job.bronze().groupBy("source_file").count().collect()
    assert sorted((r["source_file"], r["count"]) for r in per_file) == [
        ("f1.csv", 4), ("f2.csv", 3), ("f3_resend.csv", 2), ("f4.csv", 2)]


def test_load_times_follow_the_batch(spark, scratch):
    root = f"{scratch}/times"
    drop(spark, f"{root}/drop", manifest_rows(), 0)
    job = run(spark, root, 1)
    silver = {r["flight_id"]: r for r in job.silver().collect()}
    # D's winner came in f1 (delivered 01:00); the resend ties and loses on name.
    assert silver["D"]["source_file"] == "f1.csv"
    assert silver["D"]["silver_loaded_at"] == dt.datetime(2024, 3, 4, 0)
    assert silver["C"]["silver_loaded_at"] == dt.datetime(2024, 3, 4, 3)
    daily = {r["route"]: r for r in job.daily().collect()}
    assert daily["FRA → LHR"]["gold_loaded_at"] == dt.datetime(2024, 3, 4, 3)


def test_alert_stream_equals_batch(spark, scratch):
    root = f"{scratch}/alerts"
    for k, row in enumerate(LOG):
        path = f"{root}/drop/p{k:04d}"
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + k * 10,) * 2)
    job = AlertStream(spark, root)
    job.start(log_stream(spark, f"{root}/drop/*", 4)).awaitTermination()
    want = quality_alerts(spark.createDataFrame(LOG, SCHEMA))
    assert same(job.alerts(), want, [])
    assert job.alerts().count() == 2
    assert job.alerts().filter(F.col("pipeline_stage") == "silver").count() == 0


def test_csv_landing_stream(spark, scratch):
    import csv

    from contrail.streaming import CsvLineSource

    root = f"{scratch}/csv"
    land = f"{root}/landing"
    os.makedirs(land)
    rows = []
    for name, body in FILES:
        with open(os.path.join(land, name), "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(HEADER)
            w.writerows([["" if v is None else v for v in r] for r in body])
    for i, (name, _) in enumerate(FILES):
        rows.append((name, dt.datetime(2024, 3, 4, i), HEADER, "ops-primary"))
    drop(spark, f"{root}/drop", rows, 0)
    job = IncrementalFlights(spark, root, CsvLineSource(spark, land))
    job.start(manifest_stream(spark, f"{root}/drop/*", 2)).awaitTermination()
    # CSV turns NULL into empty text and back into NULL, so the lines are the same.
    check_final(spark, job)


def test_untouched_routes_and_dates_stay_as_they_are(spark, scratch):
    root = f"{scratch}/files"
    rows = manifest_rows()
    drop(spark, f"{root}/drop", rows[:3], 0)
    run(spark, root, 3)
    parts = IncrementalFlights(spark, root, None).parts
    before = {table: parts.current(table) for table in ("silver", "daily", "hourly")}
    drop(spark, f"{root}/drop", rows[3:], 3)  # a better version of C, on FRA to LHR and 3 March
    job = run(spark, root, 1)
    check_final(spark, job)
    for table in ("silver", "hourly"):
        changed = {key for key, version in parts.current(table).items() if before[table].get(key) != version}
        assert changed == {"2024-03-03"} and len(before[table]) == 3
    changed = {key for key, version in parts.current("daily").items() if before["daily"].get(key) != version}
    assert len(changed) == 1 and len(before["daily"]) == 2
    entries = spark.read.parquet(f"{root}/winners").filter("batch = 1").collect()
    assert {r["flight_id"] for r in entries} == {"C", None}


def test_a_correction_can_empty_a_date(spark, scratch):
    root = f"{scratch}/emptied"
    lines = [("G", "AMS", "CDG", t(7), t(7), "5", "ON_TIME", "10", "g1.csv"),
             ("G", "AMS", "CDG", t(8), t(8), "5", "ON_TIME", "10", "g2.csv")]
    files = [("g1.csv", None, HEADER, "manual"), ("g2.csv", dt.datetime(2024, 3, 9), HEADER, "manual")]
    drop(spark, f"{root}/drop", files, 0)
    job = IncrementalFlights(spark, root, TableLineSource(spark.createDataFrame(lines, LINE_SCHEMA)))
    job.start(manifest_stream(spark, f"{root}/drop/*", 1)).awaitTermination()
    for table in (job.silver(), job.daily(), job.hourly()):
        assert [r["flight_date"] for r in table.collect()] == [dt.date(2024, 3, 8)]
    assert job.bronze().count() == 2


def test_no_files_give_empty_tables(spark, scratch):
    job = IncrementalFlights(spark, f"{scratch}/none", TableLineSource(lines_frame(spark)))
    empty = spark.createDataFrame([], "file_name string, delivered_at timestamp, header array<string>, feed string")
    job.process_batch(empty, 0)
    bronze, silver, daily, hourly = full_rebuild(spark)
    for got, like in ((job.bronze(), bronze), (job.silver(), silver), (job.daily(), daily), (job.hourly(), hourly)):
        assert got.count() == 0 and got.dtypes == like.dtypes


def test_a_batch_searches_the_winners_log_once(spark, scratch, capsys):
    job = IncrementalFlights(spark, f"{scratch}/searched", TableLineSource(lines_frame(spark)))
    files = manifest(spark.createDataFrame(
        manifest_rows(), "file_name string, delivered_at timestamp, header array<string>, feed string"))
    job.process_batch(files.filter("file_name = 'f1.csv'"), 0)
    now = dt.datetime(2024, 3, 5)
    won, lost, earlier = job._merge(job._land(files.filter("file_name = 'f2.csv'"), now, 1), now, 1)
    assert {r["flight_id"] for r in won.collect()} == {"A", "B", "C"}
    assert {r["flight_id"] for r in lost.collect()} == {"A", "B"}
    lost.explain()
    earlier.unpersist()
    assert "InMemoryTableScan" in capsys.readouterr().out


def test_a_moved_flight_is_taken_off_its_groups(spark, scratch):
    """Made-up lines: A leaves B, whose passengers are unknown. B is not stored again."""
    root = f"{scratch}/moved"
    lines = [("A", "AMS", "CDG", t(7), t(7), "5", "ON_TIME", "10", "m1.csv"),
             ("B", "AMS", "CDG", t(7), t(7), "7", "ON_TIME", None, "m1.csv"),
             ("A", "AMS", "MAD", t(7), t(7, "09"), "60", "DELAYED", "10", "m2.csv")]
    files = [(f"m{i}.csv", dt.datetime(2024, 3, 7 + i), HEADER, "manual") for i in (1, 2)]
    drop(spark, f"{root}/drop", files, 0)
    job = IncrementalFlights(spark, root, TableLineSource(spark.createDataFrame(lines, LINE_SCHEMA)))
    job.start(manifest_stream(spark, f"{root}/drop/*", 1)).awaitTermination()
    daily = {r["dest"]: (r["scheduled_flights"], r["passenger_count"], r["avg_delay_min"]) for r in job.daily().collect()}
    assert daily == {"CDG": (1, None, 7.0), "MAD": (1, 10, 60.0)}
    hourly = {r["dest"]: (r["scheduled_flights"], r["passenger_throughput"]) for r in job.hourly().collect()}
    assert hourly == {"CDG": (1, None), "MAD": (1, 10)}
    stored = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names
              if name.endswith(".parquet") and "/bronze/" not in folder and "/replaced/" not in folder]
    flights = [spark.read.parquet(path) for path in stored]
    assert sum(rows.count() for rows in flights if "flight_id" in rows.columns) == len(lines)
