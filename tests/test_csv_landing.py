"""Landed CSV files, each read with its own header, round-trip to the same lines."""

import csv
import os


from contrail.sources.csv_landing import landed_headers, read_landed_csv

# Made-up deliveries: different column orders, an extra free-text column with a
# comma, a quote and a line break, padding and blank fields.
FILES = {
    "d/2024/01/a.csv": (["flight_id", "origin", "dest", "scheduled_dep", "actual_dep",
                         "delay_min", "status", "pax_count"],
                        [["F1", " ams ", "CDG", "2024-01-01 08:00:00", "", "5", "ON_TIME", "10"]]),
    "d/2024/01/b.csv": (["gate", "flight_id", "origin", "dest", "scheduled_dep", "actual_dep",
                         "delay_min", "status", "pax_count", "remarks"],
                        [["G7", "F2", "FRA", "LHR", "2024-01-01 09:00:00",
                          "2024-01-01 09:10:00", "10", "DELAYED", "", "late, \"crew\"\nswap"]]),
}


def test_round_trip(spark, scratch):
    for name, (header, body) in FILES.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(header)
            w.writerows(body)
    headers = {r["file_name"]: r["header"] for r in landed_headers(spark, scratch).collect()}
    assert headers == {name: header for name, (header, _) in FILES.items()}
    columns = FILES["d/2024/01/b.csv"][0]
    got = {r["flight_id"]: r for r in read_landed_csv(spark, scratch, columns=columns).collect()}
    assert got["F1"]["origin"] == " ams " and got["F1"]["actual_dep"] is None
    assert got["F1"]["source_file"] == "d/2024/01/a.csv"
    assert got["F1"]["gate"] is None
    assert got["F2"]["gate"] == "G7" and got["F2"]["pax_count"] is None
    assert got["F2"]["remarks"] == "late, \"crew\"\nswap"
    assert got["F2"]["source_file"] == "d/2024/01/b.csv"
