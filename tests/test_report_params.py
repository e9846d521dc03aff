"""Parameterised reports against brute force over the collected Gold rows."""

import datetime as dt

import pytest

from contrail import jobs
from contrail.operators import reports


@pytest.fixture(scope="module")
def gold(spark, small_folder):
    lay = jobs.layers(spark, small_folder)
    daily = spark.createDataFrame(lay.daily.collect(), lay.daily.schema)
    hourly = spark.createDataFrame(lay.hourly.collect(), lay.hourly.schema)
    return daily, hourly


def test_anomaly_search(spark, gold):
    daily, _ = gold
    alerts = reports.anomaly_alerts(daily)
    rows = alerts.collect()
    assert rows
    target = rows[0]
    iso = target["flight_date"].isoformat()
    # Needle in odd case with padding, matching the date and the start of the route.
    q = f"  {iso} {target['route'][:3].lower()} "
    got = reports.anomaly_search(alerts, q).collect()
    want = [r for r in rows if q.strip().lower() in f"{r['flight_date'].isoformat()} {r['route']}".lower()]
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert reports.anomaly_search(alerts, "", target["route"]).count() == len(
        [r for r in rows if r["route"] == target["route"]])
    assert reports.anomaly_search(alerts, "   ").count() == len(rows)
    assert reports.anomaly_search(alerts, "no such route").count() == 0


def test_anomaly_search_null_date(spark):
    alerts = spark.createDataFrame(
        [(None, "AAA → BBB", 50.0, 3.2, 0.0, 3), (dt.date(2024, 1, 2), "AAA → BBB", 40.0, 3.1,
                                                   0.0, 2)],
        "flight_date date, route string, avg_delay_min double, delay_z_score double, "
        "cancellation_rate double, scheduled_flights long")
    assert reports.anomaly_search(alerts, "aaa").count() == 2
    assert reports.anomaly_search(alerts, "2024-01-02 aaa").count() == 1
    assert reports.anomaly_search(alerts, "2024").count() == 1


def test_slices(gold):
    daily, hourly = gold
    rows = daily.collect()
    pick = next(r for r in rows if r["flight_date"] is not None)
    got = reports.report_slice(daily, route=pick["route"], flight_date=pick["flight_date"],
                               origin=pick["origin"]).collect()
    assert [r.asDict() for r in got] == [pick.asDict()]
    by_origin = reports.report_slice(daily, origin=pick["origin"]).count()
    assert by_origin == sum(r["origin"] == pick["origin"] for r in rows)
    iso = pick["flight_date"].isoformat()
    assert reports.report_slice(daily, flight_date=iso).count() == sum(
        r["flight_date"] == pick["flight_date"] for r in rows)
    assert reports.report_slice(daily, route="NOPE → NOPE").count() == 0
    h = hourly.collect()
    got_h = reports.hourly_slice(hourly, route=pick["route"], flight_date=pick["flight_date"])
    assert got_h.count() == sum(
        r["route"] == pick["route"] and r["flight_date"] == pick["flight_date"] for r in h)
    assert sum(r["scheduled_flights"] for r in got_h.collect()) == pick["scheduled_flights"]


def test_trend_and_hour_filters(gold):
    daily, hourly = gold
    rows = daily.collect()
    route = max({r["route"] for r in rows},
                key=lambda x: sum(r["route"] == x for r in rows))
    got = {r["flight_date"]: r["on_time_pct"]
           for r in reports.on_time_trend_unweighted(daily, route).collect()}
    for d in got:
        vals = [r["on_time_pct"] for r in rows
                if r["route"] == route and r["flight_date"] == d and r["on_time_pct"] is not None]
        assert got[d] == (pytest.approx(sum(vals) / len(vals)) if vals else None)
    h = hourly.collect()
    pick = next(r for r in h if r["flight_date"] is not None)
    got_h = {r["scheduled_dep_hour"]: r["passenger_throughput"] for r in
             reports.throughput_by_hour(hourly, pick["flight_date"], pick["origin"]).collect()}
    want = {}
    for r in h:
        if r["flight_date"] == pick["flight_date"] and r["origin"] == pick["origin"]:
            if r["passenger_throughput"] is not None:
                want[r["scheduled_dep_hour"]] = want.get(r["scheduled_dep_hour"], 0) + r[
                    "passenger_throughput"]
            else:
                want.setdefault(r["scheduled_dep_hour"], None)
    assert got_h == want


def test_top_k(gold):
    daily, _ = gold
    flagged = reports.anomaly_alerts(daily).count()
    assert reports.top_anomalies(daily, 4).count() == min(4, flagged)
    ranks = [r["rank"] for r in reports.top_anomalies(daily, 4).orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    all_rows = reports.top_anomalies(daily, 10_000).orderBy("rank").collect()
    assert len(all_rows) == flagged
    zs = [abs(r["delay_z_score"]) for r in all_rows]
    assert zs == sorted(zs, reverse=True)
    top = reports.top_routes_unweighted(daily, 3).orderBy("rank").collect()
    assert len(top) == 3 and top[0]["avg_delay_min"] >= top[-1]["avg_delay_min"]
