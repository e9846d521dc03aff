"""Silver and Gold rules on hand-written edge rows."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.operators.cleaning import rejected_flights, silver_flights
from contrail.operators.gold import gold_daily, gold_hourly
from tests.rows import EDGE_ROWS, LOADED, bronze_frame, route_days


def test_edge_rows_silver(spark):
    bronze = bronze_frame(spark, EDGE_ROWS)
    silver = {r["flight_id"]: r for r in silver_flights(bronze, LOADED).collect()}
    assert len(silver) == 11
    assert silver["E01"]["delay_bucket"] == "Early"
    assert silver["E02"]["delay_bucket"] == "On time (<=15m)"
    assert silver["E04"]["delay_bucket"] == "Delayed (16-60m)"
    assert silver["E05"]["delay_bucket"] == "Delayed (60m+)"
    assert silver["E05"]["flight_date"] == dt.date(2024, 3, 1)
    assert silver["E06"]["delay_min"] == 0 and silver["E06"]["delay_bucket"] == "Cancelled"
    e07 = silver["E07"]
    assert (e07["origin"], e07["dest"], e07["status"], e07["delay_min"]) == (
        "AMS", "CDG", "DELAYED", 0)
    assert silver["E09"]["delay_min"] == 20
    assert "E10" not in silver
    assert silver["E11"]["delay_flag"] is True
    e12 = silver["E12"]
    assert (e12["flight_date"], e12["delay_min"], e12["pax_count"]) == (None, 12, None)
    assert None not in silver


def test_edge_rows_gold(spark):
    silver = silver_flights(bronze_frame(spark, EDGE_ROWS), LOADED)
    daily = {(r["flight_date"], r["route"]): r for r in gold_daily(silver, LOADED).collect()}
    ams = daily[(dt.date(2024, 3, 1), "AMS → CDG")]
    assert (ams["scheduled_flights"], ams["operated_flights"], ams["cancelled_flights"],
            ams["on_time_flights"], ams["passenger_count"]) == (8, 6, 1, 3, 800)
    assert (ams["avg_delay_min"], ams["on_time_pct"], ams["cancellation_rate"]) == (
        24.5, 0.5, 0.125)
    fra_mad = daily[(dt.date(2024, 3, 1), "FRA → MAD")]
    assert fra_mad["passenger_count"] is None and fra_mad["avg_delay_min"] is None
    assert fra_mad["on_time_pct"] is None and fra_mad["cancellation_rate"] == 1.0
    lhr = daily[(None, "LHR → MAD")]
    assert (lhr["avg_delay_min"], lhr["on_time_pct"]) == (12.0, 1.0)
    assert all(r["delay_z_score"] == 0.0 for r in daily.values())
    assert len(daily) == 4
    hourly = gold_hourly(silver, LOADED)
    assert hourly.count() == 9
    assert hourly.agg(F.sum("scheduled_flights")).first()[0] == 11


def test_zscore_boundaries(spark):
    ten = bronze_frame(spark, route_days("BBB", [0] * 10 + [100]))
    nine = bronze_frame(spark, route_days("CCC", [0] * 9 + [100]))
    same = bronze_frame(spark, route_days("DDD", [7] * 4))
    one = bronze_frame(spark, route_days("EEE", [50]))
    rows = gold_daily(silver_flights(ten.union(nine).union(same).union(one), LOADED), LOADED)
    top = {r["route"]: r for r in rows.filter(F.col("avg_delay_min") >= 7).collect()}
    assert top["AAA → BBB"]["delay_z_score"] == 3.015 and top["AAA → BBB"]["delay_anomaly_flag"]
    assert top["AAA → CCC"]["delay_z_score"] == 2.846
    assert not top["AAA → CCC"]["delay_anomaly_flag"]
    assert top["AAA → DDD"]["delay_z_score"] == 0.0
    assert top["AAA → EEE"]["delay_z_score"] == 0.0


def test_mean_rounding_of_forty_flights(spark):
    rows = [(f"R{i:02d}", "AAA", "BBB", "2024-05-01 10:00:00", "2024-05-01 10:00:00",
             "2" if i == 0 else "1", "ON_TIME", "1") for i in range(40)]
    daily = gold_daily(silver_flights(bronze_frame(spark, rows), LOADED), LOADED).first()
    assert daily["avg_delay_min"] == 1.03


def test_result_does_not_depend_on_order_or_partitioning(spark):
    bronze = bronze_frame(spark, EDGE_ROWS * 3)
    a = gold_daily(silver_flights(bronze, LOADED), LOADED)
    b = gold_daily(silver_flights(bronze.repartition(7).orderBy(F.rand(3)), LOADED), LOADED)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
