"""Route report documents agree, parsed, with the separate report queries."""

import json
import math

from contrail import jobs
from contrail.operators import reports


def close(a, b):
    return a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-12))


def test_documents_match_reports(spark, small_folder):
    docs = {r["route"]: json.loads(r["report"])
            for r in jobs.route_report_json(spark, small_folder).collect()}
    lay = jobs.layers(spark, small_folder)
    summary = {r["route"]: r for r in reports.route_summary(lay.facts).collect()}
    trends = {r["route"]: r["trend"] for r in reports.route_trends(lay.daily).collect()}
    alerts = {}
    for r in reports.anomaly_alerts(lay.daily).collect():
        alerts.setdefault(r["route"], []).append(r)
    assert set(docs) == set(summary)
    keys = {"scheduledFlights": "scheduled_flights", "operatedFlights": "operated_flights",
            "cancelledFlights": "cancelled_flights", "onTimeFlights": "on_time_flights",
            "passengerCount": "passenger_count", "avgDelay": "avg_delay_min",
            "onTimePct": "on_time_pct", "cancellationRate": "cancellation_rate"}
    for route, doc in docs.items():
        assert doc["route"] == route
        for k, col in keys.items():
            assert close(doc["metrics"][k], summary[route][col]), (route, k)
        want_trend = [{"date": p["flight_date"].isoformat(), "value": p["on_time_pct"]}
                      for p in trends.get(route, [])]
        assert doc["trend"] == want_trend
        want = sorted(alerts.get(route, []),
                      key=lambda r: (-abs(r["delay_z_score"]), r["flight_date"]))
        assert [a["date"] for a in doc["anomalies"]] == [r["flight_date"].isoformat()
                                                         for r in want]
        for a, r in zip(doc["anomalies"], want):
            assert a["zScore"] == r["delay_z_score"] and a["flightCount"] == r["scheduled_flights"]
            assert a["avgDelay"] == (r["avg_delay_min"] or 0)
    assert any(doc["anomalies"] for doc in docs.values())
    assert any(doc["anomalies"] == [] for doc in docs.values())
