"""Quality-log analysis on a made-up log with retries, late rows and NaN."""

import datetime as dt
import math

from contrail.operators import checklog

T0 = dt.datetime(2026, 7, 1, 0, 0)
SCHEMA = ("run_id string, pipeline_stage string, check_name string, check_value double, "
          "threshold double, passed boolean, severity string, details string, checked_at timestamp")


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Made-up log: two bronze runs (the later one fails), a silver run retried with a
# later time that passes, and a row appended out of time order.
LOG = [
    ("bronze-1", "bronze", "flight_id_null_rate", 0.001, 0.01, True, "ERROR", "", at(0)),
    ("bronze-1", "bronze", "bronze_row_count_positive", 10.0, 1.0, True, "ERROR", "", at(0)),
    ("bronze-2", "bronze", "flight_id_null_rate", 0.03, 0.01, False, "ERROR", "", at(60)),
    ("bronze-2", "bronze", "flight_id_null_rate", 0.03, 0.01, False, "ERROR", "", at(60)),
    ("bronze-2", "bronze", "bronze_row_count_positive", 10.0, 1.0, True, "ERROR", None, at(60)),
    ("silver-1", "silver", "pax_count_null_rate", float("nan"), 0.01, False, "ERROR", "", at(5)),
    ("silver-1", "silver", "pax_count_null_rate", 0.0, 0.01, True, "ERROR", "", at(7)),
    ("silver-1", "silver", "duplicates_removed", 3.0, 0.0, True, "INFO", "", at(5)),
    ("gold-1", "gold", "silver_to_gold_freshness_minutes", float("inf"), 60.0, False, "ERROR",
     "", at(9)),
    ("gold-1", "gold", "delay_anomaly_count", 2.0, 3.0, True, "INFO", "", at(9)),
    ("gold-0", "gold", "delay_anomaly_count", 1.0, 3.0, True, "INFO", "", at(8)),
]


def test_scorecard_report_alerts(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    card = {r["pipeline_stage"]: (r["passed_checks"], r["total_checks"])
            for r in checklog.quality_scorecard(log).collect()}
    assert card == {"bronze": (1, 2), "silver": (2, 2), "gold": (1, 2), None: (4, 6)}
    units = {r["check_name"]: r["unit"] for r in checklog.quality_report(log).collect()}
    assert units["flight_id_null_rate"] == "percent"
    assert units["silver_to_gold_freshness_minutes"] == "minutes"
    assert units["delay_anomaly_count"] == "count"
    alerts = sorted((r["run_id"], r["check_name"]) for r in checklog.quality_alerts(log).collect())
    assert alerts == [("bronze-2", "flight_id_null_rate"),
                      ("gold-1", "silver_to_gold_freshness_minutes")]


def test_failure_history_and_outcomes(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    hist = {(r["run_id"], r["check_name"]): r for r in
            checklog.quality_failures_history(log).collect()}
    assert set(hist) == {("bronze-2", "flight_id_null_rate"),
                         ("silver-1", "pax_count_null_rate"),
                         ("gold-1", "silver_to_gold_freshness_minutes")}
    # The retried silver check shows its latest values.
    assert hist[("silver-1", "pax_count_null_rate")]["check_value"] == 0.0
    assert math.isinf(hist[("gold-1", "silver_to_gold_freshness_minutes")]["check_value"])
    out = {r["run_id"]: r for r in checklog.stage_run_outcomes(log).collect()}
    assert out["bronze-2"]["checks"] == 2 and out["bronze-2"]["failed_errors"] == 1
    assert out["silver-1"]["gate_passed"] is True
    assert out["silver-1"]["first_checked_at"] == at(5)
    assert out["silver-1"]["last_checked_at"] == at(7)
