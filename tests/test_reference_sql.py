"""Every job with reference SQL returns what the SQL states, on the smallest feed
and on a copy with NULLs, repeated rows and repeated keys."""

import pytest

from contrail import jobs, jobs_sql
from tests.compare import assert_same, duck

ORDERED = {"network_trend", "on_time_trend_unweighted", "throughput_by_hour", "calendar_join",
           "top_routes_weighted", "top_routes_unweighted", "top_anomalies"}

CASES = {
    name: getattr(jobs_sql, f"{name.upper()}_SQL")
    for name in [
        "gold_daily_route_performance", "gold_hourly_volume", "rejected_flights",
        "layer_row_counts", "bronze_quality_checks", "silver_quality_checks",
        "feed_header_check", "quality_scorecard", "quality_report", "quality_alerts",
        "quality_failures_history", "stage_run_outcomes", "network_kpis", "route_summary",
        "network_trend", "route_trends", "data_coverage", "anomaly_count_by_route",
        "anomaly_alerts", "measure_avg_delay", "measure_on_time_pct",
        "measure_cancellation_rate", "measure_anomalous_days", "measure_passenger_throughput",
        "kpi_cards", "route_measures_unweighted", "on_time_trend_unweighted",
        "throughput_by_hour", "top_routes_weighted", "top_routes_unweighted", "top_anomalies",
        "calendar_join", "delay_bucket_mix", "feed_delivery_lag", "gold_restatements",
        "feed_line_outcomes", "measure_cube", "airport_incidents", "unread_formats", "watermark_losses",
        "file_retraction",
    ]
}

# Jobs that store layers and run the gated job.
WRITING = {
    name: getattr(jobs_sql, f"{name.upper()}_SQL")
    for name in ["bronze_ingestion", "silver_transformation", "gold_aggregation",
                 "gated_layer_run", "quality_checks_union", "quality_gate"]
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_feed(spark, small_folder, name):
    assert_same(getattr(jobs, name)(spark, small_folder), duck(small_folder), CASES[name],
                ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_feed(spark, odd_folder, name):
    assert_same(getattr(jobs, name)(spark, odd_folder), duck(odd_folder), CASES[name],
                ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_jobs(spark, small_folder, name):
    assert_same(getattr(jobs, name)(spark, small_folder), duck(small_folder), WRITING[name])


def test_gated_run_on_failing_feed(spark, odd_folder):
    # The odd copy has too many blank ids: Bronze is written, its gate stops the run.
    con = duck(odd_folder)
    for name in ["gated_layer_run", "quality_checks_union", "quality_gate"]:
        assert_same(getattr(jobs, name)(spark, odd_folder), con, WRITING[name])
