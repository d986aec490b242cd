"""Plan shape: the expensive parse appears once, no Python or nested-loop joins."""

from __future__ import annotations

import re

import pytest

from tvpulse.plans import jobs

READ_ONLY_JOBS = [
    "active_by_app", "wide_events", "appkey_gate", "geo_range_join", "custom_formatter", "geo_distribution",
    "approx_users", "active_users_sliding", "sql_over_events", "envelope_project", "log_extract",
    "ip_to_long", "query_params", "payload_url_decode", "payload_decipher", "payload_json",
    "json_field_fallback", "time_parts", "parse_status_by_minute", "duplicate_deliveries", "offset_gaps",
    "late_arrivals", "exact_active_by_app", "client_backlog", "unlocated_ips", "location_overrides",
    "isp_share_hourly", "top_cities_per_app", "ltype_mix_daily", "app_minute_dense", "app_moving_average",
    "geo_rollup_hourly", "reconcile_active_store", "behaviour_counts", "entrance_views", "entrance_ranking",
    "daily_active_users", "hourly_active_users", "new_users_daily", "next_day_retention",
    "province_users_daily", "user_activity_summary", "user_sessions", "heavy_devices", "entrance_users",
    "approx_users_by_app_daily", "approx_users_by_province", "approx_clock_skew_quantiles",
    "approx_heavy_devices", "net_mix_daily", "version_adoption_daily",
]


def test_recount_reads_only_its_time_span(spark, small):
    plan = jobs.active_between(spark, small, "2027-01-04", "2027-01-05")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp," in plan and "LessThan(timestamp," in plan


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_parse_not_copied(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert optimized.count("logger.php") <= 1
    assert optimized.count("from_json") <= 4
    for slow in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert slow not in physical


@pytest.mark.parametrize("name", ["wide_events", "custom_formatter", "payload_json", "user_sessions"])
def test_payload_decoded_once(spark, small, name):
    """One decoder for the payload and one for the event type, and no regex per query parameter."""
    optimized = getattr(jobs, name)(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= optimized.count("regexp_extract_all") <= 2


def test_wide_rows_are_compiled(spark, small, capsys):
    """The JVM interprets methods of 8,000 bytes or more, which takes many times as long."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is only made when the query runs
    try:
        jobs.custom_formatter(spark, small).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_parameters_are_cut_without_regexes(spark, small):
    plan = jobs.query_params(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract(" not in plan and "substring_index(" in plan
