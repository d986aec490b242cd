"""Metrics over the landed wide table equal the same metrics over raw records."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import plain
from tvpulse.functions.timecols import utc_date
from tvpulse.operators import metrics, users
from tvpulse.operators.parse import DEFAULT_FIELDS, wide_events
from tvpulse.plans import jobs
from tvpulse.sinks.landing import land_batch, read_landed
from tvpulse.sources import tables as T


def _bag(df):
    return Counter(tuple(r.values()) for r in plain(df))


def test_old_rejects_of_a_mended_date_go(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    row = "SELECT 'a' AS appkey, 0 AS partition, 1L AS offset, timestamp_seconds(1e9) AS eventtime, '{}' AS status, 't' AS topic, 'x' AS line"
    dates = spark.sql("SELECT date'2001-09-09' AS event_date")
    for status, held in (("bad_json", 1), ("ok", 0), ("bad_ip", 1)):
        land_batch(spark.sql(row.format(status)), ["appkey"], f"{root}/wide", f"{root}/quarantine", dates)
        assert read_landed(spark, f"{root}/quarantine").count() == held


def test_landed_table_serves_metrics(spark, small):
    root = tempfile.mkdtemp(prefix="landing-")
    w = wide_events(jobs.envelopes(spark, small), jobs.ranges(spark, small), keep_status=True, carry=("line",))
    dates = T.read_envelopes(spark, small).select(utc_date(F.col("timestamp")).alias("event_date")).distinct()
    land_batch(w, DEFAULT_FIELDS, f"{root}/wide", f"{root}/quarantine", dates)
    land_batch(w, DEFAULT_FIELDS, f"{root}/wide", f"{root}/quarantine", dates)
    landed = read_landed(spark, f"{root}/wide")
    assert landed.count() == T.read_envelopes(spark, small).count()
    assert _bag(metrics.active_by_app(landed)) == _bag(jobs.active_by_app(spark, small))
    assert _bag(users.daily_active_users(landed)) == _bag(jobs.daily_active_users(spark, small))
    quarantine = read_landed(spark, f"{root}/quarantine").drop("event_date")
    assert _bag(quarantine) == _bag(jobs.parse_rejects(spark, small))
    one_day = landed.where(F.col("event_date") == F.lit("2027-01-04").cast("date"))
    plan = metrics.active_by_app(one_day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
