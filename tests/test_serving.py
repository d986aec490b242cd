"""Serving tables: keyed replace, replay safety, day replacement and reads."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import micros, plain
from tvpulse.plans import jobs
from tvpulse.sources.tables import ACTIVE_STORE, read_table

MIN = 60_000_000


def counts(spark, rows):
    data = [(micros(t), micros(t) + MIN, a, n) for t, a, n in rows]
    return spark.createDataFrame(data, "s long, e long, appkey string, count long").select(
        F.timestamp_micros("s").alias("window_start"), F.timestamp_micros("e").alias("window_end"), "appkey", "count"
    )


def stored(spark, rows):
    return counts(spark, rows).withColumn("updated_at", F.timestamp_micros(F.lit(0)))


def table_state(table):
    return {(r["window_start"], r["appkey"]): r["count"] for r in plain(table.read())}


@pytest.mark.parametrize("where", ["small", "odd"])
def test_backfill_recounts_one_day_only(spark, request, where):
    base = request.getfixturevalue(where)
    first, last = micros("2027-01-04 00:00"), micros("2027-01-05 00:00")
    rows = lambda df: [(r["window_start"], r["appkey"] or "<null>", r["count"]) for r in plain(df)]
    old = [r for r in rows(read_table(spark, base, ACTIVE_STORE)) if not first <= r[0] < last]
    new = [r for r in rows(jobs.active_by_app(spark, base)) if first <= r[0] < last]
    assert new and Counter(rows(jobs.batch_backfill_active(spark, base))) == Counter(old + new)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_upsert_job_keeps_other_stored_keys(spark, request, where):
    base = request.getfixturevalue(where)
    keyed = lambda df: Counter((r["window_start"], r["appkey"] or "<null>", r["count"]) for r in plain(df))
    new = keyed(jobs.active_by_app(spark, base))
    counted = {key[:2] for key in new}
    old = Counter({row: n for row, n in keyed(read_table(spark, base, ACTIVE_STORE)).items() if row[:2] not in counted})
    assert keyed(jobs.sink_upsert_active(spark, base)) == old + new
