"""Streaming jobs: watermark timeline, single-batch results, restarts and replay."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import micros, plain
from tvpulse.operators import metrics
from tvpulse.plans import jobs, stream_jobs
from tvpulse.sources.tables import read_envelopes
from tvpulse.streaming import beacons as S
from tvpulse.streaming.replay import offset_chunks, stage_capped

MIN = 60_000_000


def _rows(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in plain(df)}


class Timeline:
    """Writes one small file per batch into a folder, oldest first."""

    SCHEMA = "eventtime timestamp, appkey string, uuid string, status string"

    def __init__(self, spark):
        self.spark = spark
        self.dir = tempfile.mkdtemp(prefix="timeline-")
        self.n = 0

    def add(self, rows):
        data = [(micros(f"2019-03-01 {t}"), a, u) for t, a, u in rows]
        df = self.spark.createDataFrame(data, "us long, appkey string, uuid string").select(
            F.timestamp_micros("us").alias("eventtime"), "appkey", "uuid", F.lit("ok").alias("status")
        )
        path = f"{self.dir}/b{self.n:03d}"
        df.coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (1_000_000 + self.n, 1_000_000 + self.n))
        self.n += 1

    def stream(self):
        return (
            self.spark.readStream.schema(self.SCHEMA)
            .option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true")
            .parquet(self.dir)
            .withWatermark("eventtime", "1 minute")
        )


def _run(spark, tl, mode):
    out = tempfile.mkdtemp(prefix="timeline-out-")
    counts = metrics.active_by_app(tl.stream())
    S.run_available(counts, f"{out}/cp", mode, batch_fn=S.batch_folder_writer(f"{out}/rows"))
    emitted = spark.read.option("basePath", f"{out}/rows").parquet(f"{out}/rows")
    per_batch = {}
    for r in plain(emitted):
        per_batch.setdefault(r["batch"], {})[(r["window_start"], r["appkey"])] = r["count"]
    received = spark.read.option("recursiveFileLookup", "true").parquet(tl.dir)
    last = S.last_emitted(spark, f"{out}/rows", ["window_start", "appkey"], counts)
    return per_batch, S.dropped_as_late(received, "eventtime", last, "count")


def test_watermark_timeline(spark):
    tl = Timeline(spark)
    tl.add([("12:00:10", "a", "u1"), ("12:00:50", "a", "u1"), ("12:01:00", "a", "u2")])
    tl.add([("12:00:55", "a", "u3"), ("12:03:30", "b", "u1")])
    tl.add([("12:03:40", "b", "u2")])
    tl.add([("12:00:20", "a", "u4"), ("12:03:50", "b", "u2")])

    def m(t):
        return micros(f"2019-03-01 {t}")

    update, dropped = _run(spark, tl, "update")
    assert update[0] == {(m("12:00"), "a"): 2, (m("12:01"), "a"): 1}
    assert update[1] == {(m("12:00"), "a"): 3, (m("12:03"), "b"): 1}
    assert update[2] == {(m("12:03"), "b"): 2}
    assert update[3] == {(m("12:03"), "b"): 3}
    assert dropped == 1

    append, _ = _run(spark, tl, "append")
    emitted = {k: v for batch in append.values() for k, v in batch.items()}
    assert emitted == {(m("12:00"), "a"): 3, (m("12:01"), "a"): 1}


def test_every_late_copy_counts(spark):
    tl = Timeline(spark)
    tl.add([("12:00:10", "a", "u1")])
    tl.add([("12:05:00", "a", "u1")])
    tl.add([("12:05:10", "a", "u1")])
    tl.add([("12:00:30", "a", "u3"), ("12:00:30", "a", "u3"), ("12:05:20", "a", "u1")])
    assert _run(spark, tl, "update")[1] == 2


def test_prints_every_row(spark, capsys):
    S.print_rows(spark.range(250, numPartitions=3))
    assert capsys.readouterr().out.split() == ["id", *map(str, range(250))]


@pytest.fixture(scope="module")
def base(small):
    return small


def _batch(spark, base, name):
    return getattr(jobs, name)(spark, base)


def _stream(spark, base, name):
    return getattr(stream_jobs, name)(spark, base)


def test_final_and_running_counts(spark, base):
    batch = _rows(_batch(spark, base, "active_by_app"), ["window_start", "appkey"], "count")
    latest = max(r["eventtime"] for r in plain(jobs.wide(spark, base).select("eventtime")))
    closed = {k: v for k, v in batch.items() if k[0] + MIN <= latest - MIN}
    assert _rows(_stream(spark, base, "stream_final_counts"), ["window_start", "appkey"], "count") == closed
    assert _rows(_stream(spark, base, "stream_running_counts"), ["window_start", "appkey"], "count") == batch
    assert _rows(_stream(spark, base, "realtime_active_job"), ["window_start", "appkey"], "count") == closed
    assert any(k[1] is None for k in closed)


def test_active_users_and_ranking(spark, base):
    key = ["window_start", "appkey"]
    assert _rows(_stream(spark, base, "stream_active_users"), key, "users") == _rows(
        _batch(spark, base, "active_users_sliding"), key, "users"
    )
    latest = max(r["eventtime"] for r in plain(jobs.wide(spark, base).select("eventtime")))
    batch = {
        k: v
        for k, v in _rows(_batch(spark, base, "entrance_ranking"), ["window_start", "rank"], "entrance").items()
        if k[0] + 5 * MIN <= latest - MIN
    }
    assert _rows(_stream(spark, base, "stream_entrance_ranking"), ["window_start", "rank"], "entrance") == batch


def _table(df, key):
    return {tuple(r[k] for k in key): r["count"] for r in plain(df)}


def test_upsert_streams_equal_batch_merge(spark, base):
    key = ["window_start", "window_end", "appkey"]
    want = _table(_batch(spark, base, "sink_upsert_active"), key)
    assert _table(_stream(spark, base, "realtime_active_upsert_job"), key) == want
    assert _table(_stream(spark, base, "stream_resume"), key) == want
    assert _table(_stream(spark, base, "configured_job"), key) == want
    pkey = key + ["province", "city"]
    assert _table(_stream(spark, base, "realtime_geo_upsert_job"), pkey) == _table(
        _batch(spark, base, "sink_upsert_position"), pkey
    )


def _multiset(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in plain(df))


def test_rejects_and_landing_across_restart(spark, base):
    cols = ["topic", "partition", "offset", "value", "status"]
    assert _multiset(_stream(spark, base, "stream_parse_rejects"), cols) == _multiset(
        _batch(spark, base, "parse_rejects"), cols
    )
    landed = _stream(spark, base, "stream_wide_events_landing")
    cols = landed.columns
    assert _multiset(landed, cols) == _multiset(_batch(spark, base, "wide_events_landing"), cols)


def test_late_data_single_batch_keeps_all(spark, base):
    out = plain(_stream(spark, base, "stream_late_data"))
    assert len(out) == read_envelopes(spark, base).count()
    assert {r["dropped_rows"] for r in out} == {0}


def test_source_topics(spark, base):
    out = _stream(spark, base, "stream_source")
    want = read_envelopes(spark, base).where(F.col("topic") == "tvlog_beacon").count()
    assert out.count() == want


def test_capped_replay_reads_records_once(spark):
    """However many chunks there are, one pass counts the records and one deals them out."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    spaced = spark.range(60).select((F.col("id") * (1 << 16)).alias("offset"))
    folder = tempfile.mkdtemp(prefix="replay-") + "/src"
    assert stage_capped(spark, spaced.mapInArrow(count, "offset long"), folder, 5) == 12
    assert spark.read.parquet(folder).count() == 60
    assert read.value <= 3 * 60


def test_capped_replay(spark, base):
    env = read_envelopes(spark, base)
    chunks = offset_chunks(env, 100)
    assert all(lo <= hi for lo, hi in chunks)
    folder = tempfile.mkdtemp(prefix="replay-") + "/src"
    stage_capped(spark, env, folder, 100)
    records = S.file_stream(spark, folder, max_files=1)
    out = tempfile.mkdtemp(prefix="replay-out-")

    def tag(batch, batch_id):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/rows/b={batch_id}")

    S.run_available(records.select("topic", "partition", "offset"), f"{out}/cp", "append", batch_fn=tag)
    rows = plain(spark.read.parquet(f"{out}/rows"))
    assert len(rows) == env.count()
    sizes = Counter(r["batch_id"] for r in rows)
    assert max(sizes.values()) <= 100 and len(sizes) > 1
    spans = {}
    for r in rows:
        k = (r["topic"], r["partition"], r["batch_id"])
        lo, hi = spans.get(k, (r["offset"], r["offset"]))
        spans[k] = (min(lo, r["offset"]), max(hi, r["offset"]))
    per_part = {}
    for (t, p, b), span in spans.items():
        per_part.setdefault((t, p), []).append((b, span))
    for items in per_part.values():
        items.sort()
        for (_, earlier), (_, later) in zip(items, items[1:]):
            assert earlier[1] <= later[0]
    full = _stream(spark, base, "stream_replay")
    assert full.count() == env.count()


def test_device_state_evicted_after_watermark(spark, base):
    from tvpulse.streaming.replay import stage_halves

    work = tempfile.mkdtemp(prefix="evict-")
    halves = stage_halves(spark, read_envelopes(spark, base), f"{work}/src")
    sizes = []
    for write_half in halves:
        write_half()
        wide = S.wide_stream(S.file_stream(spark, f"{work}/src"), jobs.ranges(spark, base), ("appkey", "uuid"))
        q = S.run_available(
            S.active_users_stream(wide), f"{work}/cp", "update", batch_fn=S.batch_folder_writer(f"{work}/out")
        )
        last = q.recentProgress[-1]
        ops = last["stateOperators"] if isinstance(last, dict) else last.jsonValue["stateOperators"]
        sizes.append({op["operatorName"]: op["numRowsTotal"] for op in ops})
    peak = read_envelopes(spark, base).count()
    for state in sizes:
        assert state["dedupe"] < peak / 10
