"""Behaviour reports, the device registry, the job fleet and stream health against plain Python.

Each streaming job also runs in two parts with a restart in between.
"""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.brute_force import DEFAULT_FIELDS_FOR_TESTS, Ranges, parse
from tests.helpers import plain
from tests.test_jobs_brute_force import MIN, day_of
from tvpulse.operators import registry
from tvpulse.operators.parse import wide_events
from tvpulse.plans import jobs, stream_jobs
from tvpulse.sources import tables as T
from tvpulse.streaming import beacons as S
from tvpulse.streaming.replay import stage_halves

GAP = 30 * MIN
FIELDS = (*DEFAULT_FIELDS_FOR_TESTS, "dur", "code")


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    base = request.getfixturevalue(request.param)
    ranges = Ranges([r["line"] for r in spark.read.parquet(f"{base}/ip_area_lines.parquet").collect()])
    env = spark.read.parquet(f"{base}/beacon_envelopes.parquet")
    rows = []
    for r in plain(env.select("topic", "partition", "offset", "timestamp", "value")):
        status, fields = parse(r["value"], ranges, FIELDS)
        rows.append({**fields, "status": status, "ts": r["timestamp"], "id": (r["topic"], r["partition"], r["offset"]), "raw": r["value"]})
    return spark, base, rows, ranges


@pytest.fixture(scope="module")
def devices(case):
    return [r for r in case[2] if r["status"] == "ok" and r["uuid"] != "-"]


def once(rows):
    return list({r["id"]: r for r in rows}.values())


def test_entrance_conversion(case, devices):
    spark, base, *_ = case
    groups = defaultdict(lambda: defaultdict(lambda: ([], [])))
    for r in once(devices):
        if r["ltype"] in ("view", "play"):
            groups[day_of(r["ts"]), r["entrance"]][r["uuid"]][r["ltype"] == "play"].append(r)
    want = set()
    for key, people in groups.items():
        viewers = [(v, p) for v, p in people.values() if v]
        converted = sum(any(r["ts"] >= min(x["ts"] for x in v) for r in p) for v, p in viewers)
        plays = [r for _, p in people.values() for r in p]
        time = sum(int(r["dur"]) for r in plays if r["dur"].isascii() and r["dur"].isdigit() and len(r["dur"]) < 10)
        want.add((*key, len(viewers), converted, converted / len(viewers) if viewers else None, len(plays), time))
    assert {tuple(r.values()) for r in plain(jobs.entrance_conversion_daily(spark, base))} == want


def test_error_impact(case, devices):
    spark, base, *_ = case
    active, hit = defaultdict(set), defaultdict(list)
    for r in once(devices):
        active[day_of(r["ts"]), r["ver"]].add(r["uuid"])
        if r["ltype"] == "error":
            hit[day_of(r["ts"]), r["ver"], r["code"]].append(r["uuid"])
    want = {(*k, len(u), len(set(u)), len(active[k[:2]]), len(set(u)) / len(active[k[:2]])) for k, u in hit.items()}
    assert {tuple(r.values()) for r in plain(jobs.error_impact_daily(spark, base))} == want


def test_home_regions(case, devices):
    spark, base, *_ = case
    visits = defaultdict(Counter)
    for r in devices:
        visits[r["uuid"]][r["country"], r["province"], r["city"]] += 1
    homes = Counter(min(v, key=lambda p: (p[0] == "-", -v[p], p)) for v in visits.values())
    assert {tuple(r.values()) for r in plain(jobs.home_region_users(spark, base))} == {(*p, n) for p, n in homes.items()}


def test_session_lengths(case, devices):
    spark, base, *_ = case
    by_device, lengths = defaultdict(list), defaultdict(list)
    for r in devices:
        by_device[r["uuid"]].append((r["ts"], r["appkey"]))
    for visits in by_device.values():
        visits.sort()
        session = [visits[0]]
        for visit in [*visits[1:], (1 << 62, None)]:
            if visit[0] - session[-1][0] > GAP:
                for app in {a for _, a in session}:
                    lengths[app].append((session[-1][0] - session[0][0]) / 1e6)
                session = []
            session.append(visit)
    got = plain(jobs.session_length_quantiles(spark, base))
    assert {r["appkey"]: r["sessions"] for r in got} == {a: len(v) for a, v in lengths.items()}
    for r in got:
        v = sorted(lengths[r["appkey"]])
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[name]]
            assert ranks and ranks[0] <= q * len(v) + 0.01 * len(v) + 1 and ranks[-1] >= q * len(v) - 0.01 * len(v) - 1


def rolling(devices):
    seen = defaultdict(set)
    for r in devices:
        seen[date.fromisoformat(day_of(r["ts"])), r["appkey"]].add(r["uuid"])
    first, last = min(d for d, _ in seen), max(d for d, _ in seen)
    want = {}
    for day in (first + timedelta(n) for n in range((last - first).days + 1)):
        for app in {a for _, a in seen}:
            users = [len(set().union(*[u for (d, a), u in seen.items() if a == app and 0 <= (day - d).days < n])) for n in (1, 7, 30)]
            if users[2]:
                want[day.isoformat(), app] = users
    return want


def test_device_registry(case, devices):
    spark, base, *_ = case
    records = defaultdict(list)
    for r in devices:
        records[r["appkey"], r["uuid"]].append(r)
    latest = {k: max(v, key=lambda r: (r["ts"], r["id"])) for k, v in records.items()}
    fields = ("ver", "net", "country", "province", "city")
    want = {(*k, min(x["ts"] for x in records[k]), r["ts"], *[r[f] for f in fields]) for k, r in latest.items()}
    assert {tuple(r.values()) for r in plain(stream_jobs.device_registry_job(spark, base))} == want

    work = tempfile.mkdtemp(prefix="registry-")
    halves = stage_halves(spark, T.read_envelopes(spark, base), f"{work}/source")
    for write_half in reversed(halves):  # the later records first
        write_half()
        table = stream_jobs.merge_devices(spark, S.file_stream(spark, f"{work}/source", max_files=1), jobs.ranges(spark, base), work)
    assert {tuple(r.values()) for r in plain(registry.registered_devices(table))} == want
    table.compact(0)  # later writes stay as they are
    assert {tuple(r.values()) for r in plain(registry.registered_devices(table))} == want


def test_stream_health(case):
    spark, base, rows, _ = case
    first, second = sorted(plain(stream_jobs.stream_state_health(spark, base)), key=lambda r: r["batch_id"])
    newest = max(r["ts"] for r in rows)
    groups = {(r["ts"] // MIN, r["appkey"]) for r in rows}
    watermark = (newest // 1000 - 60_000) * 1000
    closed = [g for g in groups if (g[0] + 1) * MIN <= watermark]
    assert first == {"batch_id": 0, "watermark": None, "input_rows": len(rows), "state_rows": len(groups), "evicted_rows": 0}
    left = len(groups) - len(closed)
    assert second == {"batch_id": 1, "watermark": watermark, "input_rows": 0, "state_rows": left, "evicted_rows": len(closed)}


def test_title_ranking(case, devices):
    spark, base, *_ = case
    titles = defaultdict(list)
    for r in once(devices):
        if r["ltype"] == "play" and r["vid"] != "-":
            titles[day_of(r["ts"]), r["entrance"], r["vid"]].append(r)
    groups = defaultdict(list)
    for (day, entrance, vid), plays in titles.items():
        time = sum(int(r["dur"]) for r in plays if r["dur"].isascii() and r["dur"].isdigit() and len(r["dur"]) < 10)
        groups[day, entrance].append((-time, -len(plays), vid, len({r["uuid"] for r in plays})))
    want = {(*key, rank, vid, -time, -plays, people) for key, rows in groups.items() for rank, (time, plays, vid, people) in enumerate(sorted(rows)[:10], 1)}
    assert want
    assert {tuple(r.values()) for r in plain(jobs.title_ranking_daily(spark, base))} == want


def in_two_runs(spark, base, publish):
    """What ``publish`` has published after the earlier half of the records, and after a restart with the rest."""
    work = tempfile.mkdtemp(prefix="viewing-")
    counts = []
    for write_half in stage_halves(spark, T.read_envelopes(spark, base), f"{work}/source"):
        write_half()
        found = [tuple(r.values()) for r in plain(publish(spark, S.file_stream(spark, f"{work}/source", max_files=1), work))]
        counts.append(len(found))
    return found, counts


def closing_time(rows):
    """Latest time, as the stream's watermark, of what is over when all records are read."""
    return max(r["ts"] for r in rows if r["ts"] is not None) // 1000 * 1000 - MIN - GAP


def test_live_sessions(case, devices):
    spark, base, rows, _ = case
    times, want = defaultdict(list), []
    for r in devices:
        times[r["uuid"]].append(r["ts"])
    for uuid, own in times.items():
        session = []
        for ts in [*sorted(own), float("inf")]:
            if session and ts - session[-1] > GAP:
                if session[-1] <= closing_time(rows):
                    want.append((uuid, session[0], session[-1], len(session)))
                session = []
            session.append(ts)
    assert want
    assert sorted(tuple(r.values()) for r in plain(stream_jobs.live_sessions_job(spark, base))) == sorted(want)
    found, counts = in_two_runs(spark, base, stream_jobs.publish_sessions)
    assert sorted(found) == sorted(want) and counts[0] < counts[1]


def test_live_conversion(case, devices):
    spark, base, rows, _ = case
    plays, want = defaultdict(list), []
    for r in devices:
        if r["ltype"] == "play":
            plays[r["uuid"], r["entrance"]].append(r["ts"])
    for r in once(devices):
        if r["ltype"] == "view" and r["ts"] <= closing_time(rows):
            after = [ts for ts in plays[r["uuid"], r["entrance"]] if r["ts"] <= ts <= r["ts"] + GAP]
            want.append((*r["id"], r["appkey"], r["uuid"], r["entrance"], r["ts"], min(after, default=None)))
    assert any(row[-1] for row in want)
    order = lambda found: sorted(found, key=lambda row: row[:3])
    assert order(tuple(r.values()) for r in plain(stream_jobs.live_conversion_job(spark, base))) == order(want)
    found, counts = in_two_runs(spark, base, stream_jobs.publish_conversions)
    assert order(found) == order(want) and counts[0] < counts[1]
