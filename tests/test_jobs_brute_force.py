"""Every table-reading job against a plain-Python computation over the same rows.

The expected values come from the row-by-row parse in ``brute_force`` and
simple loops, so they share no code with the Spark jobs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from tests.brute_force import DEFAULT_FIELDS_FOR_TESTS, Ranges, ip_number, line_text, parse, split_line
from tests.helpers import micros, plain
from tvpulse.plans import jobs

MIN = 60_000_000
HOUR = 60 * MIN
DAY = 24 * HOUR


def day_of(us: int) -> str:
    return datetime.fromtimestamp(us // 1_000_000, tz=timezone.utc).strftime("%Y-%m-%d")


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    base = request.getfixturevalue(request.param)
    ranges = Ranges([r["line"] for r in spark.read.parquet(f"{base}/ip_area_lines.parquet").collect()])
    env = spark.read.parquet(f"{base}/beacon_envelopes.parquet")
    raw = plain(env.select("topic", "partition", "offset", "timestamp", "value"))
    rows = []
    for r in raw:
        status, fields = parse(r["value"], ranges, DEFAULT_FIELDS_FOR_TESTS)
        rows.append({**fields, "status": status, "ts": r["timestamp"], "topic": r["topic"],
                     "partition": r["partition"], "offset": r["offset"], "raw": r["value"]})
    return spark, base, rows, ranges


def run(spark, base, name):
    return plain(getattr(jobs, name)(spark, base))


def ok_rows(rows):
    return [r for r in rows if r["status"] == "ok"]


def device_rows(rows):
    return [r for r in ok_rows(rows) if r["uuid"] != "-"]


def keyed(out, key, value):
    return {tuple(r[k] for k in key): r[value] for r in out}


def test_active_by_app(case):
    spark, base, rows, _ = case
    want = Counter((r["ts"] // MIN * MIN, r["appkey"]) for r in rows)
    out = run(spark, base, "active_by_app")
    assert keyed(out, ["window_start", "appkey"], "count") == want
    assert all(r["window_end"] - r["window_start"] == MIN for r in out)
    assert sum(r["count"] for r in out) == len(rows)


def test_geo_distribution(case):
    spark, base, rows, _ = case
    want = Counter()
    for r in rows:
        first = (r["ts"] // (2 * MIN)) * 2 * MIN - 4 * MIN
        for s in range(first, r["ts"] + 1, 2 * MIN):
            if s <= r["ts"] < s + 5 * MIN:
                want[(s, r["appkey"], r["province"], r["city"])] += 1
    got = keyed(run(spark, base, "geo_distribution"), ["window_start", "appkey", "province", "city"], "count")
    assert got == want


def test_active_users_sliding(case):
    spark, base, rows, _ = case
    sets = defaultdict(set)
    for r in device_rows(rows):
        m = r["ts"] // MIN * MIN
        for s in range(m - 4 * MIN, m + MIN, MIN):
            sets[(s, r["appkey"])].add(r["uuid"])
    got = keyed(run(spark, base, "active_users_sliding"), ["window_start", "appkey"], "users")
    assert got == {k: len(v) for k, v in sets.items()}


def test_behaviour_and_entrances(case):
    spark, base, rows, _ = case
    want = Counter((r["ts"] // MIN * MIN, r["appkey"], r["ltype"]) for r in ok_rows(rows))
    got = keyed(run(spark, base, "behaviour_counts"), ["window_start", "appkey", "ltype"], "count")
    assert got == want
    views = Counter((r["ts"] // (5 * MIN) * 5 * MIN, r["entrance"]) for r in ok_rows(rows) if r["ltype"] == "view")
    assert keyed(run(spark, base, "entrance_views"), ["window_start", "entrance"], "views") == views
    ranked = defaultdict(list)
    for (w, e), n in views.items():
        ranked[w].append((-n, e.encode("utf-8"), e, n))
    want_rank = {}
    for w, items in ranked.items():
        for i, (_, _, e, n) in enumerate(sorted(items)[:3]):
            want_rank[(w, i + 1)] = (e, n)
    got_rank = {(r["window_start"], r["rank"]): (r["entrance"], r["views"]) for r in run(spark, base, "entrance_ranking")}
    assert got_rank == want_rank


def test_device_metrics(case):
    spark, base, rows, _ = case
    dev = device_rows(rows)
    daily = defaultdict(set)
    hourly = defaultdict(set)
    prov = defaultdict(set)
    entr = defaultdict(set)
    for r in dev:
        daily[(day_of(r["ts"]), r["appkey"])].add(r["uuid"])
        hourly[(r["appkey"], r["dt"], r["hour"])].add(r["uuid"])
        prov[(day_of(r["ts"]), r["country"], r["province"])].add(r["uuid"])
        if r["ltype"] == "view":
            entr[(day_of(r["ts"]), r["entrance"])].add(r["uuid"])
    assert keyed(run(spark, base, "daily_active_users"), ["day", "appkey"], "users") == {k: len(v) for k, v in daily.items()}
    assert keyed(run(spark, base, "hourly_active_users"), ["appkey", "dt", "hour"], "users") == {k: len(v) for k, v in hourly.items()}
    assert keyed(run(spark, base, "province_users_daily"), ["day", "country", "province"], "users") == {k: len(v) for k, v in prov.items()}
    assert keyed(run(spark, base, "entrance_users"), ["day", "entrance"], "users") == {k: len(v) for k, v in entr.items()}


def test_cohorts(case):
    spark, base, rows, _ = case
    days = defaultdict(set)
    for r in device_rows(rows):
        days[(r["appkey"], r["uuid"])].add(day_of(r["ts"]))
    new = Counter()
    cohort = defaultdict(lambda: [0, 0])
    for (app, _), ds in days.items():
        first = min(ds)
        new[(first, app)] += 1
        nxt = datetime.fromisoformat(first).toordinal() + 1
        cohort[(first, app)][0] += 1
        cohort[(first, app)][1] += any(datetime.fromisoformat(d).toordinal() == nxt for d in ds)
    assert keyed(run(spark, base, "new_users_daily"), ["day", "appkey"], "new_users") == new
    got = {(r["cohort_day"], r["appkey"]): (r["cohort_size"], r["retained"]) for r in run(spark, base, "next_day_retention")}
    assert got == {k: tuple(v) for k, v in cohort.items()}


def test_user_summary_sessions_heavy(case):
    spark, base, rows, _ = case
    per = defaultdict(list)
    for r in device_rows(rows):
        per[r["uuid"]].append(r)
    summary = {u: (len(rs), len({r["appkey"] for r in rs}), min(r["ts"] for r in rs), max(r["ts"] for r in rs))
               for u, rs in per.items()}
    got = {r["uuid"]: (r["rows"], r["apps"], r["first_seen"], r["last_seen"]) for r in run(spark, base, "user_activity_summary")}
    assert got == summary

    sessions = {}
    for u, rs in per.items():
        ts = sorted(r["ts"] for r in rs)
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if t - prev > 30 * MIN:
                sessions[(u, start)] = (prev, n)
                start, n = t, 0
            prev, n = t, n + 1
        sessions[(u, start)] = (prev, n)
    got = {(r["uuid"], r["session_start"]): (r["session_end"], r["events"]) for r in run(spark, base, "user_sessions")}
    assert got == sessions

    order = sorted(per, key=lambda u: (-len(per[u]), u.encode("utf-8")))[:100]
    got = [(r["rank"], r["uuid"], r["rows"]) for r in sorted(run(spark, base, "heavy_devices"), key=lambda r: r["rank"])]
    assert got == [(i + 1, u, len(per[u])) for i, u in enumerate(order)]


def test_shares_and_rankings(case):
    spark, base, rows, _ = case
    good = ok_rows(rows)
    isp = Counter((r["ts"] // HOUR * HOUR, r["isp"]) for r in good)
    hour_total = Counter(r["ts"] // HOUR * HOUR for r in good)
    got = {(r["hour_start"], r["isp"]): (r["rows"], r["share"]) for r in run(spark, base, "isp_share_hourly")}
    assert got.keys() == isp.keys()
    for k, (n, share) in got.items():
        assert n == isp[k] and share == pytest.approx(n / hour_total[k[0]])

    cities = Counter((day_of(r["ts"]), r["appkey"], r["province"], r["city"]) for r in good)
    groups = defaultdict(list)
    for (d, a, p, c), n in cities.items():
        groups[(d, a)].append((-n, p.encode(), c.encode(), p, c, n))
    want = {}
    for (d, a), items in groups.items():
        for i, it in enumerate(sorted(items)[:5]):
            want[(d, a, i + 1)] = (it[3], it[4], it[5])
    got = {(r["day"], r["appkey"], r["rank"]): (r["province"], r["city"], r["rows"]) for r in run(spark, base, "top_cities_per_app")}
    assert got == want

    mix = Counter((day_of(r["ts"]), r["appkey"], r["ltype"]) for r in good)
    assert keyed(run(spark, base, "ltype_mix_daily"), ["day", "appkey", "ltype"], "rows") == mix

    roll = Counter()
    for r in good:
        h = r["ts"] // HOUR * HOUR
        roll[(h, 3, r["country"], r["province"], r["city"])] += 1
        roll[(h, 2, r["country"], r["province"], None)] += 1
        roll[(h, 1, r["country"], None, None)] += 1
        roll[(h, 0, None, None, None)] += 1
    got = keyed(run(spark, base, "geo_rollup_hourly"), ["hour_start", "level", "country", "province", "city"], "rows")
    assert got == roll


def test_dense_and_moving_average(case):
    spark, base, rows, _ = case
    lo, hi = micros("2027-01-04 00:00"), micros("2027-01-06 00:00")
    good = [r for r in ok_rows(rows) if lo <= r["ts"] < hi]
    counts = Counter((r["ts"] // MIN * MIN, r["appkey"]) for r in good)
    apps = {a for _, a in counts}
    out = run(spark, base, "app_moving_average")
    assert len(out) == len(apps) * 2880
    got = {(r["minute"], r["appkey"]): (r["count"], r["avg5"]) for r in out}
    for a in apps:
        for m in (lo, lo + MIN, lo + 600 * MIN, hi - MIN):
            window = [counts.get((m - i * MIN, a), 0) for i in range(5) if m - i * MIN >= lo]
            assert got[(m, a)][0] == counts.get((m, a), 0)
            assert got[(m, a)][1] == pytest.approx(sum(window) / len(window))


def test_status_and_feed_health(case):
    spark, base, rows, ranges = case
    st = Counter((r["ts"] // MIN * MIN, r["status"]) for r in rows)
    assert keyed(run(spark, base, "parse_status_by_minute"), ["window_start", "status"], "count") == st

    ids = Counter((r["topic"], r["partition"], r["offset"]) for r in rows)
    assert keyed(run(spark, base, "duplicate_deliveries"), ["topic", "partition", "offset"], "copies") == {
        k: n for k, n in ids.items() if n > 1
    }
    parts = defaultdict(list)
    for (t, p, o), n in ids.items():
        parts[(t, p)].append((o, n))
    got = {(r["topic"], r["partition"]): (r["min_offset"], r["max_offset"], r["records"], r["missing"], r["extra_copies"])
           for r in run(spark, base, "offset_gaps")}
    want = {}
    for k, items in parts.items():
        offs = [o for o, _ in items]
        want[k] = (min(offs), max(offs), len(offs), max(offs) - min(offs) + 1 - len(offs), sum(n for _, n in items) - len(offs))
    assert got == want

    first = {}
    for r in rows:
        first.setdefault((r["topic"], r["partition"], r["offset"]), r["ts"])
    late = {}
    by_part = defaultdict(list)
    for (t, p, o), ts in first.items():
        by_part[(t, p)].append((o, ts))
    for (t, p), items in by_part.items():
        best = None
        for o, ts in sorted(items):
            if best is not None and best - ts > MIN:
                late[(t, p, o)] = best - ts
            best = ts if best is None else max(best, ts)
    assert keyed(run(spark, base, "late_arrivals"), ["topic", "partition", "offset"], "lag_us") == late

    exact = Counter()
    seen = set()
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        if key not in seen:
            seen.add(key)
            exact[(r["ts"] // MIN * MIN, r["appkey"])] += 1
    assert keyed(run(spark, base, "exact_active_by_app"), ["window_start", "appkey"], "count") == exact


def test_unlocated_and_overrides(case):
    spark, base, rows, ranges = case
    miss = defaultdict(list)
    for r in rows:
        parts = split_line(line_text(r["raw"]))
        if parts is None:
            continue
        n = ip_number(parts[0])
        if n is not None and ranges.find(n) is None:
            miss[parts[0]].append(r["ts"])
    got = {r["ip"]: (r["rows"], r["first_seen"], r["last_seen"]) for r in run(spark, base, "unlocated_ips")}
    assert got == {ip: (len(t), min(t), max(t)) for ip, t in miss.items()}


def test_client_backlog(case):
    spark, base, rows, _ = case
    y2k = micros("2000-01-01 00:00")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in ok_rows(rows):
        k = (day_of(r["ts"]), r["appkey"])
        skew = r["ts"] - r["itime"]
        unset = r["itime"] < y2k
        want[k][0] += 1
        want[k][1] += unset
        want[k][2] += (not unset) and skew < -MIN
        want[k][3] += (not unset) and skew > 10 * MIN
    got = {(r["day"], r["appkey"]): [r["rows"], r["unset_clock"], r["ahead"], r["backlog"]] for r in run(spark, base, "client_backlog")}
    assert got == dict(want)


def test_sketches_within_bounds(case):
    spark, base, rows, _ = case
    exact = len({r["uuid"] for r in rows if r["uuid"] is not None})
    est = run(spark, base, "approx_users")[0]["users"]
    assert abs(est - exact) <= 0.15 * exact
    daily = defaultdict(set)
    for r in device_rows(rows):
        daily[(day_of(r["ts"]), r["appkey"])].add(r["uuid"])
    got = keyed(run(spark, base, "approx_users_by_app_daily"), ["day", "appkey"], "users")
    assert got.keys() == daily.keys()
    assert all(abs(got[k] - len(v)) <= 0.15 * len(v) for k, v in daily.items())

    dev = device_rows(rows)
    n = len(dev)
    counts = Counter(r["uuid"] for r in dev)
    got = {r["uuid"]: r["est_rows"] for r in run(spark, base, "approx_heavy_devices")}
    for u, c in counts.items():
        if c >= 0.01 * n:
            assert u in got
        if c < 0.005 * n:
            assert u not in got
    assert all(abs(e - counts[u]) <= 0.005 * n for u, e in got.items())

    y2k = micros("2000-01-01 00:00")
    skews = defaultdict(list)
    for r in ok_rows(rows):
        if r["itime"] >= y2k:
            skews[r["appkey"]].append((r["ts"] - r["itime"]) / 1e6)
    for r in run(spark, base, "approx_clock_skew_quantiles"):
        vals = sorted(skews[r["appkey"]])
        assert r["rows"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == pytest.approx(r[col], abs=1e-6)]
            lo, hi = int(q * len(vals) - 0.01 * len(vals)) - 1, int(q * len(vals) + 0.01 * len(vals)) + 2
            assert any(lo <= k <= hi for k in ranks), (r["appkey"], col)


def test_added_daily_mixes(case):
    spark, base, rows, _ = case
    good = ok_rows(rows)
    net = Counter((day_of(r["ts"]), r["appkey"], r["net"]) for r in good)
    app_day = Counter((day_of(r["ts"]), r["appkey"]) for r in good)
    got = {(r["day"], r["appkey"], r["net"]): (r["rows"], r["share"]) for r in run(spark, base, "net_mix_daily")}
    assert got.keys() == net.keys()
    for k, (n, share) in got.items():
        assert n == net[k] and share == pytest.approx(n / app_day[k[:2]])
    ver = defaultdict(set)
    for r in device_rows(rows):
        ver[(day_of(r["ts"]), r["ver"])].add(r["uuid"])
    got = keyed(run(spark, base, "version_adoption_daily"), ["day", "ver"], "users")
    assert got == {k: len(v) for k, v in ver.items()}
