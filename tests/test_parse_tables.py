"""The Spark parse equals the row-by-row statement of the rules on real tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests.brute_force import Ranges, parse
from tests.helpers import plain
from tvpulse.operators.parse import DEFAULT_FIELDS, wide_events
from tvpulse.sources.ip_ranges import load_ip_ranges
from tvpulse.sources.tables import read_envelopes, read_table


def _same_value(a, b) -> bool:
    if a == b:
        return True
    try:
        return json.loads(a) == json.loads(b)
    except (TypeError, ValueError):
        return False


def _compare(spark, base):
    rt = load_ip_ranges(read_table(spark, base, "ip_area_lines"))
    wide = wide_events(read_envelopes(spark, base), rt, keep_status=True)
    got = {(r["topic"], r["partition"], r["offset"]): r for r in plain(wide)}

    lines = [r["line"] for r in read_table(spark, base, "ip_area_lines").collect()]
    ranges = Ranges(lines)
    env = read_envelopes(spark, base).select("topic", "partition", "offset", "value").collect()
    assert len(env) == wide.count()
    mismatches = []
    statuses = Counter()
    for row in env:
        status, fields = parse(row["value"], ranges, DEFAULT_FIELDS)
        statuses[status] += 1
        mine = got[(row["topic"], row["partition"], row["offset"])]
        if mine["status"] != status:
            mismatches.append((row["offset"], "status", mine["status"], status))
            continue
        for f in DEFAULT_FIELDS:
            ok = _same_value(mine[f], fields[f]) if f == "value" else mine[f] == fields[f]
            if not ok:
                mismatches.append((row["offset"], f, mine[f], fields[f]))
    assert not mismatches, mismatches[:10]
    return statuses


def test_small_tables_match_rules(spark, small):
    statuses = _compare(spark, small)
    assert statuses["ok"] > 0 and len(statuses) > 3


def test_odd_tables_match_rules(spark, odd):
    _compare(spark, odd)
