"""IP range loading, validation, the bucketed join and the file audit."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import Ranges
from tvpulse.sources.ip_ranges import InvalidRangeFile, attach_location, audit_range_lines, load_ip_ranges

# Location file lines made up for the test.
LINES = [
    "X\tP1\tC1\tI1\t167772160\t167772415",
    "X\tP1\tC2\tI2\t167772672\t167772672",
    "X\tP2\tC3\tI1\t167837440\t167903487",
    "样国\t样例省\t样例市\t样网\t3546428672\t3546428679",
]


def ip(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return a << 24 | b << 16 | c << 8 | d


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_no bigint, line string")


def locate(spark, lines, ips):
    rt = load_ip_ranges(lines_df(spark, lines))
    probes = spark.createDataFrame([(i, n) for i, n in enumerate(ips)], "id int, ip_num bigint")
    out = attach_location(probes, "ip_num", rt).orderBy("id").collect()
    return [r["geo_city"] for r in out]


def test_boundaries(spark):
    ips = [ip("10.0.0.0"), ip("10.0.0.255"), ip("10.0.2.0"), ip("10.1.7.7"), ip("211.98.53.7"),
           ip("9.255.255.255"), ip("10.0.1.0"), ip("211.98.53.8"), None]
    assert locate(spark, LINES, ips) == ["C1", "C1", "C2", "C3", "样例市", None, None, None, None]


def test_shuffled_blank_repeated_lines_give_same_result(spark):
    dirty = LINES[::-1] + ["", "   \t ", LINES[0] + "\r", LINES[1]]
    ips = [ip("10.0.0.7"), ip("10.2.0.255"), ip("211.98.53.0")]
    assert locate(spark, dirty, ips) == ["C1", "C3", "样例市"]
    assert load_ip_ranges(lines_df(spark, dirty)).ranges.count() == 4


@pytest.mark.parametrize(
    "bad",
    [
        "Y\tP\tC\tI\t167772400\t167772500",  # overlaps the first range
        "Y\tP\tC\tI\t0\t9999999999",  # holds all others, wider than IPv4
        "Y\tP\tC\tI\t167772400\t9223372036854775807",  # starts inside the first range
        "Y\tP\tC\tI\t167772160\t167772160",  # starts where the first range starts
        "Y\tP\tC\tI\t300\t200",  # inverted
        "Y\tP\tC\t100\t200",  # five fields
        "Y\tP\tC\tI\tx\t200",  # not a number
    ],
)
def test_rejects_bad_files(spark, bad):
    with pytest.raises(InvalidRangeFile):
        load_ip_ranges(lines_df(spark, LINES + [bad]))


def test_bucketed_join_equals_search(spark):
    rnd = random.Random(7)
    edges = sorted(rnd.sample(range(0, 1 << 32), 400))
    lines = [f"c\tp\tcity{i}\ti\t{edges[2 * i]}\t{edges[2 * i + 1]}" for i in range(200)]
    probes = [rnd.randrange(0, 1 << 32) for _ in range(2000)] + [edges[5], edges[6], edges[399]]
    ref = Ranges(lines)
    expected = [None if ref.find(p) is None else ref.find(p)[2] for p in probes]
    assert locate(spark, lines, probes) == expected


def test_ranges_wider_than_ipv4(spark):
    wide = ["W\tP\tWide\tI\t4294967296\t9000000000", "W\tP\tWidest\tI\t9000000001\t9223372036854775807"]
    ips = [ip("10.0.0.7"), 4294967295, 4294967296, 9000000000, 9000000001, 1 << 62]
    assert locate(spark, LINES + wide, ips) == ["C1", None, "Wide", "Wide", "Widest", "Widest"]
    with pytest.raises(InvalidRangeFile):
        load_ip_ranges(lines_df(spark, wide + ["W\tP\tC\tI\t8999999999\t99000000000"]))


def test_audit(spark):
    lines = [LINES[2], "", LINES[0] + "\r", LINES[2], "  ", LINES[3]]
    out = {r["line_no"]: r for r in audit_range_lines(lines_df(spark, lines)).collect()}
    assert [out[i]["kind"] for i in range(1, 7)] == ["range", "blank", "range", "repeat", "blank", "range"]
    assert [out[i]["out_of_order"] for i in range(1, 7)] == [False, False, True, False, False, False]
    assert out[3]["had_cr"] and not out[1]["had_cr"]
    assert out[2]["ip_start"] is None and out[3]["ip_start"] == 167772160


def test_shuffled_join_when_listing_is_large(spark, monkeypatch):
    from tvpulse.sources import ip_ranges

    rnd = random.Random(11)
    edges = sorted(rnd.sample(range(0, 1 << 32), 200))
    lines = [f"c\tp\tcity{i}\ti\t{edges[2 * i]}\t{edges[2 * i + 1]}" for i in range(100)]
    probes = [rnd.randrange(0, 1 << 32) for _ in range(500)]
    ref = Ranges(lines)
    expected = [None if ref.find(p) is None else ref.find(p)[2] for p in probes]
    monkeypatch.setattr(ip_ranges, "BROADCAST_MAX_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rt = load_ip_ranges(lines_df(spark, lines))
        df = spark.createDataFrame([(i, n) for i, n in enumerate(probes)], "id int, ip_num bigint")
        joined = attach_location(df, "ip_num", rt)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastNestedLoopJoin" not in plan and "BroadcastHashJoin" not in plan
        assert [r["geo_city"] for r in joined.orderBy("id").collect()] == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_broadcast_plan_is_hash_join(spark):
    rt = load_ip_ranges(lines_df(spark, LINES))
    df = spark.createDataFrame([(1, ip("10.0.0.1"))], "id int, ip_num bigint")
    plan = attach_location(df, "ip_num", rt)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
