"""Generated lines: the Spark parse never fails, keeps every row and agrees
with the row-by-row statement of the rules."""

from __future__ import annotations

import json
from urllib.parse import quote_plus

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import DEFAULT_FIELDS_FOR_TESTS, SWAP, Ranges, parse
from tests.helpers import plain
from tvpulse.operators.parse import wide_events
from tvpulse.sources.ip_ranges import load_ip_ranges
from tvpulse.sources.tables import ENVELOPE_SCHEMA

# Location file lines made up for the test.
RANGE_LINES = ["X\tP1\tC1\tI1\t167772160\t167837695", "Y\tP2\tC2\tI2\t3546428672\t3546428679"]

# Pieces of made-up beacon lines, including deliberately broken ones.
IPS = st.sampled_from(["10.0.0.5", "211.98.53.1", "1.2.3.256", "01.002.3.4", "9.9.9.9",
                       "1.2.3.99999999999999999999", "::1", " 10.0.0.5", "10.0.0"])
WORDS = st.sampled_from(["film", "kids", "少儿", "a b", "x=y", "-", "", "Film", "%", "+"])
ITIMES = st.sampled_from(["2027-01-04 09:04:05", "2027-1-4 9:4:5", "2027-01-04", "1799104926618",
                          "x y:z", "2027-13-01 00:00:00", "2027-01-04 09:04:05.123", "1970-01-01 00:00:00"])


@st.composite
def payloads(draw):
    doc = {}
    if draw(st.booleans()):
        doc["itime"] = draw(st.one_of(ITIMES, st.just(None), st.integers(0, 10**13)))
    if draw(st.booleans()):
        doc["uuid"] = draw(st.one_of(WORDS, st.just(None)))
    kind = draw(st.integers(0, 4))
    inner = {"entrance": draw(WORDS), "uuid": draw(WORDS)}
    if kind == 0:
        doc["value"] = inner
    elif kind == 1:
        doc["value"] = json.dumps(inner, ensure_ascii=False)
    elif kind == 2:
        doc["value"] = draw(st.integers(-5, 5))
    elif kind == 3:
        doc["value"] = None
    text = json.dumps(doc, ensure_ascii=False)
    cut = draw(st.sampled_from(["", "trunc", "trail", "array"]))
    if cut == "trunc":
        text = text[: max(1, len(text) // 2)]
    elif cut == "trail":
        text = text + " x"
    elif cut == "array":
        text = "[" + text + "]"
    return text


@st.composite
def lines(draw):
    text = draw(payloads())
    enc = draw(st.sampled_from([None, "0", "1", "00"]))
    ltype = draw(st.sampled_from([None, "view", "a%20b", "%zz"]))
    params = []
    if draw(st.booleans()):
        params.append("appkey=" + draw(st.sampled_from(["ak1", "-", "b=c", ""])))
    if enc is not None:
        params.append("enc=" + enc)
    enciphered = enc not in (None, "0")
    if ltype is not None:
        params.append("ltype=" + (quote_plus(ltype.translate(SWAP)) if enciphered and "%" not in ltype else ltype))
    if draw(st.integers(0, 5)):
        log = quote_plus(text.translate(SWAP) if enciphered else text)
        if draw(st.integers(0, 8)) == 0:
            log = log + "%z"
        params.append("log=" + log)
    if draw(st.booleans()):
        params.append(draw(st.sampled_from(["city=X", "x=", "x", "", "appkey=ak2", "k=v=w"])))
    order = draw(st.permutations(params))
    query = "&".join(order) + draw(st.sampled_from(["", "&", "&&"]))
    tail = draw(st.sampled_from([" HTTP/1.1\" 200 0", " HTTP/1.1\" 200 0\n", " http/1.1", " HTTP"]))
    return f"{draw(IPS)} - - \"GET /logger.php?{query}{tail}"


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=60, max_size=60))
def test_generated_lines_agree(spark, batch):
    rows = [(None, t.encode("utf-8"), "t", 0, i, None, 0) for i, t in enumerate(batch)]
    env = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.timestamp_micros(F.lit(0)))
    ranges_df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(RANGE_LINES)], "line_no bigint, line string")
    out = {r["offset"]: r for r in plain(wide_events(env, load_ip_ranges(ranges_df), keep_status=True))}
    assert len(out) == len(batch)
    ranges = Ranges(RANGE_LINES)
    for i, text in enumerate(batch):
        status, fields = parse(text.encode("utf-8"), ranges, DEFAULT_FIELDS_FOR_TESTS)
        assert out[i]["status"] == status, text
        for f in DEFAULT_FIELDS_FOR_TESTS:
            if f == "value" and fields[f] is not None and out[i][f] is not None:
                try:
                    assert json.loads(out[i][f]) == json.loads(fields[f]), text
                    continue
                except ValueError:
                    pass
            assert out[i][f] == fields[f], (f, text)
