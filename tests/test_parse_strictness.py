"""Inputs at the edge of the parse rules; all lines and payloads are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tvpulse.functions import logline, payload
from tvpulse.operators import parse


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


def entries_of(text):
    return payload.object_entries(payload.json_members(text))


@pytest.mark.parametrize(
    ("query", "valid"),
    [("a=b", True), ("a=b&&&", True), ("a=b=c", True), ("a==c", True), ("a=b=", True), ("a=", False), ("a", False), ("", False), ("&", False), ("a=b&&c=d", False), ("&a=b", False), ("a=b&c", False)],
)
def test_query_rule(spark, query, valid):
    assert one(spark, query, logline.query_valid) is valid


def test_very_many_parameters(spark):
    long = "&".join(f"k{i}=v" for i in range(200_000))
    assert one(spark, long, logline.query_valid) is True
    assert one(spark, long + "&x", logline.query_valid) is False


@pytest.mark.parametrize(("text", "decoded"), [("%41+b", "A b"), ("%+1", None), ("%-1", None), ("%4", None), ("%", None), ("%E4%BD%A0", "你"), ("%ff", None)])
def test_escapes(spark, text, decoded):
    assert one(spark, text, logline.form_decode) == decoded


@pytest.mark.parametrize(
    ("text", "entries"),
    [
        ('{"a":1}', {"a": "1"}),
        ('{"a":[{"b":1}]}', {"a": '[{"b":1}]'}),
        ("{'itime':'x'}", None),
        ('{"a":NaN}', None),
        ('{"a":1}] junk', None),
        ('{"a":1}] {"b":2}', None),
        ('{"a":1} junk', None),
        ('{"a":1},{"b":1}', None),
        ("[1]", None),
    ],
)
def test_payload_is_one_object(spark, text, entries):
    assert one(spark, text, entries_of) == entries


@pytest.mark.parametrize(("text", "micros"), [("2027-01-04 00:00:59.9999999", 59_999_999), ("2027-01-04 00:00:01.5", 1_500_000), ("2027-01-04 00:00:60", None)])
def test_fraction_is_cut(spark, text, micros):
    got = one(spark, text, lambda t: F.unix_micros(payload.client_time(t)))
    assert got == (None if micros is None else 1_799_020_800_000_000 + micros)


@pytest.mark.parametrize(
    ("text", "a"),
    [
        ('{"a":1.50}', "1.50"),
        ('{"a":1e3}', "1e3"),
        ('{"a":-0}', "-0"),
        ('{"a":12345678901234567890.10}', "12345678901234567890.10"),
        ('{"a":"x 1.50","b":2.0}', "x 1.50"),
        ('{"a":{"ver":2.10,"s":"q \\" 1.50"}}', '{"ver":2.10,"s":"q \\" 1.50"}'),
        ('{"a":[1.0,-2.50e-3]}', "[1.0,-2.50e-3]"),
        ('{1:2.5,"a":1}', None),
        ('{"a":01.5}', None),
        ('{"a":1.}', None),
    ],
)
def test_numbers_keep_their_text(spark, text, a):
    assert one(spark, text, lambda t: payload.entry(entries_of(t), "a")) == a


def test_number_inside_nested_value(spark):
    top = entries_of(F.col("t"))
    nested = entries_of(payload.entry(top, "value"))
    texts = [('{"value":{"ver":2.10}}',), ('{"value":"{\\"ver\\":2.10}"}',)]
    df = spark.createDataFrame(texts, "t string").select(payload.field_with_fallback(top, nested, "ver").alias("ver"))
    assert [r["ver"] for r in df.collect()] == ["2.10", "2.10"]


@pytest.mark.parametrize(
    ("itime", "parts"),
    [
        ("2027-1-4 9:4:5", ("2027-1-4", "9", "4")),
        ("2027-01-04", ("2027-01-04", None, None)),
        ("1799020800000", ("1799020800000", None, None)),
        ("2027-01-04 12:", ("2027-01-04", "12", None)),
        ("2027-01-04 12::5", ("2027-01-04", "12", "")),
        ("2027-01-04  12:30", ("2027-01-04", "", None)),
        ("2027-01-04 :", ("2027-01-04", None, None)),
        ("", ("", None, None)),
        ("  ", (None, None, None)),
    ],
)
def test_time_parts(spark, itime, parts):
    df = spark.createDataFrame([(itime,)], "t string")
    t, clock = F.col("t"), payload.time_clock(F.col("t"))
    assert tuple(df.select(payload.time_date(t), payload.time_hour(clock), payload.time_minute(clock)).first()) == parts


@pytest.mark.parametrize(
    ("text", "query"),
    [
        ("1.2.3.4 GET /logger.php?a=b c HTTP/1.1 HTTP/1.0", "a=b c"),
        ("1.2.3.4 GET /logger.php? HTTP", ""),
        ("1.2.3.4 logger.php?a=b logger.php?c=d HTTP", "a=b logger.php?c=d"),
        ("1.2.3.4 logger.php?a=b HTT", None),
        ("1.2.3.4 logger.php?a=b HTTP\n", None),
        ("1.2.3.4 logger.php?a=b\u2028c HTTP", None),
    ],
)
def test_query_ends_before_protocol(spark, text, query):
    assert one(spark, text, lambda t: logline.line_query(logline.split_line(t))) == query


def test_parameters_are_cut_from_the_last_token(spark):
    line = '1.2.3.4 logger.php?appkey=a&log=x&ltype=b=c&log=%7B%7D=&appkey==z&xlog=1&enc=1 HTTP'
    records = spark.createDataFrame([("t", 0, 1, None, line)], "topic string, partition int, offset long, timestamp timestamp, value string")
    row = parse.parse_columns(records, "params").first()
    assert (row.q_appkey, row.q_log, row.q_ltype, row.q_enc, row.q_city) == ("", "%7B%7D", "b", "1", None)


@pytest.mark.parametrize(
    ("payload_text", "vid"),
    [
        ('{"vid":"top","value":{"vid":"inner"}}', "top"),
        ('{"vid":null,"value":{"vid":"inner"}}', "inner"),
        ('{"value":"{\\"v\\\\u0069d\\":\\"escaped\\"}"}', "escaped"),
        ('{"value":{"other":"vid"}}', None),
    ],
)
def test_value_is_searched_for_missing_fields(spark, payload_text, vid):
    records = spark.createDataFrame([("t", 0, 1, None, payload_text)], "topic string, partition int, offset long, timestamp timestamp, payload string")
    found = parse.with_payload_fields(parse.with_json(records), ("vid",))
    assert found.first().p_vid == vid
