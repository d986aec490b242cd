"""Each parse rule on hand-written lines: statuses and resolved fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.brute_force import SWAP
from tests.helpers import plain
from tvpulse.functions import logline as L
from tvpulse.operators.parse import wide_events
from tvpulse.sources.ip_ranges import load_ip_ranges
from tvpulse.sources.tables import ENVELOPE_SCHEMA

FIELDS = ("country", "province", "city", "isp", "appkey", "ltype", "uuid", "itime", "dt", "hour",
          "mins", "value", "entrance", "k")

# {"itime":"2019-03-01 12:34:56","uuid":"u1","value":{"entrance":"kids"}} form-encoded, plain and
# enciphered with the beacon swap.
PLAIN = (
    "%7B%22itime%22%3A%222019-03-01+12%3A34%3A56%22%2C%22uuid%22%3A%22u1%22%2C%22value%22%3A"
    "%7B%22entrance%22%3A%22kids%22%7D%7D"
)
CIPHER = "%7B_vgvzr_L_DBCK-BE-BC+CDLEFLGH_%2C_hhvq_L_hC_%2C_inyhr_L%7B_ragenapr_L_xvqf_%7D%7D"
BASE = '10.0.0.5 - - "GET /logger.php?appkey=a&ltype=active&log={log} HTTP/1.1" 200 0'

# Location file lines made up for the test.
RANGE_LINES = [
    "X\tP1\tC1\tI1\t167772160\t167772415",
    "X\tP1\tC2\tI2\t167772672\t167772672",
    "X\tP2\tC3\tI1\t167837440\t167903487",
    "样国\t样例省\t样例市\t样网\t3546428672\t3546428679",
]


def enc_payload(text: str) -> str:
    from urllib.parse import quote_plus

    return quote_plus(text.translate(SWAP))


def plain_payload(text: str) -> str:
    from urllib.parse import quote_plus

    return quote_plus(text)


def line(query: str, ip: str = "10.0.0.5") -> str:
    return f'{ip} - - "GET /logger.php?{query} HTTP/1.1" 200 0'


# Access-log lines made up for the test; most are deliberately malformed to
# exercise one parse rule each.
CASES = {
    "base": (BASE.format(log=PLAIN), "ok"),
    "cipher": (line(f"appkey=a&enc=1&ltype=npgvir&log={CIPHER}"), "ok"),
    "cipher_00": (line(f"appkey=a&enc=00&ltype=npgvir&log={CIPHER}"), "ok"),
    "ltype_raw": (line(f"appkey=a&ltype=a%20b&log={PLAIN}"), "ok"),
    "no_ltype": (line(f"appkey=a&log={PLAIN}"), "ok"),
    "appkey_repeat": (line(f"appkey=a&ltype=active&log={PLAIN}&appkey=b"), "ok"),
    "appkey_eq": (line(f"appkey=b=c&ltype=active&log={PLAIN}"), "ok"),
    "trailing_amp": (line(f"appkey=a&ltype=active&log={PLAIN}&"), "ok"),
    "city_override": (line(f"appkey=a&ltype=active&log={PLAIN}&city=X"), "ok"),
    "uuid_nested_too": (line("appkey=a&log=" + plain_payload(
        '{"itime":"2019-03-01 12:34:56","uuid":"top","value":{"uuid":"in"}}')), "ok"),
    "uuid_null_top": (line("appkey=a&log=" + plain_payload(
        '{"itime":"2019-03-01 12:34:56","uuid":null,"value":{"uuid":"in"}}')), "ok"),
    "value_string": (line("appkey=a&log=" + plain_payload(
        '{"itime":"2019-03-01 12:34:56","value":"{\\"entrance\\":\\"film\\"}"}')), "ok"),
    "value_number": (line("appkey=a&log=" + plain_payload('{"itime":"2019-03-01 12:34:56","value":7}')), "ok"),
    "cipher_chinese": (line("appkey=a&enc=1&ltype=npgvir&log=" + enc_payload(
        '{"itime":"2019-03-01 12:34:56","value":{"entrance":"少儿"}}')), "ok"),
    "unpadded": (line("appkey=a&log=" + plain_payload('{"itime":"2019-3-1 2:4:5","value":{}}')), "ok"),
    "repeat_key": (line("appkey=a&log=" + plain_payload(
        '{"itime":"2019-03-01 12:34:56","value":{},"uuid":"first","uuid":"last"}')), "ok"),
    "empty": ("", "bad_line"),
    "leading_space": (" " + BASE.format(log=PLAIN), "bad_line"),
    "newline": (BASE.format(log=PLAIN) + "\n", "bad_line"),
    "ipv6": ('::1 - - "GET /logger.php?appkey=a&log=x HTTP/1.1" 200 0', "bad_line"),
    "upper_logger": (BASE.format(log=PLAIN).replace("logger", "LOGGER"), "bad_line"),
    "huge_ip": (line(f"appkey=a&log={PLAIN}", ip="1.2.3.99999999999999999999"), "bad_ip"),
    "empty_value": (line(f"appkey=a&log={PLAIN}&x="), "bad_query"),
    "bare_token": (line(f"appkey=a&log={PLAIN}&x"), "bad_query"),
    "double_amp": (line(f"appkey=a&log={PLAIN}&&x=1"), "bad_query"),
    "bad_escape": (line("appkey=a&log=%zz"), "bad_encoding"),
    "trailing_pct": (line("appkey=a&log=%7B%"), "bad_encoding"),
    "bad_utf8": (line("appkey=a&log=%7B%22a%22%3A%22%E4%B8%22%7D"), "bad_encoding"),
    "no_log": (line("appkey=a&ltype=active"), "bad_encoding"),
    "enc_no_ltype": (line(f"appkey=a&enc=1&log={CIPHER}"), "bad_encoding"),
    "truncated_json": (line("appkey=a&log=" + plain_payload('{"a":1')), "bad_json"),
    "json_array": (line("appkey=a&log=" + plain_payload('[{"a":1}]')), "bad_json"),
    "json_trailing": (line("appkey=a&log=" + plain_payload('{"itime":"2019-03-01 12:34:56"} x')), "bad_json"),
    "json_two": (line("appkey=a&log=" + plain_payload('{"itime":"x"},{"b":2}')), "bad_json"),
    "empty_object": (line("appkey=a&log=" + plain_payload("{}")), "no_itime"),
    "itime_nested": (line("appkey=a&log=" + plain_payload('{"value":{"itime":"2019-03-01 12:34:56"}}')), "no_itime"),
    "no_appkey": (line(f"ltype=active&log={PLAIN}"), "no_appkey"),
    "dash_appkey": (line(f"appkey=-&log={PLAIN}"), "no_appkey"),
    "no_value": (line("appkey=a&log=" + plain_payload('{"itime":"2019-03-01 12:34:56"}')), "bad_field"),
    "date_only": (line("appkey=a&log=" + plain_payload('{"itime":"2019-03-01","value":{}}')), "bad_field"),
    "bad_itime": (line("appkey=a&log=" + plain_payload('{"itime":"x y:z","value":{}}')), "bad_itime"),
    "bad_month": (line("appkey=a&log=" + plain_payload('{"itime":"2019-13-01 00:00:00","value":{}}')), "bad_itime"),
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(None, None if text is None else text.encode("utf-8"), "t", 0, i, None, 0)
            for i, (text, _) in enumerate(CASES.values())]
    rows.append((None, None, "t", 0, len(rows), None, 0))
    rows.append((None, b"\xff\xfe" + BASE.format(log=PLAIN).encode(), "t", 0, len(rows), None, 0))
    env = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn(
        "timestamp", F.timestamp_micros(F.lit(1_551_443_696_000_000))
    )
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(RANGE_LINES)], "line_no bigint, line string")
    rt = load_ip_ranges(lines)
    out = plain(wide_events(env, rt, FIELDS, keep_status=True))
    by_offset = {r["offset"]: r for r in out}
    return {name: by_offset[i] for i, name in enumerate(CASES)} | {
        "null": by_offset[len(CASES)],
        "invalid_bytes": by_offset[len(CASES) + 1],
    }


@pytest.mark.parametrize("name", list(CASES))
def test_status(parsed, name):
    assert parsed[name]["status"] == CASES[name][1]


def test_failed_rows_are_blank(parsed):
    for name, (_, status) in CASES.items():
        if status != "ok":
            assert all(parsed[name][f] is None for f in FIELDS), name
    assert parsed["null"]["status"] == "bad_line"
    assert parsed["invalid_bytes"]["status"] == "bad_line"


def test_base_fields(parsed):
    r = parsed["base"]
    assert (r["city"], r["appkey"], r["ltype"], r["uuid"]) == ("C1", "a", "active", "u1")
    assert (r["dt"], r["hour"], r["mins"], r["entrance"], r["k"]) == ("2019-03-01", "12", "34", "kids", "-")
    assert r["itime"] == 1_551_443_696_000_000


def test_cipher_equals_plain(parsed):
    for name in ("cipher", "cipher_00"):
        for f in FIELDS:
            if f != "value":
                assert parsed[name][f] == parsed["base"][f], (name, f)


def test_field_resolution(parsed):
    assert parsed["ltype_raw"]["ltype"] == "a%20b"
    assert parsed["no_ltype"]["ltype"] == "-"
    assert parsed["appkey_repeat"]["appkey"] == "b"
    assert parsed["appkey_eq"]["appkey"] == "b"
    assert parsed["trailing_amp"]["uuid"] == "u1"
    assert parsed["city_override"]["city"] == "X"
    assert parsed["city_override"]["province"] == "P1"
    assert parsed["uuid_nested_too"]["uuid"] == "top"
    assert parsed["uuid_null_top"]["uuid"] == "in"
    assert parsed["value_string"]["entrance"] == "film"
    assert (parsed["value_number"]["value"], parsed["value_number"]["entrance"]) == ("7", "-")
    assert parsed["cipher_chinese"]["entrance"] == "少儿"
    assert (parsed["unpadded"]["dt"], parsed["unpadded"]["hour"], parsed["unpadded"]["mins"]) == ("2019-3-1", "2", "4")
    assert parsed["repeat_key"]["uuid"] == "last"


def test_cipher_vectors(spark):
    df = spark.createDataFrame([("active",), ('"/>AP_amnz',)], "s string")
    got = [r[0] for r in df.select(L.swap_chars(F.col("s"))).collect()]
    assert got == ["npgvir", "_AP/>\"nzam"]
