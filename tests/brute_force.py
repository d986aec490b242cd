"""Row-by-row Python statement of the beacon parse rules, for tests only.

It is written from the rule table, independently of the Spark expressions,
and is slow by design: tests run it over a few thousand rows and compare.
"""

from __future__ import annotations

import bisect
import json
import re
from datetime import datetime, timezone

NOT_BREAK = r"[^\n\r\u0085\u2028\u2029]"
LINE = re.compile(
    rf"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+){NOT_BREAK}*?logger{NOT_BREAK}php\?({NOT_BREAK}*?) HTTP{NOT_BREAK}*"
)
ITIME = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]+)?")
SWAP = str.maketrans(
    '"/0123456789:;<=>abcdefghijklm_ABCDEFGHIJKLMNOPnopqrstuvwxyz',
    '_ABCDEFGHIJKLMNOPnopqrstuvwxyz"/0123456789:;<=>abcdefghijklm',
)
PLACES = ("country", "province", "city", "isp")
LONG_MAX = (1 << 63) - 1


def line_text(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode("utf-8", errors="replace")


def split_line(line: str | None) -> tuple[str, str] | None:
    if line is None:
        return None
    m = LINE.fullmatch(line)
    return (m.group(1), m.group(2)) if m else None


def ip_number(ip: str) -> int | None:
    acc = 0
    for g in ip.split("."):
        v = int(g)
        if v > LONG_MAX:
            return None
        acc = ((acc << 8) | v) & ((1 << 64) - 1)
    return acc - (1 << 64) if acc > LONG_MAX else acc


def query_valid(query: str) -> bool:
    tokens = query.rstrip("&").split("&")
    return all("=" in t.rstrip("=") for t in tokens)


def query_params(query: str) -> dict[str, str]:
    params: dict[str, str] = {}
    for t in query.rstrip("&").split("&"):
        parts = t.split("=")
        params[parts[0]] = parts[1]
    return params


def form_decode(text: str | None) -> str | None:
    if text is None:
        return None
    out = bytearray()
    i = 0
    while i < len(text):
        c = text[i]
        if c == "%":
            hexpart = text[i + 1 : i + 3]
            if len(hexpart) < 2 or not all(h in "0123456789abcdefABCDEF" for h in hexpart):
                return None
            out.append(int(hexpart, 16))
            i += 3
        elif c == "+":
            out.append(0x20)
            i += 1
        else:
            out += c.encode("utf-8")
            i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return None


def json_object(text: str) -> dict | None:
    try:
        v = json.loads(text, parse_float=WrittenFloat, parse_int=WrittenInt)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


class WrittenFloat(float):
    """A JSON number that remembers the text it was written as."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


class WrittenInt(int):
    """A JSON integer that remembers its text, so -0 stays -0."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


def as_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (WrittenInt, WrittenFloat)):
        return v.text
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def pieces(text: str, separator: str) -> list[str]:
    """Pieces of ``text`` without the empty ones at the end; text without a separator is one piece."""
    if separator not in text:
        return [text]
    found = text.split(separator)
    while found and found[-1] == "":
        found.pop()
    return found


def time_parts(itime: str) -> tuple[str | None, str | None, str | None]:
    day_and_clock = [*pieces(itime, " "), None, None]
    clock = [] if day_and_clock[1] is None else pieces(day_and_clock[1], ":")
    return day_and_clock[0], *[*clock, None, None][:2]


def client_micros(itime: str) -> int | None:
    m = ITIME.fullmatch(itime)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) for x in m.groups()[:6])
    frac = m.group(7) or ""
    us = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = datetime(y, mo, d, h, mi, s, us, tzinfo=timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp()) * 1_000_000 + t.microsecond


class Ranges:
    """Sorted disjoint ranges with bisect lookup."""

    def __init__(self, lines: list[str]):
        rows = set()
        for line in lines:
            if line is None or not line.strip():
                continue
            f = [p.strip() for p in line.split("\t")]
            rows.add((f[0], f[1], f[2], f[3], int(f[4]), int(f[5])))
        self.rows = sorted(rows, key=lambda r: r[4])
        self.starts = [r[4] for r in self.rows]

    def find(self, n: int | None):
        if n is None:
            return None
        i = bisect.bisect_right(self.starts, n) - 1
        if i >= 0 and self.rows[i][4] <= n <= self.rows[i][5]:
            return self.rows[i][:4]
        return None


def fallback(top: dict, key: str) -> str:
    v = top.get(key)
    if v is not None:
        return as_text(v)
    nested = top.get("value")
    if isinstance(nested, str):
        nested = json_object(nested)
    if isinstance(nested, dict) and nested.get(key) is not None:
        return as_text(nested[key])
    return "-"


def parse(raw: bytes | None, ranges: Ranges, fields: tuple[str, ...]) -> tuple[str, dict]:
    """(status, {field: value}) for one record; values are None unless ok."""
    empty = {f: None for f in fields}
    parts = split_line(line_text(raw))
    if parts is None:
        return "bad_line", empty
    ip, query = parts
    num = ip_number(ip)
    if num is None:
        return "bad_ip", empty
    if not query_valid(query):
        return "bad_query", empty
    params = query_params(query)
    enc = params.get("enc")
    if enc is None or enc == "0":
        payload = form_decode(params.get("log"))
        ltype = params.get("ltype")
    else:
        payload = form_decode(params.get("log"))
        ltype = form_decode(params.get("ltype"))
        if payload is None or ltype is None:
            payload = None
        else:
            payload, ltype = payload.translate(SWAP), ltype.translate(SWAP)
    if payload is None:
        return "bad_encoding", empty
    top = json_object(payload)
    if top is None:
        return "bad_json", empty
    itime = as_text(top.get("itime"))
    if itime is None:
        return "no_itime", empty
    appkey = params.get("appkey")
    if appkey is None or appkey == "-":
        return "no_appkey", empty
    value = as_text(top.get("value"))
    dt, hour, mins = time_parts(itime)
    if ("value" in fields and value is None) or ("hour" in fields and hour is None) or (
        "mins" in fields and mins is None
    ):
        return "bad_field", empty
    itime_us = client_micros(itime)
    if "itime" in fields and itime_us is None:
        return "bad_itime", empty
    place = ranges.find(num) or ("-", "-", "-", "-")
    out = {}
    for f in fields:
        if f in PLACES:
            out[f] = params.get(f, place[PLACES.index(f)])
        elif f == "appkey":
            out[f] = appkey
        elif f == "ltype":
            out[f] = ltype if ltype is not None else "-"
        elif f == "value":
            out[f] = value
        elif f == "dt":
            out[f] = dt
        elif f == "hour":
            out[f] = hour
        elif f == "mins":
            out[f] = mins
        elif f == "itime":
            out[f] = itime_us
        else:
            out[f] = fallback(top, f)
    return "ok", out


# The main beacon job's field list.
DEFAULT_FIELDS_FOR_TESTS = (
    "country", "province", "city", "isp", "appkey", "ltype", "uuid", "itime",
    "dt", "hour", "mins", "value", "entrance", "vid", "ver", "net",
)
