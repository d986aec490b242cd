"""Beacon records to parse status and the configured wide event table.

The parse is a fixed sequence of column expressions. A record's status is
the first rule it breaks:

==============  ==========================================================
bad_line        the line is not ``<ipv4> ... logger.php?<query> HTTP ...``
bad_ip          an IP group does not fit a 64-bit integer
bad_query       a query token lacks ``=`` followed by text
bad_encoding    ``log`` (or, when enciphered, ``ltype``) is missing or does
                not decode
bad_json        the payload is not exactly one JSON object
no_itime        the payload has no top-level, non-null ``itime``
no_appkey       the last ``appkey`` parameter is absent or ``-``
bad_field       a configured ``value``, ``hour`` or ``mins`` is missing
bad_itime       a configured ``itime`` is not a valid ``y-M-d H:m:s`` time
ok              none of the above
==============  ==========================================================

No record is dropped: failed records keep their bus columns and carry NULL in
every configured field. Expensive intermediate results (the line regex, the
JSON parse) pass through ``explode(array(struct))`` barriers so that filters
written downstream cannot copy them back into the plan, while filters on the
bus columns (topic, partition, offset, time) still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.functions import logline as L
from tvpulse.functions import payload as P
from tvpulse.sources.ip_ranges import PLACE_COLUMNS, RangeTable, attach_location

# The field list of the main beacon job.
DEFAULT_FIELDS = (
    "country", "province", "city", "isp", "appkey", "ltype", "uuid", "itime",
    "dt", "hour", "mins", "value", "entrance", "vid", "ver", "net",
)
# Bus columns appended after the configured fields; no field may reuse them.
RESERVED_FIELDS = ("partition", "offset", "eventtime")
# Payload fields looked up at top level, then inside ``value``.
FALLBACK_FIELDS = ("uuid", "mac", "ver", "net", "entrance", "vid")
# Fields with a rule of their own; the rest, but for places, is looked up in the payload.
OWN_FIELDS = ("appkey", "ltype", "value", "dt", "hour", "mins", "itime")
STATUSES = (
    "ok", "bad_line", "bad_ip", "bad_query", "bad_encoding", "bad_json",
    "no_itime", "no_appkey", "bad_field", "bad_itime",
)
BUS_COLUMNS = ("topic", "partition", "offset", "timestamp")


def _barrier(df: DataFrame, passthrough: Sequence[str], inner: Sequence[str]) -> DataFrame:
    """Materialise ``inner`` columns once per row behind a generator."""
    packed = F.explode(F.array(F.struct(*inner))).alias("__row")
    return df.select(*passthrough, packed).select(*passthrough, "__row.*")


def log_parts(envelopes: DataFrame) -> DataFrame:
    """Bus columns plus ``line``, ``well_formed``, ``ip`` and ``query``."""
    staged = envelopes.select(
        *BUS_COLUMNS, L.line_text(F.col("value")).alias("line")
    ).withColumn("__split", L.split_line(F.col("line")))
    return staged.select(
        *BUS_COLUMNS,
        "line",
        L.line_ip(F.col("__split")).alias("ip"),
        L.line_query(F.col("__split")).alias("query"),
    ).withColumn("well_formed", F.col("ip").isNotNull())


def with_params(df: DataFrame) -> DataFrame:
    """Adds ``ip_num``, ``valid`` and one ``q_<key>`` column per known parameter."""
    staged = df.select("*", L.ip_to_long(F.col("ip")).alias("ip_num"), L.query_valid(F.col("query")).alias("valid"))
    staged = staged.select("*", F.when(F.col("valid"), L.query_tokens(F.col("query"))).alias("__tokens"))
    # The payload is most of a query, so the other parameters are looked up without it.
    staged = staged.select("*", L.without_param(F.col("__tokens"), "log").alias("__others"))
    params = [L.query_param(F.col("__tokens" if k == "log" else "__others"), k).alias("q_" + k) for k in L.QUERY_KEYS]
    return staged.select(*df.columns, "ip_num", "valid", *params)


def with_payload(df: DataFrame) -> DataFrame:
    """Adds ``enciphered``, decoded ``payload`` and the event type ``ltype_dec``.

    Plain payloads are form-decoded and their ``ltype`` kept as sent;
    enciphered ones have both ``log`` and ``ltype`` decoded and swapped, and
    need both.
    """
    enc, log_text, ltype_text = F.col("enciphered"), F.col("__log"), F.col("__ltype")
    staged = df.select("*", L.is_enciphered(F.col("q_enc")).alias("enciphered"), F.try_url_decode("q_log").alias("__decoded"))
    staged = staged.select("*", L.form_decode(F.col("q_log"), F.col("__decoded")).alias("__log"))
    staged = staged.select("*", F.when(enc, L.form_decode(F.col("q_ltype"))).alias("__ltype"))
    both = log_text.isNotNull() & ltype_text.isNotNull()
    return staged.select(
        *df.columns,
        "enciphered",
        F.when(~enc, log_text).when(both, L.swap_chars(log_text)).alias("payload"),
        F.when(~enc, F.col("q_ltype")).when(both, L.swap_chars(ltype_text)).alias("ltype_dec"),
    )


def with_entries(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the JSON object entries of column ``text`` as ``name``, parsing each text once."""
    staged = df.select("*", P.json_members(F.col(text)).alias("__members"))
    return staged.select(*df.columns, P.object_entries(F.col("__members")).alias(name))


def with_json(df: DataFrame) -> DataFrame:
    """Adds ``top`` entries, ``is_object``, ``itime_text`` and ``value_text``."""
    top = with_entries(df, "payload", "top")
    staged = top.select("*", *[P.marked_entry(F.col("top"), k).alias("__" + k) for k in ("itime", "value")])
    return staged.select(
        *top.columns,
        F.col("top").isNotNull().alias("is_object"),
        P.plain_text(F.col("__itime")).alias("itime_text"),
        P.plain_text(F.col("__value")).alias("value_text"),
    )


def with_time(df: DataFrame) -> DataFrame:
    """Adds the ``dt``/``hour``/``mins`` text parts and ``itime_ts``."""
    t, clock = F.col("itime_text"), F.col("__clock")
    return df.select("*", P.time_clock(t).alias("__clock")).select(
        *df.columns,
        P.time_date(t).alias("dt"),
        P.time_hour(clock).alias("hour"),
        P.time_minute(clock).alias("mins"),
        P.client_time(t).alias("itime_ts"),
    )


def status_column(fields: Sequence[str]) -> Column:
    """First failing rule for the configured ``fields``."""
    bad_field = F.lit(False)
    if "value" in fields:
        bad_field = bad_field | F.col("value_text").isNull()
    if "hour" in fields:
        bad_field = bad_field | F.col("hour").isNull()
    if "mins" in fields:
        bad_field = bad_field | F.col("mins").isNull()
    bad_itime = F.col("itime_ts").isNull() if "itime" in fields else F.lit(False)
    return (
        F.when(~F.col("well_formed"), "bad_line")
        .when(F.col("ip_num").isNull(), "bad_ip")
        .when(~F.col("valid"), "bad_query")
        .when(F.col("payload").isNull(), "bad_encoding")
        .when(~F.col("is_object"), "bad_json")
        .when(F.col("itime_text").isNull(), "no_itime")
        .when(F.col("q_appkey").isNull() | (F.col("q_appkey") == "-"), "no_appkey")
        .when(bad_field, "bad_field")
        .when(bad_itime, "bad_itime")
        .otherwise("ok")
    )


STAGES = ("line", "params", "payload", "json", "time")


def parse_columns(envelopes: DataFrame, upto: str = "time") -> DataFrame:
    """The parse stages up to ``upto``, ending in a barrier.

    Stages are ``line`` (line split), ``params`` (IP number and query
    parameters), ``payload`` (decoding), ``json`` (payload parse) and
    ``time`` (client time parts). A query that needs only the query
    parameters never decodes a payload. The closing barrier keeps filters
    written on these columns from being rewritten into copies of the parse.
    """
    steps = {"params": with_params, "payload": with_payload, "json": with_json, "time": with_time}
    df = log_parts(envelopes)
    for stage in STAGES[1 : STAGES.index(upto) + 1]:
        df = steps[stage](df)
    return _barrier(df, BUS_COLUMNS, [c for c in df.columns if c not in BUS_COLUMNS])


def parse_envelopes(envelopes: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS) -> DataFrame:
    """Bus columns, every parse intermediate and ``status`` for ``fields``.

    The frame has no closing barrier, so columns nobody reads are never carried
    along. Callers that filter it add one: see :func:`sealed`.
    """
    staged = with_json(with_payload(with_params(log_parts(envelopes))))
    return with_entries(with_time(staged), "value_text", "nested").withColumn("status", status_column(fields))


def sealed(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The bus columns, ``status`` and the parsed columns in ``keep``, safe to filter."""
    return _barrier(parsed, BUS_COLUMNS, ("status", *keep))


def with_payload_fields(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Adds ``p_<field>`` for each field that is looked up in the payload, its numbers still marked.

    The lookups in each map end in a barrier of their own: together with the rest of
    the wide row their code would be too long for the JVM to compile.
    """
    found = [f for f in fields if f not in (*PLACE_COLUMNS, *OWN_FIELDS)]
    if not found:
        return parsed
    top, value = {f: F.col("__top_" + f) for f in found}, F.col("value_text")
    staged = _with_last(parsed.withColumn("__top", F.col("top")), "__top", found)
    staged = _barrier(staged, parsed.columns, ["__top_" + f for f in found])
    # ``value`` is parsed only where it may hold a field that the top level lacks: it names the field or has escapes.
    escaped = F.contains(value, F.lit("\\"))
    wanted = reduce(or_, [top[f].isNull() & (escaped | F.contains(value, F.lit(f))) for f in found])
    staged = with_entries(staged.withColumn("__inner", F.when(wanted, value)), "__inner", "__nested")
    staged = _with_last(staged, "__nested", found)
    staged = staged.withColumns({"p_" + f: F.coalesce(top[f], F.col("__nested_" + f)) for f in found})
    return _barrier(staged, parsed.columns, ["p_" + f for f in found])


def _with_last(df: DataFrame, entries: str, keys: Sequence[str]) -> DataFrame:
    """Adds ``<entries>_<key>``, the value of the last such key, for all ``keys``."""
    # The map is turned round once, so that the last of repeated keys comes first.
    names, values = F.col("__names"), F.col("__values")
    turned = df.select("*", F.reverse(F.map_keys(entries)).alias("__names"), F.reverse(F.map_values(entries)).alias("__values"))
    found = [F.get(values, (F.array_position(names, F.lit(k)) - 1).cast("int")).alias(f"{entries}_{k}") for k in keys]
    return turned.select(*df.columns, *found)


def resolve_field(name: str) -> Column:
    """Expression for one configured field over a parsed, located frame."""
    if name in PLACE_COLUMNS:
        return F.coalesce(F.col("q_" + name), F.col("geo_" + name), F.lit("-"))
    if name == "appkey":
        return F.col("q_appkey")
    if name == "ltype":
        return F.coalesce(F.col("ltype_dec"), F.lit("-"))
    if name == "value":
        return F.col("value_text")
    if name in ("dt", "hour", "mins"):
        return F.col(name)
    if name == "itime":
        return F.col("itime_ts")
    return F.coalesce(P.plain_text(F.col("p_" + name)), F.lit("-"))


def wide_from_parsed(
    parsed: DataFrame, fields: Sequence[str], ranges: RangeTable | None, carry: Sequence[str] = ()
) -> DataFrame:
    """Project a parsed frame to ``fields`` then ``partition, offset, eventtime``.

    Adds ``status`` and ``topic`` after the bus columns, then the parsed
    columns named in ``carry``; callers drop them for the plain wide table.
    """
    if any(f in PLACE_COLUMNS for f in fields):
        if ranges is None:
            raise ValueError("place fields need the IP ranges")
        parsed = attach_location(parsed, "ip_num", ranges)
    parsed = with_payload_fields(parsed, fields)
    ok = F.col("status") == "ok"
    cols = [F.when(ok, resolve_field(f)).alias(f) for f in fields]
    staged = parsed.select(
        *cols,
        "partition",
        "offset",
        F.col("timestamp").alias("eventtime"),
        "status",
        "topic",
        *carry,
    )
    return _barrier(staged, ("partition", "offset", "eventtime", "topic"), (*fields, "status", *carry)).select(
        *fields, "partition", "offset", "eventtime", "status", "topic", *carry
    )


def wide_events(
    envelopes: DataFrame,
    ranges: RangeTable | None,
    fields: Sequence[str] = DEFAULT_FIELDS,
    keep_status: bool = False,
    carry: Sequence[str] = (),
    status_fields: Sequence[str] | None = None,
) -> DataFrame:
    """The configured wide event table, one row per bus record.

    With ``keep_status`` the frame also carries ``status`` and ``topic`` (and
    the parsed columns named in ``carry``) for downstream filters and audits.
    ``status_fields`` judges records against another field list than the one
    projected, so a query can resolve only the fields it reads while rows
    keep the status of the full job configuration; the IP range join then
    runs only when a place field is projected.
    """
    check_fields(fields)
    judged = parse_envelopes(envelopes, status_fields if status_fields is not None else fields)
    wide = wide_from_parsed(judged, fields, ranges, carry)
    if keep_status:
        return wide
    return wide.drop("status", "topic", *carry)


def check_fields(fields: Sequence[str]) -> None:
    """Reject empty, repeated or reserved field names."""
    seen = set()
    for f in fields:
        if not f:
            raise ValueError("empty field name")
        if f in RESERVED_FIELDS:
            raise ValueError(f"field {f!r} clashes with a bus column")
        if f in seen:
            raise ValueError(f"field {f!r} is repeated")
        seen.add(f)


# Reference SQL (DuckDB dialect): the main job's wide table, with status, as a
# WITH prefix ending in the relation ``wide``. Query SQL appends a SELECT. The payload
# fields ``dur`` and ``code`` come on top of the job's own.
# DuckDB reads a repeated JSON key's first value and treats a line holding
# invalid UTF-8 as malformed; the rules above take the last value and replace
# invalid bytes, so the SQL states the answer only for payloads without
# repeated keys and for lines whose invalid bytes break the line shape.
_NB = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_CIPHER_SQL = (
    "'\"/0123456789:;<=>abcdefghijklm_ABCDEFGHIJKLMNOPnopqrstuvwxyz'",
    "'_ABCDEFGHIJKLMNOPnopqrstuvwxyz\"/0123456789:;<=>abcdefghijklm'",
)


def _param_sql(key: str) -> str:
    return f"CASE WHEN valid THEN (regexp_extract_all(query, '(?:^|&){key}=([^&=]*)', 1))[-1] END AS q_{key}"


def _decode_sql(col: str) -> str:
    bad = r"'%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)'"
    return (
        f"CASE WHEN {col} IS NULL OR regexp_matches({col}, {bad}) THEN NULL "
        f"ELSE try(url_decode(replace({col}, '+', '%20'))) END"
    )


def _json_sql(doc: str, key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (
        f"CASE WHEN json_type(json_extract({doc}, {path})) <> 'NULL' "
        f"THEN json_extract_string({doc}, {path}) END"
    )


def _piece_sql(text: str, separator: str, number: int) -> str:
    """Piece of a text between separators; empty pieces at the end do not exist."""
    full = f"rtrim({text}, '{separator}')"
    exists = f"{full} <> '' OR {text} = ''" if number == 1 else f"contains({full}, '{separator}')"
    return f"CASE WHEN {exists} THEN split_part({full}, '{separator}', {number}) END"


def _field_sql(name: str) -> str:
    if name in PLACE_COLUMNS:
        return f"coalesce(q_{name}, r_{name}, '-')"
    simple = {"appkey": "q_appkey", "ltype": "coalesce(ltype_dec, '-')", "value": "value_text",
              "dt": "dt", "hour": "hour", "mins": "mins", "itime": "itime_ts"}
    if name in simple:
        return simple[name]
    nested = f"CASE WHEN nested_ok THEN {_json_sql('value_text', name)} END"
    return f"coalesce({_json_sql('payload', name)}, {nested}, '-')"


WIDE_EVENTS_SQL = f"""
WITH range_lines AS (
  SELECT line_no, regexp_matches(line, '^[ \\t\\n\\r\\x0B\\x0C]*$') AS blank,
         list_transform(string_split(line, chr(9)),
                        lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS f
  FROM ip_area_lines
), ranges AS (
  SELECT DISTINCT f[1] AS r_country, f[2] AS r_province, f[3] AS r_city, f[4] AS r_isp,
         CAST(f[5] AS BIGINT) AS ip_start, CAST(f[6] AS BIGINT) AS ip_end
  FROM range_lines WHERE NOT blank
), lines AS (
  SELECT topic, "partition", "offset", "timestamp" AS eventtime, try(decode(value)) AS line
  FROM beacon_envelopes
), shaped AS (
  SELECT *, coalesce(regexp_full_match(line,
      '([0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+){_NB}*?logger{_NB}php\\?({_NB}*?) HTTP{_NB}*'), false) AS well_formed
  FROM lines
), split AS (
  SELECT *,
    CASE WHEN well_formed THEN regexp_extract(line, '^([0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+)', 1) END AS ip,
    CASE WHEN well_formed THEN regexp_extract(line,
      '^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+{_NB}*?logger{_NB}php\\?({_NB}*?) HTTP', 1) END AS query
  FROM shaped
), groups AS (
  SELECT *, list_transform(string_split(ip, '.'), lambda g: try_cast(g AS BIGINT)) AS g FROM split
), numbered AS (
  SELECT *,
    CASE WHEN well_formed AND list_count(g) = 4 THEN
      ((g[1]::HUGEINT << 24) | (g[2]::HUGEINT << 16) | (g[3]::HUGEINT << 8) | g[4]::HUGEINT) END AS ip_big,
    regexp_full_match(query, '[^&=]*=[^&]*[^&=]=*(&[^&=]*=[^&]*[^&=]=*)*&*') AS valid
  FROM groups
), params AS (
  SELECT *,
    CASE WHEN ip_big IS NULL THEN NULL
         WHEN ip_big % 18446744073709551616 >= 9223372036854775808
         THEN CAST(ip_big % 18446744073709551616 - 18446744073709551616 AS BIGINT)
         ELSE CAST(ip_big % 18446744073709551616 AS BIGINT) END AS ip_num,
    {", ".join(_param_sql(k) for k in L.QUERY_KEYS)}
  FROM numbered
), decoded AS (
  SELECT *, q_enc IS NOT NULL AND q_enc <> '0' AS enciphered,
         {_decode_sql("q_log")} AS log_text, {_decode_sql("q_ltype")} AS ltype_text
  FROM params
), payloads AS (
  SELECT *,
    CASE WHEN NOT valid THEN NULL WHEN NOT enciphered THEN log_text
         WHEN log_text IS NOT NULL AND ltype_text IS NOT NULL THEN translate(log_text, {_CIPHER_SQL[0]}, {_CIPHER_SQL[1]})
    END AS payload,
    CASE WHEN NOT valid THEN NULL WHEN NOT enciphered THEN q_ltype
         WHEN log_text IS NOT NULL AND ltype_text IS NOT NULL THEN translate(ltype_text, {_CIPHER_SQL[0]}, {_CIPHER_SQL[1]})
    END AS ltype_dec
  FROM decoded
), objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object
  FROM payloads
), texts AS (
  SELECT *,
    CASE WHEN is_object THEN {_json_sql("payload", "itime")} END AS itime_text,
    CASE WHEN is_object THEN {_json_sql("payload", "value")} END AS value_text
  FROM objects
), clocks AS (
  SELECT *, {_piece_sql("itime_text", " ", 2)} AS clock FROM texts
), timed AS (
  SELECT *, {_piece_sql("itime_text", " ", 1)} AS dt,
    {_piece_sql("clock", ":", 1)} AS hour,
    {_piece_sql("clock", ":", 2)} AS mins,
    CASE WHEN regexp_full_match(itime_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}(\\.[0-9]+)?')
         AND CAST(string_split(itime_text, ':')[3] AS DOUBLE) < 60
         THEN try(make_timestamptz(
           CAST(split_part(itime_text, '-', 1) AS BIGINT), CAST(split_part(itime_text, '-', 2) AS BIGINT),
           CAST(split_part(split_part(itime_text, '-', 3), ' ', 1) AS BIGINT),
           CAST(split_part(split_part(itime_text, ' ', 2), ':', 1) AS BIGINT),
           CAST(split_part(itime_text, ':', 2) AS BIGINT), CAST(split_part(itime_text, ':', 3) AS DOUBLE), 'UTC'))
    END AS itime_ts,
    coalesce(CASE WHEN json_valid(value_text) THEN json_type(value_text) = 'OBJECT' END, false) AS nested_ok
  FROM clocks
), judged AS (
  SELECT *,
    CASE WHEN NOT well_formed THEN 'bad_line' WHEN ip_num IS NULL THEN 'bad_ip' WHEN NOT valid THEN 'bad_query'
         WHEN payload IS NULL THEN 'bad_encoding' WHEN NOT is_object THEN 'bad_json'
         WHEN itime_text IS NULL THEN 'no_itime' WHEN q_appkey IS NULL OR q_appkey = '-' THEN 'no_appkey'
         WHEN value_text IS NULL OR hour IS NULL OR mins IS NULL THEN 'bad_field'
         WHEN itime_ts IS NULL THEN 'bad_itime' ELSE 'ok' END AS status
  FROM timed
), located AS (
  SELECT j.*, r.r_country, r.r_province, r.r_city, r.r_isp
  FROM judged j LEFT JOIN ranges r ON j.ip_num BETWEEN r.ip_start AND r.ip_end
), wide AS (
  SELECT {", ".join(f"CASE WHEN status = 'ok' THEN {_field_sql(f)} END AS {f}" for f in (*DEFAULT_FIELDS, "dur", "code"))},
         "partition", "offset", eventtime, status, topic
  FROM located
)
"""

# Reference SQL for the parse steps, reading the stages of WIDE_EVENTS_SQL.
LOG_EXTRACT_SQL = """
SELECT topic, "partition", "offset", well_formed, ip, query FROM split
"""

IP_TO_LONG_SQL = """
SELECT topic, "partition", "offset", ip, ip_num FROM params WHERE well_formed
"""

QUERY_PARAMS_SQL = f"""
SELECT topic, "partition", "offset", valid, {", ".join(f"q_{k} AS {k}" for k in L.QUERY_KEYS)}
FROM params WHERE well_formed
"""

PAYLOAD_URL_DECODE_SQL = """
SELECT topic, "partition", "offset", payload, q_ltype AS ltype FROM payloads WHERE valid AND NOT enciphered
"""

PAYLOAD_DECIPHER_SQL = """
SELECT topic, "partition", "offset", payload, ltype_dec AS ltype FROM payloads WHERE valid AND enciphered
"""

TIME_PARTS_SQL = """
SELECT topic, "partition", "offset", itime_text AS itime, dt, hour, mins FROM timed WHERE itime_text IS NOT NULL
"""

JSON_FIELD_FALLBACK_SQL = f"""
SELECT topic, "partition", "offset", {", ".join(f"{_field_sql(k)} AS {k}" for k in FALLBACK_FIELDS)}
FROM located WHERE status = 'ok'
"""

GEO_RANGE_JOIN_SQL = f"""
SELECT topic, "partition", "offset", ip, ip_num, {", ".join(f"coalesce(r_{c}, '-') AS {c}" for c in PLACE_COLUMNS)}
FROM located WHERE well_formed
"""

WIDE_TABLE_SQL = f"""
SELECT {", ".join(DEFAULT_FIELDS)}, "partition", "offset", eventtime FROM wide
"""
