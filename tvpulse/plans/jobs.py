"""Named batch jobs over the beacon tables under a base folder.

Every job takes ``(spark, base)``, reads the stored tables it needs from
``base`` and returns a DataFrame. Jobs that write (serving tables, landed
tables, quarantine) do so under the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tvpulse.functions.timecols import utc_date, utc_instant
from tvpulse.operators import engagement, metrics, quality, registry, users
from tvpulse.operators.formats import get_format
from tvpulse.functions.payload import field_with_fallback
from tvpulse.operators.parse import (
    DEFAULT_FIELDS,
    FALLBACK_FIELDS,
    parse_columns,
    parse_envelopes,
    sealed,
    wide_events as build_wide_events,
)
from tvpulse.sinks.landing import land_batch, read_landed, reject_rows, status_counts, write_status_counts
from tvpulse.sinks.serving import ServingTable, latest_per_app, reconcile
from tvpulse.sinks.workspace import new_workdir
from tvpulse.sources import tables as T
from tvpulse.sources.configs import audit_configs, config_lookup as lookup, load_config
from tvpulse.sources.ip_ranges import (
    PLACE_COLUMNS,
    RangeTable,
    attach_location,
    audit_range_lines,
    load_ip_ranges,
)

ACTIVE_DIMS = ("appkey",)
POSITION_DIMS = ("appkey", "province", "city")
# The serving tables cover these days; reconciliation and dense series use them.
SPAN_START, SPAN_END = "2027-01-04 00:00", "2027-01-06 00:00"
BACKFILL_DAY = "2027-01-04"
MAIN_JOB, ALL_FIELDS_JOB = "TvBeacon2", "TvBeacon3"


def ranges(spark: SparkSession, base: str) -> RangeTable:
    """The IP ranges of ``base``, validated as the file is now."""
    return load_ip_ranges(T.read_table(spark, base, T.IP_LINES))


def ranges_for(spark: SparkSession, base: str, fields: Sequence[str]) -> RangeTable | None:
    """The IP ranges when ``fields`` name a place, else None."""
    return ranges(spark, base) if set(fields) & set(PLACE_COLUMNS) else None


def envelopes(spark: SparkSession, base: str) -> DataFrame:
    return T.spread(T.read_envelopes(spark, base))


def wide(spark: SparkSession, base: str, fields: tuple[str, ...] = DEFAULT_FIELDS) -> DataFrame:
    """Wide events with ``status`` and ``topic``, resolving only ``fields``.

    Status always follows the main job's field list. The IP ranges are loaded
    only when a place field is among ``fields``.
    """
    return build_wide_events(
        envelopes(spark, base), ranges_for(spark, base, fields), fields, keep_status=True, status_fields=DEFAULT_FIELDS
    )


def parsed(spark: SparkSession, base: str, *keep: str) -> DataFrame:
    """Parse status and the parsed columns ``keep`` of every record."""
    return sealed(parse_envelopes(envelopes(spark, base)), keep)


# -- the live job's pieces ---------------------------------------------------


def envelope_project(spark: SparkSession, base: str) -> DataFrame:
    env = T.read_envelopes(spark, base)
    return env.select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "partition",
        "offset",
        F.col("timestamp").alias("eventtime"),
    )


def log_extract(spark: SparkSession, base: str) -> DataFrame:
    p = parse_columns(envelopes(spark, base), "line")
    return p.select("topic", "partition", "offset", "well_formed", "ip", "query")


def ip_to_long(spark: SparkSession, base: str) -> DataFrame:
    p = parse_columns(envelopes(spark, base), "params")
    return p.where("well_formed").select("topic", "partition", "offset", "ip", "ip_num")


def query_params(spark: SparkSession, base: str) -> DataFrame:
    p = parse_columns(envelopes(spark, base), "params")
    keys = ["appkey", "ltype", "enc", "log", *PLACE_COLUMNS]
    return p.where("well_formed").select(
        "topic", "partition", "offset", "valid", *[F.col("q_" + k).alias(k) for k in keys]
    )


def payload_url_decode(spark: SparkSession, base: str) -> DataFrame:
    p = parse_columns(envelopes(spark, base), "payload")
    return p.where(F.col("valid") & ~F.col("enciphered")).select(
        "topic", "partition", "offset", "payload", F.col("q_ltype").alias("ltype")
    )


def payload_decipher(spark: SparkSession, base: str) -> DataFrame:
    p = parse_columns(envelopes(spark, base), "payload")
    return p.where(F.col("valid") & F.col("enciphered")).select(
        "topic", "partition", "offset", "payload", F.col("ltype_dec").alias("ltype")
    )


def payload_json(spark: SparkSession, base: str) -> DataFrame:
    p = parse_columns(envelopes(spark, base), "json")
    return p.where(F.col("payload").isNotNull()).select(
        "topic", "partition", "offset", "is_object",
        F.col("itime_text").alias("itime"), F.col("value_text").alias("value"),
    )


def json_field_fallback(spark: SparkSession, base: str) -> DataFrame:
    p = parsed(spark, base, "top", "nested").where(F.col("status") == "ok")
    return p.select(
        "topic", "partition", "offset",
        *[field_with_fallback(F.col("top"), F.col("nested"), k).alias(k) for k in FALLBACK_FIELDS],
    )


def time_parts(spark: SparkSession, base: str) -> DataFrame:
    p = parse_columns(envelopes(spark, base))
    return p.where(F.col("itime_text").isNotNull()).select(
        "topic", "partition", "offset", F.col("itime_text").alias("itime"), "dt", "hour", "mins"
    )


def appkey_gate(spark: SparkSession, base: str) -> DataFrame:
    p = parsed(spark, base, "q_appkey")
    ok = F.col("status") == "ok"
    return p.select(
        "topic", "partition", "offset", "status", (~ok).alias("gated"),
        F.when(ok, F.col("q_appkey")).alias("appkey"),
    )


def parse_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records written to a quarantine table, read back.

    Records per status are counted in the same pass and stored beside it.
    """
    counts = Observation()
    rejects = reject_rows(parsed(spark, base, "line").observe(counts, *status_counts()))
    path = new_workdir(spark, "quarantine")
    rejects.write.parquet(f"{path}/rejects")
    write_status_counts(spark, counts, f"{path}/statuses")
    return spark.read.parquet(f"{path}/rejects")


def ip_ranges_load(spark: SparkSession, base: str) -> DataFrame:
    return ranges(spark, base).ranges


def geo_range_join(spark: SparkSession, base: str) -> DataFrame:
    p = parse_columns(envelopes(spark, base), "params").where("well_formed")
    located = attach_location(p, "ip_num", ranges(spark, base))
    return located.select(
        "topic", "partition", "offset", "ip", "ip_num",
        *[F.coalesce(F.col("geo_" + c), F.lit("-")).alias(c) for c in PLACE_COLUMNS],
    )


def wide_events(spark: SparkSession, base: str) -> DataFrame:
    return build_wide_events(envelopes(spark, base), ranges(spark, base))


def config_lookup(spark: SparkSession, base: str) -> DataFrame:
    return lookup(T.read_table(spark, base, T.CONFIGS), ALL_FIELDS_JOB)


def custom_formatter(spark: SparkSession, base: str) -> DataFrame:
    cfg = load_config(T.read_table(spark, base, T.CONFIGS), ALL_FIELDS_JOB)
    fmt = get_format(cfg.formator)
    return fmt(envelopes(spark, base), ranges(spark, base), cfg.fields)


def config_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit_configs(T.read_table(spark, base, T.CONFIGS))


# -- counts -------------------------------------------------------------------


def active_by_app(spark: SparkSession, base: str) -> DataFrame:
    return metrics.active_by_app(wide(spark, base, ("appkey",)))


def geo_distribution(spark: SparkSession, base: str) -> DataFrame:
    return metrics.geo_distribution(wide(spark, base, ("appkey", "province", "city")))


def behaviour_counts(spark: SparkSession, base: str) -> DataFrame:
    return metrics.behaviour_counts(wide(spark, base, ("appkey", "ltype")))


def entrance_views(spark: SparkSession, base: str) -> DataFrame:
    return metrics.entrance_views(wide(spark, base, ("entrance", "ltype")))


def entrance_ranking(spark: SparkSession, base: str) -> DataFrame:
    return metrics.rank_entrances(metrics.entrance_views(wide(spark, base, ("entrance", "ltype"))), 3)


def parse_status_by_minute(spark: SparkSession, base: str) -> DataFrame:
    return metrics.parse_status_by_minute(parsed(spark, base))


def app_minute_dense(spark: SparkSession, base: str) -> DataFrame:
    return metrics.app_minute_dense(wide(spark, base, ("appkey",)), SPAN_START, SPAN_END)


def app_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return metrics.moving_average(app_minute_dense(spark, base))


def geo_rollup_hourly(spark: SparkSession, base: str) -> DataFrame:
    return metrics.geo_rollup_hourly(wide(spark, base, ("country", "province", "city")))


def isp_share_hourly(spark: SparkSession, base: str) -> DataFrame:
    return metrics.isp_share_hourly(wide(spark, base, ("isp",)))


def top_cities_per_app(spark: SparkSession, base: str) -> DataFrame:
    return metrics.top_cities_per_app(wide(spark, base, ("appkey", "province", "city")), 5)


def ltype_mix_daily(spark: SparkSession, base: str) -> DataFrame:
    return metrics.ltype_mix_daily(wide(spark, base, ("appkey", "ltype")))


def net_mix_daily(spark: SparkSession, base: str) -> DataFrame:
    return metrics.net_mix_daily(wide(spark, base, ("appkey", "net")))


def sql_over_events(spark: SparkSession, base: str) -> DataFrame:
    """The wide table as the SQL view ``heart`` and the distinct-device estimate over it."""
    wide(spark, base).drop("status", "topic").createOrReplaceTempView("heart")
    return spark.sql("select approx_count_distinct(uuid) as users from heart")


# -- devices ------------------------------------------------------------------


def approx_users(spark: SparkSession, base: str) -> DataFrame:
    return users.approx_users(wide(spark, base, ("uuid",)))


def active_users_sliding(spark: SparkSession, base: str) -> DataFrame:
    return users.active_users_sliding(wide(spark, base, ("appkey", "uuid")))


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return users.daily_active_users(wide(spark, base, ("appkey", "uuid")))


def hourly_active_users(spark: SparkSession, base: str) -> DataFrame:
    return users.hourly_active_users(wide(spark, base, ("appkey", "uuid", "dt", "hour")))


def new_users_daily(spark: SparkSession, base: str) -> DataFrame:
    return users.new_users_daily(wide(spark, base, ("appkey", "uuid")))


def next_day_retention(spark: SparkSession, base: str) -> DataFrame:
    return users.next_day_retention(wide(spark, base, ("appkey", "uuid")))


def province_users_daily(spark: SparkSession, base: str) -> DataFrame:
    return users.province_users_daily(wide(spark, base, ("country", "province", "uuid")))


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return users.user_activity_summary(wide(spark, base, ("appkey", "uuid")))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return users.user_sessions(wide(spark, base, ("uuid",)))


def heavy_devices(spark: SparkSession, base: str) -> DataFrame:
    return users.heavy_devices(wide(spark, base, ("uuid",)), 100)


def entrance_users(spark: SparkSession, base: str) -> DataFrame:
    return users.entrance_users(wide(spark, base, ("uuid", "ltype", "entrance")))


def version_adoption_daily(spark: SparkSession, base: str) -> DataFrame:
    return users.version_adoption_daily(wide(spark, base, ("uuid", "ver")))


def approx_users_by_app_daily(spark: SparkSession, base: str) -> DataFrame:
    return users.approx_users_by_app_daily(wide(spark, base, ("appkey", "uuid")))


def approx_users_by_province(spark: SparkSession, base: str) -> DataFrame:
    return users.approx_users_by_province(wide(spark, base, ("country", "province", "uuid")))


def approx_clock_skew_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return users.approx_clock_skew_quantiles(wide(spark, base, ("appkey", "itime")))


def approx_heavy_devices(spark: SparkSession, base: str) -> DataFrame:
    return users.approx_heavy_devices(wide(spark, base, ("uuid",)))


# -- behaviour ----------------------------------------------------------------


def entrance_conversion_daily(spark: SparkSession, base: str) -> DataFrame:
    return engagement.entrance_conversion_daily(wide(spark, base, ("uuid", "ltype", "entrance", "dur")))


def title_ranking_daily(spark: SparkSession, base: str) -> DataFrame:
    return engagement.title_ranking_daily(wide(spark, base, ("uuid", "ltype", "entrance", "vid", "dur")))


def error_impact_daily(spark: SparkSession, base: str) -> DataFrame:
    return engagement.error_impact_daily(wide(spark, base, ("uuid", "ltype", "ver", "code")))


def home_region_users(spark: SparkSession, base: str) -> DataFrame:
    return engagement.home_region_users(wide(spark, base, ("uuid", *PLACE_COLUMNS[:3])))


def session_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return engagement.session_length_quantiles(wide(spark, base, ("appkey", "uuid")))


def rolling_active_users_job(spark: SparkSession, base: str, root: str | None = None, run: int = 0) -> DataFrame:
    """Daily, weekly and monthly active users per app, from stored daily sketches alone.

    The records of ``base`` are merged into the sketches of their own days under
    ``root`` as run number ``run``; older records are never read again.
    """
    table = registry.sketch_table(spark, f"{root or new_workdir(spark, 'rolling_active_users_job')}/sketches")
    table.add(registry.daily_sketches(wide(spark, base, ("appkey", "uuid"))), run)
    return registry.rolling_active_users(table.read())


# -- feed health --------------------------------------------------------------


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_deliveries(T.read_envelopes(spark, base))


def dedupe_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated bus records, written as a table and read back."""
    path = new_workdir(spark, "deduped")
    quality.dedupe_envelopes(T.read_envelopes(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.schema(T.ENVELOPE_SCHEMA).parquet(path)


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    return quality.offset_gaps(T.read_envelopes(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_arrivals(T.read_envelopes(spark, base))


def exact_active_by_app(spark: SparkSession, base: str) -> DataFrame:
    """Per-app minute counts of distinct records.

    Copies of a record parse alike and fall in the same window and app, so
    counting distinct identities per group equals counting over deduplicated
    input, while only the small identity columns are shuffled.
    """
    return metrics.distinct_records_by_app(wide(spark, base, ("appkey",)))


def client_backlog(spark: SparkSession, base: str) -> DataFrame:
    return quality.client_backlog(wide(spark, base, ("appkey", "itime")))


def unlocated_ips(spark: SparkSession, base: str) -> DataFrame:
    return quality.unlocated_ips(parse_columns(envelopes(spark, base), "params"), ranges(spark, base))


def location_overrides(spark: SparkSession, base: str) -> DataFrame:
    return quality.location_overrides(parse_columns(envelopes(spark, base), "params"), ranges(spark, base))


def ip_range_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit_range_lines(T.read_table(spark, base, T.IP_LINES))


# -- serving tables -----------------------------------------------------------


def _store(spark: SparkSession, path: str | None, base: str, name: str, dims: tuple[str, ...]) -> ServingTable:
    table = ServingTable(spark, path or new_workdir(spark, name), dims)
    return table if path and table.exists() else table.create(T.read_table(spark, base, name))


def active_store(spark: SparkSession, base: str, path: str | None = None) -> ServingTable:
    """The stored active counts to merge into: the table at ``path``, or else a fresh copy of them."""
    return _store(spark, path, base, T.ACTIVE_STORE, ACTIVE_DIMS)


def position_store(spark: SparkSession, base: str, path: str | None = None) -> ServingTable:
    return _store(spark, path, base, T.POSITION_STORE, POSITION_DIMS)


def sink_upsert_active(spark: SparkSession, base: str) -> DataFrame:
    table = active_store(spark, base)
    table.upsert(active_by_app(spark, base))
    return table.read()


def sink_upsert_position(spark: SparkSession, base: str) -> DataFrame:
    table = position_store(spark, base)
    table.upsert(geo_distribution(spark, base))
    return table.read()


def active_between(spark: SparkSession, base: str, start: str, end: str) -> DataFrame:
    """Per-app minute counts from ``start`` to ``end``; only records of that time are read and parsed."""
    time = F.col("timestamp")
    records = T.read_envelopes(spark, base).where((time >= utc_instant(start)) & (time < utc_instant(end)))
    events = build_wide_events(T.spread(records), None, ("appkey",), keep_status=True, status_fields=DEFAULT_FIELDS)
    return metrics.active_by_app(events)


def batch_backfill_active(spark: SparkSession, base: str) -> DataFrame:
    day = date.fromisoformat(BACKFILL_DAY)
    table = active_store(spark, base)
    table.replace_days(active_between(spark, base, day.isoformat(), (day + timedelta(days=1)).isoformat()), [day])
    return table.read()


def serving_latest_active(spark: SparkSession, base: str) -> DataFrame:
    return latest_per_app(T.read_table(spark, base, T.ACTIVE_STORE))


def reconcile_active_store(spark: SparkSession, base: str) -> DataFrame:
    stored = T.read_table(spark, base, T.ACTIVE_STORE)
    return reconcile(stored, active_between(spark, base, SPAN_START, SPAN_END), SPAN_START, SPAN_END)


def wide_events_landing(spark: SparkSession, base: str) -> DataFrame:
    """Land the wide table by day plus a quarantine table; return the landed rows."""
    root = new_workdir(spark, "landing")
    env = envelopes(spark, base)
    w = build_wide_events(env, ranges(spark, base), keep_status=True, carry=("line",))
    dates = T.read_envelopes(spark, base).select(utc_date(F.col("timestamp")).alias("event_date")).distinct()
    land_batch(w, DEFAULT_FIELDS, f"{root}/wide", f"{root}/quarantine", dates)
    landed = read_landed(spark, f"{root}/wide")
    return landed.select(*DEFAULT_FIELDS, "partition", "offset", "eventtime", "event_date")
