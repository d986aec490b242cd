"""What devices do: conversion from viewing to playing, client errors, home places, sessions.

Inputs are wide events with ``status`` and ``topic``; only good rows that identify a
device count. Repeated deliveries share topic, partition and offset and count once
where records are counted. Raw rows are reduced per device before they meet by
day, version or entrance, so a hot entrance or build never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.functions.timecols import utc_date
from tvpulse.operators.users import SESSION_GAP_US, device_rows, session_slots

RECORD = ("topic", "partition", "offset")


def play_seconds(dur: Column) -> Column:
    """``dur`` as a number when it is one to nine digits, else 0."""
    return F.when(dur.rlike(r"\A[0-9]{1,9}\z"), dur.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def entrance_conversion_daily(wide: DataFrame) -> DataFrame:
    """Per day and content entrance: viewing devices, those that played after their first view, and play time."""
    view, play = F.col("ltype") == "view", F.col("ltype") == "play"
    rows = device_rows(wide).where(view | play).select(
        utc_date(F.col("eventtime")).alias("day"), "entrance", "uuid", "ltype", "eventtime", play_seconds(F.col("dur")).alias("dur"), *RECORD
    )
    devices = rows.dropDuplicates(RECORD).groupBy("day", "entrance", "uuid").agg(
        F.min(F.when(view, F.col("eventtime"))).alias("first_view"),
        F.max(F.when(play, F.col("eventtime"))).alias("last_play"),
        F.count_if(play).alias("plays"),
        F.sum(F.when(play, F.col("dur")).otherwise(0)).alias("play_time"),
    )
    return (
        devices.groupBy("day", "entrance")
        .agg(
            F.count("first_view").alias("viewers"),
            F.count_if(F.col("last_play") >= F.col("first_view")).alias("converted"),
            F.sum("plays").alias("plays"),
            F.sum("play_time").alias("play_time"),
        )
        .select("day", "entrance", "viewers", "converted", F.try_divide("converted", "viewers").alias("rate"), "plays", "play_time")
    )


def title_ranking_daily(wide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles played longest per day and content entrance; ties go to more plays, then to the smaller ``vid``.

    Spark cuts each group to its first ``k`` titles before the shuffle for the ranking.
    """
    rows = device_rows(wide).where((F.col("ltype") == "play") & (F.col("vid") != "-"))
    rows = rows.select(utc_date(F.col("eventtime")).alias("day"), "entrance", "vid", "uuid", play_seconds(F.col("dur")).alias("dur"), *RECORD)
    devices = rows.dropDuplicates(RECORD).groupBy("day", "entrance", "vid", "uuid").agg(F.sum("dur").alias("dur"), F.count(F.lit(1)).alias("plays"))
    titles = devices.groupBy("day", "entrance", "vid").agg(
        F.sum("dur").alias("play_time"), F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("devices")
    )
    order = Window.partitionBy("day", "entrance").orderBy(F.desc("play_time"), F.desc("plays"), "vid")
    ranked = titles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("day", "entrance", "rank", "vid", "play_time", "plays", "devices")


def error_impact_daily(wide: DataFrame) -> DataFrame:
    """Per day, client version and error code: errors, devices hit, and their share of the version's devices.

    Each row counts for its version, and an error row for its code too, so
    both kinds of distinct devices come from one read.
    """
    error = F.struct("code", F.struct(*RECORD).alias("record"))
    none = F.lit(None).cast("struct<code:string,record:struct<topic:string,partition:int,offset:bigint>>")
    rows = device_rows(wide).select(
        utc_date(F.col("eventtime")).alias("day"), "ver", "uuid",
        F.explode(F.when(F.col("ltype") == "error", F.array(none, error)).otherwise(F.array(none))).alias("error"),
    )
    group = ["day", "ver", F.col("error").isNotNull().alias("is_error"), F.col("error.code").alias("code")]
    devices = rows.groupBy(*group, "uuid").agg(F.count_distinct("error.record").alias("errors"))
    counted = devices.groupBy("day", "ver", "is_error", "code").agg(F.sum("errors").alias("errors"), F.count(F.lit(1)).alias("devices"))
    active = F.max(F.when(~F.col("is_error"), F.col("devices"))).over(Window.partitionBy("day", "ver"))  # one row per code
    return counted.withColumn("active_devices", active).where("is_error").select(
        "day", "ver", "code", "errors", "devices", "active_devices", (F.col("devices") / F.col("active_devices")).alias("share")
    )


def home_region_users(wide: DataFrame) -> DataFrame:
    """Devices by home: the place with most of a device's rows, unlocated rows counting only when there are no others.

    Ties go to the least country, province and city.
    """
    place = ["country", "province", "city"]
    visits = device_rows(wide).groupBy("uuid", *place).agg(F.count(F.lit(1)).alias("rows"))
    preferred = F.struct((F.col("country") == "-").alias("unlocated"), (-F.col("rows")).alias("fewer"), *place)
    homes = visits.groupBy("uuid").agg(F.min(preferred).alias("home"))
    return homes.groupBy(*[F.col(f"home.{c}").alias(c) for c in place]).agg(F.count(F.lit(1)).alias("users"))


def session_length_quantiles(wide: DataFrame, gap_us: int = SESSION_GAP_US, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length in seconds per app.

    A session spans all apps and counts with its whole length for each of them.
    """
    slots = session_slots(wide, gap_us, F.collect_set("appkey").alias("apps"))
    sessions = slots.groupBy("uuid", "session").agg(
        ((F.max("hi") - F.min("lo")) / F.lit(1e6)).alias("length"), F.array_distinct(F.flatten(F.collect_list("apps"))).alias("apps")
    )
    lengths = sessions.select(F.explode("apps").alias("appkey"), "length")
    found = lengths.groupBy("appkey").agg(
        F.count(F.lit(1)).alias("sessions"), F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("p")
    )
    return found.select("appkey", "sessions", *[F.get("p", i).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# Reference SQL (DuckDB dialect) over ``wide`` of ``parse.WIDE_EVENTS_SQL``, with the
# payload fields ``dur`` and ``code`` added to it (session zone UTC).
_ONCE = """(SELECT * FROM wide WHERE status = 'ok' AND uuid <> '-'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)"""

ENTRANCE_CONVERSION_DAILY_SQL = f"""
, devices AS (
  SELECT CAST(eventtime AS DATE) AS day, entrance, uuid,
         min(eventtime) FILTER (WHERE ltype = 'view') AS first_view, max(eventtime) FILTER (WHERE ltype = 'play') AS last_play,
         count(*) FILTER (WHERE ltype = 'play') AS plays,
         coalesce(sum(CASE WHEN regexp_full_match(dur, '[0-9]{{1,9}}') THEN CAST(dur AS BIGINT) ELSE 0 END)
                  FILTER (WHERE ltype = 'play'), 0) AS play_time
  FROM {_ONCE} WHERE ltype IN ('view', 'play') GROUP BY ALL
)
SELECT day, entrance, count(first_view) AS viewers, count(*) FILTER (WHERE last_play >= first_view) AS converted,
       count(*) FILTER (WHERE last_play >= first_view) / nullif(count(first_view), 0) AS rate,
       CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(play_time) AS BIGINT) AS play_time
FROM devices GROUP BY day, entrance
"""

ERROR_IMPACT_DAILY_SQL = f"""
, once AS (SELECT *, CAST(eventtime AS DATE) AS day FROM {_ONCE}),
active AS (SELECT day, ver, count(DISTINCT uuid) AS active_devices FROM once GROUP BY ALL)
SELECT day, ver, code, count(*) AS errors, count(DISTINCT uuid) AS devices, any_value(active_devices) AS active_devices,
       count(DISTINCT uuid) / any_value(active_devices) AS share
FROM once JOIN active USING (day, ver) WHERE ltype = 'error' GROUP BY day, ver, code
"""

HOME_REGION_USERS_SQL = """
, visits AS (
  SELECT uuid, country, province, city, count(*) AS n FROM wide WHERE status = 'ok' AND uuid <> '-' GROUP BY ALL
), homes AS (
  SELECT * FROM visits
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY country = '-', n DESC, country, province, city) = 1
)
SELECT country, province, city, count(*) AS users FROM homes GROUP BY ALL
"""
