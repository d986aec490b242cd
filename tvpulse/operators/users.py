"""Device (``uuid``) metrics: active users, cohorts, sessions and heavy senders.

Inputs are good rows whose ``uuid`` is not ``-``. Distinct counts rely on
Spark's two-step distinct aggregation: rows are first de-duplicated on the
group key plus ``uuid`` (a shuffle spread by device), then counted with
partial aggregation, so a hot app or province never funnels its raw rows
into one task. Per-device work is pre-aggregated before any per-device
ordering, so a device sending a large share of the feed stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.functions.timecols import utc_date, utc_hour

SESSION_GAP_US = 30 * 60 * 1_000_000


def device_rows(wide: DataFrame) -> DataFrame:
    """Good rows that identify a device."""
    return wide.where((F.col("status") == "ok") & (F.col("uuid") != "-"))


def active_users_sliding(wide: DataFrame) -> DataFrame:
    """Distinct devices per app in five-minute windows sliding by one minute."""
    rows = device_rows(wide)
    counted = rows.groupBy(F.window("eventtime", "5 minutes", "1 minute").alias("w"), "appkey").agg(
        F.count_distinct("uuid").alias("users")
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "appkey", "users"
    )


def daily_active_users(wide: DataFrame) -> DataFrame:
    rows = device_rows(wide).select(utc_date(F.col("eventtime")).alias("day"), "appkey", "uuid")
    return rows.groupBy("day", "appkey").agg(F.count_distinct("uuid").alias("users"))


def hourly_active_users(wide: DataFrame) -> DataFrame:
    """Distinct devices per app by the client's own ``dt`` and ``hour`` text."""
    return device_rows(wide).groupBy("appkey", "dt", "hour").agg(F.count_distinct("uuid").alias("users"))


def province_users_daily(wide: DataFrame) -> DataFrame:
    rows = device_rows(wide).select(utc_date(F.col("eventtime")).alias("day"), "country", "province", "uuid")
    return rows.groupBy("day", "country", "province").agg(F.count_distinct("uuid").alias("users"))


def entrance_users(wide: DataFrame) -> DataFrame:
    """Distinct viewing devices per content entrance and day."""
    rows = device_rows(wide).where(F.col("ltype") == "view")
    rows = rows.select(utc_date(F.col("eventtime")).alias("day"), "entrance", "uuid")
    return rows.groupBy("day", "entrance").agg(F.count_distinct("uuid").alias("users"))


def version_adoption_daily(wide: DataFrame) -> DataFrame:
    """Distinct devices per client version and UTC day."""
    rows = device_rows(wide).select(utc_date(F.col("eventtime")).alias("day"), "ver", "uuid")
    return rows.groupBy("day", "ver").agg(F.count_distinct("uuid").alias("users"))


def _device_days(wide: DataFrame) -> DataFrame:
    """One row per app, device and UTC day with activity."""
    rows = device_rows(wide).select("appkey", "uuid", utc_date(F.col("eventtime")).alias("day"))
    return rows.distinct()


def _first_days(days: DataFrame) -> DataFrame:
    return days.groupBy("appkey", "uuid").agg(F.min("day").alias("first_day"))


def new_users_daily(wide: DataFrame) -> DataFrame:
    """Devices seen for the first time per app and day."""
    first = _first_days(_device_days(wide))
    return first.groupBy(F.col("first_day").alias("day"), "appkey").agg(F.count(F.lit(1)).alias("new_users"))


def next_day_retention(wide: DataFrame) -> DataFrame:
    """Share of each day's new devices per app active again the next day.

    One window over each device's distinct active days (at most the number
    of days in the data) finds its first day and whether the day after it is
    among them, so the input is read once.
    """
    days = _device_days(wide)
    device = Window.partitionBy("appkey", "uuid")
    marked = days.select(
        "appkey",
        "uuid",
        "day",
        F.min("day").over(device).alias("first_day"),
    )
    marked = marked.withColumn(
        "back", F.max((F.col("day") == F.date_add("first_day", 1)).cast("int")).over(device)
    )
    cohorts = marked.where(F.col("day") == F.col("first_day")).groupBy(
        F.col("first_day").alias("cohort_day"), "appkey"
    ).agg(F.count(F.lit(1)).alias("cohort_size"), F.sum("back").alias("retained"))
    return cohorts.withColumn("retained", F.col("retained").cast("bigint")).withColumn(
        "rate", F.col("retained") / F.col("cohort_size")
    )


def user_activity_summary(wide: DataFrame) -> DataFrame:
    """Rows, distinct apps, first and last time per device."""
    return device_rows(wide).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("appkey").alias("apps"),
        F.min("eventtime").alias("first_seen"),
        F.max("eventtime").alias("last_seen"),
    )


def session_slots(wide: DataFrame, gap_us: int = SESSION_GAP_US, *more: Column) -> DataFrame:
    """Each device's activity per time slot, numbered by ``session``.

    Rows are first summarised per device and slot of ``gap_us`` length, with
    ``more`` aggregates. Two rows in one slot are less than a gap apart, so a slot
    never splits; the per-device ordering then runs over at most one row per
    slot, however many rows a device sends.
    """
    us = F.unix_micros("eventtime")
    slots = (
        device_rows(wide)
        .select("*", F.floor(us / F.lit(gap_us)).alias("slot"), us.alias("us"))
        .groupBy("uuid", "slot")
        .agg(F.min("us").alias("lo"), F.max("us").alias("hi"), F.count(F.lit(1)).alias("n"), *more)
    )
    by_time = Window.partitionBy("uuid").orderBy("slot")
    starts = slots.withColumn(
        "new", F.coalesce((F.col("lo") - F.lag("hi").over(by_time) > gap_us).cast("int"), F.lit(1))
    )
    return starts.withColumn(
        "session", F.sum("new").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )


def user_sessions(wide: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions per device, split where activity pauses for more than the gap."""
    sessions = session_slots(wide, gap_us).groupBy("uuid", "session").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("events")
    )
    return sessions.select(
        "uuid",
        F.timestamp_micros("lo").alias("session_start"),
        F.timestamp_micros("hi").alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
    )


def heavy_devices(wide: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` devices by rows, ties by ``uuid``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition.
    """
    counted = device_rows(wide).groupBy("uuid").agg(F.count(F.lit(1)).alias("rows"))
    top = counted.orderBy(F.desc("rows"), F.asc("uuid")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("rows"), F.asc("uuid")))
    )
    return ranked.select("rank", "uuid", "rows")


def approx_users(wide: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct non-NULL ``uuid`` over all rows ('-' counts as one)."""
    return wide.agg(F.approx_count_distinct("uuid", rsd).alias("users"))


def approx_users_by_app_daily(wide: DataFrame, rsd: float = 0.02) -> DataFrame:
    rows = device_rows(wide).select(utc_date(F.col("eventtime")).alias("day"), "appkey", "uuid")
    return rows.groupBy("day", "appkey").agg(F.approx_count_distinct("uuid", rsd).alias("users"))


def approx_users_by_province(wide: DataFrame, rsd: float = 0.02) -> DataFrame:
    rows = device_rows(wide).select(utc_hour(F.col("eventtime")).alias("hour_start"), "country", "province", "uuid")
    return rows.groupBy("hour_start", "country", "province").agg(
        F.approx_count_distinct("uuid", rsd).alias("users")
    )


def approx_heavy_devices(wide: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Devices sending at least ``share`` of the rows, from one sketch pass.

    A frequent-items sketch (``approx_top_k``) and the row count are built in
    the same aggregation; candidates are kept when their estimate clears
    three quarters of the threshold, which separates devices above ``share``
    from those below half of it given the sketch's error bound.
    """
    k = int(2 / share)
    sketch = device_rows(wide).agg(
        F.expr(f"approx_top_k(uuid, {k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    items = sketch.select(F.explode("top").alias("t"), "n")
    return items.where(F.col("t.count") >= F.lit(0.75 * share) * F.col("n")).select(
        F.col("t.item").alias("uuid"), F.col("t.count").cast("bigint").alias("est_rows")
    )


def approx_clock_skew_quantiles(wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of record time minus client time."""
    since = F.timestamp_micros(F.lit(946_684_800_000_000))  # 2000-01-01 UTC
    rows = wide.where((F.col("status") == "ok") & (F.col("itime") >= since)).select(
        "appkey", ((F.unix_micros("eventtime") - F.unix_micros("itime")) / F.lit(1e6)).alias("skew")
    )
    q = rows.groupBy("appkey").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("skew", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return q.select("appkey", "rows", *[F.get("p", i).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# Reference SQL (DuckDB dialect) for the jobs above, over the wide table of
# ``parse.WIDE_EVENTS_SQL`` (session zone UTC).
_DEVICES = "(SELECT * FROM wide WHERE status = 'ok' AND uuid <> '-')"

ACTIVE_USERS_SLIDING_SQL = f"""
, slid AS (
  SELECT appkey, uuid, (epoch_us(eventtime) // 60000000 - unnest(range(5))) * 60000000 AS start_us FROM {_DEVICES}
)
SELECT to_timestamp(start_us // 1000000) AS window_start, to_timestamp(start_us // 1000000 + 300) AS window_end,
       appkey, count(DISTINCT uuid) AS users
FROM slid GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(eventtime AS DATE) AS day, appkey, count(DISTINCT uuid) AS users FROM {_DEVICES} GROUP BY ALL
"""

HOURLY_ACTIVE_USERS_SQL = f"""
SELECT appkey, dt, hour, count(DISTINCT uuid) AS users FROM {_DEVICES} GROUP BY ALL
"""

PROVINCE_USERS_DAILY_SQL = f"""
SELECT CAST(eventtime AS DATE) AS day, country, province, count(DISTINCT uuid) AS users FROM {_DEVICES} GROUP BY ALL
"""

ENTRANCE_USERS_SQL = f"""
SELECT CAST(eventtime AS DATE) AS day, entrance, count(DISTINCT uuid) AS users
FROM {_DEVICES} WHERE ltype = 'view' GROUP BY ALL
"""

VERSION_ADOPTION_DAILY_SQL = f"""
SELECT CAST(eventtime AS DATE) AS day, ver, count(DISTINCT uuid) AS users FROM {_DEVICES} GROUP BY ALL
"""

NEW_USERS_DAILY_SQL = f"""
, firsts AS (SELECT appkey, uuid, min(CAST(eventtime AS DATE)) AS day FROM {_DEVICES} GROUP BY ALL)
SELECT day, appkey, count(*) AS new_users FROM firsts GROUP BY ALL
"""

NEXT_DAY_RETENTION_SQL = f"""
, days AS (SELECT DISTINCT appkey, uuid, CAST(eventtime AS DATE) AS day FROM {_DEVICES}),
firsts AS (SELECT appkey, uuid, min(day) AS cohort_day FROM days GROUP BY ALL),
flagged AS (
  SELECT f.*, EXISTS (SELECT 1 FROM days d WHERE d.appkey = f.appkey AND d.uuid = f.uuid
                      AND d.day = f.cohort_day + 1) AS back
  FROM firsts f
)
SELECT cohort_day, appkey, count(*) AS cohort_size, count(*) FILTER (WHERE back) AS retained,
       count(*) FILTER (WHERE back) / count(*) AS rate
FROM flagged GROUP BY ALL
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT uuid, count(*) AS rows, count(DISTINCT appkey) AS apps, min(eventtime) AS first_seen,
       max(eventtime) AS last_seen
FROM {_DEVICES} GROUP BY uuid
"""

USER_SESSIONS_SQL = f"""
, ordered AS (
  SELECT uuid, eventtime,
         CASE WHEN epoch_us(eventtime) - lag(epoch_us(eventtime)) OVER (PARTITION BY uuid ORDER BY eventtime)
                   <= 1800000000 THEN 0 ELSE 1 END AS new
  FROM {_DEVICES}
), sessions AS (
  SELECT *, sum(new) OVER (PARTITION BY uuid ORDER BY eventtime, new DESC ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered
)
SELECT uuid, min(eventtime) AS session_start, max(eventtime) AS session_end, count(*) AS events
FROM sessions GROUP BY uuid, session
"""

HEAVY_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, uuid) AS INTEGER) AS rank, uuid, rows FROM (
  SELECT uuid, count(*) AS rows FROM {_DEVICES} GROUP BY uuid
) QUALIFY rank <= 100
"""
