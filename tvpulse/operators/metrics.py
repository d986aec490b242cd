"""Windowed counts and rankings over the wide event table.

All counts are algebraic, so Spark aggregates partially before the shuffle:
a hot app key or place only ships one partial count per task. Windows are
half-open and aligned to the epoch; ``window()`` works on instants, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.functions.timecols import utc_date, utc_hour, utc_instant



def _ok() -> Column:
    """Rows that parsed cleanly."""
    return F.col("status") == "ok"


def _windowed(df: DataFrame, ts: str, size: str, slide: str | None, keys: list[str]) -> DataFrame:
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return df.groupBy(w.alias("w"), *keys)


def _flat(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    return df.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, measure
    )


def active_by_app(wide: DataFrame) -> DataFrame:
    """Rows per app in one-minute tumbling windows; failed records form the NULL app."""
    counted = _windowed(wide, "eventtime", "1 minute", None, ["appkey"]).count()
    return _flat(counted, ["appkey"], "count")


def distinct_records_by_app(wide: DataFrame) -> DataFrame:
    """Distinct bus records per app in one-minute windows (repeated deliveries once)."""
    counted = _windowed(wide, "eventtime", "1 minute", None, ["appkey"]).agg(
        F.count_distinct("topic", "partition", "offset").alias("count")
    )
    return _flat(counted, ["appkey"], "count")


def geo_distribution(wide: DataFrame) -> DataFrame:
    """Rows per app, province and city in five-minute windows sliding by two."""
    keys = ["appkey", "province", "city"]
    counted = _windowed(wide, "eventtime", "5 minutes", "2 minutes", keys).count()
    return _flat(counted, keys, "count")


def behaviour_counts(wide: DataFrame) -> DataFrame:
    """Good rows per app and event type in one-minute windows."""
    keys = ["appkey", "ltype"]
    counted = _windowed(wide.where(_ok()), "eventtime", "1 minute", None, keys).count()
    return _flat(counted, keys, "count")


def entrance_views(wide: DataFrame, field: str = "entrance", predicate: Column | None = None) -> DataFrame:
    """Views per content entrance in five-minute tumbling windows.

    ``field`` names the entrance column and ``predicate`` selects view
    events (default: ``ltype = 'view'``).
    """
    pred = predicate if predicate is not None else F.col("ltype") == "view"
    rows = wide.where(_ok() & pred).select("eventtime", F.col(field).alias("entrance"))
    counted = _windowed(rows, "eventtime", "5 minutes", None, ["entrance"]).agg(F.count(F.lit(1)).alias("views"))
    return _flat(counted, ["entrance"], "views")


def rank_entrances(views: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` entrances per window by views, ties broken by entrance text."""
    order = Window.partitionBy("window_start").orderBy(F.desc("views"), F.asc("entrance"))
    ranked = views.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "window_start", "window_end", "entrance", "views", "rank"
    )


def parse_status_by_minute(parsed: DataFrame) -> DataFrame:
    """Records per minute of record time and parse status."""
    counted = _windowed(parsed, "timestamp", "1 minute", None, ["status"]).count()
    return _flat(counted, ["status"], "count")


def app_minute_dense(wide: DataFrame, start: str, end: str) -> DataFrame:
    """Per-minute good-row counts for every app over ``[start, end)``, zeros included.

    Each app's sparse counts are gathered into one map of at most the
    range's number of minutes (bounded by the range, not by the data), and
    the full minute grid is generated from it, so the input is parsed once
    and no join or cross join is needed.
    """
    lo, hi = utc_instant(start), utc_instant(end)
    rows = wide.where(_ok() & (F.col("eventtime") >= lo) & (F.col("eventtime") < hi))
    counts = _windowed(rows, "eventtime", "1 minute", None, ["appkey"]).count()
    per_app = counts.groupBy("appkey").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("w.start"), F.col("count")))).alias("by_minute")
    )
    minutes = F.sequence(lo, hi - F.expr("INTERVAL 1 MINUTE"), F.expr("INTERVAL 1 MINUTE"))
    grid = per_app.select("appkey", "by_minute", F.explode(minutes).alias("minute"))
    return grid.select(
        "minute",
        "appkey",
        F.coalesce(F.try_element_at("by_minute", F.col("minute")), F.lit(0)).cast("bigint").alias("count"),
    )


def moving_average(dense: DataFrame, minutes: int = 5) -> DataFrame:
    """Trailing mean over the last ``minutes`` minutes of each app's series."""
    trailing = Window.partitionBy("appkey").orderBy("minute").rowsBetween(-(minutes - 1), 0)
    return dense.select("minute", "appkey", "count", F.avg("count").over(trailing).alias("avg5"))


def geo_rollup_hourly(wide: DataFrame) -> DataFrame:
    """Hourly good rows by country, province and city with every subtotal."""
    rows = wide.where(_ok()).select(utc_hour(F.col("eventtime")).alias("hour_start"), "country", "province", "city")
    rolled = rows.rollup("hour_start", "country", "province", "city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.grouping("hour_start").alias("g_h"),
        (3 - F.grouping("country") - F.grouping("province") - F.grouping("city")).alias("level"),
    )
    return rolled.where(F.col("g_h") == 0).select(
        "hour_start", F.col("level").cast("int").alias("level"), "country", "province", "city", "rows"
    )


def isp_share_hourly(wide: DataFrame) -> DataFrame:
    """Each ISP's share of the good rows of every hour."""
    rows = wide.where(_ok()).select(utc_hour(F.col("eventtime")).alias("hour_start"), "isp")
    counted = rows.groupBy("hour_start", "isp").agg(F.count(F.lit(1)).alias("rows"))
    hour = Window.partitionBy("hour_start")
    return counted.withColumn("share", F.col("rows") / F.sum("rows").over(hour))


def top_cities_per_app(wide: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities sending most good rows per app and day."""
    rows = wide.where(_ok()).select(utc_date(F.col("eventtime")).alias("day"), "appkey", "province", "city")
    counted = rows.groupBy("day", "appkey", "province", "city").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("day", "appkey").orderBy(F.desc("rows"), "province", "city")
    ranked = counted.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("day", "appkey", "rank", "province", "city", "rows")


def ltype_mix_daily(wide: DataFrame) -> DataFrame:
    """Event type counts per app and day, with their share of the app's day."""
    rows = wide.where(_ok()).select(utc_date(F.col("eventtime")).alias("day"), "appkey", "ltype")
    counted = rows.groupBy("day", "appkey", "ltype").agg(F.count(F.lit(1)).alias("rows"))
    app_day = Window.partitionBy("day", "appkey")
    return counted.withColumn("share", F.col("rows") / F.sum("rows").over(app_day))


def net_mix_daily(wide: DataFrame) -> DataFrame:
    """Good rows per network type, app and day, with their share of the app's day."""
    rows = wide.where(_ok()).select(utc_date(F.col("eventtime")).alias("day"), "appkey", "net")
    counted = rows.groupBy("day", "appkey", "net").agg(F.count(F.lit(1)).alias("rows"))
    app_day = Window.partitionBy("day", "appkey")
    return counted.withColumn("share", F.col("rows") / F.sum("rows").over(app_day))


# Reference SQL (DuckDB dialect) for the jobs above, over the wide table of
# ``parse.WIDE_EVENTS_SQL``. Times are epoch microseconds turned back into
# instants; DuckDB's session zone must be UTC for the date and hour columns.
def _minute(us: str, size_min: int) -> str:
    return f"to_timestamp(({us}) // {size_min * 60_000_000} * {size_min * 60})"


ACTIVE_BY_APP_SQL = f"""
SELECT {_minute("epoch_us(eventtime)", 1)} AS window_start,
       {_minute("epoch_us(eventtime)", 1)} + INTERVAL 1 MINUTE AS window_end, appkey, count(*) AS "count"
FROM wide GROUP BY ALL
"""

GEO_DISTRIBUTION_SQL = """
, slid AS (
  SELECT *, (epoch_us(eventtime) // 120000000 - unnest(range(3))) * 120000000 AS start_us FROM wide
)
SELECT to_timestamp(start_us // 1000000) AS window_start, to_timestamp(start_us // 1000000 + 300) AS window_end,
       appkey, province, city, count(*) AS "count"
FROM slid WHERE start_us + 300000000 > epoch_us(eventtime)
GROUP BY ALL
"""

BEHAVIOUR_COUNTS_SQL = f"""
SELECT {_minute("epoch_us(eventtime)", 1)} AS window_start,
       {_minute("epoch_us(eventtime)", 1)} + INTERVAL 1 MINUTE AS window_end, appkey, ltype, count(*) AS "count"
FROM wide WHERE status = 'ok' GROUP BY ALL
"""

ENTRANCE_VIEWS_SQL = f"""
SELECT {_minute("epoch_us(eventtime)", 5)} AS window_start,
       {_minute("epoch_us(eventtime)", 5)} + INTERVAL 5 MINUTE AS window_end, entrance, count(*) AS views
FROM wide WHERE status = 'ok' AND ltype = 'view' GROUP BY ALL
"""

ENTRANCE_RANKING_SQL = f"""
, views AS ({ENTRANCE_VIEWS_SQL})
SELECT window_start, window_end, entrance, views, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, entrance) AS rank FROM views
) WHERE rank <= 3
"""

PARSE_STATUS_BY_MINUTE_SQL = f"""
SELECT {_minute("epoch_us(eventtime)", 1)} AS window_start,
       {_minute("epoch_us(eventtime)", 1)} + INTERVAL 1 MINUTE AS window_end, status, count(*) AS "count"
FROM wide GROUP BY ALL
"""

ISP_SHARE_HOURLY_SQL = f"""
, counted AS (
  SELECT {_minute("epoch_us(eventtime)", 60)} AS hour_start, isp, count(*) AS rows
  FROM wide WHERE status = 'ok' GROUP BY ALL
)
SELECT hour_start, isp, rows, rows / sum(rows) OVER (PARTITION BY hour_start) AS share FROM counted
"""

TOP_CITIES_PER_APP_SQL = """
, counted AS (
  SELECT CAST(eventtime AS DATE) AS day, appkey, province, city, count(*) AS rows
  FROM wide WHERE status = 'ok' GROUP BY ALL
)
SELECT day, appkey, CAST(rank AS INTEGER) AS rank, province, city, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY day, appkey ORDER BY rows DESC, province, city) AS rank FROM counted
) WHERE rank <= 5
"""

LTYPE_MIX_DAILY_SQL = """
, counted AS (
  SELECT CAST(eventtime AS DATE) AS day, appkey, ltype, count(*) AS rows
  FROM wide WHERE status = 'ok' GROUP BY ALL
)
SELECT day, appkey, ltype, rows, rows / sum(rows) OVER (PARTITION BY day, appkey) AS share FROM counted
"""

NET_MIX_DAILY_SQL = """
, counted AS (
  SELECT CAST(eventtime AS DATE) AS day, appkey, net, count(*) AS rows
  FROM wide WHERE status = 'ok' GROUP BY ALL
)
SELECT day, appkey, net, rows, rows / sum(rows) OVER (PARTITION BY day, appkey) AS share FROM counted
"""

GEO_ROLLUP_HOURLY_SQL = f"""
, hours AS (SELECT {_minute("epoch_us(eventtime)", 60)} AS hour_start, country, province, city FROM wide WHERE status = 'ok')
SELECT hour_start, CAST(3 - grouping(country) - grouping(province) - grouping(city) AS INTEGER) AS level,
       country, province, city, count(*) AS rows
FROM hours GROUP BY hour_start, ROLLUP (country, province, city)
"""

APP_MINUTE_DENSE_SQL = """
, counts AS (
  SELECT to_timestamp(epoch_us(eventtime) // 60000000 * 60) AS minute, appkey, count(*) AS "count"
  FROM wide
  WHERE status = 'ok' AND eventtime >= TIMESTAMPTZ '2027-01-04 00:00:00+00' AND eventtime < TIMESTAMPTZ '2027-01-06 00:00:00+00'
  GROUP BY ALL
), grid AS (
  SELECT appkey, unnest(generate_series(TIMESTAMPTZ '2027-01-04 00:00:00+00', TIMESTAMPTZ '2027-01-05 23:59:00+00',
                                        INTERVAL 1 MINUTE)) AS minute
  FROM (SELECT DISTINCT appkey FROM counts)
), dense AS (
  SELECT g.minute, g.appkey, coalesce(c."count", 0) AS "count"
  FROM grid g LEFT JOIN counts c ON g.minute = c.minute AND g.appkey = c.appkey
)
"""

APP_MINUTE_DENSE_SELECT_SQL = APP_MINUTE_DENSE_SQL + """
SELECT minute, appkey, "count" FROM dense
"""

APP_MOVING_AVERAGE_SQL = APP_MINUTE_DENSE_SQL + """
SELECT minute, appkey, "count",
       avg("count") OVER (PARTITION BY appkey ORDER BY minute ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg5
FROM dense
"""
