"""Feed health checks: repeated deliveries, offset gaps, late records, clocks
and location coverage.

A bus record is identified by ``(topic, partition, offset)``; repeated
deliveries are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.functions.timecols import utc_date
from tvpulse.operators.scan import prior_max
from tvpulse.sources.ip_ranges import PLACE_COLUMNS, RangeTable, attach_location

IDENTITY = ["topic", "partition", "offset"]
LATE_AFTER_US = 60_000_000

# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM beacon_envelopes
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

DEDUPED_ENVELOPES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM beacon_envelopes
"""

OFFSET_GAPS_SQL = """
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS copies
  FROM beacon_envelopes
  GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS records, max("offset") - min("offset") + 1 - count(*) AS missing,
       sum(copies) - count(*) AS extra_copies
FROM per_offset
GROUP BY topic, "partition"
"""

LATE_ARRIVALS_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM beacon_envelopes
), scanned AS (
  SELECT *, max(epoch_us("timestamp")) OVER (
      PARTITION BY topic, "partition" ORDER BY "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
  FROM records
)
SELECT topic, "partition", "offset", "timestamp" AS eventtime, prior_us - epoch_us("timestamp") AS lag_us
FROM scanned
WHERE prior_us - epoch_us("timestamp") > 60000000
"""

EXACT_ACTIVE_BY_APP_SQL = """
, records AS (SELECT DISTINCT topic, "partition", "offset", eventtime, appkey FROM wide)
SELECT to_timestamp(epoch_us(eventtime) // 60000000 * 60) AS window_start,
       to_timestamp(epoch_us(eventtime) // 60000000 * 60 + 60) AS window_end, appkey, count(*) AS "count"
FROM records GROUP BY ALL
"""

CLIENT_BACKLOG_SQL = """
, rows AS (
  SELECT CAST(eventtime AS DATE) AS day, appkey, epoch_us(eventtime) - epoch_us(itime) AS skew,
         itime < TIMESTAMPTZ '2000-01-01 00:00:00+00' AS unset
  FROM wide WHERE status = 'ok'
)
SELECT day, appkey, count(*) AS rows, count(*) FILTER (WHERE unset) AS unset_clock,
       count(*) FILTER (WHERE NOT unset AND skew < -60000000) AS ahead,
       count(*) FILTER (WHERE NOT unset AND skew > 600000000) AS backlog
FROM rows GROUP BY ALL
"""

UNLOCATED_IPS_SQL = """
SELECT ip, any_value(ip_num) AS ip_num, count(*) AS rows, min(eventtime) AS first_seen, max(eventtime) AS last_seen
FROM located WHERE well_formed AND ip_num IS NOT NULL AND r_country IS NULL
GROUP BY ip
"""

LOCATION_OVERRIDES_SQL = """
, sent AS (
  SELECT topic, "partition", "offset", q_appkey AS appkey,
         unnest(['country', 'province', 'city', 'isp']) AS field,
         unnest([r_country, r_province, r_city, r_isp]) AS geo,
         unnest([q_country, q_province, q_city, q_isp]) AS sent
  FROM located WHERE valid
)
SELECT topic, "partition", "offset", appkey, field, coalesce(geo, '-') AS located, sent
FROM sent WHERE sent IS NOT NULL
"""

APPKEY_GATE_SQL = """
SELECT topic, "partition", "offset", status, status <> 'ok' AS gated, appkey FROM wide
"""


def duplicate_deliveries(envelopes: DataFrame) -> DataFrame:
    """Identities delivered more than once, with their number of copies."""
    counted = envelopes.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def dedupe_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per identity; copies are equal, so any copy is the record."""
    return envelopes.dropDuplicates(IDENTITY)


def offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, missing offsets, extra copies.

    Distinct offsets are counted in two steps (per offset, then per
    partition), so one busy partition still spreads over many tasks.
    """
    per_offset = envelopes.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("copies"))
    stats = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").alias("rows"),
    )
    return stats.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "records",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("extra_copies"),
    )


def late_arrivals(envelopes: DataFrame, late_us: int = LATE_AFTER_US) -> DataFrame:
    """Records more than ``late_us`` behind the latest earlier record of their partition."""
    records = dedupe_envelopes(envelopes.select(*IDENTITY, "timestamp")).withColumn(
        "ts_us", F.unix_micros("timestamp")
    )
    scanned = prior_max(records, ["topic", "partition"], "offset", "ts_us", "prior_us")
    lag = F.col("prior_us") - F.col("ts_us")
    return scanned.where(lag > late_us).select(
        *IDENTITY, F.col("timestamp").alias("eventtime"), lag.alias("lag_us")
    )


def client_backlog(wide: DataFrame) -> DataFrame:
    """Per app and day: rows, unset client clocks, clocks ahead and offline backlog."""
    rows = wide.where(F.col("status") == "ok").select(
        utc_date(F.col("eventtime")).alias("day"),
        "appkey",
        (F.unix_micros("eventtime") - F.unix_micros("itime")).alias("skew_us"),
        (F.unix_micros("itime") < F.lit(946_684_800_000_000)).alias("unset"),
    )
    set_clock = ~F.col("unset")
    return rows.groupBy("day", "appkey").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("unset")).alias("unset_clock"),
        F.count_if(set_clock & (F.col("skew_us") < -60_000_000)).alias("ahead"),
        F.count_if(set_clock & (F.col("skew_us") > 600_000_000)).alias("backlog"),
    )


def located(parsed: DataFrame, ranges: RangeTable) -> DataFrame:
    """Well-formed records with a numeric IP and the range found for it."""
    rows = parsed.where(F.col("well_formed") & F.col("ip_num").isNotNull())
    return attach_location(rows, "ip_num", ranges)


def unlocated_ips(parsed: DataFrame, ranges: RangeTable) -> DataFrame:
    """Client addresses no range covers, with their traffic and time span."""
    misses = located(parsed, ranges).where(F.col("geo_country").isNull())
    return misses.groupBy("ip").agg(
        F.first("ip_num").alias("ip_num"),
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def location_overrides(parsed: DataFrame, ranges: RangeTable) -> DataFrame:
    """One row per record and place field whose query parameter is present."""
    rows = parsed.where(F.col("valid"))
    sent = F.array(
        *[
            F.struct(F.lit(c).alias("field"), F.col("q_" + c).alias("sent"), F.col("geo_" + c).alias("geo"))
            for c in PLACE_COLUMNS
        ]
    )
    located_rows = attach_location(rows, "ip_num", ranges)
    exploded = located_rows.select(*IDENTITY, F.col("q_appkey").alias("appkey"), F.explode(sent).alias("o"))
    return exploded.where(F.col("o.sent").isNotNull()).select(
        *IDENTITY,
        "appkey",
        F.col("o.field").alias("field"),
        F.coalesce(F.col("o.geo"), F.lit("-")).alias("located"),
        F.col("o.sent").alias("sent"),
    )
