"""Summaries of devices that can be merged in any order: the device registry and daily sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tvpulse.functions.timecols import utc_date
from tvpulse.operators.users import device_rows

REGISTRY_FIELDS = ("ver", "net", "country", "province", "city")
REGISTRY_KEY = ("appkey", "uuid")
_LATEST = "eventtime timestamp, topic string, partition int, offset long, " + ", ".join(f"{f} string" for f in REGISTRY_FIELDS)
REGISTRY_SCHEMA = f"appkey string, uuid string, first_seen timestamp, latest struct<{_LATEST}>"

DAYS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}
SKETCH_BITS = 12  #: 4096 registers: a standard error of about 1.6 %


def registry_rows(wide: DataFrame) -> DataFrame:
    """Every good device record as a row to merge into the registry."""
    latest = F.struct("eventtime", "topic", "partition", "offset", *REGISTRY_FIELDS)
    return device_rows(wide).select(*REGISTRY_KEY, F.col("eventtime").alias("first_seen"), latest.alias("latest"))


def registered_devices(table: MergedTable) -> DataFrame:
    """The registry as plain columns."""
    return table.read().select(
        *REGISTRY_KEY, "first_seen", F.col("latest.eventtime").alias("last_seen"), *[f"latest.{f}" for f in REGISTRY_FIELDS]
    )


def daily_sketches(wide: DataFrame) -> DataFrame:
    """Sketches of the devices in ``wide``, to merge into those of their own days."""
    rows = device_rows(wide).select(utc_date(F.col("eventtime")).alias("day"), "appkey", "uuid")
    return rows.groupBy("day", "appkey").agg(F.hll_sketch_agg("uuid", F.lit(SKETCH_BITS)).alias("devices"))


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimated distinct devices per app in the 1, 7 and 30 days ending with each day.

    Days run from the first to the last with any device; an app has a row while it
    has a device within the longest period.
    """
    last = sketches.agg(F.max("day").alias("last"))  # one row
    longest = max(DAYS.values())
    ends = F.sequence(F.col("day"), F.least(F.date_add("day", longest - 1), F.col("last")))
    counted = sketches.join(F.broadcast(last)).select(F.explode(ends).alias("end"), "day", "appkey", "devices")
    recent = lambda days: F.when(F.date_diff("end", "day") < days, F.col("devices"))
    users = lambda days: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(recent(days))), F.lit(0)).cast("bigint")
    return counted.groupBy(F.col("end").alias("day"), "appkey").agg(*[users(days).alias(name) for name, days in DAYS.items()])
