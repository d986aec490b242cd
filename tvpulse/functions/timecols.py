"""Time-zone independent calendar columns.

Beacon times are instants; days and hours are always UTC. These helpers work
on microseconds since the epoch so the answer never depends on the session
time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def truncate_us(ts: Column, unit_us: int) -> Column:
    """Instant rounded down to a multiple of ``unit_us`` since the epoch."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_hour(ts: Column) -> Column:
    return truncate_us(ts, HOUR_US)


def utc_instant(text: str) -> Column:
    """Literal instant for a ``YYYY-MM-DD[ HH:MM[:SS]]`` text read as UTC."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))
