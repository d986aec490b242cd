"""Collecting Spark results as plain, time-zone free Python values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType


def plain(df: DataFrame) -> list[dict]:
    """Rows as dicts; timestamps as epoch microseconds, dates as ISO text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [r.asDict(recursive=True) for r in df.select(*cols).collect()]


def micros(text: str) -> int:
    """Epoch microseconds of a UTC ``YYYY-MM-DD HH:MM[:SS]`` text."""
    from datetime import datetime, timezone

    t = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond
