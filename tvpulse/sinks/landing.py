"""Landing parsed beacons as files so later jobs skip parsing.

The wide table is written partitioned by ``event_date`` (UTC date of the
record time), with each record's parse status; records that fail parsing
also go to a quarantine table with their line text and reason, cut from the
landed files so the records are parsed only once. Batch landings overwrite exactly the dates they
write. Streaming landings write each micro-batch into its own ``batch=<id>``
folder with overwrite, so a replayed batch replaces its earlier copy instead
of duplicating it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tvpulse.functions.timecols import utc_date
from tvpulse.operators.parse import STATUSES


def landed_rows(parsed_wide: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Wide rows plus ``status``, ``topic``, the line of rejected records and ``event_date``.

    ``parsed_wide`` carries the wide columns plus ``status``, ``topic`` and
    ``line``. Good rows keep no line text, so the extra column costs almost
    nothing in Parquet.
    """
    return parsed_wide.select(
        *fields,
        "partition",
        "offset",
        "eventtime",
        "status",
        "topic",
        F.when(F.col("status") != "ok", F.col("line")).alias("line"),
        utc_date(F.col("eventtime")).alias("event_date"),
    )


def rejects_of(landed: DataFrame) -> DataFrame:
    """The quarantine rows of a landed table: rejected records with line and reason."""
    return landed.where(F.col("status") != "ok").select(
        "topic", "partition", "offset", F.col("line").alias("value"), "status", "event_date"
    )


def reject_rows(parsed: DataFrame) -> DataFrame:
    """Rejected records of a parse, with their line text and reason."""
    return parsed.where(F.col("status") != "ok").select("topic", "partition", "offset", F.col("line").alias("value"), "status")


def status_counts() -> list[Column]:
    """Records per parse status, to observe while the records are written."""
    return [F.count_if(F.col("status") == s).alias(s) for s in STATUSES]


def write_status_counts(spark: SparkSession, counts: Observation, path: str) -> None:
    """Store observed status counts as rows ``status``, ``records``."""
    spark.createDataFrame(list(counts.get.items()), "status string, records long").coalesce(1).write.mode("overwrite").parquet(path)


def _write_dates(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def land_batch(
    parsed_wide: DataFrame, fields: Sequence[str], wide_path: str, quarantine_path: str, dates: DataFrame
) -> None:
    """Write wide rows and rejects, replacing only the dates present.

    The records are parsed and written once. The quarantine is then cut from
    the landed files of this run's ``dates`` (a one-column ``event_date``
    frame), reading only the status column and the rejected rows.
    """
    _write_dates(landed_rows(parsed_wide, fields), wide_path)
    landed = read_landed(parsed_wide.sparkSession, wide_path)
    rejects = rejects_of(landed.join(dates, "event_date", "left_semi"))
    _write_dates(rejects, quarantine_path)
    # A date whose records are all good now has no rejects to write over its old ones.
    spark = rejects.sparkSession
    held = spark.read.schema(rejects.schema).parquet(quarantine_path).select("event_date").distinct()
    stale = held.join(dates, "event_date", "left_semi").join(rejects.select("event_date").distinct(), "event_date", "left_anti")
    nothing = spark.createDataFrame([], rejects.drop("event_date").schema)
    for row in stale.collect():  # at most one row per date of this run
        nothing.write.mode("overwrite").parquet(f"{quarantine_path}/event_date={row['event_date']}")


def land_micro_batch(
    parsed_wide: DataFrame, batch_id: int, fields: Sequence[str], wide_path: str, quarantine_path: str
) -> None:
    """Write one micro-batch into ``batch=<id>`` folders, replacing any earlier try."""
    spark = parsed_wide.sparkSession
    wide_batch = f"{wide_path}/batch={batch_id}"
    landed_rows(parsed_wide, fields).write.mode("overwrite").partitionBy("event_date").parquet(wide_batch)
    landed = spark.read.parquet(wide_batch)
    rejects_of(landed).write.mode("overwrite").partitionBy("event_date").parquet(
        f"{quarantine_path}/batch={batch_id}"
    )


def read_landed(spark: SparkSession, path: str, batched: bool = False) -> DataFrame:
    """Read a landed table; batch folders of a streaming landing are merged."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.drop("batch") if batched else df
