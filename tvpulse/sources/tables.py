"""Readers for the beacon workload's stored tables.

Tables are Parquet, one dataset per name under a base folder. Readers return
lazy DataFrames: column selection and filters written later reach the Parquet
scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENVELOPES = "beacon_envelopes"
IP_LINES = "ip_area_lines"
CONFIGS = "stream_configs"
ACTIVE_STORE = "tv_active_counts"
POSITION_STORE = "tv_position_counts"

# Records as delivered by the message bus.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_envelopes(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(base, ENVELOPES))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than task slots over all slots.

    Parsing costs far more CPU per byte than reading, and a small file of a
    single row group is read by one task. Large inputs already have many
    more splits than slots and are returned unchanged, without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
