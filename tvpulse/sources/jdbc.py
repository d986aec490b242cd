"""Configuration and serving tables kept in a relational database.

Job configuration rows and serving tables may live in a database reached
over JDBC. Spark's JDBC source reads them; a key filter written on the
DataFrame is pushed into the database query, so looking up one job reads one
row. The driver class must be on the classpath of the session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    key_column: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Read ``table``, whole or only the rows whose ``key_column`` equals ``key``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for name, value in (properties or {}).items():
        reader = reader.option(name, value)
    df = reader.load()
    if key_column is not None:
        df = df.where(F.col(key_column) == F.lit(key))
    return df
