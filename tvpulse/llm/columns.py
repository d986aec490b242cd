"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.sinks.workspace import new_workdir

#: Splits text into words: space and the control characters 9 to 13.
WORD_BREAK = r"[\x20\x09-\x0D]+"

#: Largest table sent to every task; larger ones are joined by a shuffle.
BROADCAST_BYTES = 64 << 20

#: Drops a query's shuffle files at its end instead of when the JVM next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_BREAK, -1), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(values: Column) -> Column:
    """Sum of an array of whole numbers as a long."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """``df`` marked for broadcast when its rows, of ``row_bytes`` each, fit into ``BROADCAST_BYTES``."""
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then reuse the rows without computing them again, survive lost
    executors, and are planned with the real size of the data. The shuffle files
    behind the rows are dropped once these are written.
    """
    spark = df.sparkSession
    path = new_workdir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def with_text(rows: DataFrame, docs: DataFrame, text: Column, changed: Column) -> DataFrame:
    """The columns of ``docs`` from the struct ``doc`` of ``rows``, with a new ``text``; ``n_chars`` follows it where ``changed``."""
    now = {"text": text}
    if "n_chars" in docs.columns:
        size = F.length(text).cast(docs.schema["n_chars"].dataType)
        now["n_chars"] = F.when(changed, size).otherwise(F.col("doc.n_chars"))
    return rows.select(*[now.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
