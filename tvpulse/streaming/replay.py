"""Staging bus records as ordered files for offline streams.

The file stream source takes files oldest first, so the order and size of
staged files decide what each micro-batch sees. Two layouts are offered:

* two halves split at the middle of the record time span, written one after
  the other, to stop a query between them and resume it from its checkpoint;
  no record of the second half is older than the first half's watermark;
* capped chunks in offset order, one file each, for a replay that must never
  put more than a given number of records into one micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_halves(spark: SparkSession, records: DataFrame, folder: str) -> list[Callable[[], None]]:
    """Two writers, each appending one time-ordered half of ``records`` to ``folder``."""
    bounds = records.agg(
        F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi")
    ).first()
    middle = F.timestamp_micros(F.lit((bounds["lo"] + bounds["hi"]) // 2))
    halves = [records.where(F.col("timestamp") < middle), records.where(F.col("timestamp") >= middle)]

    def writer(part: DataFrame) -> Callable[[], None]:
        return lambda: part.write.mode("append").parquet(folder)

    return [writer(h) for h in halves]


def chunked_blocks(records: DataFrame, cap: int, bits: int = 16) -> tuple[int, list[tuple[int, int]]]:
    """Blocks of ``2**bits`` offsets, in order, with the chunk each belongs to; no chunk exceeds ``cap`` records.

    Consecutive blocks are packed greedily. While a block is too full for the cap,
    the block size is halved; the final ``bits`` are returned first.
    """
    while True:
        hist = (
            records.where("offset is not null")
            .groupBy(F.shiftright("offset", bits).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("b")
            .collect()
        )
        if not hist or max(r["n"] for r in hist) <= cap:
            break
        if bits == 0:
            raise ValueError(f"more than {cap} records share one offset")
        bits -= 1
    blocks: list[tuple[int, int]] = []
    chunk, size = 0, 0
    for row in hist:
        if size + row["n"] > cap:
            chunk, size = chunk + 1, 0
        size += row["n"]
        blocks.append((row["b"], chunk))
    return bits, blocks


def offset_chunks(records: DataFrame, cap: int, bits: int = 16) -> list[tuple[int, int]]:
    """Inclusive offset ranges, in order, each holding at most ``cap`` records."""
    bits, blocks = chunked_blocks(records, cap, bits)
    ranges: dict[int, tuple[int, int]] = {}
    for block, chunk in blocks:
        start, _ = ranges.get(chunk, (block << bits, 0))
        ranges[chunk] = start, (block + 1 << bits) - 1
    return list(ranges.values())


def stage_capped(spark: SparkSession, records: DataFrame, folder: str, cap: int) -> int:
    """Write ``records`` as one file per offset chunk, oldest chunk first.

    One pass over ``records`` sorts them into chunks beside ``folder``. Each chunk is
    then copied into ``folder`` in its turn, so no record is read once per chunk.
    """
    bits, blocks = chunked_blocks(records, cap)
    if not blocks:
        return 0
    chunk_of = F.broadcast(spark.createDataFrame(blocks, "block long, chunk long"))
    dealt = records.join(chunk_of, F.shiftright("offset", bits) == F.col("block")).drop("block")
    dealt.repartition("chunk").write.partitionBy("chunk").parquet(f"{folder}_chunks")
    count = blocks[-1][1] + 1
    for chunk in range(count):
        part = spark.read.schema(records.schema).parquet(f"{folder}_chunks/chunk={chunk}")
        part.coalesce(1).write.mode("append").parquet(folder)
    return count
