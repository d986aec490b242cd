"""A reproducible shuffle of all rows into shards of equal size.

Rows are numbered 0 to N-1 and the numbers go through a keyed permutation. The
place ``p`` of a row gives its shard, ``p mod shards``, and its slot there,
``p div shards``; shards differ by at most one row and slots have no gaps. Any
row's place follows from its number, so no shuffled order is ever stored.

The permutation is a Feistel network over a grid just large enough for N: each
round shifts one grid coordinate by a hash of the other. A number that lands
in the grid but not below N goes through again (cycle walking).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
#: The grid exceeds N by less than its side. Below 256 rows that side bounds a
#: walk; above, one step leaves the surplus with a chance of 1 in sqrt(N).
WALKS = 17
BLOCKS = 4096


def permute(number: Column, count: Column, seed: int = 0) -> Column:
    """The place of ``number`` in a keyed permutation of 0 to ``count`` - 1."""
    side = F.ceil(F.sqrt(count))
    height = F.ceil(count / side)

    def turn(x: Column, k: Column) -> Column:
        low, high = x % side, F.floor(x / side)
        shifted_low = (low + F.pmod(F.xxhash64(high, k, F.lit(seed)), side)) % side + high * side
        shifted_high = low + (high + F.pmod(F.xxhash64(low, k, F.lit(seed)), height)) % height * side
        return F.when(k % 2 == 0, shifted_low).otherwise(shifted_high)

    def once(x: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), turn)

    return F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), once(number), lambda x, _: F.when(x < count, x).otherwise(once(x)))


def number_rows(df: DataFrame, key: str, ties: list[str]) -> DataFrame:
    """Add ``row_number_`` (0 to N-1) and ``row_count_``, in an order that only the rows decide.

    Rows are hashed into blocks by ``key``; each block's rows are numbered on
    their own and moved up by the rows of the blocks before it. Rows equal in
    ``key`` and ``ties`` may swap numbers.
    """
    block = F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")
    sizes = df.groupBy(block.alias("block_")).count()
    ahead = Window.orderBy("block_").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "block_",
        F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start_"),
        F.sum("count").over(Window.partitionBy()).alias("row_count_"),
    )
    inside = F.row_number().over(Window.partitionBy("block_").orderBy(key, *ties))
    return (
        df.withColumn("block_", block)
        .join(F.broadcast(starts), "block_")  # at most BLOCKS rows
        .withColumn("row_number_", F.col("start_") + inside - 1)
        .drop("block_", "start_")
    )


def shard(df: DataFrame, key: str, ties: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; nulls in ``key`` are one more value."""
    place = permute(F.col("row_number_"), F.col("row_count_"), seed)
    return (
        number_rows(df, key, ties)
        .withColumn("place_", place)
        .withColumn("shard", (F.col("place_") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("place_") / shards).cast("long"))
        .drop("place_", "row_number_", "row_count_")
    )
