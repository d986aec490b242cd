"""Ordered scans that stay distributed.

A running maximum over an ordered group is usually written as a window
``partitionBy(group).orderBy(key)``, which sends a whole group to one task.
Here the order key is cut into fixed blocks: each block is scanned on its own,
and only one summary row per block crosses to the block-level scan. A group
that holds a third of the data is therefore spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prior_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block_bits: int = 16,
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over earlier rows of the group.

    Earlier means a strictly smaller ``order_col``, which must be a unique,
    non-negative integer within a group. The first row of a group gets NULL.
    A block spans ``2**block_bits`` order values, so no block holds more rows
    than that.
    """
    blk = "__blk"
    keyed = df.withColumn(blk, F.shiftright(F.col(order_col), block_bits))
    within = Window.partitionBy(*group_cols, blk).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    keyed = keyed.withColumn("__in_block", F.max(value_col).over(within))

    summary = keyed.groupBy(*group_cols, blk).agg(F.max(value_col).alias("__blk_max"))
    across = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*group_cols, blk, F.max("__blk_max").over(across).alias("__before"))

    joined = keyed.join(summary, on=[*group_cols, blk], how="left")
    return joined.withColumn(out_col, F.greatest("__in_block", "__before")).drop(
        blk, "__in_block", "__before"
    )
