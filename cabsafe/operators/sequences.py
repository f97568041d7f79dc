"""Counting along the rows of a group in order, for groups of any size.

The rows of a group are cut into blocks that follow one another. Rows are counted within their block,
and a summary with one row per block carries the counts of the earlier ones, so no task holds more than
a block of a long group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(
    rows: DataFrame, name: str, key: str, block: str, order: Sequence[Column], counted: Column | None = None
) -> DataFrame:
    """Add ``name``: how many rows of the group, up to and with this one, meet ``counted`` (default: all).

    ``block`` must rise with ``order`` within a group, and ``order`` must be total within a block. Rows
    whose key or block is NULL are left out.
    """
    counted = F.lit(True) if counted is None else counted
    within = Window.partitionBy(key, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(key, block)
        .agg(F.count_if(counted).alias("_size"))
        .select(key, block, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    )
    return (
        rows.withColumn("_within", F.count_if(counted).over(within))
        .join(carried, [key, block])
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_before", "_within")
    )
