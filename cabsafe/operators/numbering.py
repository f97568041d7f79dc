"""Gap-free row numbers over a total order, computed without a single-task window.

An unpartitioned ``row_number()`` window moves every row into one task. Here the rows are
range-partitioned on the full sort key, so even a key that holds a third of the table is spread
over many tasks; each partition is sorted and numbered locally, and the size of every earlier
partition is added as an offset. The offsets table has one row per partition, so its size is bounded
by the partition count, not by the data, and it is broadcast.

The range bounds are sampled, so the partitioned rows are checkpointed once: the partition sizes and
the local positions must come from the same partitioning, also when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabsafe.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1 for the first row in ``order``, rising by 1 with no gaps or repeats.

    ``order`` must be a total order (end it with a unique key) for the numbers to be reproducible.
    """
    checkpoint_dir(df.sparkSession)
    order = list(order)
    ranged = (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_nr_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    located = ranged.withColumns(
        {
            "_nr_part": F.shiftright(F.col("_nr_id"), _LOCAL_BITS),
            "_nr_local": F.col("_nr_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    sizes = located.groupBy("_nr_part").agg(F.count(F.lit(1)).alias("_nr_size"))
    before = Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_nr_part", F.coalesce(F.sum("_nr_size").over(before), F.lit(0)).alias("_nr_offset")
    )
    return (
        located.join(F.broadcast(offsets), "_nr_part")
        .withColumn(name, F.col("_nr_offset") + F.col("_nr_local") + F.lit(1))
        .drop("_nr_id", "_nr_part", "_nr_local", "_nr_offset")
    )
