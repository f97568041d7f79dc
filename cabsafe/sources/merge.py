"""Upserting a batch of changed and new rows into a stored table by key.

A batch row replaces the stored row with its key in every column; batch rows with new keys are added;
stored rows absent from the batch stay; nothing is deleted. Applying the same batch again gives the
same table. The merge is one anti-join and one union, so it shuffles on the key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row, in the stored columns."""
    columns = stored.columns
    batch = batch.select(*columns)
    kept = stored.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch)


def prefer_first(batches: list[DataFrame], key: str) -> DataFrame:
    """One row per key from several candidate batches; an earlier batch wins a shared key."""
    tagged = [b.withColumn("_m_rank", F.lit(i)) for i, b in enumerate(batches)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    best = union.groupBy(key).agg(F.min("_m_rank").alias("_m_best"))
    return (
        union.join(best, key)
        .where(F.col("_m_rank") == F.col("_m_best"))
        .drop("_m_rank", "_m_best")
    )
