"""Key discipline for loaded tables: exact repeats collapse, conflicting keys are rejected.

One aggregation per key decides both: the smallest and largest row of a key are equal exactly when
all its rows are copies of one row. ``min``/``max`` combine map-side, so a key carried by a third of
the rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_key_conflicts(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return ``(single, conflicting)``.

    ``single`` holds one row per key whose rows are all identical (NULLs compare equal), with the
    columns of ``df``. ``conflicting`` holds the distinct rows of every key carried by rows that differ.
    """
    values = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in values])
    per_key = df.groupBy(key).agg(F.min(row).alias("_k_lo"), F.max(row).alias("_k_hi"))
    same = F.col("_k_lo").eqNullSafe(F.col("_k_hi"))
    single = per_key.where(same).select(key, *[F.col(f"_k_lo.{c}").alias(c) for c in values])
    conflict_keys = per_key.where(~same).select(key)
    conflicting = df.distinct().join(conflict_keys, on=key, how="left_semi")
    return single.select(*df.columns), conflicting


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values carried by two or more rows, with their row count ``rows``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no parent row."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(parents, on=key, how="left_anti")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping repeated rows."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
