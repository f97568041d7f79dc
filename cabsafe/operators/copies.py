"""Removing rows that repeat another row under a new key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Of rows that are equal in all columns but the integer ``key``, the one with the smallest key.

    NULL equals NULL, and 0.0 equals -0.0; the kept row stays as given. One grouping does it, which
    combines copies before the shuffle.
    """
    values = [c for c in df.columns if c != key]
    floating = [c for c, kind in df.dtypes if kind in ("double", "float") and c != key]
    # Grouping turns -0.0 into 0.0, so the kept row's key carries along which of its zeros are negative.
    negative = [F.when((F.col(c) == 0) & F.col(c).cast("string").startswith("-"), 2**i).otherwise(0) for i, c in enumerate(floating)]
    base = 2 ** len(floating)
    packed = F.col(key).cast("decimal(20)") * base + sum(negative, F.lit(0)).cast("decimal(10)")
    first = df.groupBy(*values).agg(F.min(packed).alias("_first"))
    signs = F.pmod("_first", F.lit(base)).cast("int")
    restored = {c: F.when(signs.bitwiseAND(2**i) != 0, F.lit(-0.0)).otherwise(F.col(c)).alias(c) for i, c in enumerate(floating)}
    kept_key = ((F.col("_first") - signs) / base).cast(df.schema[key].dataType).alias(key)
    return first.select(*[kept_key if c == key else restored.get(c, F.col(c)) for c in df.columns])
