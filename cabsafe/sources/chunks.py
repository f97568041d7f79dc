"""Bounded chunked reads of a keyed table.

A source that must not be read whole in one request (an operational database, or any store whose
reader has no split of its own) is read as key-range chunks. The range is cut at actual key values,
so every chunk holds at most ``chunk_rows`` rows however sparse the keys are, and together the
chunks hold every row exactly once. The cut points come from Spark (distributed row numbering of the
key column); only the bound list, one pair per chunk, reaches the driver, because the reader needs it
to plan one partition per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsafe.operators.numbering import number_rows

DEFAULT_CHUNK_ROWS = 100_000


def chunk_bounds(keys: DataFrame, key: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Key ranges holding at most ``chunk_rows`` rows each: chunk, low, high (both inclusive).

    ``key`` must be unique in ``keys``, so that no key value straddles two chunks.
    """
    numbered = number_rows(keys.select(key), [F.col(key).asc()], name="_n")
    return (
        numbered.withColumn("chunk", F.floor((F.col("_n") - 1) / F.lit(chunk_rows)))
        .groupBy("chunk")
        .agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count(F.lit(1)).alias("rows"))
    )


def bound_list(keys: DataFrame, key: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> list[tuple[int, int]]:
    """The (low, high) pairs of the chunks, in key order."""
    rows = chunk_bounds(keys, key, chunk_rows).orderBy("chunk").collect()
    return [(int(r["low"]), int(r["high"])) for r in rows]


def read_in_chunks(
    read_range: Callable[[int, int], DataFrame], bounds: list[tuple[int, int]]
) -> DataFrame:
    """Every chunk read by ``read_range(low, high)`` and joined into one table, in key order.

    Each chunk is its own scan with the key range pushed into the reader, so no single read holds
    more than one chunk. With no rows at all, the empty range below every key is read once so that
    the result still carries the source's schema.
    """
    if not bounds:
        return read_range(0, -1)
    parts = [read_range(low, high) for low, high in bounds]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
