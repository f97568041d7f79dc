"""Loading the raw tables under the rules the source DDL declares.

Exact repeated rows count once; a key carried by rows that differ is a conflict and all its rows are
rejected; driver text columns are held to their declared lengths. Accepted rows keep every value as
given. Rejected rows are returned with a reason so that they can be quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsafe.operators.keys import orphans, split_key_conflicts, union_all
from cabsafe.schemas import DRIVER_TEXT_LIMITS, SENSOR_SCHEMA


@dataclass
class LoadResult:
    accepted: DataFrame
    rejected: DataFrame  # the rejected distinct rows plus a ``reason`` column


def _within_limits(limits: dict[str, int]):
    ok = F.lit(True)
    for column, limit in limits.items():
        ok = ok & F.coalesce(F.char_length(F.col(column)) <= limit, F.lit(True))
    return ok


def load_drivers(raw: DataFrame, limits: dict[str, int] | None = None) -> LoadResult:
    """Accepted drivers: one row per driver_id whose rows agree and whose text fits the limits."""
    limits = DRIVER_TEXT_LIMITS if limits is None else limits
    single, conflicting = split_key_conflicts(raw, "driver_id")
    fits = _within_limits(limits)
    accepted = single.where(fits)
    rejected = conflicting.withColumn("reason", F.lit("key_conflict")).unionByName(
        single.where(~fits).withColumn("reason", F.lit("too_long"))
    )
    return LoadResult(accepted, rejected)


def load_safety_status(raw: DataFrame) -> LoadResult:
    """Accepted trips: one row per bookingid whose rows agree. References are not checked."""
    single, conflicting = split_key_conflicts(raw, "bookingid")
    return LoadResult(single, conflicting.withColumn("reason", F.lit("key_conflict")))


def unknown_driver_trips(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Trips whose non-NULL driver_id matches no driver row."""
    return orphans(trips, drivers, "driver_id")


def read_sensor_parts(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """All readings of several part files of the declared schema, as one table (repeats kept)."""
    return union_all([spark.read.schema(SENSOR_SCHEMA).format(fmt).load(p) for p in paths])


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Return ``df`` unchanged, or raise when a key value repeats (the load is then rejected)."""
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1)
    if repeated.count():
        raise ValueError(f"load rejected: {key} values repeat")
    return df


def load_sensor(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Readings of every part, unchanged; the load fails if a sensor_id repeats across the parts."""
    return require_unique(read_sensor_parts(spark, paths, fmt), "sensor_id")
