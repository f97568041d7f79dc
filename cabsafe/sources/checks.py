"""Key checks over the raw tables: repeated or missing primary keys, and dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsafe.operators.keys import duplicate_keys, orphans


def primary_key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """table_name, key_value, rows, reason: repeated key values, and one row for NULL keys."""
    repeated = duplicate_keys(df, key).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("long").alias("key_value"),
        F.col("rows").cast("long").alias("rows"),
        F.lit("repeated").alias("reason"),
    )
    nulls = (
        df.where(F.col(key).isNull())
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(None).cast("long").alias("key_value"),
            F.col("rows").cast("long").alias("rows"),
            F.lit("null").alias("reason"),
        )
    )
    return repeated.unionByName(nulls)


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, key: str, relation: str, parent_key: str | None = None
) -> DataFrame:
    """relation, missing_value, rows: child rows per non-NULL reference with no parent row."""
    return (
        orphans(child, parent, key, parent_key)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(relation).alias("relation"),
            F.col(key).cast("long").alias("missing_value"),
            F.col("rows").cast("long").alias("rows"),
        )
    )
