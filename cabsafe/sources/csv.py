"""Bulk loads of delivered CSV files: one header line per file, comma separated, LF line ends.

Fields bind by position to the declared schema, never by header name, and are typed as declared.
An empty field is NULL. All files of a load are read by one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_load(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Typed rows of one CSV file or folder, or of several files appended to one table."""
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", ",")
        .option("lineSep", "\n")
        .option("mode", "FAILFAST")
        .csv(paths)
    )


def csv_load_parts(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Append several headed part files of one schema into one table (repeats kept)."""
    return csv_load(spark, list(paths), schema)
