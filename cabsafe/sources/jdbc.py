"""Extracting tables from an operational database over JDBC.

Whole-table queries keep the declared types by casting to the raw schema. The readings table is read
in bounded chunks: its key range is cut at actual key values so that every chunk holds at most
``chunk_rows`` rows however sparse the keys are, and each chunk is one partition of the read, fetched
``fetchsize`` rows at a time. No single read holds the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsafe.sources.chunks import DEFAULT_CHUNK_ROWS, bound_list


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, by name, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_read(
    spark: SparkSession,
    url: str,
    query: str,
    schema: T.StructType | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The whole result of ``query``, cast to ``schema`` when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return conform(df, schema) if schema is not None else df


def jdbc_read_chunked(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    schema: T.StructType,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    fetchsize: int = DEFAULT_CHUNK_ROWS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every row of ``table`` read as key-range chunks of at most ``chunk_rows`` rows.

    The chunk bounds are computed in Spark from the key column alone; the bound list, one pair per
    chunk, is what the JDBC reader needs to plan its partitions.
    """
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    keys = jdbc_read(spark, url, f"SELECT {key} FROM {table}", properties=props)
    bounds = bound_list(keys, key, chunk_rows)
    predicates = [f"{key} >= {low} AND {key} <= {high}" for low, high in bounds] or ["1 = 0"]
    df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return conform(df, schema)
