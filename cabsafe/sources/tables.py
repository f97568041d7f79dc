"""Reading the raw tables from a folder of Parquet files, always with the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsafe.schemas import DRIVERS, RAW_SCHEMAS, SAFETY, SENSOR
from cabsafe.sources.chunks import bound_list, read_in_chunks


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table, read with its declared schema (never inferred)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(source_dir, table))


def read_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, DRIVERS)


def read_safety(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SAFETY)


def read_sensor(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SENSOR)


def read_table_chunked(
    spark: SparkSession, source_dir: str, table: str, key: str, chunk_rows: int
) -> DataFrame:
    """One raw table read as key-range chunks of at most ``chunk_rows`` rows each.

    The same chunked extraction the database reader uses, over a folder store: each chunk is a scan
    with its key range pushed into the Parquet reader (row groups outside the range are skipped by
    their statistics). A folder store is normally read whole, as Spark already splits files into
    bounded tasks; the chunked form is for stores whose owners bound the rows per request.
    """
    whole = read_table(spark, source_dir, table)

    def read_range(low: int, high: int) -> DataFrame:
        return whole.where(F.col(key).between(low, high))

    return read_in_chunks(read_range, bound_list(whole, key, chunk_rows))
