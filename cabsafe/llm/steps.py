"""Storing the steps of a long job in the shared folder, without keeping their shuffle files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cabsafe.session import checkpoint_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each step once its result is stored."""
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def stored(step: DataFrame) -> DataFrame:
    """The rows of a step, written as Parquet under the session's checkpoint folder and read from there."""
    path = f"{checkpoint_dir(step.sparkSession)}/step-{uuid.uuid4()}"
    step.write.parquet(path)
    return step.sparkSession.read.schema(step.schema).parquet(path)
