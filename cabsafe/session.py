"""Session-level settings the jobs rely on: the checkpoint folder, the table store, the reporting date."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Reporting date the reports use when none is given, so that ages and car ages are reproducible.
DEFAULT_AS_OF = "2024-01-01"

STORE_DIR_CONF = "spark.cabsafe.store.dir"
AS_OF_CONF = "spark.cabsafe.asOf"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, registering it with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``. Jobs that cut lineage fail early when the
    cluster names none, rather than writing to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder under which jobs store their tables: the argument, ``spark.cabsafe.store.dir``, or the warehouse."""
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get(STORE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cabsafe"


def as_of_date(spark: SparkSession, as_of: str | _dt.date | None = None) -> str:
    """Reporting date as ``YYYY-MM-DD``: the argument, ``spark.cabsafe.asOf``, or the default date."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, _dt.date):
        return as_of.isoformat()
    return str(as_of)


def new_run_id() -> str:
    """Sortable identifier of one job run: UTC time, then a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
