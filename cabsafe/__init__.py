"""Cab telematics cleaning and driver-safety analytics on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (distributed building blocks),
``sources`` (reads, loads, checks and the table store), ``plans`` (curation, reports, profiles and
runnable jobs) and ``streaming`` (incremental ingestion and statistics).
"""
