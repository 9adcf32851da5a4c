"""pulselake: a Spark-native change-data-capture warehouse for workout logs.

The package turns raw workout form posts and the change feed of the two
source tables (``workout_log`` and ``users``) into typed change rows, live
tables, heart-rate alerts, generated advice, a Parquet warehouse and reports.
Every operator is a ``DataFrame -> DataFrame`` function, so batch jobs and
Structured Streaming share the same code.

Layout:

- ``functions``  column helpers (strict integer text, ISO times, hashing)
- ``sources``    readers and writers (feed, form posts, staging CSV, warehouse)
- ``operators``  the transformations (flattening, replay, enrichment, reports)
- ``plans``      whole jobs of ``(spark, base_dir)`` that read the raw tables
- ``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
