"""Taxi trip analytics on Spark.

The package turns raw yellow-taxi trip feeds into a typed, time-clustered
trip table and answers questions about demand, payment, duration, revenue,
zones and routes.  Every operator is a function from DataFrame to DataFrame
built from Spark's own expressions, so the work runs on the executors and the
optimizer sees the whole plan.

Layout:

* ``functions``  column expressions (time fields, payment labels, number
  parsing, WKT and GeoJSON geometry).
* ``sources``    readers and writers (raw feeds, landed monthly files, zone
  files, yearly tables, compaction, table detail).
* ``operators``  reusable relational building blocks (normalisation, filters,
  grouped counts and means, shares, joins to zone dimensions, top-k, pivot,
  quantile classes, profiling, data quality).
* ``plans``      the analyses themselves, one function per report.
* ``streaming``  Structured Streaming versions of ingestion and counting.
* ``jobs``       runnable jobs: each takes a SparkSession and the folder that
  holds the input tables.
"""

from trip_analytics.operators.normalize import CANONICAL_COLUMNS, CANONICAL_SCHEMA

__all__ = ["CANONICAL_COLUMNS", "CANONICAL_SCHEMA"]
