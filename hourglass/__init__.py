"""hourglass: web-analytics and public-data jobs written as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- declared schemas and readers (Parquet tables, raw log lines, JSON documents).
* ``sinks``     -- partitioned Parquet and JSON-lines writers.
* ``functions`` -- column expressions (time buckets, ids, text-to-number parsing, map merging).
* ``operators`` -- DataFrame -> DataFrame building blocks (rollups, counting, windows, reshaping).
* ``plans``     -- the composed jobs, one function per query, each taking ``(spark, root)``.
* ``streaming`` -- the incremental form of the hourly rollup.
* ``jobs``      -- command-line entry points.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
