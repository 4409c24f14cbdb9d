"""hourwise: hourly rental-demand analytics on Spark.

Layers, from the bottom up:

* ``functions`` -- ``Column -> Column`` expressions (labels, rounding, token parsing).
* ``sources``   -- reading tables and dropped CSV lines, writing tables and extracts.
* ``operators`` -- generic DataFrame operators: data tests, profiling, statistics,
  quality scoring, latest-row reduction and monitoring.
* ``plans``     -- the rental domain: staging, dimension and fact models, reports,
  statistical analysis, file loads and the daily ELT run.
* ``streaming`` -- Structured Streaming forms of ingest and monitoring.
* ``jobs``      -- one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
